"""A metric layer: measures defined once, grouped any way at query time.

A ``Metrics`` definition has a source DataFrame, many-to-one ``Join``s to
dimensions, named ``fields`` (row expressions), ``measures`` and named
``filters``. A query names the fields and measures it wants; only the joins
those need are added to the plan. Base measures are aggregates over source
rows; derived measures are computed from the unrounded values of other
measures at the query's own grouping, so ratios, means and distinct counts
are never summed across finer groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import half_up, money
from tidewater.operators.relational import dimension_join


@dataclass(frozen=True)
class Join:
    """Left, many-to-one join to a dimension providing ``columns``."""
    name: str
    df: DataFrame
    on: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Field:
    name: str
    expr: Callable[[], Column]
    needs: tuple[str, ...] = ()
    display: str | None = None
    synonyms: tuple[str, ...] = ()
    text: str | None = None


@dataclass(frozen=True)
class Measure:
    """An aggregate (``agg``) or a measure derived from others (``derive`` over their unrounded values).

    ``fmt`` turns the unrounded value into the published number: ``money2``,
    ``ratio<n>`` or ``plain``. ``text`` says how it is written as text (``as_text``).
    """
    name: str
    agg: Callable[[], Column] | None = None
    derive: Callable[[Mapping[str, Column]], Column] | None = None
    uses: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    fmt: str = "plain"
    display: str | None = None
    synonyms: tuple[str, ...] = ()
    text: str | None = None


@dataclass(frozen=True)
class Filter:
    name: str
    expr: Callable[[], Column]
    needs: tuple[str, ...] = ()


def _format(value: Column, fmt: str) -> Column:
    if fmt == "plain":
        return value
    if fmt.startswith("money"):
        return money(value, int(fmt[5:] or 2))
    if fmt.startswith("ratio"):
        return half_up(value, int(fmt[5:]))
    raise ValueError(f"unknown format {fmt!r}")


def as_text(value: Column, style: str | None) -> Column:
    """A value as people read it: ``currency<n>`` gives $1,234.50, ``percent<n>`` 37.5%, ``month`` Jan 2025.

    Numbers are rounded half-up from the unrounded value, to n places; zero has no sign.
    Without a style the value stays as it is.
    """
    if style is None:
        return value
    if style == "month":
        return F.date_format(value, "MMM yyyy")
    places = int(style[-1])
    rounded = F.round(value.cast("decimal(38,12)"), places)
    sign = F.when(rounded < 0, "-").otherwise("")
    number = F.format_number(F.abs(rounded), places)
    if style == f"currency{places}":
        return F.concat(sign, F.lit("$"), number)
    if style == f"percent{places}":
        return F.concat(sign, number, F.lit("%"))
    raise ValueError(f"unknown text style {style!r}")


def names_of(items: Sequence[Field | Measure | Filter]) -> dict[str, list]:
    """The items under every name that a query may use for them: name, display name and synonyms, in lower case."""
    index: dict[str, list] = {}
    for item in items:
        names = {item.name, getattr(item, "display", None) or item.name, *getattr(item, "synonyms", ())}
        for name in {n.casefold() for n in names}:
            index.setdefault(name, []).append(item)
    return index


@dataclass(frozen=True)
class Metrics:
    source: DataFrame
    joins: tuple[Join, ...] = ()
    fields: tuple[Field, ...] = ()
    measures: tuple[Measure, ...] = ()
    filters: tuple[Filter, ...] = ()

    # -- definition ---------------------------------------------------------------
    def extend(self, measures: Sequence[Measure] = (), fields: Sequence[Field] = (),
               filters: Sequence[Filter] = ()) -> "Metrics":
        """A local definition adding measures, fields or filters to this one."""
        return replace(self, measures=self.measures + tuple(measures), fields=self.fields + tuple(fields),
                       filters=self.filters + tuple(filters))

    def _lookup(self, items, name: str, what: str):
        exact = [it for it in items if it.name == name]
        matches = exact or names_of(items).get(name.casefold(), [])
        if len(matches) > 1:
            raise ValueError(f"ambiguous {what} {name!r}")
        if not matches:
            raise KeyError(f"unknown {what} {name!r}")
        return matches[0]

    def measure(self, name: str) -> Measure:
        return self._lookup(self.measures, name, "measure")

    def _measure_closure(self, names: Sequence[str]) -> list[Measure]:
        out: dict[str, Measure] = {}

        def visit(n: str):
            m = self.measure(n)
            for u in m.uses:
                visit(u)
            out.setdefault(m.name, m)
        for n in names:
            visit(n)
        return list(out.values())

    # -- query ----------------------------------------------------------------------
    def query(self, fields: Sequence[str | tuple[str, Column]] = (), measures: Sequence[str] = (),
              where: Column | None = None, where_needs: Sequence[str] = (), filters: Sequence[str] = (),
              having: Callable[[Mapping[str, Column]], Column] | None = None,
              order_by: Callable[[Mapping[str, Column]], Sequence[Column]] | None = None,
              field_needs: Sequence[str] = (), formatted: bool = False, text: bool = False) -> DataFrame:
        """Evaluate ``measures`` grouped by ``fields``.

        Order: source, needed joins, filters, field expressions, aggregation,
        derived measures, measure filter (``having``), sort. ``having`` and
        ``order_by`` receive the unrounded measure values by name. Fields and
        measures may be named by name, display name or synonym, in any case; with
        ``formatted`` the result is rendered for display, and with ``text`` columns keep
        their names and values are written in their text style.
        """
        measures = [self.measure(n).name for n in measures]
        keys: list[str] = []
        field_cols: list[Column] = []
        needs: set[str] = set(field_needs) | set(where_needs)
        for f in fields:
            if isinstance(f, str):
                fd = self._lookup(self.fields, f, "field")
                keys.append(fd.name)
                field_cols.append(fd.expr().alias(fd.name))
                needs |= set(fd.needs)
            else:
                keys.append(f[0])
                field_cols.append(f[1].alias(f[0]))
        closure = self._measure_closure(measures)
        for m in closure:
            needs |= set(m.needs)
        named_filters = [self._lookup(self.filters, n, "filter") for n in filters]
        for nf in named_filters:
            needs |= set(nf.needs)

        df = self.source
        for j in self.joins:
            if j.name in needs:
                df = dimension_join(df, j.df.select(j.on, *j.columns), j.on, "left")
        for nf in named_filters:
            df = df.filter(nf.expr())
        if where is not None:
            df = df.filter(where)

        base = [m for m in closure if m.agg is not None]
        aggs = [m.agg().alias(f"__raw_{m.name}") for m in base]
        if field_cols:
            rest = [c for c in df.columns if c not in keys]
            out = df.select(*rest, *field_cols).groupBy(*keys).agg(*aggs)
        else:
            out = df.agg(*aggs)
        raw: dict[str, Column] = {m.name: F.col(f"__raw_{m.name}") for m in base}
        for m in closure:
            if m.derive is not None:
                out = out.withColumn(f"__raw_{m.name}", m.derive(raw))
                raw[m.name] = F.col(f"__raw_{m.name}")
        if having is not None:
            out = out.filter(having(raw))
        if order_by is not None:
            out = out.orderBy(*order_by(raw))
        if text:
            styles = {f.name: f.text for f in self.fields}
            return out.select(*[as_text(F.col(k), styles.get(k)).alias(k) for k in keys],
                              *[as_text(raw[n], self.measure(n).text).alias(n) for n in measures])
        result = out.select(*keys, *[_format(raw[self.measure(n).name], self.measure(n).fmt).alias(n)
                                     for n in measures])
        return self.formatted(result, keys, measures) if formatted else result

    def formatted(self, result: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Render a query result for display: display names, currency and percent text.

        Money measures become ``$1,234.56``, measures published as percents
        (``ratio1`` on a ``_pct`` name) become ``12.3%``, fields keep their
        values; columns are titled with their display names where defined.
        """
        cols = []
        for k in keys:
            fd = next((f for f in self.fields if f.name == k), None)
            cols.append(F.col(k).alias(fd.display if fd and fd.display else k))
        for n in measures:
            m = self.measure(n)
            c = F.col(n)
            if m.fmt.startswith("money"):
                c = F.concat(F.when(c < 0, "-$").otherwise("$"), F.format_number(F.abs(c), int(m.fmt[5:] or 2)))
            elif m.fmt.startswith("ratio") and n.endswith("_pct"):
                c = F.concat(F.format_number(c, int(m.fmt[5:])), F.lit("%"))
            cols.append(c.alias(m.display or n))
        return result.select(*cols)


def join_key_report(dims: Sequence[tuple[str, DataFrame, str]], fact: DataFrame) -> DataFrame:
    """Per dimension join: key rows, null keys, distinct keys, duplicated keys, uniqueness, unmatched fact keys.

    ``dims`` is a list of (join name, dimension, key column); the fact
    carries the same key columns.
    """
    frames = []
    for name, dim, key in dims:
        per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stats = per_key.agg(
            F.sum("n").alias("key_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count(F.when(F.col(key).isNotNull(), 1)).alias("distinct_keys"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("duplicate_keys"))
        fact_keys = fact.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
        unmatched = (fact_keys.join(dim.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
                     .agg(F.count(F.lit(1)).alias("unmatched_fact_keys")))
        both = (stats.select(F.lit(name).alias("join_name"), "*")
                .join(unmatched.select(F.lit(name).alias("join_name"), "*"), "join_name"))
        frames.append(both)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("join_name", F.col("key_rows").cast("long"), F.col("null_keys").cast("long"),
                      "distinct_keys", "duplicate_keys",
                      ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("is_unique"),
                      "unmatched_fact_keys")
