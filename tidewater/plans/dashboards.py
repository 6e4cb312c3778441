"""The rows behind dashboard widgets: filters, switches, drill-through, custom calcs, entitlements.

Everything reads one dataset (completed clean lines with region, segment,
category, channel and profit). Filters are applied to the dataset before a
widget aggregates, in the order: entitlements, dashboard filters, grouping.
Entitlement grants are resolved against the few distinct (region, segment)
pairs of the dataset, giving a small admission table that is joined back
with a null-safe equi-join, so no row is paired with every grant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import is_weekend, month_start
from tidewater.functions.money import money, ratio
from tidewater.plans import retail
from tidewater.plans.sql_common import SALES, money as sql_money, ratio as sql_ratio
from tidewater.sources.tables import Tables


def dashboard_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The dataset behind the sales dashboard: completed clean lines with customer and product fields."""
    t = Tables(spark, root)
    return retail.sales_dataset(t.order_lines, t.customer_profiles, t.products)


def widget_rows(df: DataFrame, fields: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Group the dataset by the widget's plain fields and aggregate its measures."""
    return df.groupBy(*fields).agg(*[c.alias(n) for n, c in measures.items()])


def apply_filters(df: DataFrame, *scopes: dict[str, Sequence[str]]) -> DataFrame:
    """Multi-select filters of each scope (global, page, widget), combined with AND; null never passes."""
    for scope in scopes:
        for col, values in scope.items():
            df = df.filter(F.col(col).isin(list(values)))
    return df


def widget_data(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a bar widget: revenue and distinct orders per category."""
    rows = widget_rows(dashboard_dataset(spark, root), ["category"],
                       {"rev": F.sum("net"), "order_count": F.count_distinct("order_id")})
    return rows.select("category", money("rev").alias("revenue"), "order_count")


WIDGET_DATA_SQL = "WITH " + SALES + """
SELECT category, """ + sql_money("sum(net)") + """ AS revenue, count(DISTINCT order_id) AS order_count
FROM sales GROUP BY category"""


def dashboard_filtered_widgets(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per region and channel after global, page and widget filters."""
    df = apply_filters(dashboard_dataset(spark, root), {"region": ["Europe", "North America"]},
                       {"channel": ["Online", "Mobile"]}, {"category": ["Electronics", "Toys"]})
    rows = widget_rows(df, ["region", "channel"], {"rev": F.sum("net"), "line_count": F.count(F.lit(1))})
    return rows.select("region", "channel", money("rev").alias("revenue"), "line_count")


DASHBOARD_FILTERED_WIDGETS_SQL = "WITH " + SALES + """
SELECT region, channel, """ + sql_money("sum(net)") + """ AS revenue, count(*) AS line_count FROM sales
WHERE region IN ('Europe', 'North America') AND channel IN ('Online', 'Mobile') AND category IN ('Electronics', 'Toys')
GROUP BY ALL"""


def filter_options(spark: SparkSession, root: str, field: str = "channel") -> DataFrame:
    """Distinct non-null values a filter control offers for ``field``."""
    df = dashboard_dataset(spark, root)
    return df.select(field).filter(F.col(field).isNotNull()).distinct()


FILTER_OPTIONS_SQL = "WITH " + SALES + " SELECT DISTINCT channel FROM sales WHERE channel IS NOT NULL"

DIMENSION_CHOICES = ("region", "segment", "category", "channel")
MEASURE_CHOICES = {"revenue": "net", "profit": "profit"}


def switch_field(spark: SparkSession, root: str, dimension: str = "segment", measure: str = "profit") -> DataFrame:
    """A dashboard variable picks the dimension and measure shown; rows are not filtered."""
    if dimension not in DIMENSION_CHOICES or measure not in MEASURE_CHOICES:
        raise ValueError(f"unsupported choice {dimension!r}, {measure!r}")
    df = dashboard_dataset(spark, root)
    return (df.groupBy(F.col(dimension).alias("dimension_value"))
            .agg(F.sum(MEASURE_CHOICES[measure]).alias("v"))
            .select("dimension_value", money("v").alias("measure_value")))


SWITCH_FIELD_SQL = "WITH " + SALES + """
SELECT segment AS dimension_value, """ + sql_money("sum(profit)") + """ AS measure_value FROM sales GROUP BY segment"""


def drill(df: DataFrame, selection: dict[str, object]) -> DataFrame:
    """Narrow a dataset to the group selected on another widget."""
    for col, value in selection.items():
        df = df.filter(F.col(col) == F.lit(value))
    return df


def drill_through(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    """Monthly revenue by category for the region selected on another widget."""
    df = drill(dashboard_dataset(spark, root), {"region": region})
    return (df.groupBy(month_start("order_date").alias("order_month"), "category")
            .agg(F.sum("net").alias("rev")).select("order_month", "category", money("rev").alias("revenue")))


DRILL_THROUGH_SQL = "WITH " + SALES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, """ + sql_money("sum(net)") + """ AS revenue
FROM sales WHERE region = 'Europe' GROUP BY ALL"""


def custom_calc(spark: SparkSession, root: str) -> DataFrame:
    """A calculated dimension (weekday or weekend) and a calculated measure (revenue per order)."""
    df = dashboard_dataset(spark, root).withColumn(
        "day_type", F.when(is_weekend("order_date"), "Weekend").otherwise("Weekday"))
    return (df.groupBy("channel", "day_type")
            .agg(F.sum("net").alias("rev"), F.count_distinct("order_id").alias("order_count"))
            .select("channel", "day_type", money("rev").alias("total_revenue"), "order_count",
                    ratio("rev", "order_count", 2).alias("revenue_per_order")))


CUSTOM_CALC_SQL = "WITH " + SALES + """
SELECT channel, CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    """ + sql_money("sum(net)") + """ AS total_revenue, count(DISTINCT order_id) AS order_count,
    """ + sql_ratio("sum(net)", "count(DISTINCT order_id)", 2) + """ AS revenue_per_order
FROM sales GROUP BY ALL"""


# --- entitlements ---------------------------------------------------------------------------

def admission(df: DataFrame, grants: DataFrame, who: str) -> DataFrame:
    """Which ``who`` (audience or viewer) may see each distinct (region, segment) of ``df``.

    A grant with a null region or segment admits every value of it; regions
    compare trimmed and case-insensitively. The result has one row per
    admitted (who, region, segment) and is bounded by grantees x pairs.
    """
    pairs = df.select("region", "segment").distinct()
    g = grants.select(who, F.lower(F.trim("region")).alias("g_region"), F.col("segment").alias("g_segment"))
    wild = F.lit("\u0000*")
    keys = pairs.select("region", "segment", F.explode(F.array(
        F.struct(F.lower("region").alias("rk"), F.col("segment").alias("sk")),
        F.struct(F.lower("region").alias("rk"), wild.alias("sk")),
        F.struct(wild.alias("rk"), F.col("segment").alias("sk")),
        F.struct(wild.alias("rk"), wild.alias("sk")))).alias("k"))
    gk = g.select(who, F.coalesce("g_region", wild).alias("rk"), F.coalesce("g_segment", wild).alias("sk"))
    matched = keys.join(F.broadcast(gk), (F.col("k.rk") == F.col("rk")) & (F.col("k.sk") == F.col("sk")), "inner")
    return matched.select(who, "region", "segment").distinct()


# Most admission rows (grantee x region x segment) that are broadcast.
ADMISSION_BROADCAST_ROWS = 1_000_000


def _admit(df: DataFrame, adm: DataFrame, how: str = "inner") -> DataFrame:
    """Join the dataset to its admission table on (region, segment), nulls equal.

    The admission table has few keys, so a shuffle join would put each
    (region, segment) in one task. It is broadcast after counting it; only
    beyond ``ADMISSION_BROADCAST_ROWS`` does the join shuffle, with
    adaptive execution splitting the large keys.
    """
    a = adm.withColumnRenamed("region", "a_region").withColumnRenamed("segment", "a_segment")
    cond = df["region"].eqNullSafe(a["a_region"]) & df["segment"].eqNullSafe(a["a_segment"])
    side = F.broadcast(a) if a.count() <= ADMISSION_BROADCAST_ROWS else a
    out = df.join(side, cond, how)
    return out if how == "left_semi" else out.drop("a_region", "a_segment")


def rows_for(df: DataFrame, grants: DataFrame, viewer: str) -> DataFrame:
    """Dataset rows one viewer is entitled to, each once (individual-credentials mode)."""
    mine = grants.filter(F.lower(F.trim("viewer_email")) == viewer.strip().lower())
    return _admit(df, admission(df, mine, "viewer_email").select("region", "segment").distinct(), "left_semi")


def rows_for_viewer(spark: SparkSession, root: str, viewer: str = "viewer01@corp.example") -> DataFrame:
    """The dataset rows one viewer is entitled to, with each line's rounded net revenue."""
    t = Tables(spark, root)
    rows = rows_for(dashboard_dataset(spark, root), t.viewer_access, viewer)
    return rows.select("line_id", "order_date", "region", "segment", "category", money("net").alias("net_revenue"))


_GRANTED = """g AS (SELECT * FROM viewer_access),
adm AS (SELECT DISTINCT g.audience, g.viewer_email, s.line_id FROM sales s JOIN g
    ON (g.region IS NULL OR lower(trim(g.region)) = lower(s.region))
   AND (g.segment IS NULL OR g.segment = s.segment))"""

ROWS_FOR_VIEWER_SQL = "WITH " + SALES + ", " + _GRANTED + """
SELECT line_id, order_date, region, segment, category, """ + sql_money("net") + """ AS net_revenue FROM sales
WHERE line_id IN (SELECT line_id FROM adm WHERE lower(trim(viewer_email)) = 'viewer01@corp.example')"""


def audience_snapshot(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Monthly revenue and orders by category for each audience's frozen filters."""
    adm = admission(df, grants, "audience")
    seen = _admit(df, adm, "inner")
    return (seen.groupBy("audience", month_start("order_date").alias("order_month"), "category")
            .agg(F.sum("net").alias("rev"), F.count_distinct("order_id").alias("order_count"))
            .select("audience", "order_month", "category", money("rev").alias("revenue"), "order_count"))


def dashboard_snapshot_by_audience(spark: SparkSession, root: str) -> DataFrame:
    """Precompute the snapshot and store it partitioned by audience; returns the stored rows."""
    from tidewater.session import work_dir
    t = Tables(spark, root)
    snap = audience_snapshot(dashboard_dataset(spark, root), t.viewer_access)
    path = f"{work_dir(spark, 'audience_snapshot')}/snapshot"
    snap.write.mode("overwrite").partitionBy("audience").parquet(path)
    return spark.read.parquet(path).select("audience", "order_month", "category", "revenue", "order_count")


DASHBOARD_SNAPSHOT_BY_AUDIENCE_SQL = "WITH " + SALES + ", " + _GRANTED + """,
seen AS (SELECT DISTINCT a.audience, s.* FROM adm a JOIN sales s USING (line_id))
SELECT audience, CAST(date_trunc('month', order_date) AS DATE) AS order_month, category,
    """ + sql_money("sum(net)") + """ AS revenue, count(DISTINCT order_id) AS order_count
FROM seen GROUP BY ALL"""
