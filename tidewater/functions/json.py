"""Schema-on-read access to JSON text payloads.

The payload is parsed once per row into a VARIANT; fields are then read by
exact top-level key and cast with ``try`` semantics so that a wrong type or a
missing key gives null rather than failing the job. A payload that is not a
JSON object (null, empty, cut off, an array or a scalar) parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(payload: Column | str) -> Column:
    """VARIANT of the payload when it is a JSON object, else null."""
    v = F.try_parse_json(_c(payload))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def _path(key: str) -> str:
    # Bracket form reads the key verbatim (dots and case included).
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def field(obj: Column, key: str, type_: str) -> Column:
    """Top-level field ``key`` of a parsed object as ``type_``; null when absent, JSON null or not castable."""
    return F.try_variant_get(obj, _path(key), type_)


def int_field(obj: Column, key: str, type_: str = "bigint") -> Column:
    """An integer field; only a JSON integer counts (a fraction or text gives null)."""
    value = F.try_variant_get(obj, _path(key), "variant")
    return F.when(_kind(value) == "BIGINT", F.try_variant_get(value, "$", type_))


def number_field(obj: Column, key: str) -> Column:
    """A number given as a JSON number or as a string holding a decimal number, as double."""
    value = F.try_variant_get(obj, _path(key), "variant")
    kind = _kind(value)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (F.when(is_number, F.try_variant_get(value, "$", "double"))
            .when(kind == "STRING", _try_double(F.try_variant_get(value, "$", "string"))))


def _try_double(text: Column) -> Column:
    # Only plain decimal numbers count (no 'NaN', 'Infinity' or hex forms).
    return F.when(F.trim(text).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                  F.trim(text).try_cast("double"))


def json_fields(df, col: str, spec: dict[str, str]):
    """Add one typed column per ``{name: type}`` read from the JSON text column ``col``."""
    obj = parse_object(col)
    return df.select("*", *[field(obj, k, t).alias(k) for k, t in spec.items()])
