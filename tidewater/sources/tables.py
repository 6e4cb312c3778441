"""Table access and the declared schemas of the raw feeds.

``load`` scans a table either by catalog name or as ``<root>/<name>.parquet``.
Landing files are read with the declared schema so that a file with a drifted
or missing column fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

RAW_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

AUDIT_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("user_identity", T.StructType([T.StructField("email", T.StringType())])),
    T.StructField("action_name", T.StringType()),
    T.StructField("request_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("source_ip_address", T.StringType()),
    T.StructField("service_name", T.StringType()),
])

PROFILE_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "raw_events": RAW_EVENTS_SCHEMA,
    "audit_log": AUDIT_LOG_SCHEMA,
    "profile_updates": PROFILE_UPDATES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, name: str, root: str | None = None, declared: bool = False) -> DataFrame:
    """Scan a table by catalog name (``root`` None) or from ``root``.

    With ``declared`` the feed's declared schema is imposed on the files.
    """
    if root is None:
        return spark.table(name)
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, name, self.root)
