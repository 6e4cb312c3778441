"""Feed hygiene: resent sensor readings, first deliveries, samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import money
from tidewater.operators.relational import key_sample, layer_counts, pick_per_key, preview
from tidewater.session import work_dir
from tidewater.sources.sinks import save_table
from tidewater.sources.tables import Tables

SENSOR_COLUMNS = ["reading_id", "sensor_id", "reading_timestamp", "temperature", "humidity"]


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One reading per (sensor_id, reading_timestamp): the one with the smallest reading_id.

    Resent readings get a new id, so DISTINCT would keep them; the keep-first
    rule is an aggregate of the smallest (reading_id, values) struct, which
    reduces a busy sensor in every map task.
    """
    return pick_per_key(readings, ["sensor_id", "reading_timestamp"], ["reading_id"],
                        ["reading_id", "temperature", "humidity"], largest=False).select(*SENSOR_COLUMNS)


def sensor_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Sensor readings without resent copies, written as a table; returns the stored rows."""
    t = Tables(spark, root)
    return save_table(dedup_readings(t.sensor_readings), f"{work_dir(spark, 'sensor_dedup')}/readings")


SENSOR_DEDUP_READINGS_SQL = """
SELECT reading_id, sensor_id, reading_timestamp, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, reading_timestamp ORDER BY reading_id) AS rn
    FROM sensor_readings) WHERE rn = 1"""


def sensor_dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after removing resent readings, side by side."""
    readings = Tables(spark, root).sensor_readings
    after = readings.select("sensor_id", "reading_timestamp").distinct()
    counts = layer_counts({"before": readings, "after": after}, label="stage", order_col=None)
    before_n = F.max(F.when(F.col("stage") == "before", F.col("row_count"))).over(Window.partitionBy())
    return counts.select("stage", "row_count",
                         F.when(F.col("stage") == "after", before_n - F.col("row_count")).otherwise(F.lit(0))
                         .cast("long").alias("removed"))


SENSOR_DEDUP_COUNTS_SQL = """
WITH b AS (SELECT count(*) AS n FROM sensor_readings),
a AS (SELECT count(*) AS n FROM (SELECT DISTINCT sensor_id, reading_timestamp FROM sensor_readings))
SELECT 'before' AS stage, b.n AS row_count, 0 AS removed FROM b
UNION ALL SELECT 'after', a.n, b.n - a.n FROM a, b"""


def first_deliveries(order_lines: DataFrame, since: str) -> DataFrame:
    """Lines ordered on or after ``since``: per line the earliest delivery, with line_total = quantity x price."""
    import datetime as dt
    lines = order_lines.filter(F.col("order_ts") >= F.lit(dt.datetime.fromisoformat(since)))
    values = ["order_id", "order_ts", "customer_id", "product_id", "channel", "status", "quantity", "unit_price"]
    first = pick_per_key(lines, ["line_id"], ["ingested_at"], values, largest=False)
    total = (F.col("quantity").cast("double") * F.col("unit_price")).cast("decimal(18,6)")
    return first.select("line_id", "order_id", F.to_date("order_ts").alias("order_date"), "customer_id",
                        "product_id", "channel", "status", "quantity", "unit_price", money(total).alias("line_total"))


def clean_transactions(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Order lines since ``since``: first delivery per line with its undiscounted line total."""
    return first_deliveries(Tables(spark, root).order_lines, since)


CLEAN_TRANSACTIONS_SQL = """
SELECT line_id, order_id, CAST(order_ts AS DATE) AS order_date, customer_id, product_id, channel, status, quantity,
    unit_price, CAST(round(CAST(CAST(quantity AS DOUBLE) * unit_price AS DECIMAL(18,6)), 2) AS DOUBLE) AS line_total
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) AS rn FROM order_lines
      WHERE order_ts >= TIMESTAMP '2024-01-01') WHERE rn = 1"""


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the product table."""
    return preview(Tables(spark, root).products, n)


def order_key_sample(spark: SparkSession, root: str, m: int = 20) -> DataFrame:
    """Every order line whose order_id is divisible by ``m``; the same rows on every run."""
    return key_sample(Tables(spark, root).order_lines, "order_id", m)


ORDER_KEY_SAMPLE_SQL = "SELECT * FROM order_lines WHERE order_id % 20 = 0"


def synthetic_sales(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many generated sales rows as the order-line feed has, over its date span and product categories."""
    from tidewater.sources.generate import generate_sales
    t = Tables(spark, root)
    span = t.order_lines.agg(F.count(F.lit(1)).alias("n"), F.min("order_ts").alias("lo"),
                             F.max("order_ts").alias("hi")).first()
    start = span["lo"].date()
    days = max(1, (span["hi"].date() - start).days + 1)
    return generate_sales(spark, span["n"], seed, start, days, categories=t.products)
