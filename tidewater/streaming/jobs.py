"""Structured Streaming jobs: typed silver events, the live daily summary, dashboard view counts.

All three read a folder of Parquet files as a file stream (files are taken
in arrival order), keep their progress and state in a checkpoint, and write
through Parquet file sinks, whose commit log makes a replayed micro-batch
invisible: a job can be stopped at any point and restarted from its
checkpoint without loss or duplicates.

Repeated deliveries are identical rows, so they share their event time;
duplicates are dropped with ``dropDuplicates`` on (id, event time). Files may land
in any order, so no row is dropped as late unless the caller passes a limit, which
then also bounds the deduplication state.

Results are written as append-only logs and computed when read: the daily
summary from the latest version of each line, the view counts as sums of +1 per
event and +1 for the first view of a (day, dashboard, viewer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import money, ratio
from tidewater.plans import retail
from tidewater.plans.events import SILVER_EVENT_COLUMNS, typed_events
from tidewater.plans.usage import VIEW_ACTIONS
from tidewater.sources.sinks import stream_path
from tidewater.sources.tables import AUDIT_LOG_SCHEMA, ORDER_LINES_SCHEMA, RAW_EVENTS_SCHEMA

SUMMARY_KEYS = ["order_date", "region", "category"]


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str):
    return (df.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).queryName(name).trigger(**trigger).start())


def _file_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source))


def _limited(df: DataFrame, time: str, late: str | None) -> DataFrame:
    """Bound the state by dropping rows later than ``late``; by default no row is ever too late."""
    return df.withWatermark(time, late) if late else df


def _trigger(interval: str | None) -> dict:
    return {"processingTime": interval} if interval else {"availableNow": True}


# --- events to silver ---------------------------------------------------------------

def stream_events_to_silver(spark: SparkSession, source: str, silver: str, quarantine: str, checkpoint: str,
                            late: str | None = None, max_files: int | None = None, interval: str | None = None,
                            wait: bool = True) -> list:
    """Stream raw events into typed silver events, with unparsed payloads also sent to quarantine."""
    raw = _file_stream(spark, source, RAW_EVENTS_SCHEMA, max_files)
    dedup = _limited(raw.withColumn("_arrived", F.col("arrived_at").cast("timestamp")), "_arrived", late).dropDuplicates(
        ["event_id", "_arrived"])
    typed = typed_events(dedup, keep_payload=True)
    queries = [
        _start(typed.select(*SILVER_EVENT_COLUMNS), silver, f"{checkpoint}/silver", _trigger(interval),
               f"silver_events_{abs(hash(silver)) % 10**8}"),
        _start(typed.filter(~F.col("parsed_ok"))
               .select("event_id", "event_type", "event_timestamp", "arrived_at", "payload"),
               quarantine, f"{checkpoint}/quarantine", _trigger(interval),
               f"quarantined_events_{abs(hash(quarantine)) % 10**8}"),
    ]
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


# --- live daily summary ---------------------------------------------------------------------

def stream_summary_changes(spark: SparkSession, source: str, customer_profiles: DataFrame, products: DataFrame,
                           changes: str, checkpoint: str, max_files: int | None = None,
                           interval: str | None = None, wait: bool = True):
    """Stream order lines into a log of line versions, each with its summary group and amounts.

    The stream keeps no state and drops nothing, so files may land in any
    order and corrections may come at any time; which version of a line
    counts is decided when the summary is read.
    """
    lines = retail.with_line_fields(_file_stream(spark, source, ORDER_LINES_SCHEMA, max_files))
    lines = retail.with_customer(lines, customer_profiles, cols=("region",))
    lines = retail.with_product(lines, products, cols=("category",))
    counted = (F.col("quantity") >= 1) & (F.col("status") == "completed")
    versions = lines.select("line_id", "ingested_at", *SUMMARY_KEYS, F.col("quantity").cast("long").alias("units"), "net",
                            F.coalesce(counted, F.lit(False)).alias("counted"))
    q = _start(versions, changes, f"{checkpoint}/changes", _trigger(interval), f"summary_changes_{abs(hash(changes)) % 10**8}")
    if wait:
        q.awaitTermination()
    return q


def summary_from_changes(changes: DataFrame) -> DataFrame:
    """The current summary: the latest version of every line, summed per group."""
    version = F.struct(*SUMMARY_KEYS, "units", "net", "counted")
    latest = changes.groupBy("line_id").agg(F.max_by(version, "ingested_at").alias("v")).select("v.*").filter("counted")
    sums = latest.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("line_count"), F.sum("units").alias("units"),
                                             F.sum("net").alias("rev"))
    return sums.select(*SUMMARY_KEYS, "line_count", "units", money("rev").alias("revenue"),
                       ratio("rev", "line_count", 2).alias("avg_line_revenue"))


# --- dashboard view counts ---------------------------------------------------------------------

def stream_view_counts(spark: SparkSession, source: str, counts_log: str, checkpoint: str, late: str | None = None,
                       max_files: int | None = None, interval: str | None = None, wait: bool = True):
    """Stream audit events into per-day dashboard view counts, exactly once across restarts.

    Redelivered events are dropped on (request_id, day); each remaining view
    adds one view, and the first view of a (day, dashboard, viewer) adds one
    unique viewer. Both are appended as deltas; the counts are their sums.
    With ``late``, dedup state is kept per day and dropped once the watermark passes it.
    """
    raw = _file_stream(spark, source, AUDIT_LOG_SCHEMA, max_files)
    days = raw.withColumn("_day", F.date_trunc("day", F.col("event_time").cast("timestamp")))
    views = (_limited(days, "_day", late).dropDuplicates(["request_id", "_day"])
             .filter(F.col("action_name").isin(*VIEW_ACTIONS))
             .withColumn("dashboard_id", F.col("request_params")["dashboard_id"])
             .filter(F.col("dashboard_id").isNotNull())
             .select("event_date", "dashboard_id", F.lower(F.trim("user_identity.email")).alias("email"), "_day"))
    view_deltas = views.select("event_date", "dashboard_id", F.lit(1).cast("long").alias("d_views"),
                               F.lit(0).cast("long").alias("d_viewers"))
    viewer_deltas = (views.filter(F.col("email").isNotNull()).dropDuplicates(["dashboard_id", "email", "_day"])
                     .select("event_date", "dashboard_id", F.lit(0).cast("long").alias("d_views"),
                             F.lit(1).cast("long").alias("d_viewers")))
    q = _start(view_deltas.unionByName(viewer_deltas), counts_log, f"{checkpoint}/counts", _trigger(interval),
               f"view_counts_{abs(hash(counts_log)) % 10**8}")
    if wait:
        q.awaitTermination()
    return q


def current_view_counts(counts_log: DataFrame) -> DataFrame:
    """Views and unique viewers per (event_date, dashboard_id): the sums of the logged deltas."""
    return (counts_log.groupBy("event_date", "dashboard_id")
            .agg(F.sum("d_views").alias("view_count"), F.sum("d_viewers").alias("unique_viewers")))
