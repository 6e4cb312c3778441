"""Continuously refreshed results, run here to completion over the given tables.

Each job streams its source table from the start with an ``availableNow``
trigger into a fresh folder, then returns the result the stream keeps
current. In production the same functions run with a processing-time
trigger against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import work_dir
from tidewater.sources.tables import Tables, table_path
from tidewater.streaming import jobs
from tidewater.plans import views, usage, events


def stream_raw_events_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event table into typed silver events with a checkpoint; returns silver."""
    base = work_dir(spark, "stream_silver_events")
    jobs.stream_events_to_silver(spark, table_path(root, "raw_events"), f"{base}/silver", f"{base}/quarantine",
                                 f"{base}/_checkpoints")
    return spark.read.parquet(f"{base}/silver")


STREAM_RAW_EVENTS_TO_SILVER_SQL = events.RAW_EVENTS_FLATTEN_SQL


def streaming_refresh_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines into the daily summary's change log; returns the summary."""
    t = Tables(spark, root)
    base = work_dir(spark, "stream_daily_summary")
    jobs.stream_summary_changes(spark, table_path(root, "order_lines"), t.customer_profiles, t.products,
                                f"{base}/changes", f"{base}/_checkpoints")
    return jobs.summary_from_changes(spark.read.parquet(f"{base}/changes"))


STREAMING_REFRESH_DAILY_SUMMARY_SQL = views.MATERIALIZE_DAILY_SUMMARY_SQL


def stream_dashboard_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream audit events into per-day dashboard view counts; returns the current counts."""
    base = work_dir(spark, "stream_view_counts")
    jobs.stream_view_counts(spark, table_path(root, "audit_log"), f"{base}/counts", f"{base}/_checkpoints")
    return jobs.current_view_counts(spark.read.parquet(f"{base}/counts"))


STREAM_DASHBOARD_VIEW_COUNTS_SQL = "WITH " + usage._EVENTS + """
SELECT event_date, dashboard_id, count(*) AS view_count, count(DISTINCT email) AS unique_viewers
FROM views WHERE dashboard_id IS NOT NULL GROUP BY ALL"""
