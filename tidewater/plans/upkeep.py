"""Upkeep jobs on the order-line table as stored: health, file statistics, skipping, rewrites, statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import upkeep
from tidewater.operators.relational import broadcast_if_small
from tidewater.operators.snapshots import SnapshotTable, compact
from tidewater.session import work_dir
from tidewater.sources.tables import table_path

STATS_COLUMNS = ("order_ts", "customer_id", "product_id")
Q3_2025 = (dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1))


def _lines(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    path = table_path(root, "order_lines")
    return path, upkeep.read_table(spark, path)


def table_health(spark: SparkSession, root: str) -> DataFrame:
    """File count, bytes, mean file size and compaction flag of the order-line table as stored."""
    return upkeep.table_health(_lines(spark, root)[1])


def file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per data file of the order-line table: rows, min and max of order_ts, customer_id, product_id."""
    return upkeep.file_stats(_lines(spark, root)[1], STATS_COLUMNS, null_cols=("order_ts",))


def skipping(df: DataFrame) -> DataFrame:
    """How many files min/max statistics let a reader skip for a quarter range and the busiest customer."""
    stats = upkeep.file_stats(df, STATS_COLUMNS, null_cols=("order_ts",))
    lo, hi = Q3_2025
    q3_rows = df.filter((F.col("order_ts") >= F.lit(lo)) & (F.col("order_ts") < F.lit(hi)))
    q3 = upkeep.skipping_summary(stats, "q3_2025", upkeep.files_to_read(stats, "order_ts", lo, hi, False), q3_rows)
    busiest = (df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
               .orderBy(F.col("count").desc(), F.col("customer_id").asc()).first())
    guest_id = busiest["customer_id"] if busiest else None
    guest_rows = df.filter(F.col("customer_id") == F.lit(guest_id))
    guest = upkeep.skipping_summary(stats, "guest", upkeep.files_to_read(stats, "customer_id", guest_id, guest_id),
                                    guest_rows)
    return q3.unionByName(guest)


def skipping_report(spark: SparkSession, root: str) -> DataFrame:
    """Files a reader can skip for a quarter filter and for the busiest customer."""
    return skipping(_lines(spark, root)[1])


def compact_table(spark: SparkSession, root: str, target_mb: int = 128) -> DataFrame:
    """Compact the order-line table: a new version of it in a folder of its own; returns that version's rows."""
    table = SnapshotTable(spark, f"{work_dir(spark, 'compacted')}/order_lines")
    table.add(_lines(spark, root)[1])
    compact(table, target_mb * upkeep.MB)
    return table.read()


def compact_period(table: SnapshotTable, time: str, start: dt.datetime, end: dt.datetime, target_mb: int = 128) -> DataFrame:
    """Compact only the files that hold rows with ``time`` in [start, end).

    Returns the table's rows afterwards with ``was_rewritten``: whether the row's file is one
    that the table did not have before.
    """
    before = table.files().select(F.col("file").alias("_file"))
    compact(table, target_mb * upkeep.MB, (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))
    rows = table.read()
    placed = rows.select("*", F.col("_metadata.file_path").alias("_path"))
    return (placed.join(broadcast_if_small(before), F.col("_path") == F.col("_file"), "left")
            .select(*rows.columns, F.col("_file").isNull().alias("was_rewritten")))


def cluster_table(spark: SparkSession, root: str, keys: tuple[str, ...] = ("order_ts", "customer_id")) -> DataFrame:
    """Cluster the order-line table by ``keys`` into a new folder; returns its rows."""
    source, _ = _lines(spark, root)
    return upkeep.cluster(spark, source, f"{work_dir(spark, 'clustered')}/order_lines", keys)


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide statistics per column; also records them for the optimizer."""
    path, df = _lines(spark, root)
    upkeep.record_planner_stats(spark, path, "order_lines_stats")
    return upkeep.column_stats(df)




def _column_stats_sql() -> str:
    cols = [("line_id", "n"), ("order_id", "n"), ("line_no", "n"), ("order_ts", "t"), ("customer_id", "n"),
            ("product_id", "n"), ("store_id", "n"), ("channel", "s"), ("status", "s"), ("quantity", "n"),
            ("unit_price", "n"), ("discount_pct", "n"), ("customer_email", "s"), ("ingested_at", "t"),
            ("source_file", "s")]
    parts = []
    for i, (c, k) in enumerate(cols, start=1):
        if k == "t":
            def txt(e):
                return (f"CASE WHEN epoch_us({e}) % 1000000 = 0 THEN strftime({e}, '%Y-%m-%d %H:%M:%S') "
                        f"ELSE strftime({e}, '%Y-%m-%d %H:%M:%S') || '.' || "
                        f"lpad(CAST(epoch_us({e}) % 1000000 AS VARCHAR), 6, '0') END")
        else:
            def txt(e):
                return f"CAST({e} AS VARCHAR)"
        lo = f"min({c})" if k != "s" else f"min({c} COLLATE \"binary\")"
        hi = f"max({c})" if k != "s" else f"max({c} COLLATE \"binary\")"
        parts.append(f"SELECT '{c}' AS column_name, {i} AS position, count(*) AS row_count, "
                     f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                     f"{txt(lo)} AS min_value, {txt(hi)} AS max_value FROM order_lines")
    return "\nUNION ALL\n".join(parts)


COLUMN_STATS_SQL = _column_stats_sql()

# A rewrite keeps the table's rows exactly: the same multiset as the source.
COMPACTED_ROWS_SQL = "SELECT * FROM order_lines"
