"""Table upkeep for folders of Parquet files: health, file statistics, skipping, clustering.

Per-file figures come from the ``_metadata`` columns of a scan (file path
and size), aggregated on the executors; only the final per-file or
per-table rows reach the driver. Rewrites always go to a new folder and
leave the input in place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.money import half_up

MB = 1024 * 1024
TARGET_FILE_BYTES = 128 * MB
SMALL_FILE_BYTES = 64 * MB
STATS_COLUMNS = 32


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def file_sizes(df: DataFrame) -> DataFrame:
    """One row per data file holding rows: path, size in bytes, rows."""
    return (df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size"))
            .groupBy("file_path", "size").agg(F.count(F.lit(1)).alias("rows")))


def table_health(df: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """File count, total bytes, mean file size (MB, 2 places), a compaction flag and the row count."""
    files = file_sizes(df)
    out = files.agg(F.count(F.lit(1)).alias("file_count"), F.sum("size").alias("total_bytes"),
                    F.sum("rows").alias("row_count"))
    mean = F.col("total_bytes").cast("double") / F.col("file_count").cast("double")
    return out.select("file_count", F.col("total_bytes").cast("long"),
                      half_up(mean / F.lit(float(MB)), 2).alias("mean_file_mb"),
                      (mean < F.lit(float(small_bytes))).alias("needs_compaction"),
                      F.col("row_count").cast("long"))


def _stat_columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    if cols:
        return list(cols)
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))][:STATS_COLUMNS]


def file_stats(df: DataFrame, cols: Sequence[str] | None = None, null_cols: Sequence[str] = ()) -> DataFrame:
    """Per data file: rows, min and max of ``cols`` (the first 32 columns by default), null counts."""
    cols = _stat_columns(df, cols)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    for c in null_cols:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}"))
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)


def files_to_read(stats: DataFrame, col: str, low, high, high_inclusive: bool = True) -> Column:
    """A file must be read when ``[min, max]`` of ``col`` overlaps the filter range or it has no statistics."""
    mn, mx = F.col(f"min_{col}"), F.col(f"max_{col}")
    no_stats = mn.isNull() | mx.isNull()
    below_high = (mn <= F.lit(high)) if high_inclusive else (mn < F.lit(high))
    return no_stats | (below_high & (mx >= F.lit(low)))


def skipping_summary(stats: DataFrame, name: str, must_read: Column, rows_matching: DataFrame) -> DataFrame:
    """Files in total, files a reader must open, the share skipped (4 places) and matching rows."""
    per = stats.agg(F.count(F.lit(1)).alias("files_total"), F.count(F.when(must_read, 1)).alias("files_to_read"))
    share = F.lit(1.0) - F.col("files_to_read").cast("double") / F.col("files_total").cast("double")
    return (per.join(rows_matching.agg(F.count(F.lit(1)).alias("rows_matching")), how="left")
            .select(F.lit(name).alias("filter_name"), "files_total", "files_to_read",
                    half_up(share, 4).alias("skip_share"), "rows_matching"))


def target_file_count(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def _measure(df: DataFrame) -> tuple[int, int]:
    row = table_health(df).select("file_count", "total_bytes").first()
    return (row["file_count"] or 0), (row["total_bytes"] or 0)


def cluster(spark: SparkSession, source: str, target: str, keys: Sequence[str],
            target_bytes: int = TARGET_FILE_BYTES, files: int | None = None) -> DataFrame:
    """Rewrite so that nearby key values share files: range-partition on ``keys``, sort within files.

    The file count defaults to total size / ``target_bytes``. Changing or
    dropping keys later is another rewrite with other keys.
    """
    df = read_table(spark, source)
    if files is None:
        _, total = _measure(df)
        files = target_file_count(total, target_bytes)
    (df.repartitionByRange(files, *[F.col(k).asc_nulls_last() for k in keys])
     .sortWithinPartitions(*keys).write.mode("overwrite").parquet(target))
    return read_table(spark, target)


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        micros = F.unix_micros(c.cast("timestamp")) % 1000000
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(c.isNull(), None).when(micros == 0, base).otherwise(
            F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return c.cast("string")


def column_stats(df: DataFrame) -> DataFrame:
    """Per column, in table order: rows, nulls, exact distinct non-null values, min and max as text.

    The table is unpivoted into (position, typed value) rows, so one shuffle
    of distinct values per column serves every column: first the distinct
    values are counted per position (reduced map-side), then folded per
    position. Min and max compare in each column's own type.
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    kinds = {}
    for f in fields:
        dt = f.dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            kinds[f.name] = "l"
        elif isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
            kinds[f.name] = "d"
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            kinds[f.name] = "t"
        else:
            kinds[f.name] = "s"
    cells = []
    for i, f in enumerate(fields, start=1):
        k = kinds[f.name]
        cells.append(F.struct(
            F.lit(i).alias("pos"),
            (F.col(f.name).cast("long") if k == "l" else F.lit(None).cast("long")).alias("l"),
            (F.col(f.name).cast("double") if k == "d" else F.lit(None).cast("double")).alias("d"),
            (F.col(f.name).cast("timestamp_ntz") if k == "t" else F.lit(None).cast("timestamp_ntz")).alias("t"),
            (F.col(f.name).cast("string") if k == "s" else F.lit(None).cast("string")).alias("s"),
            _as_text(f).alias("txt")))
    long_form = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    distinct_vals = long_form.groupBy("pos", "l", "d", "t", "s", "txt").agg(F.count(F.lit(1)).alias("n"))
    nonnull = F.col("txt").isNotNull()
    per_col = distinct_vals.groupBy("pos").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(F.when(nonnull, 1)).alias("distinct_count"),
        F.min_by("txt", F.when(nonnull, F.struct("l", "d", "t", "s"))).alias("_min"),
        F.max_by("txt", F.when(nonnull, F.struct("l", "d", "t", "s"))).alias("_max"))
    spark = df.sparkSession
    names = spark.createDataFrame([(i, f.name) for i, f in enumerate(fields, start=1)], "pos int, column_name string")
    return (per_col.join(F.broadcast(names), "pos")
            .select("column_name", F.col("pos").alias("position"), F.col("row_count").cast("long"),
                    F.col("null_count").cast("long"), "distinct_count",
                    F.col("_min").alias("min_value"), F.col("_max").alias("max_value")))


def record_planner_stats(spark: SparkSession, path: str, name: str) -> None:
    """Register ``path`` as table ``name`` and compute column statistics for the optimizer."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
