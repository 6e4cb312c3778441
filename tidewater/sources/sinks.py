"""Writing results: documented tables, appends, CSV/TSV exports, stream paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def with_comments(df: DataFrame, column_comments: dict[str, str]) -> DataFrame:
    """Attach column comments as field metadata (kept in the Parquet schema)."""
    cols = []
    for f in df.schema.fields:
        if f.name in column_comments:
            cols.append(df[f.name].alias(f.name, metadata={**f.metadata, "comment": column_comments[f.name]}))
        else:
            cols.append(df[f.name])
    return df.select(*cols)


def save_table(df: DataFrame, path: str, comment: str | None = None,
               column_comments: dict[str, str] | None = None, partition_by: list[str] | None = None,
               name: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Create or replace a Parquet table at ``path``; returns the stored rows.

    Column comments travel in the file schema. With ``name`` the folder is
    also registered in the session catalog, carrying ``comment`` as the
    table description.
    """
    spark = df.sparkSession
    out = with_comments(df, column_comments or {})
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", description=comment or "")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append a batch to the table at ``path``; readers see it on their next scan."""
    df.write.mode("append").parquet(path)


def export_result(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write a result as delimited text with a header row; nulls become empty fields."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("nullValue", "").option("emptyValue", "\"\"").csv(path))
    return path


def read_export(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    return spark.read.option("header", True).option("sep", sep).schema(schema).csv(path)


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file as a one-file glob."""
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local) and not any(ch in path for ch in "*?[{"):
        return path[:-1] + f"[{path[-1]}]"
    return path
