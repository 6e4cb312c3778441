"""Tables kept as numbered lists of data files, so that a rewrite takes effect in one step.

A version of a table is a folder ``v<number>`` that lists the table's data files, one row
each. A new list is written beside the others and renamed into place: a reader sees the
old files or the new ones, never a mixture, and of two writers that start from the same
version one fails. Data files may lie anywhere, are shared by versions and never changed,
so earlier versions stay readable and files that a rewrite leaves alone are not touched.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILES = "file string, bytes long, packed_for long"   # packed_for: the target size of the compaction that wrote the file


def data_files(df: DataFrame) -> DataFrame:
    """(file, bytes) of the data files that hold the rows of a scan."""
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()


@dataclass(frozen=True)
class SnapshotTable:
    """The versions kept in the folder ``path``."""
    spark: SparkSession
    path: str

    def _files(self):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.path)
        return hadoop.Path, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The latest version, 0 for a table without any."""
        path, system = self._files()
        if not system.exists(path(self.path)):
            return 0
        names = [f.getPath().getName() for f in system.listStatus(path(self.path))]
        return max([int(n[1:]) for n in names if n[0] == "v" and n[1:].isdigit()], default=0)

    def files(self, version: int | None = None) -> DataFrame:
        """(file, bytes, packed_for) of a version, by default the latest."""
        return self.spark.read.schema(FILES).parquet(f"{self.path}/v{version or self.version()}")

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the latest."""
        return self.spark.read.parquet(*[r.file for r in self.files(version).select("file").orderBy("file").toLocalIterator()])

    def publish(self, files: DataFrame, after: int) -> int:
        """Make ``files`` the version that follows ``after``, or fail if another writer was faster."""
        path, system = self._files()
        draft, final = f"{self.path}/draft-{uuid.uuid4().hex[:12]}", f"{self.path}/v{after + 1}"
        files.select("file", "bytes", "packed_for").coalesce(1).write.parquet(draft)
        if system.exists(path(final)) or not system.rename(path(draft), path(final)):
            raise RuntimeError(f"version {after + 1} of {self.path} was published by another writer")
        return after + 1

    def add(self, rows: DataFrame) -> int:
        """Publish a version with the files that hold ``rows``, a scan of stored Parquet files, added to the present ones."""
        now = self.version()
        new = data_files(rows).withColumn("packed_for", F.lit(None).cast("long"))
        return self.publish(self.files(now).unionByName(new).dropDuplicates(["file"]) if now else new, now)


def compact(table: SnapshotTable, target_bytes: int, where: Column | None = None) -> dict[str, int]:
    """Rewrite a table's small files as the fewest files of about ``target_bytes``; with ``where``, only files holding such rows.

    Small files are those under half the target. Larger ones stay as they are, so a new
    small file never causes large ones to be written again. Nothing is rewritten when that
    would not lower the number of files, or when all files found were written by a
    compaction for the same target. Only the names of the small files reach the driver.
    """
    version = table.version()
    files = table.files(version)
    small = files.where(F.col("bytes") < target_bytes / 2)
    if where is not None:
        small = small.join(table.read(version).where(where).select(F.col("_metadata.file_path").alias("file")).distinct(), "file", "left_semi")
    chosen = small.orderBy("file").collect()
    needed = max(1, math.ceil(sum(r.bytes for r in chosen) / target_bytes))
    if len(chosen) <= needed or all(r.packed_for == target_bytes for r in chosen):
        return {"version": version, "rewritten_files": 0, "written_files": 0}
    spark, target = table.spark, f"{table.path}/data-{uuid.uuid4().hex[:12]}"
    spark.read.parquet(*[r.file for r in chosen]).repartition(needed).write.parquet(target)
    written = data_files(spark.read.parquet(target)).withColumn("packed_for", F.lit(target_bytes).cast("long"))
    kept = files.join(spark.createDataFrame([(r.file,) for r in chosen], "file string"), "file", "left_anti")
    version = table.publish(kept.unionByName(written), version)
    return {"version": version, "rewritten_files": len(chosen), "written_files": needed}
