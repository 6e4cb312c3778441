"""Remove boilerplate lines that recur across many sites.

For every distinct line the number of sites that carry it is estimated with a
HyperLogLog sketch that merges in partial aggregation. Lines whose estimate is
close to the threshold get an exact count. A line found at enough sites stays only
in the first document that has it. Short lines may recur by chance and need many
sites; a long passage is hardly written twice, so two sites are enough for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import SPACE, WORD, let, packed, staged, unpacked
from tidewater.sources.tables import load

SITES = 10           # distinct sites from which on a line is boilerplate
LONG_WORDS = 50      # words from which on a line is a long passage
LONG_SITES = 2       # distinct sites from which on a long passage is boilerplate
SKETCH_ERROR = 0.1   # relative standard deviation of the sketches
BAND = 4             # estimates within so many deviations are counted exactly


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """Hashes of lines at enough distinct sites, with the first document (``home``) of each.

    ``lines`` has line (64-bit hash), needed (sites from which on the line is boilerplate), site and doc_id.
    """
    sites, needed = F.col("sites"), F.col("needed")
    # Two different sites are known without an estimate.
    sure = (needed <= 2) | (sites > needed * (1 + BAND * SKETCH_ERROR))
    spread = staged(lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("site").alias("low"),
        F.max("site").alias("high"), F.min("doc_id").alias("home"), F.min("needed").alias("needed"))
        .where((F.col("low") != F.col("high")) & (sure | (sites >= needed * (1 - BAND * SKETCH_ERROR)))), "line-spread")
    exact = (lines.select("line", "site").join(spread.where(~sure).select("line", "home", "needed"), "line")
             .groupBy("line", "home", "needed", "site").count()
             .groupBy("line", "home", "needed").count().where(F.col("count") >= needed))
    return spread.where(sure).select("line", "home").union(exact.select("line", "home"))


def _is_long(line: Column) -> Column:
    words = f"^{SPACE}*+(?:{WORD}+{SPACE}++){{{LONG_WORDS - 1}}}{WORD}"
    return (F.length(line) >= 2 * LONG_WORDS - 1) & line.rlike(words)


def drop_boilerplate(docs: DataFrame, sites: int = SITES, long_sites: int = LONG_SITES) -> DataFrame:
    """The documents without boilerplate lines, with ``n_lines`` and ``n_removed``.

    A line is text between newlines with at least one word; blank lines are left as
    they are. Lines of LONG_WORDS or more words go from ``long_sites`` sites on, others
    from ``sites`` on. The site is the document's source; documents without a source count
    as one site. Null texts stay null. Rows with the same doc_id and text are treated
    alike. All columns of ``docs`` are kept, with ``text`` replaced.
    """
    named = docs.withColumn("_key", F.xxhash64("text"))
    split = F.split("text", "\n", -1)
    lines = staged(
        named.where("text is not null")
        .select("doc_id", "_key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("site"),
                F.posexplode(F.transform(split, lambda x: F.when(x.rlike(WORD), F.struct(
                    F.xxhash64(x).alias("line"), F.when(_is_long(x), long_sites).otherwise(sites).alias("needed"))))).alias("at", "found"))
        .where("found is not null").select("doc_id", "_key", "site", "at", "found.*"), "lines")
    marked = lines.join(staged(boilerplate_lines(lines), "boilerplate"), "line")
    cut = (marked.where(~F.col("doc_id").eqNullSafe(F.col("home")))
           .groupBy("doc_id", "_key").agg(F.collect_set("at").alias("_cut")))
    left = lambda parts: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_cut")), lambda i: F.get(parts, i))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(let(split, left), "\n"))
    return (named.join(cut, ["doc_id", "_key"], "left")
            .select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
                    F.coalesce(F.size(F.filter(split, lambda x: x.rlike(WORD))), F.lit(0)).alias("n_lines"),
                    F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).alias("n_removed")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its lines left after cross-site boilerplate removal, and how many were removed."""
    return drop_boilerplate(load(spark, "documents", folder)).select("doc_id", "source", "n_lines", "n_removed", "text")


def apply_line_dedup(docs: DataFrame, **settings) -> DataFrame:
    """The documents without boilerplate; those left without a word after losing lines are dropped.

    Null and empty texts, null ids and repeated rows stay as they are, an empty table stays
    empty, and further columns may have any name.
    """
    used = "doc_id", "source", "text"
    cleaned = drop_boilerplate(packed(docs, *used), **settings)
    return unpacked(cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(WORD)), docs.columns, *used)
