"""Mix sources to target weights.

Every source gets a budget of words in proportion to its weight. A source's
documents are put in a hash-random order, running word totals are taken in that
order, and the source is cut exactly where its budget ends. A budget larger than
the source repeats the source for another epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, packed, running_totals, staged, unpacked
from tidewater.sources.tables import load

WEIGHTS = (3, 1, 2)      # by source in code-point order, repeating; null last
SHARE = 1.5              # words in the mix, as a multiple of the words in the corpus
MOST_EPOCHS = 2          # no source is repeated more often than this


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``target`` words for each (source, source_size) row.

    Targets follow the weights but stop at ``most_epochs`` times the source, and
    what is cut off is shared again by weight. That is the level ``x`` at which
    the sum of min(cap, x * weight) meets the total: the largest of the levels
    found when the first k sources, by cap per weight, count as full. There is one
    row for each source, so these windows are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("position"))
    picks = F.array(*[F.lit(float(w)) for w in weights])
    level = F.greatest(
        F.col("total") / F.sum("weight").over(whole),
        F.max(F.when(F.col("open") > 0, (F.col("total") - F.col("full")) / F.col("open"))).over(whole))
    return (sizes
            .withColumn("position", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(picks, F.col("position") % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
            .withColumn("total", F.sum("source_size").over(whole) * F.lit(float(share)))
            .withColumn("full", F.sum("cap").over(filled))
            .withColumn("open", F.sum("weight").over(whole) - F.sum("weight").over(filled))
            .withColumn("target", F.least(F.col("cap"), level * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS,
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, source, size (words of the text), source_size, target (of the
    source) and taken (words taken, repeats counted; at most ``most_epochs`` times
    the size). A null text has size 0 and gives nothing; a null source is a source
    of its own; repeated rows count as documents each; an empty table gives an
    empty result. The same rows always give the same mix.
    """
    sized = staged(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.concat(F.when(F.col("source").isNull(), "-").otherwise("="), F.coalesce("source", F.lit(""))).alias("_source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_key")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs)
    targets = staged(targets, "mix-targets").withColumn(
        "_source", F.concat(F.when(F.col("source").isNull(), "-").otherwise("="), F.coalesce("source", F.lit("")))).drop("source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return (running_totals(sized, "_source", "_key", "size")
            .join(targets, "_source")
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
                    .cast("long").alias("taken"),
                    "source"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from every document, with its source's budget."""
    return mix_sources(load(spark, "documents", folder))


def apply_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document once for each epoch that takes words of it.

    Documents stay whole, so a source can exceed its budget by one document. Columns are
    those of ``docs``, whatever their names. Rows that repeat a doc_id, null included, get the
    copies of the row of that id with the most words taken. Documents without words go.
    """
    used = "doc_id", "source", "text"
    rows = packed(docs, *used)
    mixed = (mix_sources(rows, **settings)
             .groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(F.ceil(F.try_divide("taken", "size"))).cast("int").alias("copies")))
    taken = rows.join(mixed.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns, *used)
