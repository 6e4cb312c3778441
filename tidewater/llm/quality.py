"""Quality rules with thresholds that adapt to each language and source.

Four measures are taken of every document. Their quantiles are sketched per
language and source, sketches merge into one per language for small groups, and a
document is dropped when a measure lies far outside its own group's usual range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, let, staged
from tidewater.sources.tables import load

LEAST_WORDS = 50              # fewer words fail at once
MOST_REPEATED_PERCENT = 50    # so does a larger share of words in repeated 3-word windows
SYMBOLS = "[#*$%&|<>]"
SKETCH_SIZE = 800             # k of the quantile sketches: rank error about 0.3%
LEAST_GROUP = 200             # groups with fewer documents use their language's sketch
FENCE = 4.0                   # how many quartile distances beyond the quartile are still usual
# Measures, the side on which they are bad, and the least distance from the quartile that counts as far.
MEASURES = {
    "symbols_per_word": ("high", 0.1),
    "chars_per_word": ("both", 1.5),
    "dup_line_share": ("high", 0.4),
    "repeat_share": ("high", 0.35),
}


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal
    windows together; the covered positions are then counted in order, so the work
    grows with n log n also for texts that repeat throughout.
    """
    def windows(h):
        return F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.struct(
            F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("i")))

    def repeated(w):
        same = lambda a, b: F.coalesce(F.get(w, a)["h"] == F.get(w, b)["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(w, lambda x, k: same(k, k - 1) | same(k, k + 1)), lambda x: x["i"]))

    def covered(p):
        return F.aggregate(F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda a, b: a + b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(let(let(hashes, lambda h: F.sort_array(windows(h))), repeated), covered))


def measure_text(docs: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    A null text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return (docs.select("doc_id", "lang", "source", counts.alias("c"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        let(lines, F.size).alias("_lines"))
            .select("doc_id", "lang", "source", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines",
                    "c.n_repeat_words", "_lines"))


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure for every (lang, source)."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES])
    sketches = staged(sketches, "quality-sketches")
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES])
    both = sketches.join(by_lang, sketches["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"])
    out = []
    for m, (side, least) in MEASURES.items():
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(m)).otherwise(F.col(f"lang_{m}"))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        far = F.greatest(F.lit(FENCE) * (q3 - q1), F.lit(least))
        out += [(q3 + far).alias(f"{m}_most")] + ([(q1 - far).alias(f"{m}_least")] if side == "both" else [])
    return both.select("lang", "source", *out)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures of every document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short, or mostly repeated 3-word windows) and kept (passes
    that and lies in its group's usual range). Ranges come from documents that pass
    the base rules. Null languages and sources are groups of their own; null texts
    fail; repeated rows are judged alike.
    """
    words = F.greatest("n_words", F.lit(1))
    measured = staged(
        measure_text(docs)
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("symbols_per_word", F.col("n_symbols") / words)
        .withColumn("chars_per_word", F.col("word_chars") / words)
        .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest("_lines", F.lit(1)))
        .withColumn("repeat_share", F.col("n_repeat_words") / words), "quality-measures")
    ranges = staged(usual_ranges(measured.where("not base_failed")), "quality-ranges")
    ranges = ranges.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for m, (side, _) in MEASURES.items():
        usual = usual & (F.col(m) <= F.col(f"{m}_most"))
        if side == "both":
            usual = usual & (F.col(m) >= F.col(f"{m}_least"))
    return (measured.join(ranges, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), "lang", "source", *MEASURES))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_quality(load(spark, "documents", folder))
