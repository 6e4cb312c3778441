"""Data discovery: a dictionary of stored values, search-term matching and sample values.

Fuzzy matching pairs a term only with dictionary values whose length is
within the distance limit (an edit distance of at most k needs lengths
within k), as an equi-join on exploded lengths; it never forms every
term-value pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import Tables

# Searchable columns: (table, column).
SEARCHABLE = (("products", "category"), ("products", "brand"), ("customer_profiles", "segment"),
              ("stores", "region"))

# Search terms and synonyms used by the discovery report.
SEARCH_TERMS = ("electronic", "Home and Garden", "toyz", "b2b", "Europ", "zzqx")
SYNONYMS = {"b2b": "Corporate"}


def value_dictionary_of(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (column_name, value) with its row count; values as stored, nulls left out."""
    parts = [tables[t].select(F.lit(f"{t}.{c}").alias("column_name"), F.col(c).cast("string").alias("value"))
             .filter(F.col("value").isNotNull()) for t, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: getattr(t, name) for name in {tbl for tbl, _ in SEARCHABLE}}


def value_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every stored value of the searchable columns with its row count."""
    return value_dictionary_of(_tables(spark, root), SEARCHABLE)


VALUE_DICTIONARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}" for t, c in SEARCHABLE)


def match_terms(spark: SparkSession, terms: Sequence[str], dictionary: DataFrame,
                synonyms: dict[str, str], max_distance: int = 3) -> DataFrame:
    """Map each term onto a stored value: exact, else synonym, else nearest within ``max_distance``."""
    t = spark.createDataFrame([(x,) for x in terms], "term string") \
        .withColumn("key", F.lower(F.trim("term")))
    syn = spark.createDataFrame([(k.strip().lower(), v) for k, v in synonyms.items()], "key string, syn string")
    t = t.join(F.broadcast(syn), "key", "left")
    d = dictionary.select("column_name", "value", F.lower(F.trim("value")).alias("vkey")).distinct()

    exact = (t.join(d, t["key"] == d["vkey"], "inner")
             .select("term", F.lit("exact").alias("method"), "column_name", "value", F.lit(0).alias("distance"),
                     F.lit(1).alias("pri")))
    by_syn = (t.filter(F.col("syn").isNotNull()).join(d, F.lower(F.trim(t["syn"])) == d["vkey"], "inner")
              .select("term", F.lit("synonym").alias("method"), "column_name", "value", F.lit(0).alias("distance"),
                      F.lit(2).alias("pri")))
    offsets = F.sequence(F.length("key") - F.lit(max_distance), F.length("key") + F.lit(max_distance))
    tl = t.select("term", "key", F.explode(offsets).alias("len"))
    dl = d.withColumn("len", F.length("vkey"))
    fuzzy = (tl.join(dl, "len", "inner")
             .withColumn("distance", F.levenshtein("key", "vkey"))
             .filter(F.col("distance") <= max_distance)
             .select("term", F.lit("fuzzy").alias("method"), "column_name", "value", "distance",
                     F.lit(3).alias("pri")))
    cands = exact.unionByName(by_syn).unionByName(fuzzy)
    w = Window.partitionBy("term").orderBy("pri", "distance", "column_name", "value")
    best = cands.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
    out = t.select("term").join(best, "term", "left")
    return out.select("term", F.coalesce("method", F.lit("none")).alias("method"), "column_name",
                      F.col("value").alias("matched_value"), F.col("distance").cast("int").alias("distance"))


def match_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """The stored value each search term maps to: exact, by synonym, by edit distance, or none."""
    return match_terms(spark, SEARCH_TERMS, value_dictionary(spark, root), SYNONYMS)


def sample_values_of(dictionary: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent values per column (ties by value), ranked 1..k."""
    w = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc(), F.col("value").asc())
    return (dictionary.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column_name", "rank", "value", "occurrences"))


def sample_values(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each searchable column."""
    return sample_values_of(value_dictionary(spark, root), k)


SAMPLE_VALUES_SQL = """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, occurrences FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, value) AS rank
    FROM (""" + VALUE_DICTIONARY_SQL + """)) WHERE rank <= 5"""
