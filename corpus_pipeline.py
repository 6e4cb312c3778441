"""Prepare the documents table for training: filter, clean, deduplicate, mix and encode.

Every stage takes (spark, docs, folder) and returns a table; each is stored as
Parquet and read again as the next one's documents. All stages but the last keep the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import default_vocabulary, encode_documents
from tidewater.llm.common import staged
from tidewater.llm.language import keep_languages
from tidewater.llm.lines import apply_line_dedup
from tidewater.llm.mixing import apply_mix
from tidewater.llm.ngram_join import keep_one_of_each_group
from tidewater.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language."""
    return keep_languages(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across many sites."""
    return apply_line_dedup(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of every source up to its share, repeating small sources."""
    return apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encode_documents(docs, default_vocabulary()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("identify_language", identify_language),
    ("remove_boilerplate", remove_boilerplate),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, "documents", folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
