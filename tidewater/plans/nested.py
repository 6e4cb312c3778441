"""Reports over nested customer data: struct fields, tag arrays, JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import Tables


def tag_counts(df: DataFrame, col: str, key: str) -> DataFrame:
    """Element frequencies of an array column, case-insensitive, nulls skipped.

    ``explode`` drops null and empty arrays. Occurrences count repeats;
    ``customers`` counts distinct ``key`` values carrying the tag.
    """
    tags = df.select(key, F.explode(col).alias("tag")).filter(F.col("tag").isNotNull())
    return (tags.withColumn("tag", F.lower("tag")).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(key).alias("customers")))


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct customers per customer tag."""
    return tag_counts(Tables(spark, root).customer_profiles, "tags", "customer_id")


TAG_FREQUENCIES_SQL = """
SELECT lower(tag) AS tag, count(*) AS occurrences, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, unnest(tags) AS tag FROM customer_profiles) WHERE tag IS NOT NULL GROUP BY lower(tag)"""


def vip_customers(spark: SparkSession, root: str, tag: str = "vip") -> DataFrame:
    """Customers carrying ``tag`` (any case), with tag count, city and loyalty tier from nested fields."""
    p = Tables(spark, root).customer_profiles
    has_tag = F.exists(F.coalesce("tags", F.array().cast("array<string>")), lambda x: F.lower(x) == tag.lower())
    return p.filter(has_tag).select(
        "customer_id", F.trim("full_name").alias("full_name"), F.size("tags").alias("tag_count"),
        F.col("address.city").alias("city"), F.col("preferences.loyalty_tier").alias("loyalty_tier"))


VIP_CUSTOMERS_SQL = """
SELECT customer_id, trim(full_name) AS full_name, CAST(len(tags) AS INTEGER) AS tag_count, address.city AS city,
    preferences.loyalty_tier AS loyalty_tier
FROM customer_profiles WHERE list_contains(list_transform(tags, lambda x: lower(x)), 'vip')"""


def customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts by city and loyalty tier, with how many allow notifications."""
    p = Tables(spark, root).customer_profiles
    return (p.groupBy(F.col("address.city").alias("city"), F.col("preferences.loyalty_tier").alias("loyalty_tier"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("preferences.notifications_enabled"), 1)).alias("notifications_on")))


CUSTOMERS_BY_CITY_SQL = """
SELECT address.city AS city, preferences.loyalty_tier AS loyalty_tier, count(*) AS customers,
    count(*) FILTER (WHERE preferences.notifications_enabled) AS notifications_on
FROM customer_profiles GROUP BY ALL"""


def profile_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's address, preferences and tags as compact JSON text.

    ``to_json`` leaves out null struct fields, keeps field order and
    non-ASCII characters, and gives null for a null value.
    """
    p = Tables(spark, root).customer_profiles
    return p.select("customer_id", F.to_json("address").alias("address_json"),
                    F.to_json("preferences").alias("preferences_json"), F.to_json("tags").alias("tags_json"))
