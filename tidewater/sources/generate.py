"""Generated rows: synthetic sales facts and a calendar dimension.

Random draws are hashes of (seed, row id, draw number), not ``rand()``, so
a row's values depend only on the seed and its id: the same seed gives the
same rows whatever the partitioning or the number of executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import CHANNELS, REGIONS

_UNIT = float(2 ** 53)


def uniform(seed: int, draw: int, id_col: str = "id") -> Column:
    """A deterministic uniform draw in [0, 1) for each row id."""
    h = F.xxhash64(F.lit(seed), F.lit(draw), F.col(id_col))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def _pick(values: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def generate_sales(spark: SparkSession, n: int, seed: int = 42, start: dt.date = dt.date(2024, 1, 1),
                   days: int = 365, categories: DataFrame | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``n`` sales rows generated in parallel: date, region, category, channel, quantity and amount.

    ``categories`` (one column ``category``) supplies the category values;
    they are numbered and joined back by index, so the list is never
    collected to the driver.
    """
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    rows = base.select(
        F.col("id").alias("sale_id"),
        F.date_add(F.lit(start), F.floor(uniform(seed, 1) * days).cast("int")).alias("sale_date"),
        _pick(list(REGIONS), uniform(seed, 2)).alias("region"),
        _pick(list(CHANNELS), uniform(seed, 3)).alias("channel"),
        (F.floor(uniform(seed, 4) * 10) + 1).cast("int").alias("quantity"),
        F.round(F.lit(5.0) + uniform(seed, 5) * F.lit(495.0), 2).alias("amount"),
        uniform(seed, 6).alias("_u_cat"))
    if categories is None:
        return rows.withColumn("product_category", _pick(["Electronics", "Clothing", "Home", "Sports"],
                                                         F.col("_u_cat"))).drop("_u_cat")
    cats = categories.select("category").filter(F.col("category").isNotNull()).distinct()
    numbered = cats.withColumn("_idx", F.row_number().over(Window.orderBy("category")) - 1)
    k = numbered.count()
    out = (rows.withColumn("_idx", F.floor(F.col("_u_cat") * F.lit(k)).cast("int"))
           .join(F.broadcast(numbered), "_idx", "left"))
    return out.select("sale_id", "sale_date", "region", F.col("category").alias("product_category"), "channel",
                      "quantity", "amount")


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``: year, quarter, month, day, names and ISO week."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_key"))
    return days.select(
        "date_key", F.year("date_key").alias("year"), F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"), F.dayofmonth("date_key").alias("day"),
        F.date_format("date_key", "MMMM").alias("month_name"), F.date_format("date_key", "EEEE").alias("day_name"),
        F.weekofyear("date_key").alias("week_of_year"))
