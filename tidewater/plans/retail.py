"""The cleaned order-line dataset that every retail report reads.

The landing feed delivers the same line more than once: exact copies, and
later corrections with a new ``ingested_at``. A *clean line* is the latest
delivery of each ``line_id``, kept only when its quantity is at least 1. On top
of it the reports look up the customer's canonical region and segment, the
product's category and cost, and the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.money import LINE_DECIMAL, net_revenue
from tidewater.functions.text import CHANNELS, REGIONS, canonical, folded
from tidewater.operators.relational import BROADCAST_CAP_BYTES, broadcast_if_small, dimension_join, qualify


def latest_lines(order_lines: DataFrame) -> DataFrame:
    """The latest delivery of each line (greatest ``ingested_at``).

    Shuffles once on ``line_id``, which is close to unique, so no key is hot.
    """
    w = Window.partitionBy("line_id").orderBy(F.col("ingested_at").desc())
    return qualify(order_lines, F.row_number().over(w) == 1)


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Add the derived fields of a clean line: order_date, clean status and channel, exact net."""
    return (lines
            .withColumn("order_date", F.to_date("order_ts"))
            .withColumn("status", folded("status"))
            .withColumn("channel", canonical("channel", CHANNELS))
            .withColumn("net", net_revenue("quantity", "unit_price", "discount_pct")))


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """Latest delivery per line with quantity >= 1, plus the derived fields."""
    return with_line_fields(latest_lines(order_lines).filter(F.col("quantity") >= 1))


def clean_lines_from_silver(silver: DataFrame) -> DataFrame:
    """Clean lines read from a stored silver table instead of recomputed from the raw feed.

    Silver already holds one current row per line with clean text, so this
    is a projection: no shuffle. The exact net is recomputed from quantity,
    price and discount (silver keeps only the rounded amount).
    """
    return silver.withColumn("net", net_revenue("quantity", "unit_price", "discount_pct"))


def completed(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("status") == "completed")


def customer_dim(customer_profiles: DataFrame) -> DataFrame:
    """One row per customer: canonical region, segment and trimmed name."""
    return customer_profiles.select(
        "customer_id",
        F.trim("full_name").alias("full_name"),
        "segment",
        canonical("region", REGIONS).alias("region"),
    )


def product_dim(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "subcategory", "brand",
                           "department", "unit_cost")


def store_dim(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", F.col("territory").alias("store_territory"))


def with_customer(lines: DataFrame, customer_profiles: DataFrame,
                  cols: tuple[str, ...] = ("region", "segment"), cap: int = BROADCAST_CAP_BYTES) -> DataFrame:
    """Left-join the customer attributes; unknown customers get nulls.

    The customer table grows with the data, so it is broadcast only when its
    size estimate is under ``cap``. Beyond that the join shuffles, and
    customers holding a large share of the lines (such as a guest account)
    are split off and joined against a broadcast of just their rows.
    """
    dim = customer_dim(customer_profiles).select("customer_id", *cols)
    return dimension_join(lines, dim, "customer_id", "left", cap)


def with_product(lines: DataFrame, products: DataFrame,
                 cols: tuple[str, ...] = ("category", "department")) -> DataFrame:
    """Left-join product attributes (the catalog is small and bounded)."""
    dim = product_dim(products).select("product_id", *cols)
    return lines.join(broadcast_if_small(dim), "product_id", "left")


def with_cost(lines: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add exact ``cost`` (quantity x unit_cost, 0 when unknown) and ``profit`` = net - cost."""
    dim = product_dim(products).select("product_id", "unit_cost", *extra)
    out = lines.join(broadcast_if_small(dim), "product_id", "left")
    cost = (F.col("quantity").cast("double") * F.coalesce(F.col("unit_cost"), F.lit(0.0))).cast(LINE_DECIMAL)
    return out.withColumn("cost", cost).withColumn("profit", F.col("net") - F.col("cost")).drop("unit_cost")


def sales_dataset(order_lines: DataFrame, customer_profiles: DataFrame, products: DataFrame,
                  from_silver: bool = False) -> DataFrame:
    """Completed clean lines with region, segment, category, department, cost and profit.

    With ``from_silver`` the first argument is the stored silver table and
    the per-line dedup is not recomputed.
    """
    lines = completed(clean_lines_from_silver(order_lines) if from_silver else clean_lines(order_lines))
    lines = with_customer(lines, customer_profiles)
    return with_cost(lines, products, extra=("category", "department"))
