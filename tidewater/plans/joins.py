"""Reports whose point is the join: outer, semi, anti, many-to-many and filtered joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import in_period
from tidewater.functions.money import money
from tidewater.functions.text import REGIONS
from tidewater.operators.relational import broadcast_if_small
from tidewater.plans import retail
from tidewater.plans.sql_common import CLEAN_LINES, money as sql_money
from tidewater.sources.tables import Tables


def _year(col: str, year: int, timestamp: bool = False):
    return in_period(col, f"{year}-01-01", f"{year + 1}-01-01", timestamp=timestamp)


def customer_order_counts(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Every customer with its count of completed lines in ``year``; COUNT(*) against COUNT(column)."""
    t = Tables(spark, root)
    lines = retail.completed(retail.clean_lines(t.order_lines)).filter(_year("order_date", year))
    # Lines are reduced to one row per customer before the left join, so a
    # customer with a large share of the lines is combined map-side; the
    # join's row count per customer is its line count, or 1 without lines.
    per_customer = lines.groupBy("customer_id").agg(F.count("line_id").alias("n"), F.sum("net").alias("rev"))
    joined = t.customer_profiles.select("customer_id").join(per_customer, "customer_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (joined.groupBy("customer_id")
            .agg(F.sum(F.greatest(n, F.lit(1).cast("long"))).alias("joined_rows"), F.sum(n).alias("line_count"),
                 F.sum("rev").alias("rev"))
            .select("customer_id", "joined_rows", "line_count", money("rev").alias("revenue")))


CUSTOMER_ORDER_COUNTS_SQL = "WITH " + CLEAN_LINES + """,
l AS (SELECT * FROM completed_lines WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01')
SELECT c.customer_id, count(*) AS joined_rows, count(l.line_id) AS line_count, """ + sql_money("sum(l.net)") + """ AS revenue
FROM customer_profiles c LEFT JOIN l ON c.customer_id = l.customer_id GROUP BY c.customer_id"""


def product_sales_coverage(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Full outer comparison of the catalog with the products sold in ``year``."""
    t = Tables(spark, root)
    sold = (retail.completed(retail.clean_lines(t.order_lines)).filter(_year("order_date", year))
            .groupBy("product_id").agg(F.sum("net").alias("rev"), F.lit(True).alias("_sold")))
    catalog = t.products.select("product_id", "product_name", F.lit(True).alias("_cat"))
    joined = catalog.join(sold, "product_id", "full")
    return joined.select("product_id", "product_name",
                         F.coalesce("_cat", F.lit(False)).alias("in_catalog"),
                         F.coalesce("_sold", F.lit(False)).alias("has_sales"),
                         money("rev").alias("revenue"))


PRODUCT_SALES_COVERAGE_SQL = "WITH " + CLEAN_LINES + """,
s AS (SELECT product_id, sum(net) AS rev FROM completed_lines
      WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01' GROUP BY product_id)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.product_name, p.product_id IS NOT NULL AS in_catalog,
    s.product_id IS NOT NULL AS has_sales, """ + sql_money("s.rev") + """ AS revenue
FROM products p FULL JOIN s ON p.product_id = s.product_id"""


def region_category_grid(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Every region and category pair with the year's completed revenue, zero where nothing sold.

    The grid is generated by exploding the five region names onto each
    distinct category, so no cross join is planned.
    """
    t = Tables(spark, root)
    categories = t.products.select("category").filter(F.col("category").isNotNull()).distinct()
    grid = categories.select(F.explode(F.array(*[F.lit(r) for r in REGIONS])).alias("region"), "category")
    lines = retail.completed(retail.clean_lines(t.order_lines)).filter(_year("order_date", year))
    lines = retail.with_customer(lines, t.customer_profiles, cols=("region",))
    lines = retail.with_product(lines, t.products, cols=("category",))
    sums = (lines.filter(F.col("region").isNotNull() & F.col("category").isNotNull())
            .groupBy("region", "category").agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("rev")))
    out = grid.join(broadcast_if_small(sums), ["region", "category"], "left")
    return out.select("region", "category", F.coalesce("n", F.lit(0)).cast("long").alias("line_count"),
                      F.coalesce(money("rev"), F.lit(0.0)).alias("revenue"))


REGION_CATEGORY_GRID_SQL = "WITH " + CLEAN_LINES + """,
r(region) AS (VALUES ('North America'), ('Europe'), ('Asia Pacific'), ('Latin America'), ('Middle East & Africa')),
g AS (SELECT r.region, k.category FROM r, (SELECT DISTINCT category FROM products WHERE category IS NOT NULL) k),
s AS (SELECT c.region, p.category, count(*) AS n, sum(net) AS rev FROM completed_lines l
      LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
      WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01' GROUP BY ALL)
SELECT g.region, g.category, coalesce(s.n, 0) AS line_count, coalesce(""" + sql_money("s.rev") + """, 0.0) AS revenue
FROM g LEFT JOIN s ON g.region = s.region AND g.category = s.category"""


def _customers(t: Tables) -> DataFrame:
    return t.customer_profiles.select("customer_id", F.trim("full_name").alias("full_name"), "segment")


def customers_ordering_in_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Customers with at least one clean line ordered in ``year``, each once (left semi join)."""
    t = Tables(spark, root)
    lines = retail.clean_lines(t.order_lines).filter(_year("order_ts", year, timestamp=True))
    return _customers(t).join(lines.select("customer_id").distinct(), "customer_id", "left_semi")


CUSTOMERS_ORDERING_IN_YEAR_SQL = "WITH " + CLEAN_LINES + """
SELECT customer_id, trim(full_name) AS full_name, segment FROM customer_profiles c
WHERE EXISTS (SELECT 1 FROM clean_lines l WHERE l.customer_id = c.customer_id
              AND l.order_ts >= TIMESTAMP '2024-01-01' AND l.order_ts < TIMESTAMP '2025-01-01')"""


def customers_not_ordering_in_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Customers with no clean line in ``year``: the year selects what to match, not which customers to list."""
    t = Tables(spark, root)
    lines = retail.clean_lines(t.order_lines).filter(_year("order_ts", year, timestamp=True))
    return _customers(t).join(lines.select("customer_id").distinct(), "customer_id", "left_anti")


CUSTOMERS_NOT_ORDERING_IN_YEAR_SQL = "WITH " + CLEAN_LINES + """
SELECT customer_id, trim(full_name) AS full_name, segment FROM customer_profiles c
WHERE NOT EXISTS (SELECT 1 FROM clean_lines l WHERE l.customer_id = c.customer_id
                  AND l.order_ts >= TIMESTAMP '2024-01-01' AND l.order_ts < TIMESTAMP '2025-01-01')"""


def category_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How a join of lines to products on the non-unique category multiplies rows and revenue.

    The join's row count and revenue are computed from per-category totals
    (lines x catalog products, revenue x catalog products), which equal the
    many-to-many join exactly without materialising its pairs.
    """
    t = Tables(spark, root)
    lines = retail.with_product(retail.completed(retail.clean_lines(t.order_lines)), t.products,
                                cols=("category",))
    facts = (lines.filter(F.col("category").isNotNull()).groupBy("category")
             .agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("net").alias("rev")))
    catalog = t.products.groupBy("category").agg(F.count(F.lit(1)).alias("catalog_products"))
    out = facts.join(broadcast_if_small(catalog), "category", "left")
    k = F.coalesce(F.col("catalog_products"), F.lit(0)).cast("long")
    return out.select("category", "fact_lines", k.alias("catalog_products"),
                      (F.col("fact_lines") * k).alias("joined_rows"), money("rev").alias("revenue"),
                      money(F.col("rev") * k.cast("decimal(20,0)")).alias("joined_revenue"))


CATEGORY_JOIN_FANOUT_SQL = "WITH " + CLEAN_LINES + """,
l AS (SELECT l.*, p.category FROM completed_lines l LEFT JOIN products p USING (product_id) WHERE p.category IS NOT NULL),
f AS (SELECT category, count(*) AS fact_lines, sum(net) AS rev FROM l GROUP BY category),
j AS (SELECT l.category, count(*) AS joined_rows, sum(l.net) AS jrev FROM l JOIN products p ON l.category = p.category
      GROUP BY l.category),
k AS (SELECT category, count(*) AS catalog_products FROM products GROUP BY category)
SELECT f.category, fact_lines, catalog_products, joined_rows, """ + sql_money("rev") + """ AS revenue,
    """ + sql_money("jrev") + """ AS joined_revenue
FROM f JOIN k USING (category) JOIN j USING (category)"""


def filtered_segment_revenue(spark: SparkSession, root: str, channel: str = "Online",
                             start: str = "2025-10-01", end: str = "2025-12-31") -> DataFrame:
    """Revenue by customer and segment for one channel and period, filtering the fact before joining."""
    t = Tables(spark, root)
    lines = retail.completed(retail.clean_lines(t.order_lines))
    lines = lines.filter((F.col("channel") == channel) & in_period("order_date", start, end, closed=True))
    per_customer = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("net").alias("rev"))
    # Aggregated first: the join sees one row per customer, however hot.
    joined = per_customer.join(t.customer_profiles.select("customer_id", "segment"), "customer_id", "inner")
    return (joined.groupBy("customer_id", "segment")
            .agg(F.sum("line_count").alias("line_count"), F.sum("rev").alias("rev"))
            .select("customer_id", "segment", "line_count", money("rev").alias("revenue")))


FILTERED_SEGMENT_REVENUE_SQL = "WITH " + CLEAN_LINES + """
SELECT customer_id, c.segment, count(*) AS line_count, """ + sql_money("sum(net)") + """ AS revenue
FROM completed_lines l JOIN customer_profiles c USING (customer_id)
WHERE channel = 'Online' AND order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
GROUP BY customer_id, c.segment"""
