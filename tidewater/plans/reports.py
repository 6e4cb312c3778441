"""Business reports over the cleaned sales lines.

Every report starts from ``retail.sales_dataset`` (completed clean lines with
customer, product, cost and profit) or from the clean lines themselves,
aggregates once with exact decimal sums, and rounds at the end. Reports that
rank or share across groups apply their windows to the aggregated rows,
never to the lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import in_period, month_start, quarter_label, period_start
from tidewater.functions.money import LINE_DECIMAL, count_if, money, ratio
from tidewater.functions.text import REGIONS, canonical
from tidewater.operators.relational import broadcast_if_small, pick_per_key, top_k
from tidewater.plans import retail
from tidewater.plans.sql_common import CANONICAL_REGION, CLEAN_LINES, SALES
from tidewater.plans.sql_common import money as sql_money, ratio as sql_ratio
from tidewater.sources.tables import Tables


def _sales(spark: SparkSession, root: str, ready: DataFrame | None = None) -> DataFrame:
    """The sales dataset of the tables under ``root``, unless it is at hand already."""
    if ready is not None:
        return ready
    t = Tables(spark, root)
    return retail.sales_dataset(t.order_lines, t.customer_profiles, t.products)


# --- flagship: star revenue for a quarter -----------------------------------

def star_revenue(sales: DataFrame, start: str, end: str) -> DataFrame:
    """Line count and net revenue by region, category and segment for ``[start, end)`` on order_ts."""
    return (sales.filter(in_period("order_ts", start, end, timestamp=True))
            .groupBy("region", "category", "segment")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("net").alias("revenue"))
            .select("region", "category", "segment", "line_count", money("revenue").alias("revenue")))


def star_revenue_quarter(spark: SparkSession, root: str, start: str = "2024-07-01",
                         end: str = "2024-10-01") -> DataFrame:
    """Flagship report for the third quarter of 2024.

    The period applies to each line's latest delivery, so it is filtered
    after the dedup: a correction could move a line's order_ts, and the
    feed does not promise otherwise. The scan still reads only the eight
    columns the report needs.
    """
    t = Tables(spark, root)
    sales = retail.completed(retail.clean_lines(t.order_lines)).filter(
        in_period("order_ts", start, end, timestamp=True))
    sales = retail.with_customer(sales, t.customer_profiles)
    sales = retail.with_product(sales, t.products, cols=("category",))
    return star_revenue(sales, start, end)


STAR_REVENUE_QUARTER_SQL = "WITH " + SALES + """
SELECT region, category, segment, count(*) AS line_count, """ + sql_money("sum(net)") + """ AS revenue
FROM sales WHERE order_ts >= TIMESTAMP '2024-07-01' AND order_ts < TIMESTAMP '2024-10-01'
GROUP BY ALL"""


# --- share, trend, scorecard --------------------------------------------------

def revenue_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each region's revenue and its percent share of the grand total."""
    by_region = (_sales(spark, root).groupBy("region")
                 .agg(F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("rev")))
    total = F.sum("rev").over(Window.partitionBy())
    return by_region.select("region", "order_count", money("rev").alias("revenue"),
                            ratio(F.col("rev"), total, 2, 100.0).alias("share_pct"))


REVENUE_SHARE_OF_TOTAL_SQL = "WITH " + SALES + """,
g AS (SELECT region, count(DISTINCT order_id) AS order_count, sum(net) AS rev FROM sales GROUP BY region)
SELECT region, order_count, """ + sql_money("rev") + """ AS revenue,
    """ + sql_ratio("rev", "sum(rev) OVER ()", 2, 100.0) + """ AS share_pct FROM g"""


def monthly_trend(spark: SparkSession, root: str, sales: DataFrame | None = None) -> DataFrame:
    """Orders, revenue, cost, profit and mean order value by month, region and category."""
    return (_sales(spark, root, sales).withColumn("order_month", month_start("order_date"))
            .groupBy("order_month", "region", "category")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("rev"),
                 F.sum("cost").alias("c"), F.sum("profit").alias("p"))
            .select("order_month", "region", "category", "order_count",
                    money("rev").alias("revenue"), money("c").alias("cost"), money("p").alias("profit"),
                    ratio("rev", "order_count", 2).alias("avg_order_value")))


MONTHLY_TREND_SQL = "WITH " + SALES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, region, category,
    count(DISTINCT order_id) AS order_count, """ + sql_money("sum(net)") + """ AS revenue,
    """ + sql_money("sum(cost)") + """ AS cost, """ + sql_money("sum(profit)") + """ AS profit,
    """ + sql_ratio("sum(net)", "count(DISTINCT order_id)", 2) + """ AS avg_order_value
FROM sales GROUP BY ALL"""


def region_scorecard(spark: SparkSession, root: str, sales: DataFrame | None = None) -> DataFrame:
    """Per region: customers, orders, revenue, profit, mean discount and revenue per customer."""
    disc = F.coalesce(F.col("discount_pct"), F.lit(0.0)).cast(LINE_DECIMAL)
    return (_sales(spark, root, sales).groupBy("region")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum("net").alias("rev"), F.sum("profit").alias("p"),
                 F.sum(disc).alias("disc_sum"), F.count(F.lit(1)).alias("n"))
            .select("region", "customers", "order_count", money("rev").alias("revenue"),
                    money("p").alias("profit"), ratio("disc_sum", "n", 1).alias("avg_discount_pct"),
                    ratio("rev", "customers", 2).alias("revenue_per_customer")))


REGION_SCORECARD_SQL = "WITH " + SALES + """
SELECT region, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS order_count,
    """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(profit)") + """ AS profit,
    """ + sql_ratio("sum(CAST(coalesce(discount_pct, 0.0) AS DECIMAL(18,6)))", "count(*)", 1) + """ AS avg_discount_pct,
    """ + sql_ratio("sum(net)", "count(DISTINCT customer_id)", 2) + """ AS revenue_per_customer
FROM sales GROUP BY region"""


def product_ranking(spark: SparkSession, root: str, sales: DataFrame | None = None) -> DataFrame:
    """Products ranked by completed revenue, with lines, profit and margin percent."""
    lines = sales
    if lines is None:
        t = Tables(spark, root)
        lines = retail.with_cost(retail.completed(retail.clean_lines(t.order_lines)), t.products,
                                 extra=("product_name", "category"))
    agg = (lines.groupBy("product_id")
           .agg(F.first("product_name").alias("product_name"), F.first("category").alias("category"),
                F.count(F.lit(1)).alias("order_lines"), F.sum("net").alias("rev"), F.sum("profit").alias("p")))
    ranked = agg.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("rev").desc())))
    return ranked.select("product_id", "product_name", "category", "order_lines",
                         money("rev").alias("revenue"), money("p").alias("profit"),
                         ratio("p", "rev", 1, 100.0).alias("margin_pct"), "revenue_rank")


PRODUCT_RANKING_SQL = "WITH " + SALES + """,
g AS (SELECT product_id, any_value(p.product_name) AS product_name, any_value(s.category) AS category,
        count(*) AS order_lines, sum(net) AS rev, sum(profit) AS pr
      FROM sales s LEFT JOIN products p USING (product_id) GROUP BY product_id)
SELECT product_id, product_name, category, order_lines, """ + sql_money("rev") + """ AS revenue,
    """ + sql_money("pr") + """ AS profit, """ + sql_ratio("pr", "rev", 1, 100.0) + """ AS margin_pct,
    CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM g"""


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Actual completed revenue against quarterly targets, with percent of target and status."""
    t = Tables(spark, root)
    actuals = (_sales(spark, root).filter(F.col("region").isNotNull())
               .groupBy("region", F.year("order_date").alias("year"), quarter_label("order_date").alias("quarter"))
               .agg(F.sum("net").alias("actual")))
    targets = t.revenue_targets.select(canonical("region", REGIONS).alias("region"), "year", "quarter",
                                       "target_revenue")
    joined = actuals.join(broadcast_if_small(targets), ["region", "year", "quarter"], "inner")
    return joined.select(
        "region", F.col("year").cast("int").alias("year"), "quarter", money("actual").alias("actual_revenue"),
        "target_revenue", ratio("actual", "target_revenue", 1, 100.0).alias("pct_of_target"),
        F.when(F.col("actual").cast("double") >= F.col("target_revenue"), "On Track")
         .otherwise("Below Target").alias("status"))


TARGET_ATTAINMENT_SQL = "WITH " + SALES + """,
a AS (SELECT region, CAST(year(order_date) AS INTEGER) AS year, 'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter,
        sum(net) AS actual FROM sales WHERE region IS NOT NULL GROUP BY ALL),
t AS (SELECT """ + CANONICAL_REGION.format(col="region") + """ AS region,
        year, quarter, target_revenue FROM revenue_targets)
SELECT a.region, a.year, a.quarter, """ + sql_money("actual") + """ AS actual_revenue, target_revenue,
    """ + sql_ratio("actual", "target_revenue", 1, 100.0) + """ AS pct_of_target,
    CASE WHEN CAST(actual AS DOUBLE) >= target_revenue THEN 'On Track' ELSE 'Below Target' END AS status
FROM a JOIN t ON a.region = t.region AND a.year = t.year AND a.quarter = t.quarter"""


def profit_breakdown(spark: SparkSession, root: str,
                     keys: tuple[str, ...] = ("segment", "region", "department", "channel"),
                     sales: DataFrame | None = None) -> DataFrame:
    """Orders, revenue, profit and margin percent by segment, region, department and channel."""
    return (_sales(spark, root, sales).groupBy(*keys)
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("rev"),
                 F.sum("profit").alias("p"))
            .select(*keys, "order_count", money("rev").alias("revenue"), money("p").alias("profit"),
                    ratio("p", "rev", 1, 100.0).alias("margin_pct")))


PROFIT_BREAKDOWN_SQL = "WITH " + SALES + """
SELECT segment, region, department, channel, count(DISTINCT order_id) AS order_count,
    """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(profit)") + """ AS profit,
    """ + sql_ratio("sum(profit)", "sum(net)", 1, 100.0) + """ AS margin_pct
FROM sales GROUP BY ALL"""


# Estimated margin per product category: (category, department, margin percent).
CATEGORY_MARGINS = [
    ("Electronics", "Technology", 22),
    ("Office Supplies", "Technology", 28),
    ("Home & Garden", "Home", 35),
    ("Toys", "Home", 40),
    ("Sports", "Lifestyle", 30),
    ("Clothing", "Lifestyle", 45),
]


def lookup_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal table to join against."""
    return spark.createDataFrame(rows, schema)


def estimated_profit_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and estimated profit (net x literal category margin) by region and department."""
    t = Tables(spark, root)
    margins = lookup_table(spark, CATEGORY_MARGINS, "category string, department string, margin_pct int")
    lines = retail.with_customer(retail.completed(retail.clean_lines(t.order_lines)), t.customer_profiles,
                                 cols=("region",))
    lines = retail.with_product(lines, t.products, cols=("category",))
    joined = lines.join(F.broadcast(margins), "category", "inner")
    est = F.col("net") * F.col("margin_pct").cast("decimal(5,2)") * F.lit(Decimal("0.01"))
    return (joined.groupBy("region", "department")
            .agg(F.sum("net").alias("rev"), F.sum(est).alias("est"))
            .select("region", "department", money("rev").alias("revenue"), money("est").alias("estimated_profit")))


ESTIMATED_PROFIT_BY_DEPARTMENT_SQL = "WITH " + SALES + """,
m(category, dept, margin_pct) AS (VALUES ('Electronics', 'Technology', 22), ('Office Supplies', 'Technology', 28),
    ('Home & Garden', 'Home', 35), ('Toys', 'Home', 40), ('Sports', 'Lifestyle', 30), ('Clothing', 'Lifestyle', 45))
SELECT region, m.dept AS department, """ + sql_money("sum(net)") + """ AS revenue,
    """ + sql_money("sum(net * CAST(margin_pct AS DECIMAL(5,2)) * 0.01)") + """ AS estimated_profit
FROM sales JOIN m USING (category) GROUP BY region, m.dept"""


def top_products(spark: SparkSession, root: str, segment: str = "Corporate", channel: str = "Online",
                 year: int = 2025, k: int = 10) -> DataFrame:
    """Top ``k`` products by completed revenue within a segment, channel and year."""
    t = Tables(spark, root)
    lines = retail.completed(retail.clean_lines(t.order_lines))
    lines = lines.filter((F.col("channel") == channel)
                         & in_period("order_date", f"{year}-01-01", f"{year + 1}-01-01"))
    lines = retail.with_customer(lines, t.customer_profiles, cols=("segment",)).filter(F.col("segment") == segment)
    agg = lines.groupBy("product_id").agg(F.sum("net").alias("rev"), F.count(F.lit(1)).alias("line_count"))
    best = top_k(agg, [F.col("rev").desc(), F.col("product_id").asc()], k)
    best = best.join(F.broadcast(retail.product_dim(t.products).select("product_id", "product_name")),
                     "product_id", "left")
    w = Window.orderBy(F.col("rev").desc(), F.col("product_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "product_id", "product_name", "line_count",
                       money("rev").alias("revenue"))


TOP_PRODUCTS_SQL = "WITH " + SALES + """,
g AS (SELECT product_id, sum(net) AS rev, count(*) AS line_count FROM sales
      WHERE segment = 'Corporate' AND channel = 'Online' AND order_date >= DATE '2025-01-01'
        AND order_date < DATE '2026-01-01' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS rank, product_id,
    p.product_name, line_count, """ + sql_money("rev") + """ AS revenue
FROM g LEFT JOIN products p USING (product_id) ORDER BY rev DESC, product_id LIMIT 10"""


def orders_for_region(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    """Order detail for one region with customer name and profit, newest first."""
    t = Tables(spark, root)
    lines = retail.with_customer(retail.clean_lines(t.order_lines), t.customer_profiles,
                                 cols=("region", "full_name"))
    lines = retail.with_cost(lines.filter(F.col("region") == region), t.products)
    firsts = pick_per_key(lines, ["order_id"], ["line_id"], ["order_date", "customer_id", "full_name", "status"],
                          largest=False)
    sums = lines.groupBy("order_id").agg(F.sum("net").alias("rev"), F.sum("profit").alias("p"))
    return (firsts.join(sums, "order_id")
            .select("order_id", "order_date", "customer_id", "full_name", "status",
                    money("rev").alias("revenue"), money("p").alias("profit"))
            .orderBy(F.col("order_date").desc(), F.col("order_id").desc()))


ORDERS_FOR_REGION_SQL = "WITH " + CLEAN_LINES + """,
l AS (SELECT cl.*, c.full_name,
        CAST(CAST(cl.quantity AS DOUBLE) * coalesce(p.unit_cost, 0.0) AS DECIMAL(18,6)) AS cost
      FROM clean_lines cl LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
      WHERE c.region = 'Europe')
SELECT order_id, arg_min_null(order_date, line_id) AS order_date, arg_min_null(customer_id, line_id) AS customer_id,
    arg_min_null(full_name, line_id) AS full_name, arg_min_null(status, line_id) AS status,
    """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(net - cost)") + """ AS profit
FROM l GROUP BY order_id"""


# --- table function -------------------------------------------------------------

def profit_margin(sales: DataFrame) -> DataFrame:
    """Revenue, cost and margin percent (2 places) per category."""
    return (sales.groupBy("category").agg(F.sum("net").alias("rev"), F.sum("cost").alias("c"))
            .select("category", money("rev").alias("revenue"), money("c").alias("cost"),
                    ratio(F.col("rev") - F.col("c"), "rev", 2, 100.0).alias("margin_pct")))


def register_profit_margin_function(spark: SparkSession, sales: DataFrame,
                                    view: str = "completed_sales_lines",
                                    name: str = "profit_margin_by_category") -> str:
    """Register ``name()`` as a SQL table function over ``sales`` (exposed as ``view``)."""
    sales.select("category", "net", "cost").createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}()
        RETURNS TABLE (category STRING, revenue DOUBLE, cost DOUBLE, margin_pct DOUBLE)
        RETURN SELECT category,
            CAST(round(CAST(sum(net) AS DECIMAL(38,6)), 2) AS DOUBLE) AS revenue,
            CAST(round(CAST(sum(cost) AS DECIMAL(38,6)), 2) AS DOUBLE) AS cost,
            CAST(round(try_divide(CAST((sum(net) - sum(cost)) * 100 AS DECIMAL(24,6)), CAST(sum(net) AS DECIMAL(20,6))), 2)
                 AS DOUBLE) AS margin_pct
        FROM {view} GROUP BY category""")
    return name


def profit_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per-category margin, served through a named table function called in FROM."""
    name = register_profit_margin_function(spark, _sales(spark, root))
    return spark.sql(f"SELECT * FROM {name}()")


PROFIT_MARGIN_BY_CATEGORY_SQL = "WITH " + SALES + """
SELECT category, """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(cost)") + """ AS cost,
    """ + sql_ratio("sum(net) - sum(cost)", "sum(net)", 2, 100.0) + """ AS margin_pct
FROM sales GROUP BY category"""


def order_size_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue by size class: Small < 100, Medium < 500, else Large."""
    t = Tables(spark, root)
    orders = (retail.completed(retail.clean_lines(t.order_lines))
              .groupBy("order_id").agg(F.sum("net").alias("order_value")))
    size = (F.when(F.col("order_value") < 100, "Small").when(F.col("order_value") < 500, "Medium")
            .otherwise("Large"))
    return (orders.withColumn("size", size).groupBy("size")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_value").alias("rev"))
            .select("size", "order_count", money("rev").alias("revenue"),
                    ratio("rev", "order_count", 2).alias("avg_order_value")))


ORDER_SIZE_BUCKETS_SQL = "WITH " + CLEAN_LINES + """,
o AS (SELECT order_id, sum(net) AS v FROM completed_lines GROUP BY order_id),
s AS (SELECT CASE WHEN v < 100 THEN 'Small' WHEN v < 500 THEN 'Medium' ELSE 'Large' END AS size, v FROM o)
SELECT size, count(*) AS order_count, """ + sql_money("sum(v)") + """ AS revenue,
    """ + sql_ratio("sum(v)", "count(*)", 2) + """ AS avg_order_value FROM s GROUP BY size"""


def param_filter(df: DataFrame, col: str, value: str, all_value: str = "All") -> DataFrame:
    """Apply ``col = value`` unless the run-time parameter is ``'All'``."""
    return df if value == all_value else df.filter(F.col(col) == F.lit(value))


def param_filtered_revenue(spark: SparkSession, root: str, p_region: str = "All",
                           p_channel: str = "Mobile") -> DataFrame:
    """Revenue by category under run-time region and channel parameters."""
    sales = param_filter(param_filter(_sales(spark, root), "region", p_region), "channel", p_channel)
    return (sales.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), F.sum("net").alias("rev"))
            .select("category", "line_count", money("rev").alias("revenue")))


PARAM_FILTERED_REVENUE_SQL = "WITH " + SALES + """
SELECT category, count(*) AS line_count, """ + sql_money("sum(net)") + """ AS revenue
FROM sales WHERE ('All' = 'All' OR region = 'All') AND ('Mobile' = 'All' OR channel = 'Mobile')
GROUP BY category"""


def status_breakdown_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region: lines by status and completed revenue, zero where nothing matches."""
    t = Tables(spark, root)
    lines = retail.with_customer(retail.clean_lines(t.order_lines), t.customer_profiles, cols=("region",))
    s = F.col("status")
    known = ["completed", "pending", "cancelled", "returned"]
    return (lines.groupBy("region")
            .agg(*[count_if(s == k).cast("long").alias(f"{k}_lines") for k in known],
                 count_if(~s.isin(known) | s.isNull()).cast("long").alias("other_lines"),
                 F.sum(F.when(s == "completed", F.col("net")).otherwise(F.lit(0).cast(LINE_DECIMAL)))
                 .alias("rev"))
            .select("region", *[f"{k}_lines" for k in known], "other_lines",
                    money("rev").alias("completed_revenue")))


STATUS_BREAKDOWN_BY_REGION_SQL = "WITH " + CLEAN_LINES + """
SELECT c.region, count(*) FILTER (WHERE status = 'completed') AS completed_lines,
    count(*) FILTER (WHERE status = 'pending') AS pending_lines,
    count(*) FILTER (WHERE status = 'cancelled') AS cancelled_lines,
    count(*) FILTER (WHERE status = 'returned') AS returned_lines,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'returned')) AS other_lines,
    """ + sql_money("coalesce(sum(net) FILTER (WHERE status = 'completed'), 0)") + """ AS completed_revenue
FROM clean_lines l LEFT JOIN customers c USING (customer_id) GROUP BY c.region"""


def revenue_by_period(spark: SparkSession, root: str, grain: str = "quarter") -> DataFrame:
    """Completed revenue and orders by calendar period and product category."""
    t = Tables(spark, root)
    lines = retail.with_product(retail.completed(retail.clean_lines(t.order_lines)), t.products,
                                cols=("category",))
    return (lines.withColumn("period_start", period_start("order_date", grain))
            .groupBy("period_start", "category")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("rev"))
            .select("period_start", "category", "order_count", money("rev").alias("revenue")))


REVENUE_BY_PERIOD_SQL = "WITH " + SALES + """
SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS period_start, category,
    count(DISTINCT order_id) AS order_count, """ + sql_money("sum(net)") + """ AS revenue
FROM sales GROUP BY ALL"""


def high_volume_customers(spark: SparkSession, root: str, min_orders: int = 10) -> DataFrame:
    """Customers with more than ``min_orders`` completed orders, with their revenue."""
    t = Tables(spark, root)
    return (retail.completed(retail.clean_lines(t.order_lines)).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("rev"))
            .filter(F.col("order_count") > min_orders)
            .select("customer_id", "order_count", money("rev").alias("revenue")))


HIGH_VOLUME_CUSTOMERS_SQL = "WITH " + CLEAN_LINES + """
SELECT customer_id, count(DISTINCT order_id) AS order_count, """ + sql_money("sum(net)") + """ AS revenue
FROM completed_lines GROUP BY customer_id HAVING count(DISTINCT order_id) > 10"""


def latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most recent order (ties to the greatest order_id) with its lines and revenue."""
    t = Tables(spark, root)
    lines = retail.clean_lines(t.order_lines)
    orders = (lines.groupBy("order_id")
              .agg(F.min(F.struct("line_id", "order_ts", "customer_id")).alias("first"),
                   F.count(F.lit(1)).alias("line_count"), F.sum("net").alias("rev"))
              .select("order_id", F.col("first.order_ts").alias("order_ts"),
                      F.col("first.customer_id").alias("customer_id"), "line_count", "rev"))
    latest = pick_per_key(orders, ["customer_id"], ["order_ts", "order_id"],
                          ["order_id", "order_ts", "line_count", "rev"])
    return latest.select("customer_id", "order_id", "order_ts", "line_count", money("rev").alias("order_revenue"))


LATEST_ORDER_PER_CUSTOMER_SQL = "WITH " + CLEAN_LINES + """,
o AS (SELECT order_id, arg_min_null(order_ts, line_id) AS order_ts, arg_min_null(customer_id, line_id) AS customer_id,
        count(*) AS line_count, sum(net) AS rev FROM clean_lines GROUP BY order_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts DESC, order_id DESC) AS rn FROM o)
SELECT customer_id, order_id, order_ts, line_count, """ + sql_money("rev") + """ AS order_revenue FROM r WHERE rn = 1"""
