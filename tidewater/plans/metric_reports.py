"""The shared sales metric definition and the reports built on it."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.functions.money import LINE_DECIMAL
from tidewater.operators.metrics import Field, Filter, Join, Measure, Metrics, join_key_report
from tidewater.plans import retail
from tidewater.plans.sql_common import SALES, money as sql_money, ratio as sql_ratio
from tidewater.sources.tables import Tables


def _div(num, den, scale: float = 1.0):
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q * F.lit(scale) if scale != 1.0 else q


def _line_cost():
    return (F.col("quantity").cast("double") * F.coalesce(F.col("unit_cost"), F.lit(0.0))).cast(LINE_DECIMAL)


def sales_metrics(order_lines: DataFrame, customer_profiles: DataFrame, products: DataFrame) -> Metrics:
    """Completed clean lines with customer and product joins, and the shared sales measures."""
    source = retail.completed(retail.clean_lines(order_lines)) \
        .withColumn("discount", F.coalesce("discount_pct", F.lit(0.0)).cast(LINE_DECIMAL))
    customers = retail.customer_dim(customer_profiles).select("customer_id", "segment", "region")
    prods = retail.product_dim(products).select(
        "product_id", "category", "department",
        F.coalesce("unit_cost", F.lit(0.0)).alias("unit_cost"))
    return Metrics(
        source=source,
        joins=(Join("customer", customers, "customer_id", ("segment", "region")),
               Join("product", prods, "product_id", ("category", "department", "unit_cost"))),
        fields=(
            Field("region", lambda: F.col("region"), ("customer",), display="Region"),
            Field("segment", lambda: F.col("segment"), ("customer",), display="Segment"),
            Field("category", lambda: F.col("category"), ("product",), display="Category"),
            Field("department", lambda: F.col("department"), ("product",), display="Department"),
            Field("channel", lambda: F.col("channel"), display="Channel", synonyms=("sales channel",)),
            Field("order_date", lambda: F.col("order_date"), display="Order Date"),
            Field("order_month", lambda: month_start("order_ts"), display="Order Month", synonyms=("month",)),
        ),
        measures=(
            Measure("revenue", agg=lambda: F.sum("net"), fmt="money2", display="Revenue"),
            Measure("cost", agg=lambda: F.sum(_line_cost()), needs=("product",), fmt="money2"),
            Measure("profit", derive=lambda m: m["revenue"] - m["cost"], uses=("revenue", "cost"), fmt="money2"),
            Measure("order_count", agg=lambda: F.count_distinct("order_id"), display="Orders"),
            Measure("units", agg=lambda: F.sum(F.col("quantity").cast("long")), display="Units"),
            Measure("line_count", agg=lambda: F.count(F.lit(1))),
            Measure("distinct_customers", agg=lambda: F.count_distinct("customer_id")),
            Measure("customers", derive=lambda m: m["distinct_customers"], uses=("distinct_customers",)),
            Measure("discount_sum", agg=lambda: F.sum("discount")),
            Measure("avg_order_value", derive=lambda m: _div(m["revenue"], m["order_count"]),
                    uses=("revenue", "order_count"), fmt="ratio2"),
            Measure("margin_pct", derive=lambda m: _div(m["profit"], m["revenue"], 100.0),
                    uses=("profit", "revenue"), fmt="ratio1"),
            Measure("margin", derive=lambda m: _div(m["profit"], m["revenue"]), uses=("profit", "revenue"),
                    fmt="ratio4"),
            Measure("avg_discount_pct", derive=lambda m: _div(m["discount_sum"], m["line_count"]),
                    uses=("discount_sum", "line_count"), fmt="ratio1"),
        ),
        filters=(Filter("B2B", lambda: F.col("segment") == "Corporate", ("customer",)),),
    )


def _metrics(spark: SparkSession, root: str) -> Metrics:
    t = Tables(spark, root)
    return sales_metrics(t.order_lines, t.customer_profiles, t.products)


def metric_revenue_by_region_channel(spark: SparkSession, root: str) -> DataFrame:
    """Shared sales measures by region and channel."""
    return _metrics(spark, root).query(["region", "channel"],
                                       ["revenue", "profit", "order_count", "avg_order_value", "margin_pct"])


METRIC_REVENUE_BY_REGION_CHANNEL_SQL = "WITH " + SALES + """
SELECT region, channel, """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(net) - sum(cost)") + """ AS profit,
    count(DISTINCT order_id) AS order_count, """ + sql_ratio("sum(net)", "count(DISTINCT order_id)", 2) + """ AS avg_order_value,
    """ + sql_ratio("sum(net) - sum(cost)", "sum(net)", 1, 100.0) + """ AS margin_pct
FROM sales GROUP BY ALL"""


def metric_calculated_field(spark: SparkSession, root: str) -> DataFrame:
    """Measures by two fields defined at query time: quarter label and unit price band."""
    quarter = F.concat(F.year("order_ts").cast("string"), F.lit("-Q"), F.quarter("order_ts").cast("string"))
    band = F.when(F.col("unit_price") < 20, "Budget").when(F.col("unit_price") < 100, "Mid").otherwise("Premium")
    return _metrics(spark, root).query([("order_quarter", quarter), ("price_band", band)],
                                       ["revenue", "units", "order_count"])


METRIC_CALCULATED_FIELD_SQL = "WITH " + SALES + """
SELECT CAST(year(order_ts) AS VARCHAR) || '-Q' || CAST(quarter(order_ts) AS VARCHAR) AS order_quarter,
    CASE WHEN unit_price < 20 THEN 'Budget' WHEN unit_price < 100 THEN 'Mid' ELSE 'Premium' END AS price_band,
    """ + sql_money("sum(net)") + """ AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS order_count
FROM sales GROUP BY ALL"""


def metric_filtered_ranked(spark: SparkSession, root: str, category: str = "Electronics",
                           min_orders: int = 5) -> DataFrame:
    """Revenue and orders by region for one category, orders at least ``min_orders``, by revenue."""
    return _metrics(spark, root).query(
        ["region"], ["revenue", "order_count"], where=F.col("category") == category, where_needs=("product",),
        having=lambda m: m["order_count"] >= min_orders,
        order_by=lambda m: [m["revenue"].desc(), F.col("region").asc_nulls_last()])


METRIC_FILTERED_RANKED_SQL = "WITH " + SALES + """
SELECT region, """ + sql_money("sum(net)") + """ AS revenue, count(DISTINCT order_id) AS order_count
FROM sales WHERE category = 'Electronics' GROUP BY region HAVING count(DISTINCT order_id) >= 5
ORDER BY sum(net) DESC, region NULLS LAST"""


def metric_grand_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every shared sales measure over all completed lines, as one row."""
    return _metrics(spark, root).query([], ["revenue", "profit", "order_count", "units", "avg_order_value",
                                            "margin_pct", "distinct_customers"])


METRIC_GRAND_TOTALS_SQL = "WITH " + SALES + """
SELECT """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(net) - sum(cost)") + """ AS profit,
    count(DISTINCT order_id) AS order_count, sum(quantity) AS units,
    """ + sql_ratio("sum(net)", "count(DISTINCT order_id)", 2) + """ AS avg_order_value,
    """ + sql_ratio("sum(net) - sum(cost)", "sum(net)", 1, 100.0) + """ AS margin_pct,
    count(DISTINCT customer_id) AS distinct_customers
FROM sales"""


def metric_ratios_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Ratios, means and distinct counts by month and segment, recomputed at that grouping."""
    return _metrics(spark, root).query(["order_month", "segment"],
                                       ["revenue", "avg_order_value", "margin", "avg_discount_pct",
                                        "distinct_customers"])


METRIC_RATIOS_BY_MONTH_SQL = "WITH " + SALES + """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, segment, """ + sql_money("sum(net)") + """ AS revenue,
    """ + sql_ratio("sum(net)", "count(DISTINCT order_id)", 2) + """ AS avg_order_value,
    """ + sql_ratio("sum(net) - sum(cost)", "sum(net)", 4) + """ AS margin,
    """ + sql_ratio("sum(CAST(coalesce(discount_pct, 0.0) AS DECIMAL(18,6)))", "count(*)", 1) + """ AS avg_discount_pct,
    count(DISTINCT customer_id) AS distinct_customers
FROM sales GROUP BY ALL"""


def _exact_ratio(num, den, scale: int = 1):
    """A quotient of exact sums as a decimal, so that rounding it later sees every digit; null when ``den`` is 0."""
    return F.try_divide((num.cast("decimal(20,6)") * F.lit(Decimal(scale))).cast("decimal(24,6)"), den.cast("decimal(20,6)"))


def dashboard_metrics(base: Metrics) -> Metrics:
    """The shared source and joins with the fields and measures of the sales dashboard, as its readers name them."""
    return replace(base, filters=(), fields=(
        Field("order_month", lambda: month_start("order_ts"), display="Order Month", synonyms=("month",), text="month"),
        Field("category", lambda: F.col("category"), ("product",), display="Product Category", synonyms=("category", "product type")),
        Field("region", lambda: F.col("region"), ("customer",), display="Customer Region", synonyms=("region", "territory")),
    ), measures=(
        Measure("total_revenue", agg=lambda: F.sum("net"), display="Total Revenue", synonyms=("sales", "revenue"), text="currency2"),
        Measure("total_cost", agg=lambda: F.sum(_line_cost()), needs=("product",), display="Total Cost", synonyms=("cost",), text="currency2"),
        Measure("order_count", agg=lambda: F.count_distinct("order_id"), display="Orders", synonyms=("order count",)),
        Measure("avg_order_value", derive=lambda m: _exact_ratio(m["total_revenue"], m["order_count"]),
                uses=("total_revenue", "order_count"), display="Avg Order Value", synonyms=("aov",), text="currency2"),
        Measure("profit_margin", derive=lambda m: _exact_ratio(m["total_revenue"] - m["total_cost"], m["total_revenue"], 100),
                uses=("total_revenue", "total_cost"), display="Profit Margin %", synonyms=("margin",), text="percent1"),
        Measure("line_count", agg=lambda: F.count(F.lit(1)), display="Lines"),
        Measure("discount_sum", agg=lambda: F.sum("discount")),
        Measure("avg_discount", derive=lambda m: _exact_ratio(m["discount_sum"], m["line_count"]),
                uses=("discount_sum", "line_count"), display="Avg Discount", synonyms=("discount",), text="percent1"),
    ))


def metric_formatted_fields(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month and product type, asked for by the names that dashboard readers use and written as text."""
    return dashboard_metrics(_metrics(spark, root)).query(
        ["Order Month", "product type"], ["sales", "Orders", "Avg Order Value", "Profit Margin %", "Avg Discount"], text=True)


def _text_sql(num: str, den: str, places: int, before: str = "", after: str = "", scale: int = 1) -> str:
    """num / den * scale rounded half-up in whole numbers and written with thousands commas."""
    n, d = (f"CAST(CAST({x} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)" for x in (num, den))
    units = f"((abs({n}) * {2 * scale * 10 ** places} + abs({d})) // (2 * nullif(abs({d}), 0)))"
    return (f"CASE WHEN {n} < 0 AND {units} > 0 THEN '-' ELSE '' END || '{before}' || format('{{:,}}', CAST({units} // {10 ** places} AS BIGINT))"
            f" || '.' || lpad(CAST({units} % {10 ** places} AS VARCHAR), {places}, '0') || '{after}'")


METRIC_FORMATTED_FIELDS_SQL = "WITH " + SALES + """
SELECT strftime(date_trunc('month', order_ts), '%b %Y') AS order_month, category,
    """ + _text_sql("sum(net)", "1", 2, "$") + """ AS total_revenue, count(DISTINCT order_id) AS order_count,
    """ + _text_sql("sum(net)", "count(DISTINCT order_id)", 2, "$") + """ AS avg_order_value,
    """ + _text_sql("sum(net) - sum(cost)", "sum(net)", 1, "", "%", 100) + """ AS profit_margin,
    """ + _text_sql("sum(CAST(coalesce(discount_pct, 0.0) AS DECIMAL(18,6)))", "count(*)", 1, "", "%") + """ AS avg_discount
FROM sales GROUP BY date_trunc('month', order_ts), category"""


def extended_metrics(base: Metrics) -> Metrics:
    """A local definition adding measures built from the shared ones."""
    return base.extend(measures=[
        Measure("profit_per_order", derive=lambda m: _div(m["profit"], m["order_count"]),
                uses=("profit", "order_count"), fmt="ratio2"),
        Measure("revenue_per_customer", derive=lambda m: _div(m["revenue"], m["distinct_customers"]),
                uses=("revenue", "distinct_customers"), fmt="ratio2"),
        Measure("units_per_order", derive=lambda m: _div(m["units"], m["order_count"]),
                uses=("units", "order_count"), fmt="ratio2"),
    ])


def metric_extended_measures(spark: SparkSession, root: str) -> DataFrame:
    """Shared and derived per-order and per-customer measures by department."""
    return extended_metrics(_metrics(spark, root)).query(
        ["department"], ["revenue", "profit", "order_count", "profit_per_order", "revenue_per_customer",
                         "units_per_order"])


METRIC_EXTENDED_MEASURES_SQL = "WITH " + SALES + """
SELECT department, """ + sql_money("sum(net)") + """ AS revenue, """ + sql_money("sum(net) - sum(cost)") + """ AS profit,
    count(DISTINCT order_id) AS order_count,
    """ + sql_ratio("sum(net) - sum(cost)", "count(DISTINCT order_id)", 2) + """ AS profit_per_order,
    """ + sql_ratio("sum(net)", "count(DISTINCT customer_id)", 2) + """ AS revenue_per_customer,
    """ + sql_ratio("sum(quantity)", "count(DISTINCT order_id)", 2) + """ AS units_per_order
FROM sales GROUP BY department"""


def metric_b2b_filter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and customers by category under the named B2B filter."""
    return _metrics(spark, root).query(["category"], ["revenue", "order_count", "customers"], filters=["B2B"])


METRIC_B2B_FILTER_SQL = "WITH " + SALES + """
SELECT category, """ + sql_money("sum(net)") + """ AS revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customers
FROM sales WHERE segment = 'Corporate' GROUP BY category"""


def metric_join_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each dimension the metrics join to has a unique, non-null key."""
    t = Tables(spark, root)
    dims = [("customer", t.customer_profiles, "customer_id"), ("product", t.products, "product_id"),
            ("store", t.stores, "store_id")]
    return join_key_report(dims, t.order_lines.select("customer_id", "product_id", "store_id"))


def _key_sql(name: str, table: str, key: str) -> str:
    return f"""SELECT '{name}' AS join_name, count(*) AS key_rows, count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
    count(DISTINCT {key}) AS distinct_keys,
    (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) = 0
        AND count(*) FILTER (WHERE {key} IS NULL) = 0 AS is_unique,
    (SELECT count(DISTINCT {key}) FROM order_lines o WHERE {key} IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{key} = o.{key})) AS unmatched_fact_keys
FROM {table}"""


METRIC_JOIN_KEY_CHECK_SQL = "\nUNION ALL\n".join([
    _key_sql("customer", "customer_profiles", "customer_id"), _key_sql("product", "products", "product_id"),
    _key_sql("store", "stores", "store_id")])

