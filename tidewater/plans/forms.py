"""One revenue report from three forms of the same data: star tables, a view over them, and a stored wide table.

Reports on the wide table or the view add up amounts that are already rounded for each
line, so they may differ from the exact report by half a cent a line, and by no more.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import in_period
from tidewater.functions.money import money
from tidewater.plans import retail
from tidewater.plans.sql_common import SALES, money as sql_money
from tidewater.session import work_dir
from tidewater.sources.sinks import save_table
from tidewater.sources.tables import Tables

REPORT_KEYS = ["region", "category", "segment"]
FORMS = ("star", "view", "wide")
ROUNDING = Decimal("0.005")            # most that rounding one line's amount can change it


def flat_sales(order_lines: DataFrame, customer_profiles: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean line with its quarter, customer and product attributes and the amount rounded to cents."""
    lines = retail.with_product(retail.with_customer(retail.clean_lines(order_lines), customer_profiles), products, cols=("category",))
    amount = F.round(F.col("net").cast("decimal(38,6)"), 2).cast("decimal(18,2)")
    return lines.select("line_id", "order_id", "order_date", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                        *REPORT_KEYS, "status", "quantity", amount.alias("net_revenue"))


def compare_forms(star: DataFrame, view: DataFrame, wide: DataFrame) -> DataFrame:
    """Lines and revenue of each report group by each form, and whether the forms agree.

    Each form has the report keys and ``amount``, one row for each line. The forms are put
    together before they are added up, so groups that one of them lacks, and groups with
    null keys, are compared like all others.
    """
    rows = None
    for name, form in zip(FORMS, (star, view, wide), strict=True):
        sums = form.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
        sums = sums.withColumn("form", F.lit(name))
        rows = sums if rows is None else rows.unionByName(sums)
    of = lambda name, value: F.coalesce(F.sum(F.when(F.col("form") == name, F.col(value))), F.lit(0))
    both = rows.groupBy(*REPORT_KEYS).agg(*[of(n, "lines").alias(f"{n}_lines") for n in FORMS], *[of(n, "amount").alias(n) for n in FORMS])
    allowed = F.col("star_lines") * F.lit(ROUNDING)
    agrees = (F.col("star_lines") == F.col("view_lines")) & (F.col("star_lines") == F.col("wide_lines"))
    for name in ("view", "wide"):
        agrees = agrees & (F.abs(F.col(name) - F.col("star")) <= allowed)
    return both.select(*REPORT_KEYS, *[f"{n}_lines" for n in FORMS], *[money(n).alias(f"{n}_revenue") for n in FORMS], agrees.alias("agrees"))


def star_view_wide_check(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, view: str = "flat_sales") -> DataFrame:
    """Compare a quarter's revenue report from the star tables, from a live view and from the stored wide table.

    The wide table is stored by year and quarter, so the report reads one quarter's files.
    """
    t = Tables(spark, root)
    start = f"{year}-{3 * quarter - 2:02}-01"
    end = f"{year + quarter // 4}-{3 * quarter % 12 + 1:02}-01"
    star = retail.completed(retail.clean_lines(t.order_lines)).filter(in_period("order_ts", start, end, timestamp=True))
    star = retail.with_product(retail.with_customer(star, t.customer_profiles), t.products, cols=("category",))
    flat_sales(t.order_lines, t.customer_profiles, t.products).createOrReplaceTempView(view)
    save_table(spark.table(view), path := f"{work_dir(spark, 'flat_sales')}/wide", partition_by=["year", "quarter"])
    report = lambda table: (table.filter((F.col("year") == year) & (F.col("quarter") == quarter) & (F.col("status") == "completed"))
                            .select(*REPORT_KEYS, F.col("net_revenue").alias("amount")))
    return compare_forms(star.select(*REPORT_KEYS, F.col("net").alias("amount")), report(spark.table(view)), report(spark.read.parquet(path)))


STAR_VIEW_WIDE_CHECK_SQL = "WITH " + SALES + """
SELECT region, category, segment, count(*) AS star_lines, count(*) AS view_lines, count(*) AS wide_lines,
    """ + sql_money("sum(net)") + """ AS star_revenue, """ + sql_money("sum(round(net, 2))") + """ AS view_revenue,
    """ + sql_money("sum(round(net, 2))") + """ AS wide_revenue, true AS agrees
FROM sales WHERE order_ts >= TIMESTAMP '2024-07-01' AND order_ts < TIMESTAMP '2024-10-01'
GROUP BY ALL"""
