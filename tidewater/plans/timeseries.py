"""Daily and weekly revenue series per region and the window reports over them.

The series are built once by aggregating completed clean lines (exact
sums); the windows then run over at most one row per region and day, so
each window partition stays small however large the line table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import in_period, week_start
from tidewater.functions.money import money, ratio
from tidewater.operators import windows
from tidewater.plans import retail
from tidewater.plans.sql_common import CLEAN_LINES, half_up as sql_half_up, money as sql_money, ratio as sql_ratio
from tidewater.sources.tables import Tables


def _completed_with_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retail.with_customer(retail.completed(retail.clean_lines(t.order_lines)), t.customer_profiles,
                                cols=("region",))


def daily_series(lines: DataFrame) -> DataFrame:
    """Per (order_date, region): distinct orders and exact revenue; days without lines are absent."""
    return (lines.groupBy("order_date", "region")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("rev")))


def weekly_series(lines: DataFrame) -> DataFrame:
    """Per (week_start, region): exact revenue; weeks without lines are absent."""
    return lines.groupBy(week_start("order_date").alias("week_start"), "region").agg(F.sum("net").alias("rev"))


def daily_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily completed revenue and order count per region."""
    return (daily_series(_completed_with_region(spark, root))
            .select("order_date", "region", "order_count", money("rev").alias("revenue")))


_DAILY = "WITH " + CLEAN_LINES + """,
d AS (SELECT order_date, c.region, count(DISTINCT order_id) AS order_count, sum(net) AS rev
      FROM completed_lines LEFT JOIN customers c USING (customer_id) GROUP BY ALL)"""

_WEEKLY = "WITH " + CLEAN_LINES + """,
wk AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, c.region, sum(net) AS rev
       FROM completed_lines LEFT JOIN customers c USING (customer_id) GROUP BY ALL)"""

DAILY_REGION_REVENUE_SQL = _DAILY + """
SELECT order_date, region, order_count, """ + sql_money("rev") + """ AS revenue FROM d"""


def rolling_7_day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row moving average of daily revenue per region."""
    daily = daily_series(_completed_with_region(spark, root))
    out = windows.rolling_avg(daily, "rev", ["region"], "order_date", 7, name="rolling_avg_7")
    return out.select("order_date", "region", money("rev").alias("revenue"), "rolling_avg_7")


ROLLING_7_DAY_REVENUE_SQL = _DAILY + """
SELECT order_date, region, """ + sql_money("rev") + """ AS revenue,
    """ + sql_ratio("sum(rev) OVER w", "count(*) OVER w", 2) + """ AS rolling_avg_7
FROM d WINDOW w AS (PARTITION BY region ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def running_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative completed revenue per region by day."""
    daily = daily_series(_completed_with_region(spark, root))
    out = windows.running_total(daily, "rev", ["region"], "order_date", name="running")
    return out.select("order_date", "region", money("rev").alias("revenue"), money("running").alias("running_revenue"))


RUNNING_TOTAL_REVENUE_SQL = _DAILY + """
SELECT order_date, region, """ + sql_money("rev") + """ AS revenue,
    """ + sql_money("sum(rev) OVER (PARTITION BY region ORDER BY order_date ROWS UNBOUNDED PRECEDING)") + """ AS running_revenue
FROM d"""


def revenue_vs_region_average(spark: SparkSession, root: str, start: str = "2025-01-01",
                              end: str = "2025-03-31") -> DataFrame:
    """Each day's revenue in a closed period beside its region's mean daily revenue there."""
    daily = daily_series(_completed_with_region(spark, root)).filter(in_period("order_date", start, end, closed=True))
    out = windows.vs_group_avg(daily, "rev", ["region"], avg_name="region_avg", diff_name="vs_average")
    return out.select("order_date", "region", money("rev").alias("revenue"), "region_avg", "vs_average")


REVENUE_VS_REGION_AVERAGE_SQL = _DAILY + """,
p AS (SELECT *, CAST(sum(rev) OVER (PARTITION BY region) AS DOUBLE) / count(*) OVER (PARTITION BY region) AS m
      FROM d WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
SELECT order_date, region, """ + sql_money("rev") + """ AS revenue, """ + sql_half_up("m", 2) + """ AS region_avg,
    """ + sql_half_up("(CAST(rev AS DOUBLE) - m)", 2) + """ AS vs_average FROM p"""


def prior_week_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Weekly completed revenue per region beside the previous weekly row's value."""
    weekly = weekly_series(_completed_with_region(spark, root))
    out = windows.prior_period(weekly, "rev", ["region"], "week_start", name="prior")
    return out.select("week_start", "region", money("rev").alias("revenue"), money("prior").alias("prior_week_revenue"))


PRIOR_WEEK_REVENUE_SQL = _WEEKLY + """
SELECT week_start, region, """ + sql_money("rev") + """ AS revenue,
    """ + sql_money("lag(rev) OVER (PARTITION BY region ORDER BY week_start)") + """ AS prior_week_revenue FROM wk"""


def weekly_growth_class(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week growth per region and its class."""
    weekly = weekly_series(_completed_with_region(spark, root))
    out = windows.period_growth(weekly, "rev", ["region"], "week_start")
    return out.select("week_start", "region", money("rev", 0).alias("weekly_revenue"),
                      money("__prior", 0).alias("prior_week"), "growth_pct", "performance")


WEEKLY_GROWTH_CLASS_SQL = _WEEKLY + """,
g AS (SELECT *, lag(rev) OVER (PARTITION BY region ORDER BY week_start) AS prior FROM wk),
h AS (SELECT *, """ + sql_ratio("rev - prior", "prior", 1, 100.0) + """ AS growth_pct FROM g
      WHERE prior IS NOT NULL AND prior <> 0)
SELECT week_start, region, """ + sql_money("rev", 0) + """ AS weekly_revenue, """ + sql_money("prior", 0) + """ AS prior_week,
    growth_pct, CASE WHEN growth_pct >= 10 THEN 'Strong Growth' WHEN growth_pct >= 0 THEN 'Stable'
                     WHEN growth_pct >= -10 THEN 'Slight Decline' ELSE 'Significant Decline' END AS performance
FROM h"""


def spike_days(spark: SparkSession, root: str, factor: float = 1.5, k: int = 10) -> DataFrame:
    """The ``k`` region-days whose revenue most exceeds ``factor`` times the region's daily mean."""
    daily = daily_series(_completed_with_region(spark, root))
    out = windows.spike_days(daily, "rev", ["region"], factor, k,
                             tiebreak=[F.col("order_date").asc(), F.col("region").asc_nulls_last()])
    return out.select("order_date", "region", money("rev").alias("revenue"),
                      F.col("group_avg").alias("region_avg"), "vs_average")


SPIKE_DAYS_SQL = _DAILY + """,
p AS (SELECT *, sum(rev) OVER (PARTITION BY region) AS s, count(*) OVER (PARTITION BY region) AS n FROM d),
q AS (SELECT *, CAST(s AS DOUBLE) / n AS m FROM p WHERE rev * n > 1.5 * s)
SELECT order_date, region, """ + sql_money("rev") + """ AS revenue, """ + sql_half_up("m", 2) + """ AS region_avg,
    """ + sql_half_up("(CAST(rev AS DOUBLE) - m)", 2) + """ AS vs_average
FROM q ORDER BY CAST(rev AS DOUBLE) - m DESC, order_date, region NULLS LAST LIMIT 10"""


def top_region_per_week(spark: SparkSession, root: str) -> DataFrame:
    """For each week, the region(s) with the highest completed revenue."""
    weekly = weekly_series(_completed_with_region(spark, root).filter(F.col("region").isNotNull()))
    best = windows.top_per_group(weekly, ["week_start"], "rev", 1)
    return best.select("week_start", "region", money("rev").alias("revenue"))


TOP_REGION_PER_WEEK_SQL = _WEEKLY + """,
r AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY rev DESC) AS rk FROM wk WHERE region IS NOT NULL)
SELECT week_start, region, """ + sql_money("rev") + """ AS revenue FROM r WHERE rk = 1"""


def order_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar day from the first to the last order date of the feed, with its calendar parts.

    The span comes from one aggregate over the feed; the days are generated
    on the executors by exploding a date sequence.
    """
    from tidewater.sources.generate import date_dimension
    span = Tables(spark, root).order_lines.agg(F.min("order_ts").alias("lo"), F.max("order_ts").alias("hi")).first()
    return date_dimension(spark, span["lo"].date(), span["hi"].date())


ORDER_CALENDAR_SQL = """
SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, strftime(d, '%B') AS month_name,
    strftime(d, '%A') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT CAST(unnest(generate_series(CAST(min(order_ts) AS DATE), CAST(max(order_ts) AS DATE),
                                          INTERVAL 1 DAY)) AS DATE) AS d FROM order_lines)"""


def rolling_7_calendar_day_revenue(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per region and day with sales: revenue over the ``days`` calendar days ending that day, and its daily mean.

    Days without sales count as zero, so the mean divides by the calendar
    days in the frame (fewer at the start of a region's series). A range
    frame over day numbers does this without materialising the empty days.
    """
    daily = daily_series(_completed_with_region(spark, root)).withColumn("day_no", F.unix_date("order_date"))
    w = Window.partitionBy("region").orderBy("day_no")
    frame = w.rangeBetween(1 - days, 0)
    first_day = F.min("day_no").over(Window.partitionBy("region"))
    span = F.least(F.lit(days), F.col("day_no") - first_day + 1)
    out = daily.withColumn("window_rev", F.sum("rev").over(frame)).withColumn("span", span)
    return out.select("order_date", "region", money("rev").alias("revenue"),
                      money("window_rev").alias(f"revenue_{days}d"),
                      ratio("window_rev", "span", 2).alias(f"avg_daily_{days}d"))


ROLLING_7_CALENDAR_DAY_REVENUE_SQL = _DAILY + """,
n AS (SELECT *, CAST(order_date - DATE '1970-01-01' AS BIGINT) AS day_no FROM d)
SELECT order_date, region, """ + sql_money("rev") + """ AS revenue,
    """ + sql_money("sum(rev) OVER w") + """ AS revenue_7d,
    """ + sql_ratio("sum(rev) OVER w", "least(7, day_no - min(day_no) OVER (PARTITION BY region) + 1)", 2) + """ AS avg_daily_7d
FROM n WINDOW w AS (PARTITION BY region ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"""
