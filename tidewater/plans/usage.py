"""Usage analytics over the platform audit log, and its partitioned load.

Every report removes redelivered events (same request_id, identical rows)
after its date filter, so the shuffle that drops repeats carries only the
window's rows. Views are the actions getDashboard and getPublishedDashboard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import trailing_days, week_start
from tidewater.operators.relational import top_k
from tidewater.session import work_dir
from tidewater.sources.tables import AUDIT_LOG_SCHEMA, Tables

VIEW_ACTIONS = ("getDashboard", "getPublishedDashboard")
AS_OF = dt.date(2025, 12, 31)
AUDIT_COLUMNS = [f.name for f in AUDIT_LOG_SCHEMA.fields]


def audit_events(audit: DataFrame, window: Column | None = None) -> DataFrame:
    """Audit rows (optionally in a date window) with repeats removed, plus dashboard_id and clean email."""
    if window is not None:
        audit = audit.filter(window)
    return (audit.dropDuplicates(["request_id"])
            .withColumn("dashboard_id", F.col("request_params")["dashboard_id"])
            .withColumn("email", F.lower(F.trim(F.col("user_identity.email")))))


def _views(df: DataFrame) -> DataFrame:
    return df.filter(F.col("action_name").isin(*VIEW_ACTIONS))


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).audit_log


def view_counts(views: DataFrame) -> DataFrame:
    return (views.filter(F.col("dashboard_id").isNotNull()).groupBy("dashboard_id")
            .agg(F.count(F.lit(1)).alias("view_count"), F.count_distinct("email").alias("unique_viewers")))


def most_viewed_dashboards(spark: SparkSession, root: str, days: int = 30, k: int = 10,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """The ``k`` most viewed dashboards in the trailing window, with distinct viewers."""
    views = _views(audit_events(_audit(spark, root), trailing_days("event_date", days, as_of)))
    best = top_k(view_counts(views), [F.col("view_count").desc(), F.col("dashboard_id").asc()], k)
    w = Window.orderBy(F.col("view_count").desc(), F.col("dashboard_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "dashboard_id", "view_count", "unique_viewers")


_EVENTS = """ev AS (SELECT DISTINCT *, request_params['dashboard_id'] AS dashboard_id,
        lower(trim(user_identity.email)) AS email FROM audit_log),
views AS (SELECT * FROM ev WHERE action_name IN ('getDashboard', 'getPublishedDashboard'))"""

MOST_VIEWED_DASHBOARDS_SQL = "WITH " + _EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dashboard_id) AS INTEGER) AS rank, dashboard_id,
    count(*) AS view_count, count(DISTINCT email) AS unique_viewers
FROM views WHERE event_date >= DATE '2025-12-01' AND dashboard_id IS NOT NULL
GROUP BY dashboard_id ORDER BY count(*) DESC, dashboard_id LIMIT 10"""


def dashboard_creation_activity(spark: SparkSession, root: str, days: int = 7, as_of: dt.date = AS_OF) -> DataFrame:
    """Dashboards created per day and creator in the trailing window."""
    ev = audit_events(_audit(spark, root), trailing_days("event_date", days, as_of))
    return (ev.filter(F.col("action_name") == "createDashboard")
            .groupBy("event_date", F.col("email").alias("creator"))
            .agg(F.count(F.lit(1)).alias("dashboards_created")))


DASHBOARD_CREATION_ACTIVITY_SQL = "WITH " + _EVENTS + """
SELECT event_date, email AS creator, count(*) AS dashboards_created FROM ev
WHERE action_name = 'createDashboard' AND event_date >= DATE '2025-12-24' GROUP BY ALL"""


def dashboard_viewers(spark: SparkSession, root: str, days: int = 30, k: int = 50,
                      as_of: dt.date = AS_OF, dashboard_id: str | None = None) -> DataFrame:
    """Latest ``k`` views of one dashboard (by default the most viewed one) in the window."""
    views = _views(audit_events(_audit(spark, root), trailing_days("event_date", days, as_of)))
    views = views.filter(F.col("dashboard_id").isNotNull())
    if dashboard_id is None:
        top = top_k(view_counts(views), [F.col("view_count").desc(), F.col("dashboard_id").asc()], 1)
        chosen = views.join(F.broadcast(top.select("dashboard_id")), "dashboard_id", "left_semi")
    else:
        chosen = views.filter(F.col("dashboard_id") == dashboard_id)
    latest = top_k(chosen, [F.col("event_time").desc(), F.col("request_id").asc()], k)
    return latest.select("event_date", F.col("email").alias("viewer"), "action_name", "source_ip_address")


DASHBOARD_VIEWERS_SQL = "WITH " + _EVENTS + """,
w AS (SELECT * FROM views WHERE event_date >= DATE '2025-12-01' AND dashboard_id IS NOT NULL),
top AS (SELECT dashboard_id FROM w GROUP BY dashboard_id ORDER BY count(*) DESC, dashboard_id LIMIT 1)
SELECT event_date, email AS viewer, action_name, source_ip_address FROM w
WHERE dashboard_id = (SELECT dashboard_id FROM top) ORDER BY event_time DESC, request_id LIMIT 50"""


def embed_setting_activity(spark: SparkSession, root: str, prefix: str = "embed", days: int = 30, k: int = 20,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """The latest audit events whose setting name starts with ``prefix``."""
    ev = audit_events(_audit(spark, root), trailing_days("event_date", days, as_of))
    setting = F.col("request_params")["settingTypeName"]
    hits = ev.filter(F.lower(setting).startswith(prefix.lower()))
    latest = top_k(hits, [F.col("event_date").desc(), F.col("event_time").desc(), F.col("request_id").asc()], k)
    return latest.select(setting.alias("setting_type"), "source_ip_address", F.col("email").alias("user_email"),
                         "action_name", "event_date")


EMBED_SETTING_ACTIVITY_SQL = "WITH " + _EVENTS + """
SELECT request_params['settingTypeName'] AS setting_type, source_ip_address, email AS user_email, action_name,
    event_date FROM ev
WHERE event_date >= DATE '2025-12-01' AND starts_with(lower(request_params['settingTypeName']), 'embed')
ORDER BY event_date DESC, event_time DESC, request_id LIMIT 20"""


def usage_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Views, active viewers and dashboards viewed per day."""
    views = _views(audit_events(_audit(spark, root)))
    return (views.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("email").alias("active_users"),
                 F.count_distinct("dashboard_id").alias("dashboards_viewed")))


USAGE_DAILY_VIEWS_SQL = "WITH " + _EVENTS + """
SELECT event_date, count(*) AS views, count(DISTINCT email) AS active_users,
    count(DISTINCT dashboard_id) AS dashboards_viewed FROM views GROUP BY event_date"""


def usage_weekly_creations(spark: SparkSession, root: str) -> DataFrame:
    """Dashboards created and distinct creators per week."""
    ev = audit_events(_audit(spark, root)).filter(F.col("action_name") == "createDashboard")
    return (ev.groupBy(week_start("event_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("dashboards_created"), F.count_distinct("email").alias("creators")))


USAGE_WEEKLY_CREATIONS_SQL = "WITH " + _EVENTS + """
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(*) AS dashboards_created,
    count(DISTINCT email) AS creators FROM ev WHERE action_name = 'createDashboard' GROUP BY ALL"""


def load_partitioned(audit: DataFrame, target: str) -> DataFrame:
    """Write audit events partitioned by event_date, repeats removed.

    Dynamic partition overwrite replaces only the dates present in
    ``audit``, so reloading dates already loaded adds no duplicates. Rows
    are rebalanced by date before writing: small dates share a task, and a
    date too large for one is split over several.
    """
    spark = audit.sparkSession
    dedup = audit.dropDuplicates(["request_id"]).hint("rebalance", "event_date")
    (dedup.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(target))
    return spark.read.schema(AUDIT_LOG_SCHEMA).parquet(target).select(*AUDIT_COLUMNS)


def audit_log_partitioned_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the audit log partitioned by event date without repeats; returns the stored rows."""
    return load_partitioned(_audit(spark, root), f"{work_dir(spark, 'audit_partitioned')}/audit")

