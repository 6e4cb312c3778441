"""Customer profiles over time, and sales by what was true when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import money
from tidewater.operators.relational import broadcast_if_small
from tidewater.plans import retail
from tidewater.plans.medallion import PROFILE_FIELDS, profile_events_from_changes, profile_events_from_target
from tidewater.plans.sql_common import CLEAN_LINES
from tidewater.plans.sql_common import money as sql_money
from tidewater.session import work_dir
from tidewater.sources.sinks import save_table
from tidewater.sources.tables import Tables


def profile_versions(customer_profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer with the time it was valid, [valid_from, valid_to).

    A change overwrites the fields it carries; a delete ends the customer until the next
    change. Only states that outlast their moment and differ from the one before start a version.
    """
    events = profile_events_from_target(customer_profiles).unionByName(profile_events_from_changes(changes))
    in_order = Window.partitionBy("customer_id").orderBy("changed_at", "update_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since_delete = (Window.partitionBy("customer_id", "_life").orderBy("changed_at", "update_id")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = (events.select("customer_id", "key.*", "is_delete",
                            *[F.when(~F.col("is_delete"), F.col(f)).alias(f) for f in PROFILE_FIELDS])
              .withColumn("_life", F.sum(F.col("is_delete").cast("int")).over(so_far))
              .select("customer_id", "changed_at", "update_id", F.struct(
                  "is_delete", *[F.last(f, ignorenulls=True).over(since_delete).alias(f) for f in PROFILE_FIELDS]).alias("state"))
              .withColumn("_next", F.lead("changed_at").over(in_order))
              .where("_next IS NULL OR changed_at IS NULL OR _next != changed_at"))
    starts = (states.withColumn("_before", F.lag("state").over(in_order))
              .where(~F.col("state").eqNullSafe(F.col("_before"))))
    return (starts.withColumn("valid_to", F.lead("changed_at").over(in_order)).where("NOT state.is_delete")
            .select("customer_id", F.col("changed_at").alias("valid_from"), "valid_to", *[f"state.{f}" for f in PROFILE_FIELDS])
            .select("customer_id", "valid_from", "valid_to", "email", "segment", "region", "loyalty_tier"))


def customer_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the full history of customer profiles."""
    t = Tables(spark, root)
    return save_table(profile_versions(t.customer_profiles, t.profile_updates), f"{work_dir(spark, 'profile_history')}/versions")


CUSTOMER_PROFILE_HISTORY_SQL = """
WITH ev AS (
    SELECT customer_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS update_id, false AS gone,
        email, segment, region, preferences.loyalty_tier AS loyalty_tier FROM customer_profiles
    UNION ALL
    SELECT DISTINCT customer_id, changed_at, update_id, upper(trim(op)) = 'DELETE', email, segment, region, loyalty_tier
    FROM profile_updates),
lives AS (SELECT *, count(*) FILTER (WHERE gone) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, update_id) AS life FROM ev),
filled AS (
    SELECT customer_id, changed_at, update_id, gone,
        CASE WHEN NOT gone THEN [
            last_value(CASE WHEN NOT gone THEN email END IGNORE NULLS) OVER w,
            last_value(CASE WHEN NOT gone THEN segment END IGNORE NULLS) OVER w,
            last_value(CASE WHEN NOT gone THEN region END IGNORE NULLS) OVER w,
            last_value(CASE WHEN NOT gone THEN loyalty_tier END IGNORE NULLS) OVER w] END AS v
    FROM lives WINDOW w AS (PARTITION BY customer_id, life ORDER BY changed_at NULLS FIRST, update_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
lasting AS (SELECT * FROM filled
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1),
starts AS (SELECT * FROM lasting
    WINDOW o AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER o = 1 OR v IS DISTINCT FROM lag(v) OVER o),
spans AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM starts)
SELECT customer_id, changed_at AS valid_from, valid_to, v[1] AS email, v[2] AS segment, v[3] AS region, v[4] AS loyalty_tier
FROM spans WHERE NOT gone"""


def segment_migration(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Completed lines by the customer's segment at the time of the order and the one held now.

    A customer's versions do not overlap, so each line meets at most one of them.
    """
    then = broadcast_if_small(versions.select(F.col("customer_id").alias("_id"), "valid_from", "valid_to",
                                              F.col("segment").alias("segment_at_order")))
    now = broadcast_if_small(versions.where("valid_to IS NULL").select("customer_id", F.col("segment").alias("segment_now")))
    held = ((F.col("customer_id") == F.col("_id"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("order_ts")))
            & (F.col("valid_to").isNull() | (F.col("order_ts") < F.col("valid_to"))))
    per_customer = (lines.select("customer_id", "order_ts", "net").join(then, held, "left")
                    .groupBy("customer_id", "segment_at_order").agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("net")))
    return (per_customer.join(now, "customer_id", "left").groupBy("segment_at_order", "segment_now")
            .agg(F.sum("n").alias("line_count"), F.count_distinct("customer_id").alias("customers"),
                 money(F.sum("net")).alias("revenue")))


def segment_migration_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue by segment at the order against segment now."""
    return segment_migration(retail.completed(retail.clean_lines(Tables(spark, root).order_lines)),
                             customer_profile_history(spark, root))


SEGMENT_MIGRATION_REVENUE_SQL = "WITH " + CLEAN_LINES + """,
versions AS (""" + CUSTOMER_PROFILE_HISTORY_SQL + """)
SELECT a.segment AS segment_at_order, b.segment AS segment_now, count(*) AS line_count,
    count(DISTINCT l.customer_id) AS customers, """ + sql_money("sum(l.net)") + """ AS revenue
FROM completed_lines l
LEFT JOIN versions a ON a.customer_id = l.customer_id AND coalesce(a.valid_from <= l.order_ts, true)
    AND coalesce(l.order_ts < a.valid_to, true)
LEFT JOIN versions b ON b.customer_id = l.customer_id AND b.valid_to IS NULL
GROUP BY ALL"""


def store_activity(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store with its lines, revenue, first and last order date and lines outside its opening period."""
    opening = broadcast_if_small(stores.select("store_id", "opened_on", "closed_on"))
    outside = (F.col("order_date") < F.col("opened_on")) | F.coalesce(F.col("order_date") > F.col("closed_on"), F.lit(False))
    sold = (lines.join(opening, "store_id").groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("net"), F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"), F.count_if(outside).alias("outside")))
    none = F.lit(0)
    return stores.join(sold, "store_id", "left").select(
        "store_id", "store_name", "territory", F.coalesce("n", none).cast("long").alias("line_count"),
        money(F.coalesce("net", none)).alias("revenue"), "first_order_date", "last_order_date",
        F.coalesce("outside", none).cast("long").alias("lines_outside"))


def store_activity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales of every store, with lines dated before it opened or after it closed."""
    t = Tables(spark, root)
    return store_activity(retail.completed(retail.clean_lines(t.order_lines)), t.stores)


STORE_ACTIVITY_AUDIT_SQL = "WITH " + CLEAN_LINES + """
SELECT s.store_id, s.store_name, s.territory, count(l.line_id) AS line_count,
    """ + sql_money("coalesce(sum(l.net), 0)") + """ AS revenue, min(l.order_date) AS first_order_date,
    max(l.order_date) AS last_order_date,
    count(*) FILTER (WHERE l.order_date < s.opened_on OR l.order_date > s.closed_on) AS lines_outside
FROM stores s LEFT JOIN completed_lines l USING (store_id) GROUP BY s.store_id, s.store_name, s.territory"""
