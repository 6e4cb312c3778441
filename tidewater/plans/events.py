"""App events with JSON payloads: typed silver events, quarantine, purchase totals.

The payload is parsed once per event into a VARIANT and every typed column
is read from that one parse. Fields are read by exact top-level key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.money import half_up
from tidewater.session import work_dir
from tidewater.sources.tables import Tables

SILVER_EVENT_COLUMNS = ["event_id", "event_type", "event_timestamp", "arrived_at", "parsed_ok", "product_id",
                        "product_name", "amount", "currency", "quantity", "page", "referrer", "duration_seconds",
                        "plan", "trial_days", "source"]


def event_type(col: str = "event_type") -> F.Column:
    """Trimmed, lower-cased, '-' made '_'."""
    return F.replace(F.lower(F.trim(col)), F.lit("-"), F.lit("_"))


def typed_events(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One typed row per input row; ``parsed_ok`` false and parsed columns null unless the payload is an object."""
    obj = J.parse_object("payload")
    cols = [
        "event_id", event_type().alias("event_type"), "event_timestamp", "arrived_at",
        obj.isNotNull().alias("parsed_ok"),
        J.int_field(obj, "product_id", "bigint").alias("product_id"),
        J.field(obj, "product_name", "string").alias("product_name"),
        J.number_field(obj, "amount").alias("amount"),
        F.upper(J.field(obj, "currency", "string")).alias("currency"),
        J.int_field(obj, "quantity", "int").alias("quantity"),
        J.field(obj, "page", "string").alias("page"),
        J.field(obj, "referrer", "string").alias("referrer"),
        J.int_field(obj, "duration_seconds", "int").alias("duration_seconds"),
        J.field(obj, "plan", "string").alias("plan"),
        J.int_field(obj, "trial_days", "int").alias("trial_days"),
        J.field(obj, "source", "string").alias("source"),
    ]
    if keep_payload:
        cols.append("payload")
    return raw.select(*cols)


def flatten_events(raw: DataFrame) -> DataFrame:
    """One typed row per event_id (repeats of an event are identical rows)."""
    return typed_events(raw.dropDuplicates(["event_id"]))


def write_silver_events(events: DataFrame, silver: str, quarantine: str) -> DataFrame:
    """Write typed events to ``silver`` and those not parsed to ``quarantine`` (with the raw payload)."""
    typed = typed_events(events, keep_payload=True)
    typed.filter(~F.col("parsed_ok")).select("event_id", "event_type", "event_timestamp", "arrived_at", "payload") \
        .write.mode("overwrite").parquet(quarantine)
    typed.select(*SILVER_EVENT_COLUMNS).write.mode("overwrite").parquet(silver)
    return events.sparkSession.read.parquet(silver)


def raw_events_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed silver events (one per event_id) with unparsed payloads quarantined; returns silver."""
    base = work_dir(spark, "silver_events")
    raw = Tables(spark, root).raw_events.dropDuplicates(["event_id"])
    return write_silver_events(raw, f"{base}/silver", f"{base}/quarantine")


def _duck_fields(src: str) -> str:
    def int_(k, t):
        return (f"CASE WHEN json_type(payload, '$.\"{k}\"') IN ('BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(payload, '$.\"{k}\"') AS {t}) END AS {k}")

    def str_(k):
        return (f"CASE WHEN json_type(payload, '$.\"{k}\"') = 'VARCHAR' "
                f"THEN json_extract_string(payload, '$.\"{k}\"') END AS {k}")
    amount = ("CASE WHEN json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
              "THEN CAST(json_extract(payload, '$.amount') AS DOUBLE) "
              "WHEN json_type(payload, '$.amount') = 'VARCHAR' "
              "AND regexp_full_match(trim(json_extract_string(payload, '$.amount')), "
              "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              "THEN CAST(trim(json_extract_string(payload, '$.amount')) AS DOUBLE) END AS amount")
    return f"""
WITH e AS (SELECT DISTINCT * FROM {src}),
p AS (SELECT event_id, replace(lower(trim(event_type)), '-', '_') AS event_type, event_timestamp, arrived_at,
        CASE WHEN coalesce(json_valid(payload), false) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS payload FROM e),
q AS (SELECT *, payload IS NOT NULL AS parsed_ok FROM p)
SELECT event_id, event_type, event_timestamp, arrived_at, parsed_ok, {int_('product_id', 'BIGINT')},
    {str_('product_name')}, {amount}, upper({str_('currency').replace(' AS currency', '')}) AS currency,
    {int_('quantity', 'INTEGER')}, {str_('page')}, {str_('referrer')}, {int_('duration_seconds', 'INTEGER')},
    {str_('plan')}, {int_('trial_days', 'INTEGER')}, {str_('source')}
FROM q"""


RAW_EVENTS_FLATTEN_SQL = _duck_fields("raw_events")


def purchase_totals(events: DataFrame) -> DataFrame:
    """Purchases with amount x quantity, from one parse of each payload."""
    typed = flatten_events(events).filter(F.col("event_type") == "purchase")
    total = half_up(F.col("amount") * F.col("quantity").cast("double"), 2)
    return typed.select("event_id", "event_timestamp", "product_id", "product_name", "currency", "amount",
                        "quantity", total.alias("line_total"))


def purchase_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase event's amount, quantity and amount x quantity."""
    return purchase_totals(Tables(spark, root).raw_events)


PURCHASE_LINE_TOTALS_SQL = """
SELECT event_id, event_timestamp, product_id, product_name, currency, amount, quantity,
    CAST(round(CAST(amount * quantity AS DECIMAL(38,12)), 2) AS DOUBLE) AS line_total
FROM (""" + RAW_EVENTS_FLATTEN_SQL + """) WHERE event_type = 'purchase'"""
