"""Column expressions: money rounding, canonical text, dates, JSON fields."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.dates import in_period, is_weekend, week_start
from tidewater.functions.money import half_up, money, net_revenue, ratio
from tidewater.functions.text import CHANNELS, REGIONS, bucket, canonical, differs


def test_money_rounds_half_up_on_exact_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.004999"),)],
                               "v decimal(18,6)")
    assert [r[0] for r in df.select(money("v")).collect()] == [1.01, -1.01, 2.0]


def test_half_up_and_ratio_guard_zero(spark):
    df = spark.createDataFrame([(2.5, 1.0, 0.0), (-2.5, 3.0, 2.0)], "x double, n double, d double")
    rows = df.select(half_up("x", 0).alias("h"), ratio("n", "d", 2).alias("r")).collect()
    assert [(r.h, r.r) for r in rows] == [(3.0, None), (-3.0, 1.5)]


def test_net_revenue_kinds_and_null_discount(spark):
    df = spark.createDataFrame([(3, 19.99, 10.0), (2, 5.0, None)], "q int, p double, d double")
    pct = [r[0] for r in df.select(net_revenue("q", "p", "d")).collect()]
    assert pct == [Decimal("53.973000"), Decimal("10.000000")]
    frac = df.select(net_revenue("q", "p", F.col("d") / 100, kind="fraction")).first()[0]
    assert frac == Decimal("53.973000")


def test_canonical_spelling_trims_and_folds_case(spark):
    df = spark.createDataFrame([(" europe",), ("NORTH AMERICA",), ("Mars",), (None,), ("middle east & africa ",)],
                               "r string")
    assert [r[0] for r in df.select(canonical("r", REGIONS)).collect()] == [
        "Europe", "North America", None, None, "Middle East & Africa"]
    ch = spark.createDataFrame([("in-store",), (" Mobile ",), ("shop",)], "c string")
    assert [r[0] for r in ch.select(canonical("c", CHANNELS)).collect()] == ["In-Store", "Mobile", None]


def test_bucket_and_null_logic(spark):
    df = spark.createDataFrame([(50.0, "a"), (100.0, None), (700.0, "b")], "v double, s string")
    out = df.select(bucket("v", [100, 500], ["Small", "Medium", "Large"]).alias("b"),
                    differs("s", "a").alias("d"), differs("s", "a", keep_nulls=True).alias("k")).collect()
    assert [(r.b, r.d, r.k) for r in out] == [("Small", False, False), ("Medium", None, True), ("Large", True, True)]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),)], "d date")
    rows = df.select(week_start("d").alias("w"), is_weekend("d").alias("we"),
                     in_period("d", "2025-01-01", "2025-01-05", closed=True).alias("p")).collect()
    assert [(r.w, r.we, r.p) for r in rows] == [(dt.date(2024, 12, 30), True, True), (dt.date(2025, 1, 6), False, False)]


def test_json_fields_by_exact_key(spark):
    # Made-up payloads for the test, including cut-off and non-object ones.
    rows = [('{"amount": "12.50", "Amount": 3, "quantity": 2, "currency": "usd"}',), ('{"amount": 7}',),
            ('{"amount": "abc", "quantity": 2.5}',), ('{"quantity": 1',), ("[1, 2]",), ("",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    obj = J.parse_object("p")
    out = df.select(obj.isNotNull().alias("ok"), J.number_field(obj, "amount").alias("a"),
                    J.int_field(obj, "quantity", "int").alias("q"),
                    F.upper(J.field(obj, "currency", "string")).alias("c")).collect()
    assert [(r.ok, r.a, r.q, r.c) for r in out] == [
        (True, 12.5, 2, "USD"), (True, 7.0, None, None), (True, None, None, None),
        (False, None, None, None), (False, None, None, None), (False, None, None, None), (False, None, None, None)]
