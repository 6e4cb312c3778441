"""Operators on hand-made frames: dedup, windows, metrics, entitlements, term matching, generation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lines import customers_df, line, lines_df, products_df, T0
from tidewater.operators import windows
from tidewater.operators.relational import layer_counts, pick_per_key
from tidewater.plans import dashboards, discovery, retail
from tidewater.plans.metric_reports import extended_metrics, sales_metrics
from tidewater.sources.generate import generate_sales


def test_clean_lines_take_latest_delivery_and_drop_zero_quantity(spark):
    later = T0 + dt.timedelta(days=3)
    df = lines_df(spark, [
        line(1, quantity=2), line(1, quantity=2),                                  # exact copy
        line(2, quantity=1), line(2, quantity=0, ingested_at=later),               # corrected to zero: dropped
        line(3, quantity=0), line(3, quantity=5, status=" Cancelled", ingested_at=later),
        line(4, quantity=-1)])
    got = {r.line_id: (r.quantity, r.status) for r in retail.clean_lines(df).collect()}
    assert got == {1: (2, "completed"), 3: (5, "cancelled")}


def test_pick_per_key_breaks_ties_on_second_key(spark):
    df = spark.createDataFrame([(1, 5, 10, "a"), (1, 5, 11, "b"), (1, 4, 99, "c"), (2, 1, 1, "d")],
                               "k int, ts int, id int, v string")
    got = {r.k: r.v for r in pick_per_key(df, ["k"], ["ts", "id"], ["v"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_rolling_average_uses_rows_not_days_and_short_early_frames(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 5, 9)]
    df = spark.createDataFrame([(d, "A", Decimal(v)) for d, v in zip(days, ["10", "20", "30", "40"])],
                               "d date, g string, v decimal(18,6)")
    out = windows.rolling_avg(df, "v", ["g"], "d", 3, name="r").orderBy("d").collect()
    assert [r.r for r in out] == [10.0, 15.0, 20.0, 30.0]


def test_period_growth_drops_first_and_zero_prior(spark):
    df = spark.createDataFrame([(1, Decimal("0")), (2, Decimal("100")), (3, Decimal("105")), (4, Decimal("80"))],
                               "w int, v decimal(18,6)").withColumn("g", F.lit("A"))
    out = windows.period_growth(df, "v", ["g"], "w").orderBy("w").collect()
    assert [(r.w, r.growth_pct, r.performance) for r in out] == [
        (3, 5.0, "Stable"), (4, -23.8, "Significant Decline")]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([(1, "A", 5), (1, "B", 5), (1, "C", 1)], "w int, r string, v int")
    assert sorted(r.r for r in windows.top_per_group(df, ["w"], "v", 1).collect()) == ["A", "B"]


def test_layer_counts_one_result(spark):
    a = spark.range(5)
    out = layer_counts({"x": a, "y": a.filter("id > 2")}).orderBy("layer_order").collect()
    assert [(r.layer, r.row_count) for r in out] == [("x", 5), ("y", 2)]


def _metric_fixture(spark):
    lines = lines_df(spark, [
        line(1, order_id=1, customer_id=10, product_id=100, quantity=2, unit_price=50.0),
        line(2, order_id=1, customer_id=10, product_id=101, quantity=1, unit_price=20.0),
        line(3, order_id=2, customer_id=11, product_id=100, quantity=1, unit_price=50.0, discount_pct=10.0),
        line(4, order_id=3, customer_id=99, product_id=999, quantity=1, unit_price=10.0)])  # unknown keys
    customers = customers_df(spark, [(10, "Ann", "Corporate", " europe"), (11, "Bo", "Consumer", "ASIA PACIFIC")])
    products = products_df(spark, [(100, "Toys", "Home", 20.0), (101, "Sports", "Lifestyle", None)])
    return sales_metrics(lines, customers, products)


def test_metric_measures_at_any_grouping(spark):
    m = _metric_fixture(spark)
    total = m.query([], ["revenue", "profit", "order_count", "avg_order_value", "margin_pct"]).first()
    assert (total.revenue, total.profit, total.order_count, total.avg_order_value) == (175.0, 115.0, 3, 58.33)
    assert total.margin_pct == 65.7
    by_region = {r.region: (r.revenue, r.order_count) for r in m.query(["region"], ["revenue", "order_count"]).collect()}
    assert by_region == {"Europe": (120.0, 1), "Asia Pacific": (45.0, 1), None: (10.0, 1)}


def test_metric_query_joins_only_what_it_needs(spark):
    m = _metric_fixture(spark)
    plan = m.query(["channel"], ["revenue"])._jdf.queryExecution().optimizedPlan().toString()
    assert "segment" not in plan and "unit_cost" not in plan
    plan2 = m.query(["region"], ["profit"])._jdf.queryExecution().optimizedPlan().toString()
    assert "segment" in plan2 or "region" in plan2
    assert "unit_cost" in plan2


def test_named_filter_and_extended_measures(spark):
    m = _metric_fixture(spark)
    b2b = m.query(["category"], ["revenue", "customers"], filters=["B2B"]).collect()
    assert {r.category: (r.revenue, r.customers) for r in b2b} == {"Toys": (100.0, 1), "Sports": (20.0, 1)}
    ext = extended_metrics(m).query([], ["profit_per_order", "units_per_order"]).first()
    assert (ext.profit_per_order, ext.units_per_order) == (38.33, 1.67)


def test_entitlements_wildcards_and_no_duplicates(spark):
    data = spark.createDataFrame([(1, "Europe", "Corporate"), (2, "Europe", "Consumer"), (3, None, "Consumer"),
                                  (4, "Asia Pacific", None)], "line_id int, region string, segment string")
    # Made-up grant rows for the test.
    grants = spark.createDataFrame([("v1@x.invalid", "a", " EUROPE ", None), ("v1@x.invalid", "a", None, "Consumer"),
                                    ("v2@x.invalid", "b", None, None)],
                                   "viewer_email string, audience string, region string, segment string")
    seen = sorted(r.line_id for r in dashboards.rows_for(data, grants, " V1@x.invalid").collect())
    assert seen == [1, 2, 3]
    everyone = sorted(r.line_id for r in dashboards.rows_for(data, grants, "v2@x.invalid").collect())
    assert everyone == [1, 2, 3, 4]


def test_apply_filters_and_null(spark):
    df = spark.createDataFrame([("Europe", "Online"), (None, "Online"), ("Europe", "Partner")], "region string, channel string")
    out = dashboards.apply_filters(df, {"region": ["Europe"]}, {"channel": ["Online", "Mobile"]})
    assert out.count() == 1


def test_match_terms_exact_synonym_fuzzy_none(spark):
    dictionary = spark.createDataFrame([("t.category", "Electronics", 3), ("t.category", "Home & Garden", 2),
                                        ("t.segment", "Corporate", 5), ("t.region", "Europe", 1),
                                        ("t.region", "europe", 1)], "column_name string, value string, occurrences long")
    out = discovery.match_terms(spark, ["electronic", "Home and Garden", "b2b", " EUROPE", "zzqx"], dictionary,
                                {"b2b": "Corporate"})
    got = {r.term: (r.method, r.matched_value, r.distance) for r in out.collect()}
    assert got == {"electronic": ("fuzzy", "Electronics", 1), "Home and Garden": ("fuzzy", "Home & Garden", 3),
                   "b2b": ("synonym", "Corporate", 0), " EUROPE": ("exact", "Europe", 0),
                   "zzqx": ("none", None, None)}


def test_generated_sales_repeatable_for_seed(spark):
    a = generate_sales(spark, 500, seed=7, partitions=3)
    b = generate_sales(spark, 500, seed=7, partitions=5)
    assert a.count() == 500 and a.exceptAll(b).count() == 0
    assert generate_sales(spark, 500, seed=8).exceptAll(a).count() > 0


def test_metric_query_by_display_name_and_formatted(spark):
    m = _metric_fixture(spark)
    out = m.query(["Region"], ["Revenue", "margin_pct"], formatted=True)
    assert out.columns == ["Region", "Revenue", "margin_pct"]
    europe = out.filter("Region = 'Europe'").first()
    assert (europe["Revenue"], europe["margin_pct"]) == ("$120.00", "66.7%")


def test_hot_key_split_join_equals_plain_join(spark):
    from tidewater.operators.relational import hot_key_join, hot_keys
    # Customer 10 holds most lines, like a guest account; 77 is unknown to the dimension.
    rows = [line(i, order_id=i, customer_id=10) for i in range(1, 60)]
    rows += [line(100 + i, order_id=100 + i, customer_id=11 + i % 5) for i in range(20)]
    rows += [line(200, order_id=200, customer_id=77)]
    lines = retail.clean_lines(lines_df(spark, rows))
    customers = customers_df(spark, [(10, "Guest", "Consumer", "Europe")] +
                             [(11 + k, f"C{k}", "Corporate", "Asia Pacific") for k in range(5)])
    assert [r.customer_id for r in hot_keys(lines, "customer_id", min_share=0.3).collect()] == [10]
    plain = retail.with_customer(lines, customers)
    split = retail.with_customer(lines, customers, cap=0)
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()
    assert plain.count() == split.count() == 80
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    direct = hot_key_join(lines, retail.customer_dim(customers).select("customer_id", "region"), "customer_id",
                          "inner", min_share=0.3)
    assert direct.count() == 79
