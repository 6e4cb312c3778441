"""Jobs that write: restarts add nothing, incremental equals full, rewrites keep rows, exports round-trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lines import T0, customers_df, line, lines_df, products_df
from tidewater.operators import upkeep
from tidewater.operators.snapshots import SnapshotTable, compact
from tidewater.plans.usage import load_partitioned
from tidewater.sources.sinks import export_result, read_export
from tidewater.sources.tables import AUDIT_LOG_SCHEMA
from tidewater.streaming import jobs


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tidewater-job-")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(spark, rows, folder, name):
    lines_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _summary_inputs(spark):
    later = T0 + dt.timedelta(days=10)
    early = [line(1, quantity=2), line(2, order_id=2), line(3, order_id=3, product_id=101),
             line(4, order_id=4, status="pending")]
    late = [line(2, order_id=2, status="returned", ingested_at=later),          # leaves the summary
            line(3, order_id=3, product_id=101, quantity=4, ingested_at=later),  # corrected quantity
            line(4, order_id=4, ingested_at=later),                             # now completed
            line(5, order_id=5, order_ts=T0 + dt.timedelta(days=1), ingested_at=later)]
    customers = customers_df(spark, [(10, "Ann", "Corporate", "europe")])
    products = products_df(spark, [(100, "Toys", "Home", 2.0), (101, "Sports", "Lifestyle", None)])
    return early, late, customers, products


def _audit_rows(spark, n_days=3):
    rows = []
    for d in range(n_days):
        for i in range(4):
            ts = dt.datetime(2025, 6, 1 + d, 9 + i)
            rows.append((f"r{d}-{i}", ts, ts.date(), (f"U{i % 2}@x.invalid ",), "getDashboard",
                         {"dashboard_id": "d1" if i < 3 else "d2"}, "10.0.0.1", "dashboards"))
    return spark.createDataFrame(rows, AUDIT_LOG_SCHEMA)


def test_streamed_view_counts_drop_redeliveries_across_files(spark):
    base = _scratch()
    audit = _audit_rows(spark)
    audit.filter("event_date < '2025-06-03'").coalesce(1).write.parquet(f"{base}/landing/f1")
    audit.filter("event_date >= '2025-06-02'").coalesce(1).write.parquet(f"{base}/landing/f2")  # repeats day 2
    jobs.stream_view_counts(spark, f"{base}/landing", f"{base}/counts", f"{base}/ckpt", max_files=1)
    got = {(r.event_date.day, r.dashboard_id): (r.view_count, r.unique_viewers)
           for r in jobs.current_view_counts(spark.read.parquet(f"{base}/counts")).collect()}
    assert got == {(d, "d1"): (3, 2) for d in (1, 2, 3)} | {(d, "d2"): (1, 1) for d in (1, 2, 3)}


def test_partitioned_audit_load_replaces_partitions(spark):
    target = f"{_scratch()}/audit"
    audit = _audit_rows(spark)
    load_partitioned(audit.unionByName(audit.limit(2)), target)
    reloaded = load_partitioned(audit.filter("event_date = '2025-06-02'"), target)
    assert reloaded.count() == 12
    parts = sorted(n for n in os.listdir(target.replace("file:", "")) if n.startswith("event_date="))
    assert parts == ["event_date=2025-06-01", "event_date=2025-06-02", "event_date=2025-06-03"]
    assert reloaded.filter("event_date = '2025-06-02'").inputFiles()


def _fragmented(spark, n_files=11):
    path = f"{_scratch()}/table"
    for i in range(n_files):
        rows = [line(i * 100 + k, order_id=i * 100 + k, order_ts=T0 + dt.timedelta(days=(i * 37 + k * 11) % 300))
                for k in range(30)]
        lines_df(spark, rows).coalesce(1).write.mode("append").parquet(path)
    return path


def test_compaction_keeps_rows_lowers_file_count_and_is_idempotent(spark):
    src = upkeep.read_table(spark, _fragmented(spark))
    health = upkeep.table_health(src).first()
    assert health.file_count == 11 and health.needs_compaction
    target_bytes = health.total_bytes // 3 + 1
    table = SnapshotTable(spark, f"{_scratch()}/table")
    assert table.version() == 0 and table.add(src) == 1
    done = compact(table, target_bytes)
    assert done == {"version": 2, "rewritten_files": 11, "written_files": 3}
    assert _same(table.read(), src) and _same(table.read(1), src)
    assert upkeep.table_health(table.read()).first().file_count == 3
    assert compact(table, target_bytes) == {"version": 2, "rewritten_files": 0, "written_files": 0}


def test_compaction_leaves_large_and_unmatched_files_alone(spark):
    src = upkeep.read_table(spark, _fragmented(spark))
    table = SnapshotTable(spark, f"{_scratch()}/table")
    table.add(src)
    size = max(r.bytes for r in table.files(1).collect())
    partial = compact(table, size * 100, F.col("order_id") < 300)
    assert partial == {"version": 2, "rewritten_files": 3, "written_files": 1}
    files = lambda v: {r.file for r in table.files(v).collect()}
    assert len(files(2) & files(1)) == 8 and len(files(2)) == 9 and _same(table.read(), src)
    # Files that reach half the target are not touched for the sake of new small ones.
    compact(table, size * 100)
    large = files(3)
    for k in range(2):
        src.limit(5).coalesce(1).write.parquet(extra := f"{_scratch()}/extra{k}")
        table.add(upkeep.read_table(spark, extra))
    total = sum(r.bytes for r in table.files().collect())
    assert compact(table, int(total * 0.9))["rewritten_files"] == 2
    assert large < files(None) and len(files(None)) == 2
    with pytest.raises(RuntimeError):
        table.publish(table.files(), 1)


def test_clustering_makes_a_quarter_filter_skip_files(spark):
    src = _fragmented(spark)
    df = upkeep.read_table(spark, src)
    lo, hi = dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1)

    def reads(frame):
        stats = upkeep.file_stats(frame, ["order_ts"])
        return stats.filter(upkeep.files_to_read(stats, "order_ts", lo, hi, False)).count()
    clustered = upkeep.cluster(spark, src, f"{_scratch()}/clustered", ["order_ts", "customer_id"], files=10)
    assert _same(clustered, df)
    assert reads(clustered) <= 3 < reads(df)


def test_export_round_trips_with_header_and_nulls(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), None, 1.5), (dt.date(2025, 1, 2), "Europe", None)],
                               "d date, region string, revenue double")
    base = _scratch()
    for sep in (",", "\t"):
        path = export_result(df, f"{base}/out{ord(sep)}", sep)
        header = next(f for f in os.listdir(path) if f.endswith(".csv"))
        with open(os.path.join(path, header)) as fh:
            assert fh.readline().strip().split(sep) == ["d", "region", "revenue"]
        assert _same(read_export(spark, path, df.schema, sep), df)


def test_profile_json_round_trip(spark, sf0001):
    from tidewater.plans.nested import profile_json_export
    p = spark.read.parquet(f"{sf0001}/customer_profiles.parquet")
    out = profile_json_export(spark, sf0001)
    back = out.select("customer_id",
                      F.from_json("address_json", p.schema["address"].dataType).alias("address"),
                      F.from_json("tags_json", p.schema["tags"].dataType).alias("tags"))
    assert _same(back, p.select("customer_id", "address", "tags"))
    assert out.filter(F.col("address_json").contains(": ") | F.col("address_json").contains('":null')).count() == 0


def test_skipping_report_counts_files_and_matching_rows(spark):
    from tidewater.plans.upkeep import skipping
    df = upkeep.read_table(spark, _fragmented(spark))
    out = {r.filter_name: r for r in skipping(df).collect()}
    assert set(out) == {"q3_2025", "guest"}
    assert all(r.files_total == 11 for r in out.values())
    q3 = df.filter((F.col("order_ts") >= dt.datetime(2025, 7, 1)) & (F.col("order_ts") < dt.datetime(2025, 10, 1)))
    assert out["q3_2025"].rows_matching == q3.count()
    assert out["guest"].rows_matching == df.count()          # every test line has customer 10
    assert out["guest"].skip_share == 0.0


def test_means_round_half_a_cent_up(spark):
    # Worked out by hand: 1040.715 per order, and 0.03 over 4 lines.
    from tidewater.functions.money import half_up, ratio
    df = spark.sql("SELECT CAST(2081.43 AS DECIMAL(18,6)) a, 2 b, CAST(0.03 AS DECIMAL(18,6)) c, 4 d, 1.005D e, 0 z")
    row = df.select(ratio("a", "b", 2), ratio("c", "d", 3), half_up("e", 2), ratio("a", "z", 2), ratio("c", "d", 1, 100.0)).first()
    assert tuple(row) == (1040.72, 0.008, 1.01, None, 0.8)


def test_events_landed_newest_first_all_arrive(spark, sf0001):
    base = _scratch()
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    for i, (low, high) in enumerate((("2025-01-01", "2030-01-01"), ("2024-01-01", "2025-01-01"), ("2000-01-01", "2024-01-01"))):
        raw.filter((F.col("arrived_at") >= F.lit(low)) & (F.col("arrived_at") < F.lit(high))).coalesce(1).write.parquet(f"{base}/landing/f{i}")
        jobs.stream_events_to_silver(spark, f"{base}/landing", f"{base}/silver", f"{base}/quarantine", f"{base}/ckpt")
    assert spark.read.parquet(f"{base}/silver").count() == raw.select("event_id").distinct().count()
