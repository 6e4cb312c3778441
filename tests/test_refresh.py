"""Reruns, late files and hand-made histories of the jobs that keep stored tables current."""

from __future__ import annotations

import datetime as dt

from tidewater.plans.history import profile_versions
from tidewater.sources.tables import PROFILE_UPDATES_SCHEMA

DAY = dt.datetime(2024, 1, 1, 12)


def _event(event_id, kind, payload):
    return (event_id, kind, DAY, DAY, payload)


def test_versions_skip_states_without_duration_or_difference(spark):
    profiles = spark.createDataFrame(
        [(1, "a@example.com", "Consumer", "Europe", ("gold",))],
        "customer_id long, email string, segment string, region string, preferences struct<loyalty_tier: string>")
    at = [DAY + dt.timedelta(days=n) for n in range(5)]
    row = lambda i, op, when, segment: (i, 1, op, when, when, segment, None, None, None)
    changes = spark.createDataFrame([
        row(1, "update", at[0], "Consumer"),
        row(2, "UPDATE", at[1], "Corporate"), row(3, "UPDATE", at[1], "Enterprise"),
        row(4, "delete", at[2], None), row(5, "UPSERT", at[3], "Consumer"), row(5, "UPSERT", at[3], "Consumer"),
    ], PROFILE_UPDATES_SCHEMA)
    got = profile_versions(profiles, changes).select("valid_from", "valid_to", "segment", "email").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0] or dt.datetime.min) == [
        (None, at[1], "Consumer", "a@example.com"), (at[1], at[2], "Enterprise", "a@example.com"), (at[3], None, "Consumer", None)]
