"""Time-bound queries give the same answer whatever the session time zone."""

import pytest

from runlog.plans import diagnostics, feed, maintenance, outputs, reports, runs

QUERIES = [
    reports.hourly_activity, reports.weekend_activity, reports.slowest_commands,
    diagnostics.errors_vs_duration, feed.split_invocations, feed.store_outputs,
    maintenance.recover_orphans, maintenance.rotate_staging, maintenance.gc_blobs,
    runs.recent_invocations,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_answer_in_another_time_zone(spark, odd, query):
    base = sorted(map(repr, query(spark, odd).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(map(repr, query(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
