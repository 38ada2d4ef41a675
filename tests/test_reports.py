"""Aggregate reports against their SQL statements, and approximate ones
against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from runlog.plans import reports as P
from tests.conftest import assert_same

CASES = [
    ("flaky_commands", P.flaky_commands, P.FLAKY_COMMANDS_SQL),
    ("failure_frequency", P.failure_frequency, P.FAILURE_FREQUENCY_SQL),
    ("duration_by_command", P.duration_by_command, P.DURATION_BY_COMMAND_SQL),
    ("duration_trend", P.duration_trend, P.DURATION_TREND_SQL),
    ("daily_activity", P.daily_activity, P.DAILY_ACTIVITY_SQL),
    ("directory_activity", P.directory_activity, P.DIRECTORY_ACTIVITY_SQL),
    ("project_activity", P.project_activity, P.PROJECT_ACTIVITY_SQL),
    ("hourly_activity", P.hourly_activity, P.HOURLY_ACTIVITY_SQL),
    ("weekend_activity", P.weekend_activity, P.WEEKEND_ACTIVITY_SQL),
    ("program_usage", P.program_usage, P.PROGRAM_USAGE_SQL),
    ("command_breakdown", P.command_breakdown, P.COMMAND_BREAKDOWN_SQL),
    ("host_activity", P.host_activity, P.HOST_ACTIVITY_SQL),
    ("shared_commands", P.shared_commands, P.SHARED_COMMANDS_SQL),
    ("runs_by_ci_provider", P.runs_by_ci_provider, P.RUNS_BY_CI_PROVIDER_SQL),
    ("ci_workflow_health", P.ci_workflow_health, P.CI_WORKFLOW_HEALTH_SQL),
    ("slowest_commands", P.slowest_commands, P.SLOWEST_COMMANDS_SQL),
    ("slowing_builds", P.slowing_builds, P.SLOWING_BUILDS_SQL),
    ("store_stats", P.store_stats, P.STORE_STATS_SQL),
    ("peak_concurrency", P.peak_concurrency, P.PEAK_CONCURRENCY_SQL),
    ("build_breakages", P.build_breakages, P.BUILD_BREAKAGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def test_duration_percentiles_within_rank_bounds(spark, medium):
    got = {r["cmd"]: r for r in P.duration_percentiles(spark, medium).collect()}
    timed = (P._runs(spark, medium).filter(F.col("duration_ms").isNotNull())
             .groupBy("cmd").agg(F.sort_array(F.collect_list("duration_ms")).alias("d")))
    checked = 0
    for row in timed.collect():
        values = row["d"]
        n = len(values)
        if n < 20:
            assert row["cmd"] not in got
            continue
        r = got[row["cmd"]]
        assert r["runs"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert values[lo - 1] <= v <= values[hi - 1]
        checked += 1
    assert checked > 0


def test_daily_distinct_approx_close_to_exact(spark, medium):
    runs = P._runs(spark, medium)
    exact = {r["date"]: r for r in runs.groupBy("date").agg(
        F.count(F.lit(1)).alias("runs"), F.countDistinct("cmd").alias("c"),
        F.countDistinct("client_id").alias("k")).collect()}
    got = P.daily_distinct_approx(spark, medium).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["date"]]
        assert r["runs"] == e["runs"]
        for approx, true in ((r["approx_commands"], e["c"]), (r["approx_clients"], e["k"])):
            if true < 100:
                assert approx == true
            else:
                assert abs(approx - true) <= 0.05 * true


def test_duration_outliers_against_exact_bounds(spark, medium):
    """Every returned run exceeds its command's sketch limit, and the limit
    lies within one percent of rank of the exact 99th percentile."""
    runs = P._runs(spark, medium).filter(F.col("duration_ms").isNotNull())
    per_cmd = {r["cmd"]: sorted(r["d"]) for r in runs.groupBy("cmd")
               .agg(F.collect_list("duration_ms").alias("d")).collect()}
    got = P.duration_outliers(spark, medium).collect()
    assert got
    for r in got:
        values = per_cmd[r["cmd"]]
        n = len(values)
        lo = max(1, math.floor(0.98 * n))
        hi = min(n, math.ceil(1.0 * n))
        assert values[lo - 1] <= r["limit_ms"] <= values[hi - 1]
        assert r["duration_ms"] > r["limit_ms"]
    limits = {r["cmd"]: r["limit_ms"] for r in got}
    for cmd, limit in limits.items():
        assert sum(1 for v in per_cmd[cmd] if v > limit) == sum(1 for r in got if r["cmd"] == cmd)
