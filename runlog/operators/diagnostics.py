"""Stored diagnostics: filters, joins to their runs, and reports.

``diagnostics`` holds one row per compiler or linter message and per test
result parsed from captured output.  Re-extraction may store the same
message again under a new id; those rows count as rows unless a report says
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlog.operators.reports import count_if
from runlog.operators.runs import distinct_attempts, distinct_outputs, recency, under_directory
from runlog.functions.utc import utc_day_start

EVENT_LISTING = ["id", "invocation_id", "severity", "message", "ref_file", "ref_line", "date"]


def filter_events(diagnostics: DataFrame, severity: str | None = None,
                  client: str | None = None, host: str | None = None,
                  since=None, until=None, run_ids: DataFrame | None = None) -> DataFrame:
    """Diagnostics matching every given filter; dates are inclusive.

    ``run_ids`` is a DataFrame with an ``id`` column; None or an empty list
    of runs means no run filter.  Comparisons are exact.
    """
    out = diagnostics
    if severity is not None:
        out = out.filter(F.col("severity") == F.lit(severity))
    if client is not None:
        out = out.filter(F.col("client_id") == F.lit(client))
    if host is not None:
        out = out.filter(F.col("hostname") == F.lit(host))
    if since is not None:
        out = out.filter(F.col("date") >= F.lit(since))
    if until is not None:
        out = out.filter(F.col("date") <= F.lit(until))
    if run_ids is not None and not run_ids.isEmpty():
        out = out.join(run_ids.select(F.col("id").alias("invocation_id")), "invocation_id", "left_semi")
    return out


def count_events(diagnostics: DataFrame, **filters) -> DataFrame:
    """Matching diagnostics per severity (test results form the NULL row)."""
    return filter_events(diagnostics, **filters).groupBy("severity").agg(
        F.count(F.lit(1)).alias("events"))


def events_with_context(diagnostics: DataFrame, runs: DataFrame) -> DataFrame:
    """Each diagnostic of a known run with the run's command, time, directory and exit."""
    r = runs.select(F.col("id").alias("invocation_id"), "cmd", "timestamp", "cwd", "exit_code")
    return diagnostics.join(r, "invocation_id").select(
        "id", "invocation_id", "severity", "message", "ref_file", "ref_line", "ref_column",
        "error_code", "test_name", "status", "date", "cmd", "timestamp", "cwd", "exit_code")


def events_by_command(diagnostics: DataFrame, attempts: DataFrame, pattern: str) -> DataFrame:
    """Diagnostics of runs whose command contains ``pattern`` (literal, case-sensitive)."""
    # Rows with one id are copies, so the filter can reach the scan.
    runs = (distinct_attempts(attempts.filter(F.col("cmd").contains(pattern)))
            .select(F.col("id").alias("invocation_id"), "cmd", "timestamp"))
    return diagnostics.join(runs, "invocation_id").select(*EVENT_LISTING, "cmd", "timestamp")


def events_for_runs(diagnostics: DataFrame, runs: DataFrame, last: int = 10,
                    limit: int = 50) -> DataFrame:
    """Diagnostics of the ``last`` newest runs, in run order then id; at most ``limit``."""
    newest = runs.orderBy(*recency()).limit(last).select(
        F.col("id").alias("invocation_id"), F.col("timestamp").alias("_ts"))
    ev = diagnostics.join(newest, "invocation_id")
    order = [F.col("_ts").desc(), F.col("invocation_id").desc(), F.col("id").asc()]
    top = ev.orderBy(*order).limit(limit)
    return top.select(*EVENT_LISTING, F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("position"))


def error_rows(diagnostics: DataFrame, runs: DataFrame) -> DataFrame:
    """Diagnostics with severity ``error`` of known runs, with run date, command and duration."""
    r = runs.select(F.col("id").alias("invocation_id"), F.col("date").alias("run_date"),
                    "cmd", "timestamp", "duration_ms")
    return diagnostics.filter(F.col("severity") == "error").join(r, "invocation_id")


def error_frequency(diagnostics: DataFrame, runs: DataFrame, since, k: int = 10) -> DataFrame:
    """The ``k`` most common error messages since ``since``, with affected runs."""
    rows = error_rows(diagnostics, runs).filter(F.col("run_date") >= F.lit(since))
    agg = rows.groupBy("message").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.countDistinct("invocation_id").alias("affected_builds"))
    return agg.orderBy(F.col("occurrences").desc(), F.col("message").asc_nulls_last()).limit(k)


def errors_vs_duration(diagnostics: DataFrame, runs: DataFrame, prefix: str = "make") -> DataFrame:
    """Per day: mean run duration weighted by error rows, and distinct error messages."""
    rows = error_rows(diagnostics, runs).filter(F.col("cmd").startswith(prefix))
    return (rows.withColumn("day", utc_day_start(F.col("timestamp")))
            .groupBy("day").agg(F.avg("duration_ms").alias("avg_duration"),
                                F.countDistinct("message").alias("error_count")))


def file_error_heatmap(diagnostics: DataFrame, runs: DataFrame, since, k: int = 20) -> DataFrame:
    """Files with most errors since ``since``: errors, distinct lines, distinct days."""
    rows = error_rows(diagnostics, runs).filter(F.col("run_date") >= F.lit(since))
    agg = rows.groupBy("ref_file").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.countDistinct("ref_line").alias("affected_lines"),
        F.countDistinct("run_date").alias("days_with_errors"))
    return agg.orderBy(F.col("error_count").desc(), F.col("ref_file").asc_nulls_last()).limit(k)


def resolved_errors(diagnostics: DataFrame, runs: DataFrame, old_day, new_day) -> DataFrame:
    """Distinct (message, file, line) errors of ``old_day`` absent on ``new_day``.

    A NULL in a triple never equals anything, so such triples always count
    as resolved (an anti-join, not a set difference).
    """
    rows = error_rows(diagnostics, runs)
    key = ["message", "ref_file", "ref_line"]
    old = rows.filter(F.col("run_date") == F.lit(old_day)).select(*key).distinct()
    new = rows.filter(F.col("run_date") == F.lit(new_day)).select(*key).distinct()
    cond = [old[c] == new[c] for c in key]
    return old.join(new, cond, "left_anti")


def flaky_tests(diagnostics: DataFrame) -> DataFrame:
    """Tests that both passed and failed; copies of one result in one run count once."""
    rows = (diagnostics.filter((F.col("event_type") == "test_result")
                               & F.col("status").isin("passed", "failed"))
            .select("invocation_id", "test_name", "status").distinct())
    agg = rows.groupBy("test_name").agg(count_if(F.col("status") == "passed").alias("passes"),
                                        count_if(F.col("status") == "failed").alias("fails"))
    return (agg.filter((F.col("passes") > 0) & (F.col("fails") > 0))
            .withColumn("fail_rate", F.col("fails") / (F.col("passes") + F.col("fails"))))


def backfill_candidates(runs: DataFrame, outputs: DataFrame, diagnostics: DataFrame,
                        since, limit: int | None = 1000) -> DataFrame:
    """Runs since ``since`` with output but no diagnostics, newest first."""
    with_output = outputs.select(F.col("invocation_id").alias("id"))
    with_events = diagnostics.select(F.col("invocation_id").alias("id"))
    cand = (runs.filter(F.col("date") >= F.lit(since)).select("id", "timestamp")
            .join(with_output, "id", "left_semi").join(with_events, "id", "left_anti"))
    if limit is None:
        return cand
    top = cand.orderBy(*recency()).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*recency())).cast("int").alias("rank"),
                      "id", "timestamp")


def directory_children(attempts: DataFrame, outputs: DataFrame, diagnostics: DataFrame,
                       directory: str) -> DataFrame:
    """Outputs and diagnostics of runs started under ``directory``."""
    runs = under_directory(attempts, directory).select(F.col("id").alias("invocation_id"))
    outs = (distinct_outputs(outputs).join(runs, "invocation_id", "left_semi")
            .select(F.lit("output").alias("kind"), F.col("id").alias("child_id"),
                    "invocation_id", F.col("stream").alias("detail")))
    evs = (diagnostics.join(runs, "invocation_id", "left_semi")
           .select(F.lit("event").alias("kind"), F.col("id").alias("child_id"),
                   "invocation_id", F.col("severity").alias("detail")))
    return outs.unionByName(evs)


def days_before(day: dt.date, n: int) -> dt.date:
    return day - dt.timedelta(days=n)


def new_errors(diagnostics: DataFrame, runs: DataFrame, day, lookback_days: int = 7) -> DataFrame:
    """Distinct (message, file, line) errors of ``day`` not seen in the days before.

    The counterpart of :func:`resolved_errors`: what broke today.  Returns
    the triple with today's occurrences and affected runs.
    """
    rows = error_rows(diagnostics, runs)
    key = ["message", "ref_file", "ref_line"]
    start = days_before(day, lookback_days)
    # Aggregate today's rows per triple first, so a hot message reaches the
    # anti-join as one row, not as all of its occurrences.
    today = (rows.filter(F.col("run_date") == F.lit(day)).groupBy(*key)
             .agg(F.count(F.lit(1)).alias("occurrences"),
                  F.countDistinct("invocation_id").alias("affected_runs")))
    before = (rows.filter((F.col("run_date") >= F.lit(start)) & (F.col("run_date") < F.lit(day)))
              .select(*key).distinct())
    cond = [today[c].eqNullSafe(before[c]) for c in key]
    return today.join(before, cond, "left_anti")
