"""Named queries over stored diagnostics.

Each function takes ``(spark, path)`` for a snapshot folder; ``*_SQL``
constants state the same result in SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.operators import diagnostics as D
from runlog.plans.params import today
from runlog.plans.runs import INVOCATIONS_SQL
from runlog.sources.tables import load_tables

CI_CLIENT = "ci@runner-pool"
WEEK_START = dt.date(2024, 3, 1)
WEEK_END = dt.date(2024, 3, 7)


def filter_events(spark: SparkSession, path: str) -> DataFrame:
    """Errors of the CI client in the first week of March."""
    d = load_tables(spark, path).diagnostics
    return D.filter_events(d, severity="error", client=CI_CLIENT, since=WEEK_START,
                           until=WEEK_END).select(*D.EVENT_LISTING)


FILTER_EVENTS_SQL = """
SELECT id, invocation_id, severity, message, ref_file, ref_line, date FROM diagnostics
WHERE severity = 'error' AND client_id = 'ci@runner-pool'
  AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'"""


def count_events(spark: SparkSession, path: str) -> DataFrame:
    """Diagnostics of the CI client in the first week of March, per severity."""
    d = load_tables(spark, path).diagnostics
    return D.count_events(d, client=CI_CLIENT, since=WEEK_START, until=WEEK_END)


COUNT_EVENTS_SQL = """
SELECT severity, count(*) AS events FROM diagnostics
WHERE client_id = 'ci@runner-pool' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
GROUP BY severity"""


def events_with_context(spark: SparkSession, path: str) -> DataFrame:
    """Each stored diagnostic with its run's command, time, directory and exit code."""
    t = load_tables(spark, path)
    return D.events_with_context(t.diagnostics, t.runs)


EVENTS_WITH_CONTEXT_SQL = INVOCATIONS_SQL + """
SELECT d.id, d.invocation_id, d.severity, d.message, d.ref_file, d.ref_line, d.ref_column,
       d.error_code, d.test_name, d.status, d.date, i.cmd, i.timestamp, i.cwd, i.exit_code
FROM diagnostics d JOIN invocations i ON i.id = d.invocation_id"""


def events_by_command(spark: SparkSession, path: str, pattern: str = "pytest") -> DataFrame:
    """Diagnostics of runs whose command contains a pattern."""
    t = load_tables(spark, path)
    return D.events_by_command(t.diagnostics, t.attempts, pattern)


EVENTS_BY_COMMAND_SQL = """
WITH a AS (SELECT DISTINCT ON (id) id, cmd, timestamp FROM attempts)
SELECT d.id, d.invocation_id, d.severity, d.message, d.ref_file, d.ref_line, d.date, a.cmd, a.timestamp
FROM diagnostics d JOIN a ON a.id = d.invocation_id WHERE contains(a.cmd, 'pytest')"""


def events_for_runs(spark: SparkSession, path: str) -> DataFrame:
    """Diagnostics of the ten newest runs, at most fifty."""
    t = load_tables(spark, path)
    return D.events_for_runs(t.diagnostics, t.runs, 10, 50)


EVENTS_FOR_RUNS_SQL = INVOCATIONS_SQL + """,
r AS (SELECT id, timestamp FROM invocations ORDER BY timestamp DESC, id DESC LIMIT 10)
SELECT d.id, d.invocation_id, d.severity, d.message, d.ref_file, d.ref_line, d.date,
       CAST(row_number() OVER (ORDER BY r.timestamp DESC, r.id DESC, d.id ASC) AS INTEGER) AS position
FROM diagnostics d JOIN r ON r.id = d.invocation_id
ORDER BY position LIMIT 50"""


def backfill_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Runs of the last 30 days with output but no diagnostics; newest 1000."""
    t = load_tables(spark, path)
    since = today(spark) - dt.timedelta(days=30)
    runs = t.runs_where(dates=F.col("date") >= F.lit(since))
    return D.backfill_candidates(runs, t.outputs, t.diagnostics, since, 1000)


BACKFILL_CANDIDATES_SQL = INVOCATIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank, id, timestamp
FROM invocations
WHERE date >= DATE '2024-03-01' AND id IN (SELECT invocation_id FROM outputs)
  AND id NOT IN (SELECT invocation_id FROM diagnostics)
ORDER BY timestamp DESC, id DESC LIMIT 1000"""


def _since_30(spark):
    return today(spark) - dt.timedelta(days=30)


def error_frequency(spark: SparkSession, path: str) -> DataFrame:
    """The ten most common error messages of the last 30 days."""
    t = load_tables(spark, path)
    runs = t.runs_where(dates=F.col("date") >= F.lit(_since_30(spark)))
    return D.error_frequency(t.diagnostics, runs, _since_30(spark), 10)


ERROR_ROWS_SQL = INVOCATIONS_SQL + """,
er AS (SELECT d.*, i.date AS run_date, i.cmd, i.timestamp, i.duration_ms
       FROM diagnostics d JOIN invocations i ON i.id = d.invocation_id WHERE d.severity = 'error')
"""

ERROR_FREQUENCY_SQL = ERROR_ROWS_SQL + """
SELECT message, count(*) AS occurrences, count(DISTINCT invocation_id) AS affected_builds
FROM er WHERE run_date >= DATE '2024-03-01' GROUP BY message
ORDER BY occurrences DESC, message ASC LIMIT 10"""


def errors_vs_duration(spark: SparkSession, path: str) -> DataFrame:
    """Per day: mean duration of make runs weighted by errors, distinct messages."""
    t = load_tables(spark, path)
    return D.errors_vs_duration(t.diagnostics, t.runs_where(where=F.col("cmd").startswith("make")), "make")


ERRORS_VS_DURATION_SQL = ERROR_ROWS_SQL + """
SELECT date_trunc('day', timestamp) AS day, avg(duration_ms) AS avg_duration,
       count(DISTINCT message) AS error_count
FROM er WHERE starts_with(cmd, 'make') GROUP BY 1"""


def file_error_heatmap(spark: SparkSession, path: str) -> DataFrame:
    """Source files with the most errors in the last 30 days."""
    t = load_tables(spark, path)
    runs = t.runs_where(dates=F.col("date") >= F.lit(_since_30(spark)))
    return D.file_error_heatmap(t.diagnostics, runs, _since_30(spark), 20)


FILE_ERROR_HEATMAP_SQL = ERROR_ROWS_SQL + """
SELECT ref_file, count(*) AS error_count, count(DISTINCT ref_line) AS affected_lines,
       count(DISTINCT run_date) AS days_with_errors
FROM er WHERE run_date >= DATE '2024-03-01' GROUP BY ref_file
ORDER BY error_count DESC, ref_file ASC NULLS LAST LIMIT 20"""


def resolved_errors(spark: SparkSession, path: str) -> DataFrame:
    """Errors seen seven days ago that no longer appear today."""
    t = load_tables(spark, path)
    day = today(spark)
    old = day - dt.timedelta(days=7)
    runs = t.runs_where(dates=F.col("date").isin(old, day))
    return D.resolved_errors(t.diagnostics, runs, old, day)


RESOLVED_ERRORS_SQL = ERROR_ROWS_SQL + """
SELECT DISTINCT o.message, o.ref_file, o.ref_line FROM er o
WHERE o.run_date = DATE '2024-03-24' AND NOT EXISTS (
  SELECT 1 FROM er n WHERE n.run_date = DATE '2024-03-31'
    AND n.message = o.message AND n.ref_file = o.ref_file AND n.ref_line = o.ref_line)"""


def flaky_tests(spark: SparkSession, path: str) -> DataFrame:
    """Individual tests that both passed and failed, with their failure rate."""
    return D.flaky_tests(load_tables(spark, path).diagnostics)


FLAKY_TESTS_SQL = """
WITH r AS (SELECT DISTINCT invocation_id, test_name, status FROM diagnostics
           WHERE event_type = 'test_result' AND status IN ('passed', 'failed'))
SELECT test_name, count(*) FILTER (WHERE status = 'passed') AS passes,
       count(*) FILTER (WHERE status = 'failed') AS fails,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS fail_rate
FROM r GROUP BY test_name
HAVING count(*) FILTER (WHERE status = 'passed') > 0 AND count(*) FILTER (WHERE status = 'failed') > 0"""


def scope_directory_children(spark: SparkSession, path: str,
                             directory: str = "/work/app") -> DataFrame:
    """Outputs and diagnostics of the runs started under a directory."""
    t = load_tables(spark, path)
    return D.directory_children(t.attempts, t.outputs, t.diagnostics, directory)


SCOPE_DIRECTORY_CHILDREN_SQL = """
WITH r AS (SELECT DISTINCT id FROM attempts WHERE cwd = '/work/app' OR starts_with(cwd, '/work/app/'))
SELECT DISTINCT 'output' AS kind, id AS child_id, invocation_id, stream AS detail FROM outputs
WHERE invocation_id IN (SELECT id FROM r)
UNION ALL
SELECT 'event', id, invocation_id, severity FROM diagnostics WHERE invocation_id IN (SELECT id FROM r)"""


def new_errors(spark: SparkSession, path: str) -> DataFrame:
    """Errors that appear today and were not seen in the seven days before."""
    t = load_tables(spark, path)
    day = today(spark)
    runs = t.runs_where(dates=(F.col("date") >= F.lit(day - dt.timedelta(days=7)))
                        & (F.col("date") <= F.lit(day)))
    return D.new_errors(t.diagnostics, runs, day, 7)


NEW_ERRORS_SQL = ERROR_ROWS_SQL + """
SELECT message, ref_file, ref_line, count(*) AS occurrences,
       count(DISTINCT invocation_id) AS affected_runs
FROM er t WHERE run_date = DATE '2024-03-31' AND NOT EXISTS (
  SELECT 1 FROM er b WHERE b.run_date >= DATE '2024-03-24' AND b.run_date < DATE '2024-03-31'
    AND b.message IS NOT DISTINCT FROM t.message AND b.ref_file IS NOT DISTINCT FROM t.ref_file
    AND b.ref_line IS NOT DISTINCT FROM t.ref_line)
GROUP BY message, ref_file, ref_line"""
