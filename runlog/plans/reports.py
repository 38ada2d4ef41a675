"""Named aggregate reports over runs and sessions.

Each function takes ``(spark, path)`` for a snapshot folder and returns a
lazy DataFrame; each ``*_SQL`` constant states the same result in SQL over
the raw tables (DuckDB dialect) and is used by the test suite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.operators import reports as A
from runlog.plans.params import as_of, today
from runlog.plans.runs import INVOCATIONS_SQL
from runlog.sources.tables import load_tables


def _runs(spark: SparkSession, path: str) -> DataFrame:
    return load_tables(spark, path).runs


def flaky_commands(spark: SparkSession, path: str) -> DataFrame:
    """Test commands that both passed and failed, with their success rate."""
    runs = load_tables(spark, path).runs_where(where=F.col("cmd").contains("test"))
    return A.flaky_commands(runs, "test")


FLAKY_COMMANDS_SQL = INVOCATIONS_SQL + """
SELECT * FROM (
  SELECT cmd, count(*) AS total_runs,
         count(*) FILTER (WHERE exit_code = 0) AS successes,
         count(*) FILTER (WHERE exit_code <> 0) AS failures,
         round(100.0 * count(*) FILTER (WHERE exit_code = 0) / count(*), 1) AS success_rate
  FROM invocations WHERE contains(cmd, 'test') GROUP BY cmd)
WHERE failures > 0 AND successes > 0"""


def failure_frequency(spark: SparkSession, path: str) -> DataFrame:
    """The ten commands that failed most often."""
    return A.failure_frequency(_runs(spark, path), 10)


FAILURE_FREQUENCY_SQL = INVOCATIONS_SQL + """
SELECT cmd, count(*) AS failures FROM invocations WHERE exit_code <> 0
GROUP BY cmd ORDER BY failures DESC, cmd ASC LIMIT 10"""


def duration_by_command(spark: SparkSession, path: str) -> DataFrame:
    """Duration statistics of commands with more than five timed runs; 20 slowest."""
    return A.duration_by_command(_runs(spark, path), 5, 20)


DURATION_BY_COMMAND_SQL = INVOCATIONS_SQL + """
SELECT cmd, count(*) AS runs, round(avg(duration_ms), 0) AS avg_ms,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
FROM invocations WHERE duration_ms IS NOT NULL GROUP BY cmd HAVING count(*) > 5
ORDER BY avg_ms DESC, cmd ASC LIMIT 20"""


def duration_trend(spark: SparkSession, path: str, cmd: str = "make test") -> DataFrame:
    """Daily mean, minimum and maximum duration of one command."""
    return A.duration_trend(load_tables(spark, path).runs_where(where=F.col("cmd") == cmd), cmd)


DURATION_TREND_SQL = INVOCATIONS_SQL + """
SELECT date, count(*) AS runs, avg(duration_ms) AS avg_ms, min(duration_ms) AS min_ms,
       max(duration_ms) AS max_ms
FROM invocations WHERE cmd = 'make test' AND duration_ms IS NOT NULL GROUP BY date"""


def daily_activity(spark: SparkSession, path: str) -> DataFrame:
    """Runs and distinct sessions for the latest 30 dates with runs."""
    return A.daily_activity(_runs(spark, path), 30)


DAILY_ACTIVITY_SQL = INVOCATIONS_SQL + """
SELECT date, count(*) AS commands, count(DISTINCT session_id) AS sessions
FROM invocations GROUP BY date ORDER BY date DESC LIMIT 30"""


def directory_activity(spark: SparkSession, path: str) -> DataFrame:
    """The ten directories with the most runs."""
    return A.directory_activity(_runs(spark, path), 10)


DIRECTORY_ACTIVITY_SQL = INVOCATIONS_SQL + """
SELECT cwd, count(*) AS commands, count(DISTINCT cmd) AS unique_commands
FROM invocations GROUP BY cwd ORDER BY commands DESC, cwd ASC LIMIT 10"""


def project_activity(spark: SparkSession, path: str) -> DataFrame:
    """Runs and failures per project with more than ten runs."""
    return A.project_activity(_runs(spark, path), 10)


PROJECT_ACTIVITY_SQL = INVOCATIONS_SQL + """
SELECT project, count(*) AS commands, count(*) FILTER (WHERE exit_code <> 0) AS failures
FROM (SELECT *, CASE WHEN strpos(cwd, '/') = 0 THEN ''
                     ELSE regexp_extract(cwd, '([^/]*)$', 1) END AS project FROM invocations)
GROUP BY project HAVING count(*) > 10"""


def hourly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Runs and failures per UTC hour of day."""
    return A.hourly_activity(_runs(spark, path))


HOURLY_ACTIVITY_SQL = INVOCATIONS_SQL + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS commands,
       count(*) FILTER (WHERE exit_code <> 0) AS failures
FROM invocations GROUP BY 1"""


def weekend_activity(spark: SparkSession, path: str) -> DataFrame:
    """Run count and mean duration on weekends against weekdays."""
    return A.weekend_activity(_runs(spark, path))


WEEKEND_ACTIVITY_SQL = INVOCATIONS_SQL + """
SELECT CASE WHEN dayofweek(timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS commands, round(avg(duration_ms), 0) AS avg_duration
FROM invocations GROUP BY 1"""


def program_usage(spark: SparkSession, path: str) -> DataFrame:
    """The 20 most used programs with their mean duration."""
    return A.program_usage(_runs(spark, path), 20)


PROGRAM_USAGE_SQL = INVOCATIONS_SQL + """
SELECT split_part(cmd, ' ', 1) AS command, count(*) AS uses, avg(duration_ms) AS avg_ms
FROM invocations GROUP BY 1 ORDER BY uses DESC, command ASC LIMIT 20"""


def command_breakdown(spark: SparkSession, path: str, prefix: str = "git ") -> DataFrame:
    """Uses and successes of each command starting with a prefix."""
    runs = load_tables(spark, path).runs_where(where=F.col("cmd").startswith(prefix))
    return A.command_breakdown(runs, prefix)


COMMAND_BREAKDOWN_SQL = INVOCATIONS_SQL + """
SELECT cmd, count(*) AS uses, count(*) FILTER (WHERE exit_code = 0) AS successes
FROM invocations WHERE starts_with(cmd, 'git ') GROUP BY cmd"""


def host_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per host: runs and first and last run time."""
    return A.host_activity(_runs(spark, path))


HOST_ACTIVITY_SQL = INVOCATIONS_SQL + """
SELECT hostname, count(*) AS commands, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM invocations GROUP BY hostname"""


def shared_commands(spark: SparkSession, path: str) -> DataFrame:
    """Commands that were run on more than one host."""
    return A.shared_commands(_runs(spark, path))


SHARED_COMMANDS_SQL = INVOCATIONS_SQL + """
SELECT cmd, count(DISTINCT hostname) AS machines, count(*) AS total_runs
FROM invocations GROUP BY cmd HAVING count(DISTINCT hostname) > 1"""


def runs_by_ci_provider(spark: SparkSession, path: str) -> DataFrame:
    """Runs per CI provider named in run metadata."""
    return A.runs_by_ci_provider(_runs(spark, path))


RUNS_BY_CI_PROVIDER_SQL = INVOCATIONS_SQL + """
SELECT json_extract_string(metadata['ci'], '$.provider') AS provider, count(*) AS runs
FROM invocations GROUP BY 1"""


def ci_workflow_health(spark: SparkSession, path: str) -> DataFrame:
    """Success rate of CI runs per provider and workflow."""
    return A.ci_workflow_health(_runs(spark, path))


CI_WORKFLOW_HEALTH_SQL = INVOCATIONS_SQL + """
SELECT provider, workflow, count(*) AS runs,
       count(*) FILTER (WHERE exit_code = 0) AS successes,
       count(*) FILTER (WHERE exit_code <> 0) AS failures,
       round(100.0 * count(*) FILTER (WHERE exit_code = 0) / count(*), 1) AS success_rate
FROM (SELECT *, json_extract_string(metadata['ci'], '$.provider') AS provider,
             json_extract_string(metadata['ci'], '$.workflow') AS workflow FROM invocations)
WHERE provider IS NOT NULL AND workflow IS NOT NULL GROUP BY provider, workflow"""


def slowest_commands(spark: SparkSession, path: str) -> DataFrame:
    """The ten longest timed runs started today."""
    runs = load_tables(spark, path).runs_where(dates=F.col("date") == F.lit(today(spark)))
    return A.slowest_runs(runs, today(spark), 10)


SLOWEST_COMMANDS_SQL = INVOCATIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, id ASC) AS INTEGER) AS rank,
       id, cmd, duration_ms, timestamp
FROM invocations WHERE date = DATE '2024-03-31' AND duration_ms IS NOT NULL
ORDER BY duration_ms DESC, id ASC LIMIT 10"""


def slowing_builds(spark: SparkSession, path: str) -> DataFrame:
    """Commands whose mean duration of the last week rose over 20% on the week before."""
    day = today(spark)
    dates = (F.col("date") >= F.lit(day - dt.timedelta(days=13))) & (F.col("date") <= F.lit(day))
    return A.slowing_builds(load_tables(spark, path).runs_where(dates=dates), as_of(spark), 5, 1.2)


SLOWING_BUILDS_SQL = INVOCATIONS_SQL + """
SELECT * FROM (
  SELECT cmd,
    count(*) FILTER (WHERE date BETWEEN DATE '2024-03-18' AND DATE '2024-03-24') AS prior_runs,
    count(*) FILTER (WHERE date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31') AS recent_runs,
    avg(duration_ms) FILTER (WHERE date BETWEEN DATE '2024-03-18' AND DATE '2024-03-24') AS prior_avg_ms,
    avg(duration_ms) FILTER (WHERE date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31') AS recent_avg_ms,
    avg(duration_ms) FILTER (WHERE date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31')
      / avg(duration_ms) FILTER (WHERE date BETWEEN DATE '2024-03-18' AND DATE '2024-03-24') AS ratio
  FROM invocations WHERE duration_ms IS NOT NULL GROUP BY cmd)
WHERE prior_runs >= 5 AND recent_runs >= 5 AND ratio > 1.2"""


def duration_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 95th percentile of duration per command."""
    return A.duration_percentiles(_runs(spark, path), 20)


def daily_distinct_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct commands and clients per day."""
    return A.daily_distinct_approx(_runs(spark, path))


def store_stats(spark: SparkSession, path: str) -> DataFrame:
    """One-row summary of the store."""
    t = load_tables(spark, path)
    return A.store_stats(t.runs, t.outcomes, t.shell_sessions, t.diagnostics)


STORE_STATS_SQL = INVOCATIONS_SQL + """
SELECT (SELECT count(*) FROM invocations) AS runs,
       (SELECT count(*) FROM invocations WHERE status = 'pending') AS pending,
       (SELECT count(DISTINCT attempt_id) FROM outcomes) AS outcomes,
       (SELECT count(DISTINCT session_id) FROM shell_sessions) AS sessions,
       (SELECT count(*) FROM diagnostics) AS events,
       (SELECT count(*) FROM diagnostics WHERE severity = 'error') AS errors,
       (SELECT count(*) FROM diagnostics WHERE severity = 'warning') AS warnings,
       (SELECT id FROM invocations ORDER BY timestamp DESC, id DESC LIMIT 1) AS last_run_id,
       (SELECT timestamp FROM invocations ORDER BY timestamp DESC, id DESC LIMIT 1) AS last_run_at"""


def duration_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Runs slower than the 99th percentile of their command (hung or regressed builds)."""
    return A.duration_outliers(_runs(spark, path), 0.99, 20)


def peak_concurrency(spark: SparkSession, path: str) -> DataFrame:
    """Per host and day, the most commands that ran at the same time, and when."""
    return A.peak_concurrency(_runs(spark, path))


PEAK_CONCURRENCY_SQL = INVOCATIONS_SQL + """,
r AS (SELECT hostname, epoch_us(timestamp) AS s, epoch_us(timestamp) + duration_ms * 1000 AS e
      FROM invocations WHERE hostname IS NOT NULL AND duration_ms > 0),
d AS (SELECT hostname, s, e, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS day FROM r),
p AS (SELECT DISTINCT hostname, day, greatest(s, day * 86400000000) AS begun FROM d),
n AS (SELECT p.hostname, p.day, p.begun, count(*) AS runs
      FROM p JOIN r ON r.hostname = p.hostname AND r.s <= p.begun AND r.e > p.begun GROUP BY ALL)
SELECT DISTINCT ON (hostname, day) hostname, DATE '1970-01-01' + CAST(day AS INTEGER) AS day,
       runs AS peak_runs, make_timestamp(begun) AS peak_at
FROM n ORDER BY hostname, n.day, runs DESC, begun"""


def build_breakages(spark: SparkSession, path: str) -> DataFrame:
    """When each command broke in each directory, between which commits, and when it was fixed."""
    t = load_tables(spark, path)
    return A.build_breakages(t.runs, t.attempts)


BUILD_BREAKAGES_SQL = INVOCATIONS_SQL + """,
r AS (SELECT i.id, i.cwd, i.cmd, i.timestamp, i.exit_code <> 0 AS bad,
             json_extract_string(a.metadata['vcs'], '$.commit') AS commit
      FROM invocations i JOIN att_ a ON a.id = i.id WHERE i.exit_code IS NOT NULL),
s AS (SELECT *, lag(commit) OVER w AS was, lead(timestamp) OVER w AS next,
             row_number() OVER w - row_number() OVER (PARTITION BY cwd, cmd, bad ORDER BY timestamp, id) AS series
      FROM r WINDOW w AS (PARTITION BY cwd, cmd ORDER BY timestamp, id))
SELECT first(id ORDER BY timestamp, id) AS first_failed_id, cwd, cmd, min(timestamp) AS started_at,
       count(*) AS failed_runs, first(was ORDER BY timestamp, id) AS last_good_commit,
       first(commit ORDER BY timestamp, id) AS first_bad_commit, last(next ORDER BY timestamp, id) AS fixed_at
FROM s WHERE bad GROUP BY cwd, cmd, series"""
