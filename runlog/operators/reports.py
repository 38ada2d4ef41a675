"""Aggregate reports over runs, sessions, outputs and diagnostics.

All of them are partial-then-final hash aggregations: each task combines its
own rows first, so a hot key (``make test``, the CI client) costs one row
per task in the shuffle, not one row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlog.functions.metadata import json_text
from runlog.functions.utc import utc_hour, utc_is_weekend
from runlog.operators.runs import top_by


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rounded(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` half away from zero, as a double.

    Computed in decimals so that values such as ``12.35`` round the way they
    read; NULL when ``den`` is zero or NULL.
    """
    n = num.cast("decimal(38,0)") * F.lit(factor).cast("decimal(10,0)")
    q = F.try_divide(n.cast("decimal(38,0)"), den.cast("decimal(38,0)"))
    return F.round(q, scale).cast("double")


def mean_rounded(col: Column, scale: int = 0) -> Column:
    """Mean of the non-NULL values, rounded half away from zero."""
    return rounded(F.sum(col), F.count(col), scale)


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


# ------------------------------------------------------------ run reports --

def flaky_commands(runs: DataFrame, contains: str = "test") -> DataFrame:
    """Commands containing ``contains`` that both passed and failed.

    Pending and orphaned runs count in ``total_runs`` only.
    """
    agg = (runs.filter(F.col("cmd").contains(contains))
           .groupBy("cmd")
           .agg(F.count(F.lit(1)).alias("total_runs"),
                count_if(F.col("exit_code") == 0).alias("successes"),
                count_if(F.col("exit_code") != 0).alias("failures")))
    return (agg.filter((F.col("failures") > 0) & (F.col("successes") > 0))
            .withColumn("success_rate", rounded(F.col("successes"), F.col("total_runs"), 1, 100)))


def failure_frequency(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commands that failed most often (ties by command)."""
    agg = (runs.filter(F.col("exit_code") != 0).groupBy("cmd")
           .agg(F.count(F.lit(1)).alias("failures")))
    return agg.orderBy(F.col("failures").desc(), F.col("cmd").asc()).limit(k)


def duration_by_command(runs: DataFrame, min_runs: int = 5, k: int = 20) -> DataFrame:
    """Duration statistics of commands with more than ``min_runs`` timed runs."""
    agg = (runs.filter(F.col("duration_ms").isNotNull()).groupBy("cmd")
           .agg(F.count(F.lit(1)).alias("runs"),
                mean_rounded(F.col("duration_ms")).alias("avg_ms"),
                F.min("duration_ms").alias("min_ms"),
                F.max("duration_ms").alias("max_ms")))
    return (agg.filter(F.col("runs") > min_runs)
            .orderBy(F.col("avg_ms").desc(), F.col("cmd").asc()).limit(k))


def duration_trend(runs: DataFrame, cmd: str) -> DataFrame:
    """Daily run count, mean, minimum and maximum duration of one command."""
    return (runs.filter((F.col("cmd") == F.lit(cmd)) & F.col("duration_ms").isNotNull())
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("duration_ms").alias("avg_ms"),
                 F.min("duration_ms").alias("min_ms"),
                 F.max("duration_ms").alias("max_ms")))


def daily_activity(runs: DataFrame, days: int = 30) -> DataFrame:
    """Runs and distinct sessions for the ``days`` latest dates that have runs."""
    agg = runs.groupBy("date").agg(F.count(F.lit(1)).alias("commands"),
                                   F.countDistinct("session_id").alias("sessions"))
    return agg.orderBy(F.col("date").desc()).limit(days)


def directory_activity(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directories with their distinct command counts."""
    agg = runs.groupBy("cwd").agg(F.count(F.lit(1)).alias("commands"),
                                  F.countDistinct("cmd").alias("unique_commands"))
    return agg.orderBy(F.col("commands").desc(), F.col("cwd").asc()).limit(k)


def project_name(cwd: Column) -> Column:
    """Last path segment of a directory; '' when it ends with '/' or has none."""
    return F.when(F.instr(cwd, "/") == 0, F.lit("")).otherwise(F.substring_index(cwd, "/", -1))


def project_activity(runs: DataFrame, min_commands: int = 10) -> DataFrame:
    """Runs and failures per project (last directory segment) above a floor."""
    agg = (runs.withColumn("project", project_name(F.col("cwd"))).groupBy("project")
           .agg(F.count(F.lit(1)).alias("commands"),
                count_if(F.col("exit_code") != 0).alias("failures")))
    return agg.filter(F.col("commands") > min_commands)


def hourly_activity(runs: DataFrame) -> DataFrame:
    """Runs and failures per UTC hour of day."""
    return (runs.withColumn("hour", utc_hour(F.col("timestamp"))).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("commands"),
                 count_if(F.col("exit_code") != 0).alias("failures")))


def weekend_activity(runs: DataFrame) -> DataFrame:
    """Run count and rounded mean duration, weekend against weekday.

    The weekday is the UTC one, whatever the session time zone.
    """
    day_type = F.when(utc_is_weekend(F.col("timestamp")), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (runs.withColumn("day_type", day_type).groupBy("day_type")
            .agg(F.count(F.lit(1)).alias("commands"),
                 mean_rounded(F.col("duration_ms")).alias("avg_duration")))


def program_name(cmd: Column) -> Column:
    """Text of a command before its first space."""
    return F.substring_index(cmd, " ", 1)


def program_usage(runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used programs (first word) with mean duration."""
    agg = (runs.withColumn("command", program_name(F.col("cmd"))).groupBy("command")
           .agg(F.count(F.lit(1)).alias("uses"), F.avg("duration_ms").alias("avg_ms")))
    return agg.orderBy(F.col("uses").desc(), F.col("command").asc()).limit(k)


def command_breakdown(runs: DataFrame, prefix: str) -> DataFrame:
    """Uses and successes of each command starting with ``prefix``."""
    return (runs.filter(F.col("cmd").startswith(prefix)).groupBy("cmd")
            .agg(F.count(F.lit(1)).alias("uses"),
                 count_if(F.col("exit_code") == 0).alias("successes")))


def host_activity(runs: DataFrame) -> DataFrame:
    """Per host: runs, first and last run time (NULL host is its own row)."""
    return runs.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("commands"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def shared_commands(runs: DataFrame) -> DataFrame:
    """Commands run on more than one host."""
    agg = runs.groupBy("cmd").agg(F.countDistinct("hostname").alias("machines"),
                                  F.count(F.lit(1)).alias("total_runs"))
    return agg.filter(F.col("machines") > 1)


def runs_by_ci_provider(runs: DataFrame) -> DataFrame:
    """Runs per CI provider named in the ``ci`` metadata namespace."""
    return (runs.withColumn("provider", json_text(F.col("metadata"), "ci", "provider"))
            .groupBy("provider").agg(F.count(F.lit(1)).alias("runs")))


def ci_workflow_health(runs: DataFrame) -> DataFrame:
    """Success rate of CI runs per provider and workflow."""
    m = F.col("metadata")
    return (runs.withColumn("provider", json_text(m, "ci", "provider"))
            .withColumn("workflow", json_text(m, "ci", "workflow"))
            .filter(F.col("provider").isNotNull() & F.col("workflow").isNotNull())
            .groupBy("provider", "workflow")
            .agg(F.count(F.lit(1)).alias("runs"),
                 count_if(F.col("exit_code") == 0).alias("successes"),
                 count_if(F.col("exit_code") != 0).alias("failures"))
            .withColumn("success_rate", rounded(F.col("successes"), F.col("runs"), 1, 100)))


def slowest_runs(runs: DataFrame, day, k: int = 10) -> DataFrame:
    """The ``k`` longest timed runs started on ``day``."""
    timed = runs.filter((F.col("date") == F.lit(_day(day))) & F.col("duration_ms").isNotNull())
    return top_by(timed, k, F.col("duration_ms").desc(), F.col("id").asc()).select(
        "rank", "id", "cmd", "duration_ms", "timestamp")


def slowing_builds(runs: DataFrame, as_of, min_runs: int = 5, threshold: float = 1.2) -> DataFrame:
    """Commands whose mean duration of the last week rose over ``threshold`` × the week before."""
    today = _day(as_of)
    recent_start = today - dt.timedelta(days=6)
    prior_start = today - dt.timedelta(days=13)
    prior_end = today - dt.timedelta(days=7)
    timed = runs.filter(F.col("duration_ms").isNotNull()
                        & (F.col("date") >= F.lit(prior_start)) & (F.col("date") <= F.lit(today)))
    in_prior = F.col("date") <= F.lit(prior_end)
    in_recent = F.col("date") >= F.lit(recent_start)
    agg = timed.groupBy("cmd").agg(
        count_if(in_prior).alias("prior_runs"),
        count_if(in_recent).alias("recent_runs"),
        F.avg(F.when(in_prior, F.col("duration_ms"))).alias("prior_avg_ms"),
        F.avg(F.when(in_recent, F.col("duration_ms"))).alias("recent_avg_ms"))
    return (agg.filter((F.col("prior_runs") >= min_runs) & (F.col("recent_runs") >= min_runs))
            .withColumn("ratio", F.try_divide(F.col("recent_avg_ms"), F.col("prior_avg_ms")))
            .filter(F.col("ratio") > threshold))


def duration_percentiles(runs: DataFrame, min_runs: int = 20,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of duration per command.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks; with ``accuracy`` 10,000 the rank error is at most
    1/10,000 of the group size.
    """
    agg = (runs.filter(F.col("duration_ms").isNotNull()).groupBy("cmd")
           .agg(F.count(F.lit(1)).alias("runs"),
                F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias("_q")))
    return (agg.filter(F.col("runs") >= min_runs)
            .select("cmd", "runs", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def daily_distinct_approx(runs: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct commands and clients per day, in one pass over the runs.

    The sketches keep small sets exactly and are within about one percent beyond.
    """
    def distinct(column: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, log2_buckets)), F.lit(0)).cast("double")

    return runs.groupBy("date").agg(F.count(F.lit(1)).alias("runs"), distinct("cmd").alias("approx_commands"),
                                    distinct("client_id").alias("approx_clients"))


def store_stats(runs: DataFrame, outcomes: DataFrame, sessions: DataFrame,
                diagnostics: DataFrame) -> DataFrame:
    """One-row summary: runs, pending runs, outcomes, sessions, diagnostics, newest run.

    Each table is reduced to one row on its own; the one-row results are then
    placed side by side.
    """
    r = runs.agg(F.count(F.lit(1)).alias("runs"),
                 count_if(F.col("status") == "pending").alias("pending"),
                 F.max_by(F.struct("id", "timestamp"),
                          F.struct("timestamp", "id")).alias("_last"))
    o = outcomes.agg(F.countDistinct("attempt_id").alias("outcomes"))
    s = sessions.agg(F.countDistinct("session_id").alias("sessions"))
    d = diagnostics.agg(F.count(F.lit(1)).alias("events"),
                        count_if(F.col("severity") == "error").alias("errors"),
                        count_if(F.col("severity") == "warning").alias("warnings"))
    one = F.lit(1)
    return (r.withColumn("_k", one).join(o.withColumn("_k", one), "_k")
            .join(s.withColumn("_k", one), "_k").join(d.withColumn("_k", one), "_k")
            .select("runs", "pending", "outcomes", "sessions", "events", "errors", "warnings",
                    F.col("_last.id").alias("last_run_id"),
                    F.col("_last.timestamp").alias("last_run_at")))


def duration_outliers(runs: DataFrame, quantile: float = 0.99, min_runs: int = 20,
                      accuracy: int = 10_000) -> DataFrame:
    """Runs slower than the ``quantile`` duration of their own command.

    A per-command sketch (``percentile_approx``) is computed first and
    joined back on the command, so a hot command costs one sketch, not a
    sort of all its runs.  Commands with fewer than ``min_runs`` timed runs
    are skipped.
    """
    timed = runs.filter(F.col("duration_ms").isNotNull())
    limits = (timed.groupBy("cmd")
              .agg(F.count(F.lit(1)).alias("runs"),
                   F.percentile_approx("duration_ms", quantile, accuracy).alias("limit_ms"))
              .filter(F.col("runs") >= min_runs))
    return (timed.join(limits, "cmd")
            .filter(F.col("duration_ms") > F.col("limit_ms"))
            .select("id", "cmd", "timestamp", "duration_ms", "limit_ms",
                    (F.col("duration_ms") / F.col("limit_ms")).alias("ratio")))


DAY_MICROS = 86_400_000_000


def peak_concurrency(runs: DataFrame) -> DataFrame:
    """Per host and UTC day: the most runs active at one instant, and the first such instant.

    A run is active from its start until just before its end.  Each run gives a
    step up and a step down per day it touches; steps of one instant are summed
    before they are sorted, so an end and a start at the same time don't overlap.
    """
    start = F.unix_micros("timestamp")
    timed = runs.filter("hostname IS NOT NULL AND duration_ms > 0").select(
        "hostname", start.alias("_from"), (start + F.col("duration_ms") * 1000).alias("_to"))
    days = timed.withColumn("_day", F.explode(F.sequence(
        F.floor(F.col("_from") / DAY_MICROS), F.floor((F.col("_to") - 1) / DAY_MICROS))))
    begin = F.greatest("_from", F.col("_day") * DAY_MICROS)
    end = F.least("_to", (F.col("_day") + 1) * DAY_MICROS)
    steps = (days.select("hostname", "_day", F.explode(F.array(
                F.struct(begin.alias("at"), F.lit(1).alias("n")), F.struct(end.alias("at"), F.lit(-1).alias("n")))).alias("s"))
             .groupBy("hostname", "_day", F.col("s.at").alias("_at")).agg(F.sum("s.n").alias("_step")))
    active = F.sum("_step").over(Window.partitionBy("hostname", "_day").orderBy("_at"))
    return (steps.withColumn("_active", active).groupBy("hostname", "_day")
            .agg(F.max(F.struct("_active", (-F.col("_at")).alias("_first"))).alias("_peak"))
            .select("hostname", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
                    F.col("_peak._active").alias("peak_runs"), F.timestamp_micros(-F.col("_peak._first")).alias("peak_at")))


def build_breakages(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs of a command in a directory, with the commits around it.

    Successful runs number the series; the run before and the run after a
    series give the last good commit and the time of the fix.
    """
    commits = attempts.select("id", F.get_json_object(F.col("metadata")["vcs"], "$.commit").alias("_commit")).dropDuplicates(["id"])
    done = runs.filter("exit_code IS NOT NULL").select("id", "cwd", "cmd", "timestamp", (F.col("exit_code") != 0).alias("_failed")).join(commits, "id", "left")
    w = Window.partitionBy("cwd", "cmd").orderBy("timestamp", "id")
    series = done.select(
        "*", F.sum(F.when(F.col("_failed"), 0).otherwise(1)).over(w).alias("_series"),
        F.lag("_commit").over(w).alias("_before"), F.lead("timestamp").over(w).alias("_after"))
    at = F.struct("timestamp", "id")
    return (series.filter("_failed").groupBy("cwd", "cmd", "_series")
            .agg(F.min(F.struct("timestamp", "id", "_commit", "_before")).alias("f"), F.count(F.lit(1)).alias("failed_runs"),
                 F.max_by("_after", at).alias("fixed_at"))
            .select(F.col("f.id").alias("first_failed_id"), "cwd", "cmd", F.col("f.timestamp").alias("started_at"), "failed_runs",
                    F.col("f._before").alias("last_good_commit"), F.col("f._commit").alias("first_bad_commit"), "fixed_at"))
