"""What goes with failures: telling log lines, likely failures, and what people do next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlog.operators.extract import payload_lines
from runlog.operators.runs import distinct_outputs


def line_pattern(line: Column) -> Column:
    """A log line without white space at its ends, each number written as ``#``."""
    return F.regexp_replace(F.regexp_replace(line, r"(?U)^\s+|\s+\z", ""), "[0-9]+", "#")


def failure_log_lines(runs: DataFrame, outputs: DataFrame, blobs: DataFrame, min_failed: int = 5, ratio: int = 2) -> DataFrame:
    """Log lines that tell a command's failed runs from its successful ones.

    Per command and line pattern: the failed and the successful runs with it in
    any output, and their shares of all such runs that captured output.  Lines
    in ``min_failed`` failed runs or more are kept if their share among failed
    runs is ``ratio`` times that among successful ones.

    Runs of one command with the same end and the same outputs are counted
    as one group, so a log that thousands of runs share is split into
    lines once and joined once.
    """
    held = blobs.select("content_hash").distinct()
    outs = distinct_outputs(outputs).select("invocation_id", "content_hash", "storage_ref")
    found = outs.filter(F.col("storage_ref").startswith("data:")).unionByName(
        outs.filter(~F.col("storage_ref").startswith("data:")).join(held, "content_hash", "left_semi"))
    logs = found.groupBy("invocation_id").agg(F.sort_array(F.collect_set("content_hash")).alias("logs"))
    ended = runs.filter("exit_code is not null").select(F.col("id").alias("invocation_id"), "cmd", (F.col("exit_code") != 0).alias("failed"))
    groups = ended.join(logs, "invocation_id").groupBy("cmd", "failed", "logs").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumn("group", F.sha2(F.to_json(F.struct("cmd", "failed", "logs")), 256))

    def count(where: str) -> Column:
        return F.coalesce(F.sum(F.expr(f"CASE WHEN {where} THEN n END")), F.lit(0))

    totals = groups.groupBy("cmd").agg(count("failed").alias("all_failed"), count("NOT failed").alias("all_passed"))
    patterns = (payload_lines(found.withColumn("id", F.lit(None)), blobs, distinct=False)
                .select("content_hash", line_pattern(F.col("line")).alias("pattern")).filter("pattern <> ''").distinct())
    seen = (groups.select("group", F.explode("logs").alias("content_hash")).join(patterns, "content_hash")
            .select("group", "pattern").distinct())
    lines = (seen.join(groups.select("group", "cmd", "failed", "n"), "group").groupBy("cmd", "pattern")
             .agg(count("failed").alias("failed_runs"), count("NOT failed").alias("passed_runs"))
             .filter(F.col("failed_runs") >= min_failed).join(totals, "cmd"))
    # Shares are compared as products of whole numbers, without rounding.
    tells = F.col("failed_runs") * F.greatest("all_passed", F.lit(1)) >= ratio * F.col("passed_runs") * F.col("all_failed")
    return lines.filter(tells).select("cmd", "pattern", "failed_runs", "passed_runs", (F.col("failed_runs") / F.col("all_failed")).alias("failed_share"),
                                      F.coalesce(F.try_divide("passed_runs", "all_passed"), F.lit(0.0)).alias("passed_share"))


# What is known of a run when it starts, from the broadest group of earlier runs to the narrowest.
FAILURE_GROUPS = (("executable",), ("cmd",))


def failure_probability(history: DataFrame, started: DataFrame, weight: float = 20.0, groups=FAILURE_GROUPS) -> DataFrame:
    """How likely each started run is to fail, from the ended runs in ``history``: id and failure_probability.

    The failed share of a group of runs is pulled towards that of the broader
    group around it, as if ``weight`` runs of that share were added.  A command
    that ran often is judged by its own past, a new one by that of its program
    or of all runs, and no probability is 0 or 1.  Ends of started runs are not looked at.
    """
    ended = history.filter("exit_code is not null").withColumn("_failed", (F.col("exit_code") != 0).cast("int"))
    overall = ended.agg((F.coalesce(F.sum("_failed"), F.lit(0)) + 0.5).alias("_f"), (F.count(F.lit(1)) + 1).alias("_n"))
    share = overall.first()
    out, p = started.select("id", *{c: None for g in groups for c in g}), F.lit(share["_f"] / share["_n"])
    for level, keys in enumerate(groups):
        counts = ended.groupBy(*keys).agg(F.sum("_failed").alias(f"_f{level}"), F.count(F.lit(1)).alias(f"_n{level}"))
        out = out.join(counts.select(*[F.col(k).alias(f"_{level}_{k}") for k in keys], f"_f{level}", f"_n{level}"),
                       [F.col(k).eqNullSafe(F.col(f"_{level}_{k}")) for k in keys], "left")
        p = (F.coalesce(f"_f{level}", F.lit(0)) + weight * p) / (F.coalesce(f"_n{level}", F.lit(0)) + weight)
    return out.select("id", p.alias("failure_probability"))


def fixing_commands(runs: DataFrame, sessions: DataFrame) -> DataFrame:
    """What people ran between a failure and the next try of the same command, and how often that try succeeded.

    Sessions of continuous integration are left out.  One row per command and
    step: retries with the step, those that were fixed, their share, and the
    share among all retries of the command.
    """
    ci = sessions.filter("invoker_type = 'ci'").select("session_id").distinct()
    order = Window.partitionBy("session_id").orderBy("timestamp", "id")
    own = (runs.join(ci, "session_id", "left_anti").select("session_id", "cmd", "timestamp", "id", "exit_code")
           .withColumn("at", F.row_number().over(order)))
    tries = Window.partitionBy("session_id", "cmd").orderBy("at")
    retries = (own.filter("exit_code is not null")
               .withColumns({"next_at": F.lead("at").over(tries), "next_exit": F.lead("exit_code").over(tries)})
               .filter("exit_code <> 0 and next_at is not null")
               .select("session_id", "cmd", "at", "next_at", (F.col("next_exit") == 0).cast("int").alias("fixed")))
    usual = retries.groupBy("cmd").agg(F.avg("fixed").alias("usual_share"))
    steps = own.select("session_id", F.col("cmd").alias("step"), F.col("at").alias("step_at"))
    between = (retries.filter("next_at > at + 1").join(steps, "session_id")
               .filter((F.col("step_at") > F.col("at")) & (F.col("step_at") < F.col("next_at")) & (F.col("step") != F.col("cmd"))))
    return (between.select("session_id", "cmd", "at", "step", "fixed").distinct().groupBy("cmd", "step")
            .agg(F.count(F.lit(1)).alias("retries"), F.sum("fixed").alias("fixed")).join(usual, "cmd")
            .select("cmd", "step", "retries", "fixed", (F.col("fixed") / F.col("retries")).alias("fixed_share"), "usual_share"))
