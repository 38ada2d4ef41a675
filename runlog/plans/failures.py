"""Named queries about failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.operators import failures as FL
from runlog.plans.params import today
from runlog.plans.runs import INVOCATIONS_SQL
from runlog.sources.tables import load_tables


def failure_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines that are typical of a command's failed runs."""
    t = load_tables(spark, path)
    return FL.failure_log_lines(t.runs, t.outputs, t.blobs)


def predict_failures(spark: SparkSession, path: str) -> DataFrame:
    """How likely each run of the last week is to fail, from the runs before it."""
    runs, split = load_tables(spark, path).runs, today(spark) - dt.timedelta(days=7)
    return FL.failure_probability(runs.filter(F.col("date") <= F.lit(split)), runs.filter(F.col("date") > F.lit(split)))


def fixing_commands(spark: SparkSession, path: str) -> DataFrame:
    """Commands run between a failure and the next try, with how often they helped."""
    t = load_tables(spark, path)
    return FL.fixing_commands(t.runs, t.shell_sessions)


FIXING_COMMANDS_SQL = INVOCATIONS_SQL + """,
own AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, id) AS pos FROM invocations
        WHERE session_id NOT IN (SELECT session_id FROM shell_sessions WHERE invoker_type = 'ci')),
tries AS (SELECT session_id, cmd, pos, exit_code, lead(pos) OVER w AS next_at, lead(exit_code) OVER w AS next_exit
          FROM own WHERE exit_code IS NOT NULL WINDOW w AS (PARTITION BY session_id, cmd ORDER BY pos)),
retries AS (SELECT *, CAST(next_exit = 0 AS INT) AS fixed FROM tries WHERE exit_code <> 0 AND next_at IS NOT NULL),
steps AS (SELECT DISTINCT r.cmd, r.session_id, r.pos, r.fixed, o.cmd AS step FROM retries r JOIN own o
          ON o.session_id = r.session_id AND o.pos > r.pos AND o.pos < r.next_at AND o.cmd <> r.cmd)
SELECT cmd, step, count(*) AS retries, CAST(sum(fixed) AS BIGINT) AS fixed, sum(fixed) / count(*) AS fixed_share,
       (SELECT avg(r.fixed) FROM retries r WHERE r.cmd = s.cmd) AS usual_share
FROM steps s GROUP BY cmd, step"""
