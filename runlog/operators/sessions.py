"""Shell sessions: one registration of a shell or invoking process."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_registrations(sessions: DataFrame) -> DataFrame:
    """One row per session id: its earliest registration.

    Ties go to the smallest ``invoker_pid``, then the smallest client id.
    ``row_number() = 1`` lets Spark drop re-registrations map-side, which
    matters for a shared CI session registered many times over.
    """
    w = Window.partitionBy("session_id").orderBy(
        F.col("registered_at").asc(), F.col("invoker_pid").asc(), F.col("client_id").asc())
    return (sessions.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def clients(sessions: DataFrame) -> DataFrame:
    """Per client: first and last registration and distinct sessions."""
    return sessions.groupBy("client_id").agg(
        F.min("registered_at").alias("first_seen"),
        F.max("registered_at").alias("last_seen"),
        F.countDistinct("session_id").alias("session_count"))


def session_activity(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per session with runs: client and start of its first registration, run count.

    Runs are counted before the join, so repeated registrations cannot
    multiply the count.
    """
    counts = runs.groupBy("session_id").agg(F.count(F.lit(1)).alias("command_count"))
    first = first_registrations(sessions).select(
        "session_id", "client_id", F.col("registered_at").alias("started"))
    return first.join(counts, "session_id").select(
        "session_id", "client_id", "started", "command_count")
