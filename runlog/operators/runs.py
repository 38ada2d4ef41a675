"""Runs: the invocations view and selections over it.

``invocations`` joins each attempt (start of a command) to its outcome (end
of it).  Everything else in this module filters or ranks that view.  Recency
order is always ``timestamp DESC, id DESC``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlog.session import checkpoint_dir, scratch_path
from runlog.functions.metadata import is_recovered, merge_maps

RUN_COLUMNS = [
    "id", "session_id", "timestamp", "duration_ms", "cwd", "cmd", "executable",
    "exit_code", "status", "format_hint", "client_id", "hostname", "tag",
    "signal", "timeout", "completed_at", "metadata", "date",
]

# Columns of the short run listings (failed runs, field filters, ...).
LISTING_COLUMNS = ["id", "cmd", "cwd", "exit_code", "duration_ms", "status", "timestamp"]


def recency() -> list[Column]:
    """Newest first: timestamp, then id, both descending."""
    return [F.col("timestamp").desc(), F.col("id").desc()]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt id (replayed writes repeat whole rows)."""
    return attempts.dropDuplicates(["id"])


def distinct_outputs(outputs: DataFrame) -> DataFrame:
    """One row per output id (replayed writes repeat whole rows)."""
    return outputs.dropDuplicates(["id"])


def chosen_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per attempt.

    A real outcome beats one written by orphan recovery, then the latest
    ``completed_at`` wins.  Uses ``row_number() = 1``, which Spark turns into
    a partial group limit before the shuffle, so repeated rows are dropped
    map-side.
    """
    order = Window.partitionBy("attempt_id").orderBy(
        is_recovered(F.col("metadata")).asc(),
        F.col("completed_at").desc(),
        F.col("exit_code").desc_nulls_last(),
        F.col("duration_ms").desc_nulls_last(),
    )
    return (outcomes.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).drop("_rank"))


def invocations(attempts: DataFrame, outcomes: DataFrame, where: Column | None = None,
                dates: Column | None = None, outcomes_share_dates: bool = False) -> DataFrame:
    """One row per run, its start joined to its chosen end.

    ``status`` is ``pending`` without an outcome, ``orphaned`` when the
    outcome has no exit code (killed, timed out or recovered), otherwise
    ``completed``.  ``metadata`` merges both maps, the outcome winning per key.
    Both sides are hash-partitioned on the run id by their own deduplication,
    so the join itself adds no shuffle.

    ``where`` is a predicate on attempt columns and ``dates`` one on ``date``
    alone.  Rows sharing an attempt id are whole copies, so both are applied
    before deduplication, where they reach the Parquet scan (row-group
    skipping, and partition pruning in a store).  With
    ``outcomes_share_dates`` (true in a runlog store, whose writers date an
    outcome by its attempt) ``dates`` prunes outcomes as well.
    """
    if where is not None:
        attempts = attempts.filter(where)
    if dates is not None:
        attempts = attempts.filter(dates)
        if outcomes_share_dates:
            outcomes = outcomes.filter(dates)
    a = distinct_attempts(attempts).alias("a")
    o = chosen_outcomes(outcomes).alias("o")
    joined = a.join(o, F.col("a.id") == F.col("o.attempt_id"), "left")
    status = (F.when(F.col("o.attempt_id").isNull(), F.lit("pending"))
              .when(F.col("o.exit_code").isNull(), F.lit("orphaned"))
              .otherwise(F.lit("completed")))
    return joined.select(
        F.col("a.id").alias("id"),
        F.col("a.session_id").alias("session_id"),
        F.col("a.timestamp").alias("timestamp"),
        F.col("o.duration_ms").alias("duration_ms"),
        F.col("a.cwd").alias("cwd"),
        F.col("a.cmd").alias("cmd"),
        F.col("a.executable").alias("executable"),
        F.col("o.exit_code").alias("exit_code"),
        status.alias("status"),
        F.col("a.format_hint").alias("format_hint"),
        F.col("a.source_client").alias("client_id"),
        F.col("a.hostname").alias("hostname"),
        F.col("a.tag").alias("tag"),
        F.col("o.signal").alias("signal"),
        F.col("o.timeout").alias("timeout"),
        F.col("o.completed_at").alias("completed_at"),
        merge_maps(F.col("a.metadata"), F.col("o.metadata")).alias("metadata"),
        F.col("a.date").alias("date"),
    )


def pending_attempts(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Attempts with no outcome row at all, newest first.

    A run whose only outcome is a recovered orphan is closed, not pending.
    """
    closed = outcomes.select(F.col("attempt_id").alias("id"))
    return (distinct_attempts(attempts)
            .join(closed, "id", "left_anti")
            .select("id", "cmd", "cwd", "session_id", "source_client", "machine_id",
                    "hostname", "timestamp", "date")
            .orderBy(*recency()))


# ---------------------------------------------------------------- filters --

_FIELD_OPS = {
    "=": lambda c, v: c == v,
    "<>": lambda c, v: c != v,
    "!=": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
}


def filter_fields(runs: DataFrame, filters: list[tuple[str, str, object]]) -> DataFrame:
    """Keep runs matching every ``(field, op, value)`` comparison (AND).

    Values compare with the column's own type; a comparison with NULL is
    false, so pending, orphaned and untimed runs drop out of numeric tests.
    """
    cond = F.lit(True)
    for field, op, value in filters:
        cond = cond & F.coalesce(_FIELD_OPS[op](F.col(field), F.lit(value)), F.lit(False))
    return runs.filter(cond)


def filter_regex(runs: DataFrame, patterns: list[tuple[str, str]]) -> DataFrame:
    """Keep runs where each field, as text, contains a match of its regex.

    Matching is unanchored and case-sensitive; numbers match on their decimal
    text and NULL never matches.
    """
    cond = F.lit(True)
    for field, pattern in patterns:
        cond = cond & F.coalesce(F.col(field).cast("string").rlike(pattern), F.lit(False))
    return runs.filter(cond)


def failed(runs: DataFrame) -> DataFrame:
    """Runs with a known, non-zero exit code."""
    return runs.filter(F.col("exit_code") != 0)


def succeeded(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("exit_code") == 0)


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def recent(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Runs whose start date lies in the ``days + 1`` calendar days up to ``as_of``."""
    today = _day(as_of)
    start = today - dt.timedelta(days=days)
    return runs.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(today)))


def on_day(runs: DataFrame, day) -> DataFrame:
    """Runs whose start date is ``day`` (a partition filter)."""
    return runs.filter(F.col("date") == F.lit(_day(day)))


def under_directory(df: DataFrame, directory: str, column: str = "cwd") -> DataFrame:
    """Rows whose directory is ``directory`` or below it, by whole path segments."""
    base = directory.rstrip("/") or "/"
    prefix = base if base.endswith("/") else base + "/"
    c = F.col(column)
    return df.filter((c == F.lit(base)) | c.startswith(prefix))


def with_session_type(runs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the ``invoker_type`` of each run's first session registration."""
    from runlog.operators.sessions import first_registrations
    kinds = first_registrations(sessions).select("session_id", "invoker_type")
    return runs.join(kinds, "session_id", "left")


def filter_source(runs: DataFrame, sessions: DataFrame, host: str = "*",
                  invoker_type: str = "*", client: str = "*",
                  session: str = "*") -> DataFrame:
    """Select runs by host, invoker type, client and session; ``*`` is anything."""
    out = with_session_type(runs, sessions)
    for column, value in (("hostname", host), ("invoker_type", invoker_type),
                          ("client_id", client), ("session_id", session)):
        if value != "*":
            out = out.filter(F.col(column) == F.lit(value))
    return out


def filter_metadata_number(runs: DataFrame, key: str, field: str, op: str,
                           value) -> DataFrame:
    """Keep runs whose JSON field ``key.field`` of the metadata, as a number, passes.

    A missing key or field, a NULL map or a non-numeric value excludes the run.
    """
    number = F.get_json_object(F.try_element_at("metadata", F.lit(key)), f"$.{field}")
    numeric = number.try_cast("double")
    return (runs.withColumn(field, numeric)
            .filter(F.coalesce(_FIELD_OPS[op](F.col(field), F.lit(value)), F.lit(False))))


# ---------------------------------------------------------- positions ------

def last_n(runs: DataFrame, n: int = 20, per: str | None = None) -> DataFrame:
    """The newest ``n`` runs, overall or for each value of ``per``.

    Per key this is ``row_number() <= n``; Spark applies the limit inside each
    partition before the shuffle, so even a client holding a third of all
    runs sends only ``n`` rows per task.
    """
    if per is None:
        w = Window.orderBy(*recency())
    else:
        w = Window.partitionBy(per).orderBy(*recency())
    return (runs.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n))


# Deepest position served by an in-memory top-k; deeper positions are ranked
# with a range-partitioned sort instead.
TOP_K_LIMIT = 10_000


def recent_positions(runs: DataFrame, first: int, last: int) -> DataFrame:
    """Runs at recency positions ``first`` to ``last`` inclusive, numbered from 1.

    Shallow positions use a global top-k: each task keeps its newest ``last``
    rows and only those meet, so the cost is bounded by ``last``.  Deep
    positions use :func:`global_positions`, which never gathers rows.
    """
    if last <= TOP_K_LIMIT:
        top = runs.orderBy(*recency()).limit(last)
        w = Window.orderBy(*recency())
        return (top.withColumn("position", F.row_number().over(w))
                .filter(F.col("position") >= first))
    if runs.count() < first:
        # Past the end of history: answered by one count, no sort.
        return runs.limit(0).withColumn("position", F.lit(None).cast("int"))
    ranked = global_positions(runs, recency())
    return (ranked.filter((F.col("position") >= first) & (F.col("position") <= last))
            .withColumn("position", F.col("position").cast("int")))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them to one task.

    The rows are range-partitioned and sorted; each partition's rows are
    numbered locally and shifted by the row count of the partitions before
    it.  Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
    # Range bounds are sampled anew by each job: pin the partitions, so that
    # the counts and the numbering see the same ones.
    ordered = ordered.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in ordered.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, count in counts:
        offsets.append((pid, running))
        running += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid INT, _offset LONG")
    return (ordered.join(F.broadcast(offset_df), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def nth_recent(runs: DataFrame, n: int) -> DataFrame:
    """The single ``n``-th newest run, counting from 1; 0 acts as 1."""
    pos = max(n, 1)
    return recent_positions(runs, pos, pos)


def recent_range(runs: DataFrame, n: int, m: int) -> DataFrame:
    """Positions ``m`` to ``n``; ``n < m`` gives ``m`` alone, ``m = 0`` is the newest ``n``."""
    if m <= 0:
        return recent_positions(runs, 1, max(n, 1))
    return recent_positions(runs, m, max(n, m))


def newest_by_tag(attempts: DataFrame, tag: str) -> DataFrame:
    """The newest attempt carrying ``tag`` (leading colons stripped), over all history."""
    wanted = tag.lstrip(":")
    # One row is taken, so copies of a row need no deduplication.
    return (attempts.filter(F.col("tag") == F.lit(wanted))
            .select("id", "tag", "timestamp").orderBy(*recency()).limit(1))


def resolve_ids(attempts: DataFrame, params: DataFrame) -> DataFrame:
    """Resolve short hex strings (column ``param``) to run ids.

    Valid strings have 4 or more hex digits or dashes.  Lower-cased, an exact
    id match wins, otherwise the newest id ending with it.  Invalid or
    unmatched strings map to NULL.  The parameters are joined on their last
    four characters, so no string is compared against every run.
    """
    norm = F.lower(F.col("param"))
    p = (params.withColumn("_norm", norm)
         .withColumn("_valid", F.coalesce(F.col("param").rlike("^[0-9a-fA-F-]{4,}$"), F.lit(False)))
         .withColumn("_tail", F.substring("_norm", -4, 4)))
    ids = (distinct_attempts(attempts).select("id", "timestamp")
           .withColumn("_tail", F.substring(F.lower("id"), -4, 4)))
    cand = (p.filter("_valid").join(ids, "_tail")
            .filter(F.lower(F.col("id")).endswith(F.col("_norm"))))
    best = (cand.groupBy("param")
            .agg(F.max_by("id", F.struct((F.lower("id") == F.col("_norm")).alias("exact"),
                                          F.col("timestamp"), F.col("id"))).alias("id")))
    return params.select("param").join(best, "param", "left")


def latest_with_output(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """The newest run that captured any output, with its first stream by name."""
    outs = distinct_outputs(outputs).select(
        F.col("invocation_id").alias("id"), F.col("id").alias("output_id"),
        "stream", "byte_length")
    with_out = runs.join(outs.select("id").distinct(), "id", "left_semi")
    newest = with_out.orderBy(*recency()).limit(1).select("id", "cmd")
    first = (outs.join(newest.select("id"), "id", "left_semi")
             .groupBy("id")
             .agg(F.min_by(F.struct("output_id", "stream", "byte_length"),
                           F.struct("stream", "output_id")).alias("o")))
    return newest.join(first, "id", "left").select("id", "cmd", "o.output_id", "o.stream",
                                                   "o.byte_length")


def top_by(df: DataFrame, k: int, *order: Column, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (a bounded global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
