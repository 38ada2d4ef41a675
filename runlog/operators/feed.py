"""Incoming runs: validation, privacy gates, splitting and output storage.

Capture hooks deliver flat run records (``run_feed``) and the raw bytes of
each captured stream (``feed_streams``).  Admission validates the records,
drops opted-out, already stored, sensitive and noise runs, redacts secrets
from the command, and splits each run into an attempt, an outcome, a
session registration and content-addressed outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from runlog.functions import privacy as PV
from runlog.functions import text as T
from runlog.functions.metadata import ci_provider, ci_run_ref
from runlog.functions.utc import utc_date, utc_lit

STANDARD_STREAMS = ("stdout", "stderr", "combined")

# The opt-out marker a command prints to keep its run out of the store:
# ESC ']' 'runlog;nosave' terminated by BEL or by ESC '\'.
OPT_OUT_MARKERS = (b"\x1b]runlog;nosave\x07", b"\x1b]runlog;nosave\x1b\\")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column; map columns compare by content."""
    hidden = []
    for f in df.schema.fields:
        if isinstance(f.dataType, MapType):
            name = f"_canon_{f.name}"
            df = df.withColumn(name, F.to_json(F.array_sort(F.map_entries(F.col(f.name)))))
            hidden.append(name)
    keys = [f.name for f in df.schema.fields
            if not isinstance(f.dataType, MapType)]
    return df.dropDuplicates(keys).drop(*hidden)


def has_id(df: DataFrame) -> Column:
    return F.col("id").isNotNull() & (F.col("id") != "")


def invalid_reason() -> Column:
    """Why a feed record must be quarantined; NULL for a valid one."""
    return (F.when(~F.coalesce(F.col("id") != "", F.lit(False)), F.lit("missing_id"))
            .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
            .when(F.col("cmd").isNull(), F.lit("missing_cmd"))
            .when(F.col("session_id").isNull(), F.lit("missing_session")))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed records that fail validation, with the first failing reason."""
    rows = distinct_rows(feed).withColumn("reason", invalid_reason())
    return rows.filter(F.col("reason").isNotNull())


def valid_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed records that pass validation."""
    return distinct_rows(feed).filter(invalid_reason().isNull())


def quarantine_rows(feed: DataFrame, at) -> DataFrame:
    """Rejected records shaped for the store's quarantine table."""
    return validate_feed(feed).select("id", "session_id", "timestamp", "cmd", "client_id",
                                      "reason", utc_lit(at).alias("quarantined_at"))


def add_millis(ts: Column, millis: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.coalesce(millis, F.lit(0)) * 1000)


def to_attempts(runs: DataFrame, cmd: Column | None = None,
                executable: Column | None = None) -> DataFrame:
    """Attempt records of flat runs (``client_id`` -> ``source_client``,
    ``runner_id`` -> ``machine_id``, ``date`` = UTC day of the start)."""
    return runs.select(
        "id", "timestamp", (cmd if cmd is not None else F.col("cmd")).alias("cmd"), "cwd",
        "session_id", "tag", F.col("client_id").alias("source_client"),
        F.col("runner_id").alias("machine_id"), "hostname",
        (executable if executable is not None else F.col("executable")).alias("executable"),
        "format_hint", "metadata", utc_date(F.col("timestamp")).alias("date"))


def to_outcomes(runs: DataFrame) -> DataFrame:
    """Outcome records of flat runs that ended (completed or orphaned).

    ``completed_at`` is the start plus the duration (plus 0 when unknown);
    the date stays the attempt's date even when the run ended a day later.
    """
    ended = runs.filter(F.col("status") != "pending")
    return ended.select(
        F.col("id").alias("attempt_id"),
        add_millis(F.col("timestamp"), F.col("duration_ms")).alias("completed_at"),
        F.when(F.col("status") == "orphaned", F.lit(None).cast("int"))
         .otherwise(F.col("exit_code")).alias("exit_code"),
        "duration_ms", F.lit(None).cast("int").alias("signal"),
        F.lit(None).cast("boolean").alias("timeout"),
        F.lit(None).cast("map<string,string>").alias("metadata"),
        utc_date(F.col("timestamp")).alias("date"))


def split_invocations(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid flat runs as (attempt records, outcome records)."""
    runs = valid_feed(feed)
    return to_attempts(runs), to_outcomes(runs)


def command_flags(feed: DataFrame) -> DataFrame:
    """Distinct (id, cmd) pairs with their privacy flags and derived fields."""
    pairs = feed.filter(has_id(feed) & F.col("cmd").isNotNull()).select("id", "cmd").distinct()
    return pairs.select(
        "id", "cmd",
        PV.is_sensitive(F.col("cmd")).alias("excluded"),
        PV.is_noise(F.col("cmd")).alias("noise"))


def derive_ci_context(feed: DataFrame) -> DataFrame:
    """CI provider and build reference of each run from its captured environment."""
    runs = feed.filter(has_id(feed)).dropDuplicates(["id"])
    return runs.select("id", ci_provider(F.col("env")).alias("provider"),
                       ci_run_ref(F.col("env")).alias("run_ref"))


def opted_out_runs(streams: DataFrame) -> DataFrame:
    """Ids of runs with a stream, whatever its name, that holds the opt-out marker (raw bytes)."""
    cond = F.lit(False)
    for marker in OPT_OUT_MARKERS:
        cond = cond | T.contains_bytes(F.col("content"), marker)
    return streams.filter(cond).select(F.col("invocation_id").alias("id")).distinct()


def drop_opted_out(feed: DataFrame, streams: DataFrame) -> DataFrame:
    """Per run id: whether any of its streams carries the opt-out marker."""
    ids = feed.filter(has_id(feed)).select("id").distinct()
    marked = opted_out_runs(streams).withColumn("opted_out", F.lit(True))
    return ids.join(marked, "id", "left").select(
        "id", F.coalesce(F.col("opted_out"), F.lit(False)).alias("opted_out"))


def output_id(invocation_id: Column, stream: Column, content_hash: Column) -> Column:
    """A stable output id derived from its run, stream and content.

    Derived by hash, so a retried task produces the same id.
    """
    h = F.sha2(F.concat_ws("\u0000", invocation_id, stream, content_hash), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def prepare_outputs(streams: DataFrame, runs: DataFrame) -> DataFrame:
    """Output rows for the standard streams of known runs, with their payloads.

    One row per distinct (run, stream, content).  The result keeps the raw
    ``content`` column so the caller can add new payloads to the blob pool.
    """
    days = runs.groupBy(F.col("id").alias("invocation_id")).agg(
        F.min(utc_date(F.col("timestamp"))).alias("date"))
    s = (streams.filter(F.col("stream").isin(*STANDARD_STREAMS))
         .withColumn("content_hash", T.sha256_hex(F.col("content")))
         .dropDuplicates(["invocation_id", "stream", "content_hash"])
         .join(days, "invocation_id"))
    size = F.octet_length("content").cast("bigint")
    inline = size < T.INLINE_LIMIT
    return s.select(
        output_id(F.col("invocation_id"), F.col("stream"), F.col("content_hash")).alias("id"),
        "invocation_id", "stream", "content_hash", size.alias("byte_length"),
        F.when(inline, "inline").otherwise("blob").alias("storage_type"),
        F.when(inline, T.inline_ref(F.col("content"))).otherwise(T.blob_ref(F.col("content_hash")))
         .alias("storage_ref"),
        F.lit(None).cast("string").alias("content_type"), "date", "content")


def new_blobs(prepared: DataFrame, pool: DataFrame, stored_at) -> DataFrame:
    """Blob-sized payloads whose hash the pool lacks, each hash once."""
    return (prepared.filter(F.col("storage_type") == "blob")
            .select("content_hash", "content").dropDuplicates(["content_hash"])
            .join(pool.select("content_hash"), "content_hash", "left_anti")
            .withColumn("stored_at", utc_lit(stored_at)))


def one_row_per_run(runs: DataFrame) -> DataFrame:
    """One feed row per id: the first by start, status, session, command and exit code, missing values last.

    Attempt, outcome and session of a run then come from the same delivery.
    """
    first = ["timestamp", "status", "session_id", "cmd", "exit_code"]
    rest = [f.name for f in runs.schema if f.dataType.typeName() != "map" and f.name not in ("id", *first)]
    order = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_last() for c in first + rest])
    return runs.withColumn("_row", F.row_number().over(order)).filter("_row = 1").drop("_row")


def admitted_runs(feed: DataFrame, streams: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Valid runs that pass every gate, with redacted command and derived executable.

    Gates, in order: the id is not stored yet; no stream carries the
    opt-out marker; the raw command is neither sensitive nor noise.
    """
    runs = valid_feed(feed)
    runs = runs.join(stored_ids.select("id"), "id", "left_anti")
    runs = runs.join(opted_out_runs(streams), "id", "left_anti")
    runs = runs.filter(~PV.is_sensitive(F.col("cmd")) & ~PV.is_noise(F.col("cmd")))
    redacted = PV.redact(F.col("cmd"))
    return (one_row_per_run(runs).withColumn("cmd", redacted)
            .withColumn("executable", PV.executable(F.col("cmd")))
            .withColumn("exit_code", F.when(F.col("status") == "completed", F.col("exit_code"))))


def session_registrations(runs: DataFrame) -> DataFrame:
    """One registration per session of the admitted runs (its earliest run)."""
    return (runs.groupBy("session_id")
            .agg(F.min_by(F.struct("client_id", "cwd", "timestamp"), F.col("timestamp")).alias("s"))
            .select("session_id", F.col("s.client_id").alias("client_id"),
                    F.lit("runner").alias("invoker"), F.lit(0).alias("invoker_pid"),
                    F.lit("cli").alias("invoker_type"), F.col("s.timestamp").alias("registered_at"),
                    F.col("s.cwd").alias("cwd"), utc_date(F.col("s.timestamp")).alias("date")))


def admission_summary(runs: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per admitted run, as returned by ingestion."""
    n = prepared.groupBy("invocation_id").agg(F.count(F.lit(1)).alias("n_outputs"))
    return (runs.join(n.withColumnRenamed("invocation_id", "id"), "id", "left")
            .select("id", "session_id", "timestamp", "cmd", "executable", "status", "exit_code",
                    F.coalesce(F.col("n_outputs"), F.lit(0)).cast("bigint").alias("n_outputs")))


# Kinds of ending a run can have; only a completed run has an exit code.
ENDING_KINDS = ("completed", "killed", "timeout", "orphaned")


def ending_outcomes(endings: DataFrame) -> DataFrame:
    """Outcome records from run endings of four kinds.

    ``endings`` has attempt_id, kind, completed_at, date and optionally
    exit_code, duration_ms and signal.  A completed run keeps its exit code;
    a killed one keeps its signal; a timed-out one is flagged; an orphaned
    one (recovered) has only the recovery mark.  All but completed have a
    NULL exit code and so read as orphaned in the invocations view.
    """
    cols = set(endings.columns)

    def opt(name, kind):
        return F.col(name) if name in cols else F.lit(None).cast(kind)

    kind = F.col("kind")
    return endings.filter(kind.isin(*ENDING_KINDS)).select(
        "attempt_id", "completed_at",
        F.when(kind == "completed", opt("exit_code", "int")).alias("exit_code"),
        F.when(kind != "orphaned", opt("duration_ms", "bigint")).alias("duration_ms"),
        F.when(kind == "killed", opt("signal", "int")).alias("signal"),
        F.when(kind == "timeout", F.lit(True)).alias("timeout"),
        F.when(kind == "orphaned", F.create_map(F.lit("recovery"), F.lit('{"reason": "closed"}')))
         .alias("metadata"),
        "date")
