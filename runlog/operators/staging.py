"""The staging buffer: recent runs held unredacted before they are kept.

Entries pass the sensitive and noise gates on the way in, are listed per
client by recency, rotated to a bounded size, and promoted into the store
on request (redacted on the way out).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlog.functions import privacy as PV
from runlog.functions import text as T
from runlog.functions.utc import utc_date, utc_instant, utc_lit
from runlog.operators.feed import output_id


def newest_first() -> list:
    """Staging recency: started_at, then id, both descending."""
    return [F.col("started_at").desc(), F.col("id").desc()]


# Rotation limits per client.
MAX_ENTRIES = 100
MAX_BYTES = 100 * 1024 * 1024
MAX_AGE = dt.timedelta(hours=24)


def admit(staging: DataFrame) -> DataFrame:
    """Entries whose command is neither sensitive nor noise (left unredacted)."""
    return staging.filter(~PV.is_sensitive(F.col("cmd")) & ~PV.is_noise(F.col("cmd")))


def positions_within(df: DataFrame, key: str, order: list) -> DataFrame:
    """Number each key's rows from 1 in ``order``, without one task per key.

    The rows are numbered globally over a range-partitioned sort by
    (key, order), which splits a hot key across many tasks; each key's first
    global number is then subtracted.  Only one row per key is aggregated.
    """
    from runlog.operators.runs import global_positions
    ranked = global_positions(df, [F.col(key).asc_nulls_first(), *order], name="_g")
    first = ranked.groupBy(key).agg(F.min("_g").alias("_first"))
    return (ranked.join(first, key, "left")
            .withColumn("position", (F.col("_g") - F.col("_first") + 1).cast("int"))
            .drop("_g", "_first"))


def list_staged(staging: DataFrame) -> DataFrame:
    """Admitted entries numbered per client, newest first."""
    return positions_within(admit(staging), "client_id", newest_first()).select(
        "client_id", "position", "id", "cmd")


def rotation(staging: DataFrame, as_of, max_entries: int = MAX_ENTRIES,
             max_bytes: int = MAX_BYTES, max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Entries kept by rotation: per client, newest first, within all three limits.

    The entry limit is applied first as ``row_number() <= max_entries`` (a
    per-task group limit before the shuffle), so the running byte sum only
    ever sees ``max_entries`` rows per client.
    """
    cutoff = utc_instant(as_of) - max_age
    w = Window.partitionBy("client_id").orderBy(*newest_first())
    top = staging.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= max_entries)
    running = F.sum(F.coalesce(F.col("output_size"), F.lit(0))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (top.withColumn("_bytes", running)
            .filter((F.col("_bytes") <= max_bytes) & (F.col("started_at") > utc_lit(cutoff)))
            .drop("_bytes"))


def promotion_plan(staging: DataFrame, attempts: DataFrame, client: str | None = None,
                   ids: DataFrame | None = None, tag: str = "promoted") -> DataFrame:
    """Staged entries to move into the store: not yet stored, optionally one client.

    The command is redacted; id, start time and exit code are kept as staged.
    """
    chosen = staging
    if client is not None:
        chosen = chosen.filter(F.col("client_id") == F.lit(client))
    if ids is not None:
        chosen = chosen.join(ids.select("id"), "id", "left_semi")
    chosen = chosen.join(attempts.select("id"), "id", "left_anti")
    return chosen.select(
        "id", "client_id", PV.redact(F.col("cmd")).alias("cmd"),
        F.col("started_at").alias("timestamp"), "exit_code", F.lit(tag).alias("tag"),
        F.octet_length("content").cast("bigint").alias("stdout_bytes"),
        "cwd", "session_id", "duration_ms", "completed_at", "content")


def promoted_records(plan: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Attempt, outcome and stdout output records of a promotion plan."""
    attempts = plan.select(
        "id", "timestamp", "cmd", "cwd", "session_id", "tag",
        F.col("client_id").alias("source_client"), F.lit(None).cast("string").alias("machine_id"),
        F.lit(None).cast("string").alias("hostname"), PV.executable(F.col("cmd")).alias("executable"),
        F.lit(None).cast("string").alias("format_hint"),
        F.lit(None).cast("map<string,string>").alias("metadata"), utc_date(F.col("timestamp")).alias("date"))
    outcomes = plan.filter(F.col("completed_at").isNotNull() | F.col("exit_code").isNotNull()).select(
        F.col("id").alias("attempt_id"),
        F.coalesce(F.col("completed_at"), F.col("timestamp")).alias("completed_at"), "exit_code",
        "duration_ms", F.lit(None).cast("int").alias("signal"),
        F.lit(None).cast("boolean").alias("timeout"),
        F.lit(None).cast("map<string,string>").alias("metadata"), utc_date(F.col("timestamp")).alias("date"))
    stdout = plan.filter(F.col("content").isNotNull()).withColumn(
        "content_hash", T.sha256_hex(F.col("content")))
    inline = F.octet_length("content") < T.INLINE_LIMIT
    outputs = stdout.select(
        output_id(F.col("id"), F.lit("stdout"), F.col("content_hash")).alias("id"),
        F.col("id").alias("invocation_id"), F.lit("stdout").alias("stream"), "content_hash",
        F.octet_length("content").cast("bigint").alias("byte_length"),
        F.when(inline, "inline").otherwise("blob").alias("storage_type"),
        F.when(inline, T.inline_ref(F.col("content"))).otherwise(T.blob_ref(F.col("content_hash")))
         .alias("storage_ref"),
        F.lit(None).cast("string").alias("content_type"), utc_date(F.col("timestamp")).alias("date"),
        "content")
    return attempts, outcomes, outputs


def rotate(store, as_of) -> DataFrame:
    """Apply rotation to a store's staging table; returns the kept entries and their positions.

    The buffer is small by design (bounded per client), so it is rewritten
    whole from a staged copy.
    """
    from runlog.schemas import columns_of
    kept = store.stage("rotation", rotation(store.table("staging"), as_of).select(*columns_of("staging"), "position"))
    store.write_rows("staging", kept, mode="overwrite")
    return kept


def promote(store, client: str | None = None, ids: DataFrame | None = None, now=None) -> DataFrame:
    """Move chosen staged runs into the store and out of staging.

    Writes blobs and outputs first, then outcomes, attempts last, and only
    then rewrites staging without the promoted entries, so a retry after a
    failure finishes the job without duplicating anything.
    """
    import datetime as _dt
    from runlog.operators.feed import new_blobs
    from runlog.schemas import columns_of
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    plan = store.stage("promotion", promotion_plan(store.table("staging"), store.table("attempts"),
                                                   client=client, ids=ids))
    attempts, outcomes, outputs = promoted_records(plan)
    store.append("blobs", new_blobs(outputs, store.table("blobs"), now))
    store.append("outputs", outputs.drop("content"))
    store.append("outcomes", outcomes)
    store.append("attempts", attempts)
    store.refresh_touched(attempts)
    remaining = store.stage("staging", store.table("staging").join(plan.select("id"), "id", "left_anti")
                            .select(*columns_of("staging")))
    store.write_rows("staging", remaining, mode="overwrite")
    return plan.select("id", "client_id", "cmd", "timestamp", "exit_code", "tag", "stdout_bytes")


def admit_to_staging(store, runs: DataFrame) -> DataFrame:
    """Append runs that pass the sensitive and noise gates to staging, unredacted.

    ``runs`` has the staging columns; entries whose id is already staged
    are skipped, so a replay adds nothing.
    """
    from runlog.schemas import columns_of
    fresh = (admit(runs).select(*columns_of("staging")).dropDuplicates(["id"])
             .join(store.table("staging").select("id"), "id", "left_anti"))
    staged = store.stage("staging", fresh)
    store.write_rows("staging", staged)
    return staged
