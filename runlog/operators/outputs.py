"""Captured output: payload resolution, derived text and output reports.

Small payloads live inline in ``storage_ref`` as data URIs; large ones live
once per content hash in the ``blobs`` pool.  Work on payloads is done once
per distinct blob and joined back to the outputs that share it, so one log
shared by thousands of runs is decoded or parsed only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlog.functions import text as T
from runlog.functions.utc import utc_lit
from runlog.operators.runs import distinct_attempts, distinct_outputs, top_by

OUTPUT_KEYS = ["id", "invocation_id", "stream", "content_hash", "byte_length", "storage_type",
               "storage_ref", "date"]


def is_inline(storage_ref: Column) -> Column:
    return F.coalesce(storage_ref.startswith("data:"), F.lit(False))


def derive_from_payload(outputs: DataFrame, blobs: DataFrame,
                        derive: dict[str, Callable[[Column], Column]],
                        keep: list[str] | None = None) -> DataFrame:
    """Per output id, columns computed from its payload bytes.

    ``derive`` maps result names to functions of the bytes.  Inline payloads
    are decoded in place; blob payloads are computed once per referenced
    hash and joined back by hash (NULL input when the blob is absent).
    """
    keep = keep or OUTPUT_KEYS
    outs = distinct_outputs(outputs).select(*sorted(set(keep) | {"id", "content_hash", "storage_ref"}))
    inline = outs.filter(is_inline(F.col("storage_ref")))
    inline = inline.select(*keep, *[fn(T.inline_payload(F.col("storage_ref"))).alias(name)
                                    for name, fn in derive.items()])
    pooled = outs.filter(~is_inline(F.col("storage_ref")))
    wanted = pooled.select("content_hash").distinct()
    per_hash = (blobs.join(wanted, "content_hash", "left_semi")
                .select("content_hash", *[fn(F.col("content")).alias(name)
                                          for name, fn in derive.items()]))
    pooled = pooled.join(per_hash, "content_hash", "left").select(*keep, *derive.keys())
    return inline.unionByName(pooled)


def output_content(outputs: DataFrame, blobs: DataFrame) -> DataFrame:
    """The raw bytes of every output; ``found`` is false for an absent blob."""
    out = derive_from_payload(outputs, blobs, {"content": lambda c: c},
                              keep=["id", "invocation_id", "stream"])
    return out.select(F.col("id").alias("output_id"), "invocation_id", "stream", "content",
                      F.col("content").isNotNull().alias("found"))


def stripped_text(outputs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Every output's text with terminal escapes removed (NULL for absent blobs)."""
    out = derive_from_payload(outputs, blobs, {"text": T.clean_text}, keep=["id"])
    return out.select(F.col("id").alias("output_id"), "text")


def head_tail(outputs: DataFrame, blobs: DataFrame, head: int = 3, tail: int = 2) -> DataFrame:
    """The first ``head`` and last ``tail`` lines of every output's clean text."""
    def both(content: Column) -> Column:
        text = T.clean_text(content)
        return F.struct(T.head_lines(text, head).alias("h"), T.tail_lines(text, tail).alias("t"))
    out = derive_from_payload(outputs, blobs, {"_ht": both}, keep=["id"])
    return out.select(F.col("id").alias("output_id"), F.col("_ht.h").alias(f"head{head}"),
                      F.col("_ht.t").alias(f"tail{tail}"))


def combine_streams(outputs: DataFrame, blobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """One byte string per run: non-stderr streams by name, then stderr.

    A run has a handful of streams, so gathering them per run is bounded.
    """
    runs = distinct_attempts(attempts).select(F.col("id").alias("invocation_id"))
    outs = distinct_outputs(outputs).join(runs, "invocation_id", "left_semi")
    content = derive_from_payload(outs, blobs, {"content": lambda c: c},
                                  keep=["id", "invocation_id", "stream"])
    part = F.struct((F.col("stream") == "stderr").alias("k1"),
                    F.when(F.col("stream") == "stderr", F.lit("")).otherwise(F.col("stream")).alias("k2"),
                    F.col("id").alias("k3"),
                    F.coalesce(F.col("content"), F.lit(bytearray())).alias("c"))
    grouped = content.groupBy("invocation_id").agg(F.array_sort(F.collect_list(part)).alias("_p"))
    joined = F.aggregate(F.transform("_p", lambda p: p["c"]), F.lit(bytearray()),
                         lambda acc, x: F.concat(acc, x))
    return grouped.select("invocation_id", joined.alias("content"),
                          F.octet_length(joined).cast("bigint").alias("byte_length"))


def invocations_with_outputs(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every run with each of its outputs; a run with none gives one NULL row."""
    outs = distinct_outputs(outputs).select(
        F.col("invocation_id").alias("id"), F.col("id").alias("output_id"), "stream",
        "byte_length", "storage_type", "storage_ref")
    return runs.select("id", "cmd", "status", "exit_code", "timestamp", "date").join(outs, "id", "left")


def select_outputs(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Outputs of the chosen runs numbered by stream name, then output id."""
    outs = distinct_outputs(outputs).join(
        runs.select(F.col("id").alias("invocation_id")), "invocation_id", "left_semi")
    w = Window.partitionBy("invocation_id").orderBy("stream", "id")
    return outs.select("invocation_id", F.row_number().over(w).cast("int").alias("position"),
                       F.col("id").alias("output_id"), "stream", "byte_length", "storage_type",
                       "storage_ref")


def largest_outputs(runs: DataFrame, outputs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest outputs of known runs, with their commands."""
    outs = distinct_outputs(outputs).select(
        F.col("id").alias("output_id"), F.col("invocation_id").alias("id"), "stream",
        "byte_length", "storage_type")
    top = top_by(outs.join(runs.select("id"), "id", "left_semi"), k,
                 F.col("byte_length").desc(), F.col("output_id").asc())
    return top.join(runs.select("id", "cmd"), "id").select(
        F.col("rank").cast("int"), "output_id", "cmd", "stream",
        (F.col("byte_length") / F.lit(1024.0)).alias("size_kb"), "storage_type")


def capture_state(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Which streams each run captured with non-empty content, and a class."""
    outs = distinct_outputs(outputs)
    flags = outs.groupBy(F.col("invocation_id").alias("id")).agg(
        F.bool_or((F.col("stream") == "stdout") & (F.col("byte_length") > 0)).alias("has_stdout"),
        F.bool_or((F.col("stream") == "stderr") & (F.col("byte_length") > 0)).alias("has_stderr"),
        F.bool_or((F.col("stream") == "combined") & (F.col("byte_length") > 0)).alias("has_combined"),
        F.lit(True).alias("_any"))
    j = runs.select("id").join(flags, "id", "left")
    f = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_stdout", "has_stderr", "has_combined", "_any")}
    capture = (F.when(f["has_combined"], "combined")
               .when(f["has_stdout"] & f["has_stderr"], "both")
               .when(f["has_stdout"], "stdout").when(f["has_stderr"], "stderr")
               .when(f["_any"], "empty").otherwise("none"))
    return j.select("id", f["has_stdout"].alias("has_stdout"), f["has_stderr"].alias("has_stderr"),
                    f["has_combined"].alias("has_combined"), capture.alias("capture"))


def run_details(runs: DataFrame, outputs: DataFrame, diagnostics: DataFrame) -> DataFrame:
    """Per run: captured bytes per stream and the number of stored diagnostics.

    Each child table is aggregated per run first, so the joins are 1:1.
    """
    outs = distinct_outputs(outputs).groupBy(F.col("invocation_id").alias("id")).agg(
        *[F.sum(F.when(F.col("stream") == s, F.col("byte_length"))).alias(f"{s}_bytes")
          for s in ("stdout", "stderr", "combined")])
    evs = diagnostics.groupBy(F.col("invocation_id").alias("id")).agg(
        F.count(F.lit(1)).alias("event_count"))
    j = runs.select("id", "cmd", "status", "exit_code", "duration_ms", "timestamp") \
        .join(outs, "id", "left").join(evs, "id", "left")
    return j.select("id", "cmd", "status", "exit_code", "duration_ms", "timestamp",
                    *[F.coalesce(F.col(f"{s}_bytes"), F.lit(0)).cast("bigint").alias(f"{s}_bytes")
                      for s in ("stdout", "stderr", "combined")],
                    F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"))


# ----------------------------------------------------------- storage -------

def output_size_by_stream(outputs: DataFrame) -> DataFrame:
    """Count, total MB and mean KB of captured output per stream."""
    return distinct_outputs(outputs).groupBy("stream").agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum("byte_length") / F.lit(1048576.0)).alias("total_mb"),
        (F.avg("byte_length") / F.lit(1024.0)).alias("avg_kb"))


def dedup_ratio(outputs: DataFrame) -> DataFrame:
    """Outputs, distinct hashes, duplicates and duplicate percentage."""
    from runlog.operators.reports import rounded
    agg = distinct_outputs(outputs).agg(
        F.count(F.lit(1)).alias("total_outputs"),
        F.countDistinct("content_hash").alias("unique_blobs"))
    return agg.select(
        "total_outputs", "unique_blobs",
        (F.col("total_outputs") - F.col("unique_blobs")).alias("duplicates"),
        rounded(F.col("total_outputs") - F.col("unique_blobs"), F.col("total_outputs"), 1, 100)
        .alias("dedup_percent"))


def blob_outputs(outputs: DataFrame) -> DataFrame:
    return distinct_outputs(outputs).filter(F.col("storage_type") == "blob")


def blob_tiers(outputs: DataFrame, cutoff) -> DataFrame:
    """Per referenced blob: latest reference date, and ``cold`` once it is <= cutoff."""
    return (blob_outputs(outputs).groupBy("content_hash")
            .agg(F.max("date").alias("last_ref_date"))
            .withColumn("tier", F.when(F.col("last_ref_date") <= F.lit(cutoff), "cold")
                        .otherwise("hot")))


def storage_savings(outputs: DataFrame, cutoff) -> DataFrame:
    """Logical against stored bytes of blob outputs per tier, each blob counted once."""
    from runlog.operators.reports import rounded
    per_hash = blob_outputs(outputs).groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("refs"), F.sum("byte_length").alias("logical"),
        F.max("byte_length").alias("size"), F.max("date").alias("last"))
    tier = F.when(F.col("last") <= F.lit(cutoff), "archive").otherwise("recent")
    agg = per_hash.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("blobs"), F.sum("refs").alias("refs"),
        F.sum("logical").alias("logical_bytes"), F.sum("size").alias("stored_bytes"))
    return agg.withColumn("saved_pct", rounded(F.col("logical_bytes") - F.col("stored_bytes"),
                                               F.col("logical_bytes"), 2, 100))


def blob_registry(outputs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per blob: size, reference count, first and last use by its runs' start times."""
    times = distinct_attempts(attempts).select(F.col("id").alias("invocation_id"), "timestamp")
    return (blob_outputs(outputs).join(times, "invocation_id", "left")
            .groupBy("content_hash")
            .agg(F.max("byte_length").alias("byte_length"),
                 F.count(F.lit(1)).alias("ref_count"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_accessed")))


def most_reused_blobs(outputs: DataFrame, attempts: DataFrame, min_refs: int = 5,
                      k: int = 20) -> DataFrame:
    """Blobs saving the most bytes through sharing, with distinct producing programs."""
    programs = distinct_attempts(attempts).select(F.col("id").alias("invocation_id"), "executable")
    agg = (blob_outputs(outputs).join(programs, "invocation_id", "left")
           .groupBy("content_hash")
           .agg(F.count(F.lit(1)).alias("ref_count"), F.max("byte_length").alias("_size"),
                F.countDistinct("executable").alias("unique_programs")))
    return (agg.filter(F.col("ref_count") > min_refs)
            .select("content_hash", "ref_count",
                    (F.col("_size") / F.lit(1048576.0)).alias("size_mb"),
                    (F.col("ref_count") * F.col("_size") / F.lit(1048576.0)).alias("saved_mb"),
                    "unique_programs")
            .orderBy(F.col("saved_mb").desc(), F.col("content_hash").asc()).limit(k))


def verify_blobs(blobs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Rehash every pooled payload and check every blob reference."""
    expected = outputs.groupBy("content_hash").agg(
        F.max("byte_length").alias("expected_length"),
        F.max(F.col("storage_type") == "blob").alias("_pooled"))
    pool = blobs.select("content_hash", T.sha256_hex(F.col("content")).alias("actual_hash"),
                        F.octet_length("content").cast("bigint").alias("byte_length"))
    j = (pool.join(expected, "content_hash", "full")
         .filter(F.col("actual_hash").isNotNull() | F.col("_pooled")))
    status = (F.when(F.col("actual_hash").isNull(), "missing")
              .when(F.col("actual_hash") != F.col("content_hash"), "hash_mismatch")
              .when(F.col("expected_length").isNotNull()
                    & (F.col("expected_length") != F.col("byte_length")), "length_mismatch")
              .otherwise("ok"))
    return j.select("content_hash", "actual_hash", "byte_length", "expected_length",
                    status.alias("status"))


def garbage_blobs(blobs: DataFrame, outputs: DataFrame, stored_before) -> DataFrame:
    """Pooled payloads no output references and stored before ``stored_before``."""
    refs = outputs.select("content_hash")
    return (blobs.filter(F.col("stored_at") < utc_lit(stored_before))
            .join(refs, "content_hash", "left_anti")
            .select("content_hash", F.octet_length("content").cast("bigint").alias("byte_length"),
                    "stored_at"))
