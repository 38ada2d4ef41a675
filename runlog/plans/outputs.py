"""Named queries over captured output and the blob pool.

Each function takes ``(spark, path)`` for a snapshot folder.  ``*_SQL``
constants state the same result in SQL (DuckDB dialect) where plain SQL can
say it; payload text queries are checked against a brute-force decoder in
the tests instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.operators import outputs as O
from runlog.operators import search as SE
from runlog.operators.runs import latest_with_output as _latest
from runlog.plans.params import as_of, today
from runlog.plans.runs import INVOCATIONS_SQL
from runlog.session import scratch_path
from runlog.sources.tables import load_tables

DISTINCT_OUTPUTS_SQL = "SELECT DISTINCT ON (id) * FROM outputs"


def read_output_content(spark: SparkSession, path: str) -> DataFrame:
    """The raw bytes of every stored output, from inline data or the blob pool."""
    t = load_tables(spark, path)
    return O.output_content(t.outputs, t.blobs)


READ_OUTPUT_CONTENT_SQL = f"""
WITH o AS ({DISTINCT_OUTPUTS_SQL})
SELECT o.id AS output_id, o.invocation_id, o.stream,
       CASE WHEN starts_with(o.storage_ref, 'data:')
            THEN from_base64(substr(o.storage_ref, strpos(o.storage_ref, ',') + 1))
            ELSE b.content END AS content,
       (CASE WHEN starts_with(o.storage_ref, 'data:') THEN true ELSE b.content IS NOT NULL END) AS found
FROM o LEFT JOIN blobs b ON b.content_hash = o.content_hash AND NOT starts_with(o.storage_ref, 'data:')"""


def strip_ansi(spark: SparkSession, path: str) -> DataFrame:
    """Every stored output as text, terminal escapes removed."""
    t = load_tables(spark, path)
    return O.stripped_text(t.outputs, t.blobs)


def head_tail_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first three and last two lines of every stored output."""
    t = load_tables(spark, path)
    return O.head_tail(t.outputs, t.blobs, 3, 2)


def combine_streams(spark: SparkSession, path: str) -> DataFrame:
    """One byte string per run: its non-stderr streams by name, then stderr."""
    t = load_tables(spark, path)
    return O.combine_streams(t.outputs, t.blobs, t.attempts)


def invocations_with_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Every run with each of its output streams, keeping runs without any."""
    t = load_tables(spark, path)
    return O.invocations_with_outputs(t.runs, t.outputs)


INVOCATIONS_WITH_OUTPUTS_SQL = INVOCATIONS_SQL + f""",
o AS ({DISTINCT_OUTPUTS_SQL})
SELECT i.id, i.cmd, i.status, i.exit_code, i.timestamp, i.date, o.id AS output_id, o.stream,
       o.byte_length, o.storage_type, o.storage_ref
FROM invocations i LEFT JOIN o ON o.invocation_id = i.id"""


def select_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Outputs of failed ``make test`` runs in stream-name order."""
    t = load_tables(spark, path)
    chosen = t.runs_where(where=F.col("cmd") == "make test").filter(F.col("exit_code") != 0)
    return O.select_outputs(chosen, t.outputs)


SELECT_OUTPUTS_SQL = INVOCATIONS_SQL + f""",
o AS ({DISTINCT_OUTPUTS_SQL})
SELECT o.invocation_id,
       CAST(row_number() OVER (PARTITION BY o.invocation_id ORDER BY o.stream, o.id) AS INTEGER) AS position,
       o.id AS output_id, o.stream, o.byte_length, o.storage_type, o.storage_ref
FROM o WHERE o.invocation_id IN (SELECT id FROM invocations WHERE cmd = 'make test' AND exit_code <> 0)"""


def latest_with_output(spark: SparkSession, path: str) -> DataFrame:
    """The newest run that captured output, with its first stream by name."""
    t = load_tables(spark, path)
    return _latest(t.runs, t.outputs)


LATEST_WITH_OUTPUT_SQL = INVOCATIONS_SQL + f""",
o AS ({DISTINCT_OUTPUTS_SQL}),
r AS (SELECT id, cmd FROM invocations WHERE id IN (SELECT invocation_id FROM o)
      ORDER BY timestamp DESC, id DESC LIMIT 1)
SELECT r.id, r.cmd, f.id AS output_id, f.stream, f.byte_length
FROM r LEFT JOIN (SELECT * FROM o WHERE invocation_id = (SELECT id FROM r)
                  ORDER BY stream, id LIMIT 1) f ON f.invocation_id = r.id"""


def largest_outputs(spark: SparkSession, path: str) -> DataFrame:
    """The ten largest captured outputs with the commands that produced them."""
    t = load_tables(spark, path)
    return O.largest_outputs(t.runs, t.outputs, 10)


LARGEST_OUTPUTS_SQL = INVOCATIONS_SQL + f""",
o AS ({DISTINCT_OUTPUTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY o.byte_length DESC, o.id ASC) AS INTEGER) AS rank,
       o.id AS output_id, i.cmd, o.stream, o.byte_length / 1024.0 AS size_kb, o.storage_type
FROM o JOIN invocations i ON i.id = o.invocation_id
ORDER BY o.byte_length DESC, o.id ASC LIMIT 10"""


def capture_state(spark: SparkSession, path: str) -> DataFrame:
    """Classify each run by the streams it captured with non-empty content."""
    t = load_tables(spark, path)
    return O.capture_state(t.runs, t.outputs)


CAPTURE_STATE_SQL = INVOCATIONS_SQL + f""",
o AS ({DISTINCT_OUTPUTS_SQL}),
f AS (SELECT invocation_id,
        bool_or(stream = 'stdout' AND byte_length > 0) AS s, bool_or(stream = 'stderr' AND byte_length > 0) AS e,
        bool_or(stream = 'combined' AND byte_length > 0) AS c FROM o GROUP BY invocation_id)
SELECT i.id, coalesce(f.s, false) AS has_stdout, coalesce(f.e, false) AS has_stderr,
       coalesce(f.c, false) AS has_combined,
       CASE WHEN f.c THEN 'combined' WHEN f.s AND f.e THEN 'both' WHEN f.s THEN 'stdout'
            WHEN f.e THEN 'stderr' WHEN f.invocation_id IS NOT NULL THEN 'empty' ELSE 'none' END AS capture
FROM invocations i LEFT JOIN f ON f.invocation_id = i.id"""


def run_details(spark: SparkSession, path: str) -> DataFrame:
    """Per run: stdout, stderr and combined bytes and the number of diagnostics."""
    t = load_tables(spark, path)
    return O.run_details(t.runs, t.outputs, t.diagnostics)


RUN_DETAILS_SQL = INVOCATIONS_SQL + f""",
o AS ({DISTINCT_OUTPUTS_SQL}),
b AS (SELECT invocation_id, sum(byte_length) FILTER (WHERE stream = 'stdout') AS so,
        sum(byte_length) FILTER (WHERE stream = 'stderr') AS se,
        sum(byte_length) FILTER (WHERE stream = 'combined') AS sc FROM o GROUP BY 1),
e AS (SELECT invocation_id, count(*) AS n FROM diagnostics GROUP BY 1)
SELECT i.id, i.cmd, i.status, i.exit_code, i.duration_ms, i.timestamp,
       CAST(coalesce(b.so, 0) AS BIGINT) AS stdout_bytes, CAST(coalesce(b.se, 0) AS BIGINT) AS stderr_bytes,
       CAST(coalesce(b.sc, 0) AS BIGINT) AS combined_bytes, coalesce(e.n, 0) AS event_count
FROM invocations i LEFT JOIN b ON b.invocation_id = i.id LEFT JOIN e ON e.invocation_id = i.id"""


def output_size_by_stream(spark: SparkSession, path: str) -> DataFrame:
    """Count, total megabytes and mean kilobytes of output per stream."""
    return O.output_size_by_stream(load_tables(spark, path).outputs)


OUTPUT_SIZE_BY_STREAM_SQL = f"""
SELECT stream, count(*) AS count, sum(byte_length) / 1048576.0 AS total_mb,
       avg(byte_length) / 1024.0 AS avg_kb
FROM ({DISTINCT_OUTPUTS_SQL}) GROUP BY stream"""


def dedup_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Outputs, distinct hashes, duplicates and duplicate percentage."""
    return O.dedup_ratio(load_tables(spark, path).outputs)


DEDUP_RATIO_SQL = f"""
SELECT count(*) AS total_outputs, count(DISTINCT content_hash) AS unique_blobs,
       count(*) - count(DISTINCT content_hash) AS duplicates,
       round(100.0 * (count(*) - count(DISTINCT content_hash)) / nullif(count(*), 0), 1) AS dedup_percent
FROM ({DISTINCT_OUTPUTS_SQL})"""


def _archive_cutoff(spark: SparkSession, days: int = 14) -> dt.date:
    return today(spark) - dt.timedelta(days=days)


def storage_savings(spark: SparkSession, path: str) -> DataFrame:
    """Logical against stored bytes of blob outputs per tier, each blob once."""
    return O.storage_savings(load_tables(spark, path).outputs, _archive_cutoff(spark))


STORAGE_SAVINGS_SQL = f"""
WITH h AS (SELECT content_hash, count(*) AS refs, sum(byte_length) AS logical,
                  max(byte_length) AS size, max(date) AS last
           FROM ({DISTINCT_OUTPUTS_SQL}) WHERE storage_type = 'blob' GROUP BY 1)
SELECT CASE WHEN last <= DATE '2024-03-17' THEN 'archive' ELSE 'recent' END AS tier,
       count(*) AS blobs, sum(refs) AS refs, CAST(sum(logical) AS BIGINT) AS logical_bytes,
       CAST(sum(size) AS BIGINT) AS stored_bytes,
       round(100.0 * (1 - sum(size) / sum(logical)), 2) AS saved_pct
FROM h GROUP BY 1"""


def blob_registry(spark: SparkSession, path: str) -> DataFrame:
    """One row per distinct large payload: size, references, first and last use."""
    t = load_tables(spark, path)
    return O.blob_registry(t.outputs, t.attempts)


BLOB_REGISTRY_SQL = f"""
WITH a AS (SELECT DISTINCT id, timestamp FROM attempts)
SELECT o.content_hash, max(o.byte_length) AS byte_length, count(*) AS ref_count,
       min(a.timestamp) AS first_seen, max(a.timestamp) AS last_accessed
FROM ({DISTINCT_OUTPUTS_SQL}) o LEFT JOIN a ON a.id = o.invocation_id
WHERE o.storage_type = 'blob' GROUP BY o.content_hash"""


def most_reused_blobs(spark: SparkSession, path: str) -> DataFrame:
    """The 20 blobs saving the most bytes through sharing."""
    t = load_tables(spark, path)
    return O.most_reused_blobs(t.outputs, t.attempts, 5, 20)


MOST_REUSED_BLOBS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (id) id, executable FROM attempts)
SELECT o.content_hash, count(*) AS ref_count, max(o.byte_length) / 1048576.0 AS size_mb,
       count(*) * max(o.byte_length) / 1048576.0 AS saved_mb,
       count(DISTINCT a.executable) AS unique_programs
FROM ({DISTINCT_OUTPUTS_SQL}) o LEFT JOIN a ON a.id = o.invocation_id
WHERE o.storage_type = 'blob' GROUP BY o.content_hash HAVING count(*) > 5
ORDER BY saved_mb DESC, o.content_hash ASC LIMIT 20"""


def tier_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Each referenced blob, cold once all its references are old enough to archive."""
    return O.blob_tiers(load_tables(spark, path).outputs, _archive_cutoff(spark))


TIER_BLOBS_SQL = f"""
SELECT content_hash, max(date) AS last_ref_date,
       CASE WHEN max(date) <= DATE '2024-03-17' THEN 'cold' ELSE 'hot' END AS tier
FROM ({DISTINCT_OUTPUTS_SQL}) WHERE storage_type = 'blob' GROUP BY 1"""


def verify_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Rehash every pooled payload and check every blob reference."""
    t = load_tables(spark, path)
    return O.verify_blobs(t.blobs, t.outputs)


VERIFY_BLOBS_SQL = f"""
WITH e AS (SELECT content_hash, max(byte_length) AS expected_length
           FROM ({DISTINCT_OUTPUTS_SQL}) WHERE storage_type = 'blob' GROUP BY 1),
p AS (SELECT content_hash, sha256(content) AS actual_hash, CAST(octet_length(content) AS BIGINT) AS byte_length FROM blobs)
SELECT coalesce(p.content_hash, e.content_hash) AS content_hash, p.actual_hash, p.byte_length, e.expected_length,
       CASE WHEN p.actual_hash IS NULL THEN 'missing'
            WHEN p.actual_hash <> p.content_hash THEN 'hash_mismatch'
            WHEN e.expected_length IS NOT NULL AND e.expected_length <> p.byte_length THEN 'length_mismatch'
            ELSE 'ok' END AS status
FROM p FULL JOIN e ON e.content_hash = p.content_hash"""


def garbage_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Pooled payloads that no output references, stored over 30 days ago."""
    t = load_tables(spark, path)
    return O.garbage_blobs(t.blobs, t.outputs, as_of(spark) - dt.timedelta(days=30))


GARBAGE_BLOBS_SQL = """
SELECT content_hash, CAST(octet_length(content) AS BIGINT) AS byte_length, stored_at FROM blobs
WHERE stored_at < TIMESTAMPTZ '2024-03-01 23:59:59+00'
  AND content_hash NOT IN (SELECT content_hash FROM outputs)"""


def search_index(spark: SparkSession, path: str) -> DataFrame:
    """Build the word index of all captured output, and return it."""
    t, folder = load_tables(spark, path), scratch_path(spark, "search")
    SE.add_outputs(t.outputs, t.blobs, folder)
    return SE.index_table(spark, folder)
