"""Named maintenance and staging queries over a snapshot folder.

These return each job's plan (what it would write or remove); the jobs that
apply a plan to a live store are in :mod:`runlog.operators.maintenance` and
:mod:`runlog.operators.staging`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.operators import maintenance as M
from runlog.operators import outputs as O
from runlog.operators import staging as ST
from runlog.plans.params import as_of
from runlog.sources.tables import load_tables


def recover_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Pending runs closed as orphaned when stale or when their runner is gone."""
    t = load_tables(spark, path)
    return M.orphan_decisions(t.attempts, t.outcomes, t.live_runners, as_of(spark), 24).select(
        "id", "decision", "reason")


RECOVER_ORPHANS_SQL = """
WITH p AS (SELECT DISTINCT id, hostname, machine_id, timestamp FROM attempts a
           WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.attempt_id = a.id)),
l AS (SELECT DISTINCT hostname, runner_id FROM live_runners),
d AS (SELECT p.id,
        p.timestamp < TIMESTAMPTZ '2024-03-31 23:59:59+00' - INTERVAL 24 HOURS AS stale,
        p.machine_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM l WHERE l.hostname = p.hostname AND l.runner_id = p.machine_id) AS dead
      FROM p)
SELECT id, CASE WHEN stale OR dead THEN 'orphaned' ELSE 'pending' END AS decision,
       CASE WHEN stale THEN 'stale' WHEN dead THEN 'dead_runner' END AS reason
FROM d"""


def gc_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Pooled payloads that garbage collection would delete."""
    t = load_tables(spark, path)
    return O.garbage_blobs(t.blobs, t.outputs, as_of(spark) - dt.timedelta(days=30))


GC_BLOBS_SQL = """
SELECT content_hash, CAST(octet_length(content) AS BIGINT) AS byte_length, stored_at FROM blobs
WHERE stored_at < TIMESTAMPTZ '2024-03-01 23:59:59+00'
  AND content_hash NOT IN (SELECT content_hash FROM outputs)"""


def stage_runs(spark: SparkSession, path: str) -> DataFrame:
    """Staged runs that pass the privacy gates, per client by recency."""
    return ST.list_staged(load_tables(spark, path).staging)


def rotate_staging(spark: SparkSession, path: str) -> DataFrame:
    """Staged entries kept by rotation: 100 entries, 100 MB and 24 hours per client."""
    kept = ST.rotation(load_tables(spark, path).staging, as_of(spark))
    return kept.select("id", "client_id", F.col("position").cast("int"))


ROTATE_STAGING_SQL = """
SELECT id, client_id, CAST(position AS INTEGER) AS position FROM (
  SELECT id, client_id, started_at,
         row_number() OVER w AS position,
         sum(coalesce(output_size, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bytes
  FROM staging WINDOW w AS (PARTITION BY client_id ORDER BY started_at DESC, id DESC))
WHERE position <= 100 AND bytes <= 104857600
  AND started_at > TIMESTAMPTZ '2024-03-31 23:59:59+00' - INTERVAL 24 HOURS"""


def promote_staged(spark: SparkSession, path: str, client: str = "ci@runner-pool") -> DataFrame:
    """Staged runs of a client that promotion would move into the store."""
    t = load_tables(spark, path)
    return ST.promotion_plan(t.staging, t.attempts, client=client).select(
        "id", "client_id", "cmd", "timestamp", "exit_code", "tag", "stdout_bytes")


def compact_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Files of each session, table and day that are due to become one."""
    return M.session_merges(spark.read.parquet(f"{path}/store_files.parquet"))


COMPACT_SESSIONS_SQL = """
WITH ranked AS (SELECT *, row_number() OVER g AS n FROM store_files
                WINDOW g AS (PARTITION BY tier, table_name, date, session_id, compacted ORDER BY modified_at DESC, path DESC)),
chosen AS (SELECT *, count(*) OVER g AS merge_files, CAST(sum(size_bytes) OVER g AS BIGINT) AS merge_bytes
           FROM ranked WHERE compacted OR n > 50 WINDOW g AS (PARTITION BY tier, table_name, date, session_id, compacted))
SELECT path, CASE WHEN compacted THEN 'compacted' ELSE 'raw' END AS kind, merge_files, merge_bytes
FROM chosen WHERE merge_files >= CASE WHEN compacted THEN 10 ELSE 2 END"""


def compaction_groups(spark: SparkSession, path: str) -> DataFrame:
    """Each file of a store with the group of files it is to be merged with, near a target of 1 MB."""
    return M.merge_groups(spark.read.parquet(f"{path}/store_files.parquet"), 1 << 20).select("path", "merge_group")


COMPACTION_GROUPS_SQL = """
SELECT path, CAST((sum(size_bytes) OVER (PARTITION BY tier, table_name, date ORDER BY path) - size_bytes) // 1048576 AS INT) AS merge_group
FROM store_files"""
