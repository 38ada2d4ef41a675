"""Named queries over incoming runs: validation, privacy gates and derivations.

Each function takes ``(spark, path)`` for a snapshot folder.  ``*_SQL``
constants state the result in SQL (DuckDB dialect) where SQL can; the
redaction rules are checked against a step-by-step reimplementation in the
tests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.functions import privacy as PV
from runlog.operators import feed as FD
from runlog.sources.tables import load_tables


def validate_feed(spark: SparkSession, path: str) -> DataFrame:
    """Incoming run records that fail validation, with the reason."""
    return FD.validate_feed(load_tables(spark, path).run_feed).select("id", "client_id", "reason")


VALIDATE_FEED_SQL = """
SELECT id, client_id, reason FROM (
  SELECT DISTINCT id, session_id, timestamp, duration_ms, cwd, cmd, executable, runner_id, exit_code,
         status, format_hint, client_id, hostname, username, tag,
         CAST(map_entries(metadata) AS VARCHAR) AS m, CAST(map_entries(env) AS VARCHAR) AS e,
         CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
              WHEN timestamp IS NULL THEN 'missing_timestamp'
              WHEN cmd IS NULL THEN 'missing_cmd'
              WHEN session_id IS NULL THEN 'missing_session' END AS reason
  FROM run_feed) WHERE reason IS NOT NULL"""


def split_invocations(spark: SparkSession, path: str) -> DataFrame:
    """Outcome records split from valid flat runs."""
    _, outcomes = FD.split_invocations(load_tables(spark, path).run_feed)
    return outcomes.select("attempt_id", "completed_at", "exit_code", "duration_ms", "date")


SPLIT_INVOCATIONS_SQL = """
SELECT DISTINCT id AS attempt_id,
       timestamp + to_milliseconds(coalesce(duration_ms, 0)) AS completed_at,
       CASE WHEN status = 'orphaned' THEN NULL ELSE exit_code END AS exit_code,
       duration_ms, CAST(timezone('UTC', timestamp) AS DATE) AS date
FROM run_feed
WHERE id IS NOT NULL AND id <> '' AND timestamp IS NOT NULL AND cmd IS NOT NULL
  AND session_id IS NOT NULL AND status <> 'pending'"""


def derive_executable(spark: SparkSession, path: str) -> DataFrame:
    """Executable of each incoming run: basename of the first non-assignment word."""
    feed = load_tables(spark, path).run_feed
    pairs = feed.filter(FD.has_id(feed) & F.col("cmd").isNotNull()).select("id", "cmd").distinct()
    return pairs.select("id", PV.executable(F.col("cmd")).alias("executable"))


def derive_ci_context(spark: SparkSession, path: str) -> DataFrame:
    """CI provider and build reference of each incoming run from its environment."""
    return FD.derive_ci_context(load_tables(spark, path).run_feed)


DERIVE_CI_CONTEXT_SQL = """
WITH r AS (SELECT DISTINCT ON (id) id, env FROM run_feed WHERE id IS NOT NULL AND id <> '')
SELECT id,
  CASE WHEN map_contains(env, 'GITHUB_ACTIONS') THEN 'github'
       WHEN map_contains(env, 'GITLAB_CI') THEN 'gitlab'
       WHEN map_contains(env, 'JENKINS_URL') THEN 'jenkins'
       WHEN map_contains(env, 'CIRCLECI') THEN 'circleci'
       WHEN map_contains(env, 'TRAVIS') THEN 'travis'
       WHEN env['CI'] IN ('true', '1') THEN 'unknown' END AS provider,
  CASE WHEN map_contains(env, 'GITHUB_ACTIONS') THEN env['GITHUB_RUN_ID']
       WHEN map_contains(env, 'GITLAB_CI') THEN env['CI_JOB_ID']
       WHEN map_contains(env, 'JENKINS_URL') THEN env['BUILD_NUMBER']
       WHEN map_contains(env, 'CIRCLECI') THEN env['CIRCLE_BUILD_NUM']
       WHEN map_contains(env, 'TRAVIS') THEN env['TRAVIS_BUILD_ID'] END AS run_ref
FROM r"""


def redact_commands(spark: SparkSession, path: str) -> DataFrame:
    """Raw incoming commands with secret values masked."""
    feed = load_tables(spark, path).run_feed
    pairs = feed.filter(FD.has_id(feed) & F.col("cmd").isNotNull()).select("id", "cmd").distinct()
    return pairs.select("id", PV.redact(F.col("cmd")).alias("redacted"))


def exclude_sensitive(spark: SparkSession, path: str) -> DataFrame:
    """Incoming commands flagged because they match a sensitive pattern."""
    return FD.command_flags(load_tables(spark, path).run_feed).select("id", "cmd", "excluded")


def drop_noise(spark: SparkSession, path: str) -> DataFrame:
    """Incoming commands flagged as not worth recording."""
    return FD.command_flags(load_tables(spark, path).run_feed).select("id", "cmd", "noise")


def drop_opted_out(spark: SparkSession, path: str) -> DataFrame:
    """Runs whose captured output carries the opt-out marker."""
    t = load_tables(spark, path)
    return FD.drop_opted_out(t.run_feed, t.feed_streams)


def store_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Captured streams of valid runs stored by content hash, inline or as blobs."""
    t = load_tables(spark, path)
    runs = FD.valid_feed(t.run_feed)
    return FD.prepare_outputs(t.feed_streams, runs).select(
        "invocation_id", "stream", "content_hash", "byte_length", "storage_type", "storage_ref",
        "date")


STORE_OUTPUTS_SQL = """
WITH v AS (SELECT id, min(CAST(timezone('UTC', timestamp) AS DATE)) AS date FROM run_feed
           WHERE id IS NOT NULL AND id <> '' AND timestamp IS NOT NULL AND cmd IS NOT NULL
             AND session_id IS NOT NULL GROUP BY id),
s AS (SELECT DISTINCT invocation_id, stream, content FROM feed_streams
      WHERE stream IN ('stdout', 'stderr', 'combined'))
SELECT s.invocation_id, s.stream, sha256(s.content) AS content_hash,
       CAST(octet_length(s.content) AS BIGINT) AS byte_length,
       CASE WHEN octet_length(s.content) < 4096 THEN 'inline' ELSE 'blob' END AS storage_type,
       CASE WHEN octet_length(s.content) < 4096
            THEN 'data:application/octet-stream;base64,' || to_base64(s.content)
            ELSE 'file://recent/blobs/content/' || substr(sha256(s.content), 1, 2) || '/' || sha256(s.content) || '.bin'
       END AS storage_ref, v.date
FROM s JOIN v ON v.id = s.invocation_id"""
