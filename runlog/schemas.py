"""Explicit schemas of every runlog table.

Tables are always read with these schemas, so an empty or missing date
partition still yields zero typed rows and files are merged by column name.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMA_VERSION = 5

TABLE_DDL = {
    "shell_sessions": (
        "session_id STRING, client_id STRING, invoker STRING, invoker_pid INT, "
        "invoker_type STRING, registered_at TIMESTAMP, cwd STRING, date DATE"),
    "attempts": (
        "id STRING, timestamp TIMESTAMP, cmd STRING, cwd STRING, session_id STRING, "
        "tag STRING, source_client STRING, machine_id STRING, hostname STRING, "
        "executable STRING, format_hint STRING, metadata MAP<STRING,STRING>, date DATE"),
    "outcomes": (
        "attempt_id STRING, completed_at TIMESTAMP, exit_code INT, duration_ms BIGINT, "
        "signal INT, timeout BOOLEAN, metadata MAP<STRING,STRING>, date DATE"),
    "outputs": (
        "id STRING, invocation_id STRING, stream STRING, content_hash STRING, "
        "byte_length BIGINT, storage_type STRING, storage_ref STRING, "
        "content_type STRING, date DATE"),
    "blobs": "content_hash STRING, content BINARY, stored_at TIMESTAMP",
    "diagnostics": (
        "id STRING, invocation_id STRING, client_id STRING, hostname STRING, "
        "event_type STRING, severity STRING, ref_file STRING, ref_line INT, "
        "ref_column INT, message STRING, error_code STRING, test_name STRING, "
        "status STRING, format_used STRING, date DATE"),
    "run_feed": (
        "id STRING, session_id STRING, timestamp TIMESTAMP, duration_ms BIGINT, "
        "cwd STRING, cmd STRING, executable STRING, runner_id STRING, exit_code INT, "
        "status STRING, format_hint STRING, client_id STRING, hostname STRING, "
        "username STRING, tag STRING, metadata MAP<STRING,STRING>, "
        "env MAP<STRING,STRING>"),
    "feed_streams": "invocation_id STRING, stream STRING, content BINARY",
    "staging": (
        "id STRING, cmd STRING, cwd STRING, exit_code INT, duration_ms BIGINT, "
        "started_at TIMESTAMP, completed_at TIMESTAMP, output_size BIGINT, "
        "session_id STRING, client_id STRING, content BINARY"),
    "live_runners": "hostname STRING, runner_id STRING",
    "output_chunks": "invocation_id STRING, seq BIGINT, text STRING",
    "format_rules": "seq BIGINT, pattern STRING, format STRING, priority INT",
    "runs": (
        "id STRING, session_id STRING, timestamp TIMESTAMP, duration_ms BIGINT, cwd STRING, "
        "cmd STRING, executable STRING, exit_code INT, status STRING, format_hint STRING, "
        "client_id STRING, hostname STRING, tag STRING, signal INT, timeout BOOLEAN, "
        "completed_at TIMESTAMP, metadata MAP<STRING,STRING>, date DATE"),
    "quarantine": (
        "id STRING, session_id STRING, timestamp TIMESTAMP, cmd STRING, "
        "client_id STRING, reason STRING, quarantined_at TIMESTAMP"),
}

# Tables of a store that are partitioned by the run's start date.
DATED_TABLES = ("attempts", "outcomes", "outputs", "diagnostics", "shell_sessions")

# Unique key of each store table.  An outcome is keyed by its attempt and by
# whether it is a recovered orphan, so that a real outcome may still arrive
# after orphan recovery closed the run.
TABLE_KEYS = {
    "attempts": ("id",),
    "outcomes": ("attempt_id", "_recovered"),
    "outputs": ("id",),
    "diagnostics": ("id",),
    "shell_sessions": ("session_id",),
    "blobs": ("content_hash",),
}


def schema_of(table: str) -> StructType:
    """The StructType of a runlog table."""
    return StructType.fromDDL(TABLE_DDL[table])


def columns_of(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]
