"""Named streaming queries over a snapshot folder.

Each reads its tables as streams from the snapshot folder, runs until the
available input is processed (``availableNow``), and returns the emitted
result read back from the job's sink.  Checkpoints and sinks live under
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlog.session import scratch_path
from runlog.streaming import jobs as J


def stream_follow_output(spark: SparkSession, path: str) -> DataFrame:
    """Lines of running commands' output, each re-sent chunk emitted once."""
    base = scratch_path(spark, "follow")
    chunks = J.read_stream(spark, path, "output_chunks", "output_chunks.parquet")
    J.follow_output(chunks, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return J.read_sink(spark, f"{base}/sink", J.FOLLOW_SCHEMA)


def stream_run_status(spark: SparkSession, path: str) -> DataFrame:
    """Each run's final state from streamed starts and ends within 24 hours."""
    base = scratch_path(spark, "status")
    attempts = J.read_stream(spark, path, "attempts", "attempts.parquet")
    outcomes = J.read_stream(spark, path, "outcomes", "outcomes.parquet")
    J.run_status(attempts, outcomes, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    J.finish_status(spark, f"{base}/sink")
    return J.read_sink(spark, f"{base}/sink", J.STATUS_SCHEMA)
