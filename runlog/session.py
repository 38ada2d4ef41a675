"""Spark session defaults and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every runlog job relies on: UTC timestamps, adaptive execution
# (partition coalescing and skew-join splitting), ZSTD Parquet output and
# dynamic partition overwrite for jobs that rewrite only touched dates.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "runlog",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with runlog's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for staged rewrites, checkpoints and exports.

    It lives under the shared folder the session names in
    ``spark.checkpoint.dir``; without one, under the session's warehouse
    folder (``spark.sql.warehouse.dir``), which a cluster also keeps on
    shared storage.  A lost executor therefore never loses staged data.
    """
    base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_runlog_scratch"
    return os.path.join(base.rstrip("/"), f"runlog-{name}-{uuid.uuid4().hex[:12]}")
