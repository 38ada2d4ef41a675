"""Maintenance and staging: plans against SQL or Python, and jobs on a
throw-away store built by the test."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from runlog.sources.store import Store
from runlog.sources.tables import load_tables


def _staging(path):
    return pq.read_table(os.path.join(path, "staging.parquet")).to_pylist()


@pytest.fixture()
def store(spark, small):
    """A fresh store holding copies of the sample tables, many files per date."""
    root = tempfile.mkdtemp(prefix="runlog-store-")
    s = Store(spark, root)
    t = load_tables(spark, small)
    for name in ("attempts", "outcomes", "outputs", "diagnostics", "shell_sessions"):
        s.write_rows(name, t.table(name).repartition(3))
    s.write_rows("blobs", t.blobs)
    return s


def _rows(df):
    return sorted(map(repr, df.withColumn("metadata", F.lit(None)).collect())) if "metadata" in df.columns \
        else sorted(map(repr, df.collect()))


def test_rotate_and_promote_on_store(spark, store, small):
    from runlog.operators import staging as ST
    staging = load_tables(spark, small).staging
    store.write_rows("staging", staging)
    as_of = dt.datetime(2024, 3, 31, 23, 59, 59)
    want_kept = {r["id"] for r in ST.rotation(staging, as_of).collect()}
    kept = {r["id"] for r in ST.rotate(store, as_of).collect()}
    assert kept == want_kept == {r["id"] for r in store.table("staging").collect()}
    n_attempts = store.table("attempts").count()
    promoted = ST.promote(store, client="ci@runner-pool", now=as_of).collect()
    ids = {r["id"] for r in promoted}
    assert store.table("attempts").count() == n_attempts + len(ids)
    assert store.table("staging").filter(F.col("id").isin(list(ids) or ["-"])).count() == 0
    with_content = [r for r in promoted if r["stdout_bytes"] is not None]
    outs = store.table("outputs").filter(F.col("invocation_id").isin(list(ids) or ["-"]))
    assert outs.count() == len(with_content)
    assert ST.promote(store, client="ci@runner-pool", now=as_of).count() == 0


def test_ending_kinds(spark):
    from runlog.operators.feed import ending_outcomes
    rows = [("a", "completed", 3, None), ("b", "killed", None, 9), ("c", "timeout", None, None),
            ("d", "orphaned", None, None)]
    df = spark.createDataFrame(rows, "attempt_id STRING, kind STRING, exit_code INT, signal INT") \
        .withColumn("completed_at", F.current_timestamp()).withColumn("date", F.current_date())
    got = {r["attempt_id"]: r for r in ending_outcomes(df).collect()}
    assert got["a"]["exit_code"] == 3 and got["b"]["signal"] == 9 and got["b"]["exit_code"] is None
    assert got["c"]["timeout"] is True and "recovery" in got["d"]["metadata"]


def test_admit_to_staging_skips_sensitive_and_replays(spark, store, small):
    from runlog.operators import staging as ST
    staging = load_tables(spark, small).staging
    first = ST.admit_to_staging(store, staging).count()
    assert first == ST.admit(staging).select("id").distinct().count()
    assert ST.admit_to_staging(store, staging).count() == 0
