"""Small literal cases built in the test (all rows here are made up)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from runlog.functions.metadata import scrub_url
from runlog.operators import feed as FD
from runlog.operators import outputs as O
from runlog.operators import runs as R
from runlog.schemas import schema_of
from runlog.sources.store import Store

T0 = dt.datetime(2024, 3, 30, 23, 30)


def _attempts(spark, rows):
    full = [(i, ts, cmd, cwd, "s1", None, "u@h", mid, host, None, None, meta, ts.date())
            for i, ts, cmd, cwd, mid, host, meta in rows]
    return spark.createDataFrame(full, schema_of("attempts"))


def _outcomes(spark, rows):
    full = [(a, done, code, dur, None, None, meta, date) for a, done, code, dur, meta, date in rows]
    return spark.createDataFrame(full, schema_of("outcomes"))


def test_statuses_merge_and_recovered_orphan(spark):
    attempts = _attempts(spark, [
        ("a1", T0, "make", "/w", None, "h", None),
        ("a2", T0, "make", "/w", None, "h", None),
        ("a3", T0, "make", "/w", None, "h", {"vcs": "1", "ci": "x"}),
        ("a4", T0, "make", "/w", None, "h", None),
        ("a5", T0, "make", "/w", None, "h", None),
    ])
    day = T0.date()
    outcomes = _outcomes(spark, [
        ("a2", T0 + dt.timedelta(minutes=45), 0, 10, None, day),        # crosses midnight
        ("a3", T0, None, None, {"ci": "y", "timing": "z"}, day),
        ("a4", T0, 42, 5, None, day),
        ("a5", T0 + dt.timedelta(hours=30), None, None, {"recovery": "{}"}, day),
        ("a5", T0 + dt.timedelta(hours=1), 1, 60, None, day),            # real end beats recovery
    ])
    got = {r["id"]: r for r in R.invocations(attempts, outcomes).collect()}
    assert got["a1"]["status"] == "pending"
    assert got["a2"]["status"] == "completed" and got["a2"]["date"] == day
    assert got["a3"]["status"] == "orphaned"
    assert got["a3"]["metadata"] == {"vcs": "1", "ci": "y", "timing": "z"}
    assert got["a4"]["status"] == "completed" and got["a4"]["exit_code"] == 42
    assert got["a5"]["exit_code"] == 1 and got["a5"]["status"] == "completed"


def test_tied_timestamps_and_directory_segments(spark):
    attempts = _attempts(spark, [
        ("b1", T0, "x", "/work/app", None, "h", None),
        ("b2", T0, "x", "/work/app2", None, "h", None),
        ("b3", T0, "x", "/work/app/src", None, "h", None),
    ])
    runs = R.invocations(attempts, _outcomes(spark, []).limit(0))
    assert [r["id"] for r in R.recent_positions(runs, 1, 3).orderBy("position").collect()] == ["b3", "b2", "b1"]
    assert sorted(r["id"] for r in R.under_directory(runs, "/work/app").collect()) == ["b1", "b3"]


def test_inline_boundary_and_shared_blob(spark):
    runs = spark.createDataFrame([("r1", T0), ("r2", T0)], "id STRING, timestamp TIMESTAMP")
    big = bytes(i % 256 for i in range(5000))
    streams = spark.createDataFrame(
        [("r1", "stdout", bytearray(b"x" * 4095)), ("r1", "stderr", bytearray(b"y" * 4096)),
         ("r1", "combined", bytearray(big)), ("r2", "stdout", bytearray(big)),
         ("r2", "stderr", bytearray(b"hello world\n"))], schema_of("feed_streams"))
    prepared = FD.prepare_outputs(streams, runs)
    kinds = {(r["invocation_id"], r["stream"]): r["storage_type"] for r in prepared.collect()}
    assert kinds[("r1", "stdout")] == "inline" and kinds[("r1", "stderr")] == "blob"
    pool = FD.new_blobs(prepared, spark.createDataFrame([], schema_of("blobs")), T0)
    assert pool.count() == 2
    outputs = prepared.drop("content")
    registry = {r["content_hash"]: r["ref_count"] for r in O.blob_registry(
        outputs, _attempts(spark, [("r1", T0, "a", "/", None, "h", None),
                                   ("r2", T0, "b", "/", None, "h", None)])).collect()}
    assert sorted(registry.values()) == [1, 2]
    back = {(r["invocation_id"], r["stream"]): bytes(r["content"])
            for r in O.output_content(outputs, pool.select("content_hash", "content", "stored_at")).collect()}
    assert back[("r2", "stdout")] == big and back[("r2", "stderr")] == b"hello world\n"


def test_url_scrubbing(spark):
    # Credentials below are made up for the test.
    df = spark.createDataFrame([("https://user:pw@git.invalid/org/repo.git",),
                                ("git@git.invalid:org/repo.git",), ("http://tok@h/x",)], "u STRING")
    got = [r[0] for r in df.select(scrub_url(F.col("u"))).collect()]
    assert got == ["https://git.invalid/org/repo.git", "git@git.invalid:org/repo.git", "http://h/x"]


def test_empty_store_reads_typed_zero_rows(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="runlog-empty-"))
    assert store.table("attempts").count() == 0
    assert store.runs.count() == 0
    assert store.table("attempts").schema == schema_of("attempts")
