"""Streaming jobs, run to completion, against brute-force Python answers."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from runlog.plans import streaming as P


def _rows(path, table):
    return pq.read_table(os.path.join(path, f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_follow_output_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    seen, want = set(), []
    for r in _rows(path, "output_chunks"):
        key = (r["invocation_id"], r["seq"])
        if key in seen:
            continue
        seen.add(key)
        pieces = r["text"].split("\n")
        if r["text"].endswith("\n"):
            pieces = pieces[:-1]
        want += [(r["invocation_id"], r["seq"], i + 1, p) for i, p in enumerate(pieces)]
    got = [tuple(r) for r in P.stream_follow_output(spark, path).collect()]
    assert sorted(got) == sorted(want)


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_run_status_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    attempts = {}
    for r in _rows(path, "attempts"):
        attempts.setdefault(r["id"], _naive(r["timestamp"]))
    outcomes = _rows(path, "outcomes")
    w = min(max(attempts.values()), max(_naive(o["completed_at"]) for o in outcomes))
    best = {}
    for o in outcomes:
        ts = attempts.get(o["attempt_id"])
        done = _naive(o["completed_at"])
        if ts is None or not (ts <= done <= ts + dt.timedelta(hours=24)):
            continue
        rec = bool(o["metadata"]) and any(k == "recovery" for k, _ in (o["metadata"] or []))
        key = (not rec, done, o["exit_code"] if o["exit_code"] is not None else -2**31)
        if o["attempt_id"] not in best or key > best[o["attempt_id"]][0]:
            best[o["attempt_id"]] = (key, o["exit_code"])
    want = {(i, "completed" if e is not None else "orphaned", e) for i, (_, e) in best.items()}
    want |= {(i, "orphaned", None) for i, ts in attempts.items()
             if i not in best and ts + dt.timedelta(hours=25) < w}
    got = {tuple(r) for r in P.stream_run_status(spark, path).collect()}
    assert got == want


FEED = ("session_id", "s"), ("client_id", "u@h"), ("cmd", "make"), ("status", "completed"), ("exit_code", 0)
MARKER = b"\x1b]runlog;nosave\x07"


def _land(spark, landing, epoch, runs=(), streams=()):
    """Write one micro-batch of runs (id, start) and of their streams, all made up."""
    from runlog.schemas import schema_of
    cols = schema_of("run_feed").fieldNames()
    rows = [{**dict(FEED), "id": i, "timestamp": at} for i, at in runs]
    spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of("run_feed")).write.parquet(f"{landing}/run_feed/epoch={epoch}")
    spark.createDataFrame([(i, name, bytearray(b)) for i, name, b in streams], schema_of("feed_streams")).write.parquet(f"{landing}/feed_streams/epoch={epoch}")
