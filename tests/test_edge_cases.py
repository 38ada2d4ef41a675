"""Cases that once lost rows or stopped a job: odd stream names, long lines, archived runs, replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from runlog.functions.text import sha256_hex
from runlog.operators import diagnostics as D
from runlog.operators import feed as FD
from runlog.operators.runs import global_positions
from runlog.schemas import schema_of
from runlog.sources.store import Store

DAY = dt.date(2024, 3, 1)


def rows_of(spark, table: str, *rows: dict):
    """Rows of a table, with NULL in the columns that are not given."""
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def attempt(key: str, cmd: str = "make", **more) -> dict:
    return {"id": key, "timestamp": dt.datetime(2024, 3, 1, 12), "cmd": cmd, "cwd": "/w", "session_id": "s",
            "source_client": "c", "date": DAY, **more}


def test_one_feed_row_per_run(spark):
    base = {"id": "r", "session_id": "s", "cmd": "make", "client_id": "c", "timestamp": dt.datetime(2024, 3, 1)}
    feed = rows_of(spark, "run_feed", {**base, "status": "pending"}, {**base, "status": "completed", "exit_code": 3, "duration_ms": 5},
                   {**base, "status": "completed", "exit_code": 4, "timestamp": dt.datetime(2024, 3, 2)})
    none = rows_of(spark, "feed_streams")
    nothing = spark.createDataFrame([], "id STRING")
    assert [(r["status"], r["exit_code"]) for r in FD.admitted_runs(feed, none, nothing).collect()] == [("completed", 3)]
    earlier = rows_of(spark, "run_feed", {**base, "status": "pending", "timestamp": dt.datetime(2024, 2, 1)})
    assert [r["status"] for r in FD.admitted_runs(feed.unionByName(earlier), none, nothing).collect()] == ["pending"]
    marker = rows_of(spark, "feed_streams", {"invocation_id": "r", "stream": "debug", "content": b"x\x1b]runlog;nosave\x07"})
    assert FD.admitted_runs(feed, marker, nothing).count() == 0


def test_no_run_ids_mean_no_filter(spark):
    events = rows_of(spark, "diagnostics", {"id": "1", "invocation_id": "a"}, {"id": "2", "invocation_id": "b"})
    assert D.filter_events(events, run_ids=spark.createDataFrame([], "id STRING")).count() == 2
    assert D.filter_events(events, run_ids=spark.createDataFrame([("a",)], "id STRING")).count() == 1


def test_positions_are_distinct(spark):
    ranked = global_positions(spark.range(300_000).withColumn("k", F.xxhash64("id")), [F.col("k")])
    assert ranked.agg(F.count_distinct("position"), F.max("position")).first()[:] == (300_000, 300_000)
