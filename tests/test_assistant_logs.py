"""Assistants' session logs: expected runs and broken lines. All lines are made up for the test."""

from __future__ import annotations

import json

import pytest
from runlog.sources import assistant_logs as A

FILE = "/home/kim/.helper/projects/web/s-1.jsonl"


def line(item, cwd="/home/kim/web", kind="assistant"):
    body = {"type": kind, "timestamp": "2024-03-01T10:00:00.500Z", "cwd": cwd, "message": {"content": item}}
    return json.dumps({k: v for k, v in body.items() if v is not None})


def use(id_, command="make", name="Bash"):
    return {"type": "tool_use", "id": id_, "name": name, "input": {"command": command}}


def test_runs_and_broken_lines(spark):
    texts = [line([use("a", "make test"), use("b")]), line([use("a", "other")]), line("text"), line([{"type": "text"}, use("c")]),
             line([use("d", name="Read")]), line([use("e", command=5)]), line([use(None)]), line([use("f")], cwd=None), line([use("g")], kind="user"),
             line([use("h")])[:-9], line([use("i")]) + " x", "[1]", "", "null", line([])]
    df = spark.createDataFrame([(FILE, n, t) for n, t in enumerate(texts, 1)] + [(FILE, 10, texts[9])], "file STRING, line_no BIGINT, line STRING")
    runs = {r["id"]: r for r in A.assistant_runs(df).collect()}
    assert sorted(runs) == ["a", "f"]
    a = runs["a"]
    assert (a["cmd"], a["cwd"], a["session_id"], a["username"], a["status"]) == ("make test", "/home/kim/web", "s-1", "kim", "pending")
    assert a["timestamp"].microsecond == 500_000 and json.loads(a["metadata"]["import"]) == {"file": FILE, "line": 1, "project": "web"}
    assert runs["f"]["cwd"] is None
    assert sorted(r["line_no"] for r in A.broken_lines(df).collect()) == [10, 11, 12, 13, 14]


def test_each_line_is_a_run_broken_or_other(spark, medium):
    lines = spark.read.parquet(f"{medium}/foreign_logs.parquet")
    broken = A.broken_lines(lines).count()
    assert 0 < broken < A.assistant_runs(lines).count() < lines.count() - broken
