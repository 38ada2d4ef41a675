"""Failure queries against SQL, plain Python and the loss of a constant guess."""

from __future__ import annotations

import base64
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runlog.operators import failures as FL
from runlog.plans import failures as P
from runlog.sources.tables import load_tables
from tests.conftest import assert_same

ESCAPES = re.compile(rb"(?s)\x1b\[[^\x40-\x7e]*[\x40-\x7e]?|\x1b\].*?(?:\x07|\x1b\\|\Z)")


def python_lines(spark, path):
    blobs = {r["content_hash"]: r["content"] for r in pq.read_table(os.path.join(path, "blobs.parquet")).to_pylist()}
    runs = {r["id"]: (r["cmd"], r["exit_code"] != 0) for r in load_tables(spark, path).runs.filter("exit_code is not null").collect()}
    patterns, seen = defaultdict(set), {}
    for o in pq.read_table(os.path.join(path, "outputs.parquet")).to_pylist():
        ref = o["storage_ref"]
        data = base64.b64decode(ref.split(",")[-1]) if ref.startswith("data:") else blobs.get(o["content_hash"])
        if o["invocation_id"] not in runs or data is None:
            continue
        if data not in seen:
            text = ESCAPES.sub(b"", data).decode("utf-8", "replace").replace("\r\n", "\n")
            seen[data] = {re.sub("[0-9]+", "#", line.strip()) for line in text.split("\n")} - {""}
        patterns[o["invocation_id"]] |= seen[data]
    counts, totals = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for run, own in patterns.items():
        cmd, failed = runs[run]
        totals[cmd][failed] += 1
        for p in own:
            counts[cmd, p][failed] += 1
    return sorted((cmd, p, f, ok) for (cmd, p), (ok, f) in counts.items() if f >= 5 and f * max(totals[cmd][0], 1) >= 2 * ok * totals[cmd][1])


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_log_lines_match_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = P.failure_log_lines(spark, path).collect()
    assert sorted(tuple(r)[:4] for r in rows) == python_lines(spark, path)
    assert all(0 <= 2 * r["passed_share"] <= r["failed_share"] + 1e-12 <= 1 + 1e-9 for r in rows)


def test_predictions_beat_a_constant_guess(spark, medium):
    runs = load_tables(spark, medium).runs
    known = runs.filter("exit_code is not null and date <= '2024-03-24'").agg(F.avg((F.col("exit_code") != 0).cast("int"))).first()[0]
    found = P.predict_failures(spark, medium)
    later = runs.filter("date > '2024-03-24'")
    assert found.count() == later.count() and found.filter("not (failure_probability > 0 and failure_probability < 1)").count() == 0
    rows = found.join(later.filter("exit_code is not null"), "id").select("failure_probability", (F.col("exit_code") != 0).alias("failed")).collect()
    own = -sum(math.log(p if failed else 1 - p) for p, failed in rows)
    constant = -sum(math.log(known if failed else 1 - known) for _, failed in rows)
    assert own <= 0.95 * constant, own / constant


def test_ends_of_scored_runs_change_nothing(spark, small):
    runs = load_tables(spark, small).runs
    history, later = runs.filter("date <= '2024-03-24'"), runs.filter("date > '2024-03-24'")
    other = later.withColumn("exit_code", F.lit(1)).withColumn("duration_ms", F.lit(9))
    assert sorted(FL.failure_probability(history, later).collect()) == sorted(FL.failure_probability(history, other).collect())
    assert {r[1] for r in FL.failure_probability(history.limit(0), later).collect()} == {0.5}


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_fixing_commands_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(P.fixing_commands(spark, path), path, P.FIXING_COMMANDS_SQL)
