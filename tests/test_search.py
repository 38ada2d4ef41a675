"""The word index against plain Python, and searches in it."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from runlog.plans import outputs as P
from tests.test_failures import ESCAPES


def python_index(path):
    blobs = {r["content_hash"]: r["content"] for r in pq.read_table(os.path.join(path, "blobs.parquet")).to_pylist()}
    contents = set()
    for o in pq.read_table(os.path.join(path, "outputs.parquet")).to_pylist():
        ref = o["storage_ref"]
        contents.add(base64.b64decode(ref.split(",")[-1]) if ref.startswith("data:") else blobs.get(o["content_hash"]))
    out = {}
    for data in contents - {None}:
        words = regex.findall(r"[\p{L}\p{M}\p{N}_]+", ESCAPES.sub(b"", data).decode("utf-8", "replace"))
        out |= {(w, hashlib.sha256(data).hexdigest()): n for w, n in Counter(w.lower() for w in words).items()}
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_index_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = P.search_index(spark, path).collect()
    found = {(r["word"], r["content_hash"]): r["hits"] for r in rows}
    assert found == python_index(path) and len(found) == len(rows)


def made_up(spark, texts):
    rows = [(f"o{k}", f"r{k}", "stdout", hashlib.sha256(t.encode()).hexdigest(), "data:;base64," + base64.b64encode(t.encode()).decode()) for k, t in texts]
    return spark.createDataFrame(rows, "id STRING, invocation_id STRING, stream STRING, content_hash STRING, storage_ref STRING")
