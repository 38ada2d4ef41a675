"""Output and blob queries against SQL, and payload text against a brute-force
decoder written with the Python standard library."""

import base64
import os
import re

import pyarrow.parquet as pq
import pytest

from runlog.plans import outputs as P
from tests.conftest import assert_same

CASES = [
    ("read_output_content", P.read_output_content, P.READ_OUTPUT_CONTENT_SQL),
    ("invocations_with_outputs", P.invocations_with_outputs, P.INVOCATIONS_WITH_OUTPUTS_SQL),
    ("select_outputs", P.select_outputs, P.SELECT_OUTPUTS_SQL),
    ("latest_with_output", P.latest_with_output, P.LATEST_WITH_OUTPUT_SQL),
    ("largest_outputs", P.largest_outputs, P.LARGEST_OUTPUTS_SQL),
    ("capture_state", P.capture_state, P.CAPTURE_STATE_SQL),
    ("run_details", P.run_details, P.RUN_DETAILS_SQL),
    ("output_size_by_stream", P.output_size_by_stream, P.OUTPUT_SIZE_BY_STREAM_SQL),
    ("dedup_ratio", P.dedup_ratio, P.DEDUP_RATIO_SQL),
    ("storage_savings", P.storage_savings, P.STORAGE_SAVINGS_SQL),
    ("blob_registry", P.blob_registry, P.BLOB_REGISTRY_SQL),
    ("most_reused_blobs", P.most_reused_blobs, P.MOST_REUSED_BLOBS_SQL),
    ("tier_blobs", P.tier_blobs, P.TIER_BLOBS_SQL),
    ("verify_blobs", P.verify_blobs, P.VERIFY_BLOBS_SQL),
    ("garbage_blobs", P.garbage_blobs, P.GARBAGE_BLOBS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


ANSI = re.compile(rb"(?s)\x1b\[[^\x40-\x7e]*[\x40-\x7e]?|\x1b\].*?(?:\x07|\x1b\\|\Z)")


def _payloads(path):
    outs = pq.read_table(os.path.join(path, "outputs.parquet")).to_pylist()
    blobs = {r["content_hash"]: r["content"]
             for r in pq.read_table(os.path.join(path, "blobs.parquet")).to_pylist()}
    seen = {}
    for o in outs:
        ref = o["storage_ref"]
        if ref.startswith("data:"):
            data = base64.b64decode(ref.split(",", 1)[1])
        else:
            data = blobs.get(o["content_hash"])
        seen[o["id"]] = (o, data)
    return seen


def _text(data):
    return None if data is None else ANSI.sub(b"", data).decode("utf-8", "replace")


def _lines(text):
    t = text.replace("\r\n", "\n")
    body = t[:-1] if t.endswith("\n") else t
    return t, body.split("\n")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_strip_ansi_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = {k: _text(d) for k, (o, d) in _payloads(path).items()}
    got = {r["output_id"]: r["text"] for r in P.strip_ansi(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_head_tail_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = {}
    for k, (o, d) in _payloads(path).items():
        text = _text(d)
        if text is None:
            want[k] = (None, None)
            continue
        t, lines = _lines(text)
        if t == "":
            want[k] = ("", "")
            continue
        end = "\n" if t.endswith("\n") else ""
        want[k] = ("\n".join(lines[:3]) + end, "\n".join(lines[-2:]) + end)
    got = {r["output_id"]: (r["head3"], r["tail2"]) for r in P.head_tail_lines(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_combine_streams_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    runs = {r["id"] for r in pq.read_table(os.path.join(path, "attempts.parquet")).to_pylist()}
    per_run = {}
    for k, (o, d) in _payloads(path).items():
        if o["invocation_id"] in runs:
            per_run.setdefault(o["invocation_id"], []).append((o, d))
    want = {}
    for run, items in per_run.items():
        items.sort(key=lambda x: (x[0]["stream"] == "stderr",
                                  "" if x[0]["stream"] == "stderr" else x[0]["stream"], x[0]["id"]))
        blob = b"".join(d or b"" for _, d in items)
        want[run] = (blob, len(blob))
    got = {r["invocation_id"]: (bytes(r["content"]), r["byte_length"])
           for r in P.combine_streams(spark, path).collect()}
    assert got == want
