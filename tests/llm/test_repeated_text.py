"""Removed bytes against every string looked up in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from runlog.llm import repeated_text as R
from tests.llm.rows import DOCS, documents, odd_texts, prose


def expected(rows, length=50):
    first = {}
    data = [(k, (t or "").encode()) for k, t in rows]
    for key, b in data:
        for i in range(len(b) - length + 1):
            s = b[i:i + length]
            first[s] = min(first.get(s, key), key)
    out = []
    for key, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < key:
                gone[i:i + length] = b"\1" * length
        left = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(1 for x in bytes(gone).split(b"\0") if x)
        out.append((key, len(b), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out)


def test_removes_what_earlier_documents_have(spark, monkeypatch):
    monkeypatch.setattr(R, "GROUP_BYTES", 20_000)
    rng, shared = random.Random(3), [prose(k, 20) for k in range(5)]
    texts = odd_texts() + ["x" * 300, "x" * 49, "x" * 50 + "y" * 60, "ab" * 90]
    texts += [prose(50 + k, 20) + rng.choice(shared)[rng.randrange(30):] + prose(90 + k, 9) + rng.choice(shared) for k in range(60)]
    got = R.cut_repeats(documents(spark, texts).withColumnRenamed("lang", "part")).drop("kept").collect()
    assert sorted(map(tuple, got)) == expected(list(enumerate(texts)))


def test_repeated_null_and_no_rows(spark):
    base = prose(1, 40)
    got = R.cut_repeats(spark.createDataFrame([(1, base), (1, base), (None, base)], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["n_removed"]) for r in sorted(got, key=lambda r: r["doc_id"] or 9)] == [(1, 0), (1, 0), (None, len(base))]
    assert R.cut_repeats(spark.createDataFrame([], DOCS)).collect() == []


def test_strings_of_few_letters_are_sorted_right():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    data[2000:2600] = data[100:700]
    starts, docs = np.arange(3900), np.arange(3900) // 500
    least = {}
    for s, d in zip(starts, docs):
        least.setdefault(data[s:s + 50].tobytes(), d)
    want = [least[data[s:s + 50].tobytes()] < d for s, d in zip(starts, docs)]
    assert R.seen_earlier(data, starts, docs, 50).tolist() == want and sum(want) > 400


def test_a_group_sends_copies_of_a_run_once():
    def sent(copies):
        text = prose(1, 60).encode()
        data, offsets = np.frombuffer(text * copies, np.uint8), np.arange(copies + 1) * len(text)
        grams = np.unique(R.regions(data, offsets, 50)[0])
        start, _, docs, run, one, _ = R.shared_runs(data, offsets, np.arange(copies), {0: np.zeros(len(grams), bool)}, 1, 50)
        assert (docs[one] == 0).all() and len(run) == copies * len(one) and (start[one][run] == start % len(text)).all()
        return len(one)

    assert sent(300) == sent(2) > 0
