"""Token ids against the tokenizer itself, and packed sequences without gaps."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runlog.llm import packing as P
from tests.llm.rows import DOCS, documents, odd_texts, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER = P.Encoder(FILE)


PARTS = st.sampled_from([*"ab 'sé1.\n\t中\xa0", "<|endoftext|>", "<|endof", "text|>"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=30).map("".join), min_size=1, max_size=5))
def test_ids_equal_those_of_whole_texts(texts):
    old, P.SLICE = P.SLICE, 7
    try:
        fresh = Tokenizer.from_file(FILE)
        assert ENCODER.ids(texts) == [np.array(fresh.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    finally:
        P.SLICE = old


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 60), max_size=12))
def test_plan_fills_without_gaps(counts):
    room = {}
    for length, start, end, first, offset in P.best_fit_plan(counts, 20):
        for k in range(end - start):
            room.setdefault(first + k, []).append((offset, length))
    for parts in room.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 20
    assert {n: sum(x == n for p in room.values() for _, x in p) for n in counts} == counts
    assert sorted(room) == list(range(len(room)))


def test_packed_documents(spark):
    texts = odd_texts() + [prose(k, 30 + k) for k in range(60)]
    docs = documents(spark, texts + texts[6:7]).withColumnRenamed("lang", "length")
    rows = P.pack(P.saved(P.pieces(docs, FILE))).collect()
    sequences, by_doc = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_doc.setdefault(r["doc_id"], []).append(r)
    for parts in sequences.values():
        ends = [0] + [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    for k, text in enumerate(texts):
        ids = np.r_[np.frombuffer(ENCODER._encode([text or ""])[0], "<u4"), 2].astype("<u4")
        own = sorted(by_doc[k], key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 1024 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 1024 + 1


def test_no_rows(spark):
    assert P.pack(P.saved(P.pieces(spark.createDataFrame([], DOCS), FILE))).collect() == []
