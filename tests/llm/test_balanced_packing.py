"""Balanced sequences: every id once, no gaps, no padding, and even costs."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runlog.llm import balanced_packing as B
from tests.llm.rows import DOCS, documents, odd_texts, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up(lengths):
    return [(k, np.arange(n, dtype="<u4").tobytes()) for k, n in enumerate(lengths)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 40), st.integers(1, 400)), max_size=60), st.sampled_from([1, 100, 5000]), st.integers(1, 32))
def test_each_token_has_one_place(lengths, window, longest):
    old, B.WINDOW = B.WINDOW, window
    try:
        sequences = list(B.balanced_sequences(iter(made_up(lengths)), 32, longest))
    finally:
        B.WINDOW = old
    sizes = [sum(len(ids) // 4 for *_, ids in s) for s in sequences]
    partial = [n for n in sizes if n != 32]
    assert all(n in (1, 2, 4, 8, 16) for n in partial) and len(partial) == len(set(partial))
    seen = sorted((key, start, bytes(ids), total) for s in sequences for key, total, start, ids in s)
    for key, ids in made_up(lengths):
        own = [x for x in seen if x[0] == key]
        assert b"".join(x[2] for x in own) == ids and [x[1] for x in own] == [np.frombuffer(x[2], "<u4")[0] for x in own]
        assert {x[3] for x in own} == {len(ids) // 4}


def test_costs_are_even_and_few_documents_are_cut():
    rng = random.Random(5)
    lengths = [min(int(rng.lognormvariate(5.5, 1.1)) + 1, 2048) for _ in range(20_000)]
    packed = [[len(ids) // 4 for *_, ids in s] for s in B.balanced_sequences(iter(made_up(lengths)), 2048, 1024)]
    costs = np.array([sum(map(B.attention_cost, s)) for s in packed if sum(s) == 2048])
    assert costs.max() < 1.01 * costs.mean() and len(costs) >= len(packed) - 11
    assert sum(map(len, packed)) < 1.3 * len(lengths)


def test_packed_documents(spark):
    texts = odd_texts() + [prose(k, 30 + k) for k in range(60)] + ["a <|endoftext|> b"]
    docs = documents(spark, texts + texts[6:7]).withColumnRenamed("lang", "length")
    found = B.pack_balanced(docs, FILE, with_ids=True)
    rows, again = found.collect(), found.drop("ids").collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r)[:-1] for r in rows)
    sequences, by_doc = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_doc.setdefault(r["doc_id"], []).append(r)
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for parts in sequences.values():
        ends = [0] + [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] in [1 << k for k in range(12)]
    fresh = Tokenizer.from_file(FILE)
    for k, text in enumerate(texts):
        own = sorted(by_doc[k], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in own) == np.array([*fresh.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert {r["doc_tokens"] for r in own} == {sum(r["length"] for r in own)}


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None, None, None)] * 3, DOCS)
    assert sum(r["length"] for r in B.pack_balanced(docs, FILE).collect()) == 9
    assert B.pack_balanced(spark.createDataFrame([], DOCS), FILE).collect() == []
