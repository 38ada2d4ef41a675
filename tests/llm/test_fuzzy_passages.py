"""Planted passages, chains against all chains tried, and odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from runlog.llm import fuzzy_passages as P
from tests.llm.rows import DOCS, documents, odd_texts, prose


def score(chain):
    out = sum(n for _, _, n in chain)
    for (x, y, n), (x2, y2, _) in zip(chain, chain[1:]):
        if x2 < x + n or y2 < y + n:
            return -1
        out -= P.GAP_COST * (x2 - x - n + y2 - y - n)
    return out


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=7, unique=True))
def test_best_chain_is_found(matches):
    x, y = np.array(matches).T
    pieces = list(zip(*(a.tolist() for a in P.runs(x, y))))
    best = max(score(c) for k in range(1, len(pieces) + 1) for c in combinations(pieces, k))
    found = P.chains(x, y)
    assert score(found[0]) == best and sorted(r for c in found for r in c) == sorted(pieces)


def test_common_words():
    assert P.common_words(np.array([1, 2, 3, 4]), np.array([2, 9, 4, 1])) == 2
    assert P.common_words(np.array([1]), np.array([])) == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=14))
def test_aligned_words_are_as_many_as_common_ones(a, b):
    a, b = np.array(a, int), np.array(b, int)
    assert P.aligned(a, b).sum() == P.common_words(a, b)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 5), max_size=9), st.lists(st.integers(0, 5), max_size=9)), min_size=1, max_size=6))
def test_gaps_are_aligned_together_as_one_by_one(gaps):
    a, b = (np.array([w for g in gaps for w in g[k]], int) for k in (0, 1))
    own, other = (np.array([len(g[k]) for g in gaps]) for k in (0, 1))
    found = {(g, w) for gap, place in P.common_in_gaps(a, np.cumsum(own) - own, own, b, np.cumsum(other) - other, other) for g, w in zip(gap.tolist(), place.tolist())}
    assert found == {(g, w) for g, (x, y) in enumerate(gaps) for w in np.flatnonzero(P.aligned(np.array(x, int), np.array(y, int))).tolist()}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(3, 4), st.integers(0, 30), st.integers(0, 30)), max_size=14, unique_by=lambda m: m[:3]))
def test_pairs_of_documents_are_chained_together_as_one_by_one(matches):
    pairs = {}
    for doc, other, x, y in sorted(matches):
        pairs.setdefault((doc, other), []).append((x, y))
    best = [(*k, *map(list, zip(*c))) for k, m in pairs.items() for c in P.chains(*np.array(m).T) if sum(r[2] for r in c) >= P.LEAST_CHAIN]
    found = P.chained(*np.array(sorted(matches), int).reshape(-1, 4).T).to_pylist()
    assert sorted(tuple(r.values()) for r in found) == sorted(best)


def test_sorted_seeds_take_three_bytes():
    seeds = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 500_000, dtype=np.uint64))
    own = seeds[seeds % P.U64(40) == 7] // P.U64(40)
    data = P.steps(own)
    assert len(data) < 3.1 * len(own) and (P.rising(P.pa.chunked_array([[data]]))[0] == own).all()


def test_cuts():
    def found(*sizes):
        return np.concatenate([np.full(n, k % 2 == 0) for k, n in enumerate(sizes)])

    assert P.passages(found(60, 30, 60, 30, 60), 50, 75) == [(0, 60), (90, 150), (180, 240)]
    assert P.passages(found(45, 30, 45), 50, 75) == [(0, 120)]
    assert P.passages(found(*[3, 1] * 20), 50, 75) == [(0, 79)]
    assert P.passages(found(49, 200, 49), 50, 75) == P.passages(found(0, 90), 50, 75) == []


def test_passages_between_text_of_their_own(spark):
    shared = [prose(k, 100) for k in range(5)]
    texts = [" ".join(f"{p} {prose(50 + 10 * d + k, 50)}" for k, p in enumerate(shared)) for d in range(2)]
    rows = sorted((r["start_word"], r["end_word"]) for r in P.fuzzy_passages(documents(spark, texts)).collect())
    assert len(rows) == 5 and all(abs(a - 150 * k) < 4 and abs(b - 150 * k - 100) < 4 for k, (a, b) in enumerate(rows))


def test_exact_copy_behind_a_loose_one(spark):
    copy = prose(1, 360).split(" ")
    loose = [w if k % 90 < 60 else f"own{k}" for k, w in enumerate(copy)]
    rows = {r["doc_id"]: r for r in P.fuzzy_passages(documents(spark, [" ".join(t) for t in (loose, copy, copy)])).collect()}
    assert (rows[2]["start_word"], rows[2]["end_word"], rows[2]["similarity"]) == (0, 360, 1.0) and 1 in rows[2]["other_ids"]


def test_passages_with_many_changed_words(spark):
    texts, every = [], [5, 6, 8, 10] * 5
    for k, n in enumerate(every):
        passage = prose(k, 60).split(" ")
        texts += [prose(100 + k, 40) + " " + " ".join(passage), " ".join(w if i % n != n - 1 else f"new{i}" for i, w in enumerate(passage)) + " " + prose(200 + k, 40)]
    rows = {r["doc_id"]: r for r in P.fuzzy_passages(documents(spark, texts)).collect()}
    assert set(rows) == set(range(1, 40, 2))
    assert all(r["start_word"] == 0 and 59 <= r["end_word"] <= 62 and 2 * (d // 2) in r["other_ids"] for d, r in rows.items())


def test_planted_passages(spark, monkeypatch):
    monkeypatch.setattr(P, "GROUP_BYTES", 5000)
    passage = prose(7, 80).split(" ")
    edited = [w if k % 27 != 20 else f"new{k}" for k, w in enumerate(passage)]
    texts = [prose(100 + k, 90) for k in range(30)]
    texts[4] += " " + " ".join(passage)
    texts[9] = " ".join(edited) + " " + texts[9]
    texts[20] += " " + " ".join(passage) + " " + prose(5, 60)
    texts[22] += " " + " ".join(passage[:30])
    rows = {r["doc_id"]: r for r in P.fuzzy_passages(documents(spark, texts).withColumnRenamed("lang", "part")).collect()}
    assert set(rows) == {9, 20}
    assert (rows[9]["start_word"], rows[9]["end_word"], rows[9]["other_ids"]) == (0, 80, [4]) and 0.9 < rows[9]["similarity"] < 1
    assert (rows[20]["start_word"], rows[20]["end_word"], rows[20]["similarity"]) == (90, 170, 1.0) and 4 in rows[20]["other_ids"]


def test_passage_of_common_seeds(spark, monkeypatch):
    monkeypatch.setattr(P, "GROUP_BYTES", 5000)
    passage = prose(7, 60).split(" ")
    # Each three words of the passage are in an earlier document of their own.
    texts = [f"{prose(100 + k, 20)} {' '.join(passage[k:k + 3])} {prose(200 + k, 20)}" for k in range(58)]
    edited = [w if k % 4 != 3 else f"new{k}" for k, w in enumerate(passage)]
    texts += [f"{prose(300 + k, 20)} {' '.join(p)}" for k, p in enumerate((passage, passage, edited))]
    rows = {r["doc_id"]: r for r in P.fuzzy_passages(documents(spark, texts)).collect()}
    assert set(rows) == {59, 60} and all(r["start_word"] == 20 and 58 in r["other_ids"] for r in rows.values())
    assert (rows[59]["end_word"], rows[59]["similarity"], rows[60]["end_word"]) == (80, 1.0, 79)


def test_document_that_many_ask_for(spark, monkeypatch):
    passage = prose(7, 60)
    docs = documents(spark, [prose(100 + k, 40) + " " + passage for k in range(40)]).persist()
    whole = sorted(map(tuple, P.fuzzy_passages(docs).collect()))
    monkeypatch.setattr(P, "ASKED", 3)
    monkeypatch.setattr(P, "GROUP_BYTES", 4000)
    assert sorted(map(tuple, P.fuzzy_passages(docs).collect())) == whole and len(whole) == 39


def test_odd_rows(spark):
    rows = P.fuzzy_passages(documents(spark, odd_texts())).collect()
    assert {r["doc_id"] for r in rows} == {7, 8, 9, 10, 11}
    assert P.fuzzy_passages(spark.createDataFrame([], DOCS)).collect() == []
    base = prose(1, 80)
    again = spark.createDataFrame([(1, base), (1, base), (None, base)], "doc_id long, text string")
    assert P.fuzzy_passages(again).collect() == []
    longer = spark.createDataFrame([(1, base), (1, f"{prose(2, 90)} {base}"), (2, base), (2, f"{base} {prose(3, 90)}")], "doc_id long, text string")
    assert {r["doc_id"] for r in P.fuzzy_passages(longer).collect()} == {2}
