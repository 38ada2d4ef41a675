"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import re

import numpy as np

from runlog.llm import near_duplicates as N
from tests.llm.rows import DOCS, documents, odd_texts, prose


def expected(rows, words=5):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.setdefault(key, []).append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and any(x & y and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (sorted(map(len, s)), group[k]) for k, s in sets.items()}


def found(df):
    out = {}
    for r in df.collect():
        sizes, group = out.setdefault(r["doc_id"], ([], r["component_id"]))
        sizes.append(r["n_shingles"])
        assert group == r["component_id"] and r["kept"] == (r["doc_id"] == group)
    return {k: (sorted(s), g) for k, (s, g) in out.items()}


def edited_copies(n: int) -> list[str]:
    """Copies of one text with more and more words changed, so that some are linked through others only."""
    rng, base = np.random.default_rng(5), prose(9, 150).split(" ")
    out = []
    for k in range(n):
        own = list(base)
        for i in rng.choice(150, k % 12, replace=False):
            own[i] = f"w{k}x{i}"
        out.append(" ".join(own))
    return out


def test_groups_match_all_pairs(spark):
    texts = odd_texts() + edited_copies(80)
    got = found(N.near_duplicates(documents(spark, texts)))
    assert got == expected(list(enumerate(texts)))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "UNIT_SHINGLES", 4000)
    texts = edited_copies(80)
    assert found(N.near_duplicates(documents(spark, texts))) == expected(list(enumerate(texts)))


def test_repeated_null_and_no_rows(spark):
    base = prose(1, 80)
    df = spark.createDataFrame([(1, base, 5), (1, base, 5), (2, base, 5), (None, base, 5), (None, None, 5)], "doc_id long, text string, component_id int")
    rows = N.near_duplicates(df).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert N.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_signature_estimates_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 3000).astype(np.uint64)
    b = np.r_[a[:2400], rng.integers(0, 2**63, 600).astype(np.uint64)]
    assert abs((N.signature(a, 2048) == N.signature(b, 2048)).mean() - 2400 / 3600) < 0.05
