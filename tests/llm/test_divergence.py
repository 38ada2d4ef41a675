"""Divergence of sources against plain sums over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from runlog.llm import divergence as D
from tests.llm.rows import odd_texts, prose

SCHEMA = "doc_id long, text string, lang string, source string, n long, terms long"


def expected(rows, most=200):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for (lang, source), own in counts.items():
        kept = sorted(t for t, n in held[lang].items() if n >= 3)

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept]

        p = shares(own)
        pairs = [(-sum((x - y) ** 2 // y for x, y in zip(p, shares(count))), other.encode()) for (l, other), count in counts.items() if l == lang and other != source]
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        terms = [(-((x - y) ** 2 // y), t.encode()) for t, x, y in zip(kept, p, whole) if own[t] and x > y]
        for part, found in (("pair", pairs), ("term", sorted(terms)[:most])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)]
    return sorted(out)


def corpus():
    rows = [(k, t, "en", ["s1", "s2", None][k % 3], 0, 0) for k, t in enumerate(odd_texts())]
    for k in range(80):  # few letters, so that texts share words
        rows.append((100 + k, prose(k, 40 + k, letters="abcé"[: 2 + k % 3]), ["en", "de", None][k % 3], f"s{k % 7}", 0, 0))
    return rows + [rows[-1], (500, "only here", "fr", "s1", 0, 0), (501, None, "fr", "s2", 0, 0), (502, None, None, None, 0, 0)]


def test_values_match_plain_sums(spark, monkeypatch):
    rows = corpus()
    df = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    assert {part for _, _, part, *_ in want} == {"pair", "term"}
    assert sorted(map(tuple, D.source_divergence(df).collect())) == want
    monkeypatch.setattr(D, "BLOCK", 7)
    monkeypatch.setattr(D, "HELD", 50)
    assert sorted(map(tuple, D.source_divergence(df, most_terms=5).collect())) == expected(rows, 5)


def test_no_rows(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
