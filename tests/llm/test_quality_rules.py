"""Measures against plain Python, and lines that many documents share."""

from __future__ import annotations

import re
from collections import Counter

from runlog.llm import quality_rules as Q
from tests.llm.rows import DOCS, documents, odd_texts, prose


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(grams)
    again = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    joined = "".join(words)
    return len(words), len(joined), sum(c in "#*$%&|<>" for c in joined), len(lines) - len(set(lines)), len(again)


def test_measures(spark):
    texts = odd_texts() + ["a b c d a b c x b c d", "## *$ a|b <x>&%", "x\ny\nx\n\n \n", "a b c " * 30, "q w e r t y " * 3]
    docs = documents(spark, texts).withColumnRenamed("lang", "row")
    for r in Q.filter_documents(docs).collect():
        want = expected(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, r
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and (r["kept"] <= (not r["base_failed"]))


def test_shared_lines_deplete(spark):
    common, extra = "\n".join(prose(k, 10) for k in range(8)), [prose(100 + k, 60) for k in range(12)]
    texts = [f"{common}\nown {k}" for k in range(12)] + [f"{common.upper()}\n{e}" for e in extra]
    rows = [(k, t, "h" if k != 11 else None) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: (r["kept"], r["n_shared_words"]) for r in Q.filter_documents(df, most_documents=10).collect()}
    assert kept == {k: (k in (0, 11) or k >= 12, 0 if k in (0, 11) else 80) for k in range(24)}
    copies = df.filter("doc_id = 1").crossJoin(spark.range(30)).drop("id")
    assert all(r["kept"] for r in Q.filter_documents(copies, most_documents=10).collect())
    assert Q.filter_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_copies_of_a_text_count_as_documents(spark):
    texts = [prose(k % 3, 60) for k in range(30)]
    df = spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in Q.filter_documents(df, most_documents=9).collect() if r["kept"]} == {0, 1, 2}
    assert all(r["kept"] for r in Q.filter_documents(df, most_documents=10).collect())
