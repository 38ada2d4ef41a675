"""Source targets, exact budgets and the mixed texts."""

from __future__ import annotations

import re

from runlog.llm import mixing as M
from tests.llm.rows import DOCS, documents, odd_texts, prose


def targets(sizes: dict, most=3) -> dict:
    """Share the total by weight; while a source is above its limit, fix it there and share the rest anew."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight, out, total = {s: 1 + k % 3 for k, s in enumerate(order)}, {}, sum(sizes.values())
    while free := [s for s in order if s not in out]:
        left, weights = total - sum(out.values()), sum(weight[s] for s in free)
        above = [s for s in free if left * weight[s] / weights > most * sizes[s]]
        out |= {s: most * sizes[s] for s in above} if above else {s: left * weight[s] / weights for s in free}
    return out


def test_mix_meets_targets(spark):
    rows = [(k, ["a", "b", "c", "é", "\U00010000", "￮", None][k % 7 if k % 5 else 0], (k * 37) % 50 if k % 7 != 1 else k % 3) for k in range(700)]
    sizes = {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + n
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = M.mix(df).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, M.mix(df.repartition(5)).collect()))
    want, taken = targets(sizes), {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - want[r["source"]]) < 1e-6
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert len(got) == 700 and all(want[s] - 1 <= n <= want[s] for s, n in taken.items())


def test_mixed_texts_hold_the_words_taken(spark):
    texts = odd_texts() + [prose(k, 50) for k in range(40)]
    docs = documents(spark, texts).withColumnRenamed("lang", "taken")
    count = lambda t: len(re.findall(r"[^ \t-\r]+", t or ""))
    plan = {r["doc_id"]: r["taken"] for r in M.mix(docs.select("doc_id", "source", M.word_count(docs.text).alias("size"))).collect()}
    got = {}
    out = M.mixed_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        assert texts[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + count(r["text"])
    assert got == {k: n for k, n in plan.items() if n}


def test_no_rows_and_no_words(spark):
    none = spark.createDataFrame([], DOCS)
    assert M.mixed_documents(none).collect() == []
    assert [r["taken"] for r in M.mix(spark.createDataFrame([(1, "a", 0), (1, "a", 0)], "doc_id long, source string, size long")).collect()] == [0, 0]
