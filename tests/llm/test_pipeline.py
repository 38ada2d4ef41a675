"""The stages of the corpus pipeline on odd rows, and a whole run. All texts and credentials are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline as C
from runlog.session import scratch_path
from tests.llm.rows import DOCS, odd_texts, prose

KEY = "AKIA" + "Q" * 16
LABELS = "doc_id long, quality int, toxic int"


def corpus(spark, rows, labels=()):
    path = scratch_path(spark, "test-corpus")
    spark.createDataFrame(rows, DOCS + ", length int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def odd_rows():
    """Null and repeated ids, repeated rows, null columns and a column named like one of the stages' own."""
    rows = [(k, t, "en", ["s1", "s2", None][k % 3], None if t is None else len(t), 1) for k, t in enumerate(odd_texts())]
    rows += [(100 + k, prose(50 + k, 80), None, "s3", None, None) for k in range(20)]
    rows += [(200, f"the key is {KEY} here " + prose(9, 30), "en", "s1", 70, 1)]
    return rows + [rows[-1], rows[20], (None, prose(8, 60), "en", "s1", 60, 1), (None, rows[6][1], "en", "s2", 60, 1)]


def test_stages_on_odd_rows(spark):
    rows = odd_rows()
    path = corpus(spark, rows, [(k, int(k % 4 > 0), 0) for k in range(0, 120)])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    names = docs.columns

    good = C.good_quality(spark, docs, path)
    assert good.columns == names and set(good.collect()) <= set(docs.collect())
    assert good.filter("doc_id is null").count() == 2

    kept = C.one_of_near_copies(spark, docs, path)
    ids = sorted(r["doc_id"] for r in kept.filter("doc_id is not null").collect())
    base = {k for k, t in enumerate(odd_texts()) if t and t.lower() == odd_texts()[6].lower()}
    assert kept.columns == names and len(base & set(ids)) == 1 and ids.count(200) == 2 and 100 in ids
    assert kept.filter("doc_id is null").count() == 2

    masked = C.secrets_masked(spark, docs, path)
    assert masked.columns == names and masked.count() == len(rows)
    assert [KEY in r["text"] for r in masked.filter("doc_id = 200").collect()] == [False, False]
    assert masked.filter("text is null").count() == 1

    mixed = C.mixed_sources(spark, docs, path)
    assert mixed.columns == names and 0 < mixed.count() <= 3 * len(rows)

    packed = C.packed(spark, docs, path)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0


def test_a_whole_run(spark):
    path = corpus(spark, odd_rows(), [(k, 1, 0) for k in range(120)])
    rows = C.run(spark, path).collect()
    assert rows and {r["doc_id"] for r in rows} <= {r[0] for r in odd_rows()}


@pytest.mark.parametrize("name, stage", C.STAGES)
def test_empty_tables(spark, name, stage):
    path = corpus(spark, [])
    assert stage(spark, spark.read.parquet(f"{path}/documents.parquet"), path).collect() == []
