"""Held-out accuracy on made-up good and bad texts, and odd tables."""

from __future__ import annotations

import zlib

import numpy as np

from runlog.llm import quality_model as Q
from tests.llm.rows import DOCS, documents, odd_texts, prose


def test_held_out_documents_are_told_apart(spark):
    texts = [prose(k, 60 + k % 50) if k % 3 else prose(k, 5).upper() * 9 + " ## $$ !!" for k in range(600)] + odd_texts()
    labels = spark.createDataFrame([(k, int(k % 3 > 0), None) for k in range(600)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    rows = Q.quality_scores(documents(spark, texts).withColumnRenamed("lang", "score"), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in held]) > 0.98


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in Q.quality_scores(documents(spark, ["some text", None]), none).collect()] == [1.0, 1.0]
    assert Q.quality_scores(spark.createDataFrame([], DOCS), none).collect() == []


def test_isotonic_curve_never_falls():
    x, y = Q.isotonic(np.arange(6.0), np.array([1, 0, 3, 2, 5, 5]), np.full(6, 5))
    assert (np.diff(y) >= 0).all() and (np.diff(x) > 0).all() and np.allclose(y, [0.1, 0.5, 1.0])
