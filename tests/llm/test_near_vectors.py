"""Links of vectors against all pairs."""

from __future__ import annotations

import numpy as np

from runlog.llm import near_vectors as V

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int"


def expected(rows, cosine=0.98):
    good = {k: np.array(v, float) for k, v, c, _ in rows if v and c is not None and None not in v and np.isfinite(v).all() and any(v)}
    label = {k: c for k, _, c, _ in rows}
    near = {k: [o for o in good if k in good and o != k and label[o] == label[k] and len(good[o]) == len(good[k])
                and good[k] @ good[o] / np.sqrt((good[k] @ good[k]) * (good[o] @ good[o])) >= cosine] for k in label}
    group = {k: k for k in near}
    for _ in near:
        group = {k: min([group[k], *(group[o] for o in near[k])]) for k in near}
    return sorted((k, len(near[k]), group[k], group[k] == k) for k in near)


def made_up(n: int, dims: int = 12):
    rng = np.random.default_rng(4)
    centres, rows = rng.normal(size=(12, dims)), []
    for k in range(n):
        v = centres[k % 12] + rng.normal(size=dims) * rng.choice([0.02, 0.12, 0.2, 2])
        rows.append((k, [float(np.float32(x)) for x in v], int(k % 3 == 0), 0))
    rows += [(n + k, rows[5][1], rows[5][2], 0) for k in range(20)]
    odd = [None, [], [0.0] * dims, [float("nan")] * dims, [float("inf")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [1.0, 2.0], [2.0, 4.0]]
    return rows + [(n + 100 + k, v, 0, 0) for k, v in enumerate(odd)] + [(n + 200, rows[0][1], None, 0)]


def test_links_match_all_pairs(spark, monkeypatch):
    rows = made_up(500)
    df = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    assert sorted(map(tuple, V.near_vectors(df).collect())) == want
    monkeypatch.setattr(V, "BLOCK", 90)
    assert sorted(map(tuple, V.near_vectors(df).collect())) == want


def test_repeated_null_and_no_rows(spark):
    rows = [(1, [1.0, 2.0], 1, 0), (1, [1.0, 2.0], 1, 0), (None, [1.0, 2.0], 1, 0)]
    got = V.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r["vec_id"] or 0, r["n_links"], r["kept"]) for r in got)) == [(0, 0, True), (1, 1, True), (1, 1, True)]
    assert V.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
