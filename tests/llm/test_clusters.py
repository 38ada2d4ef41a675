"""Clusters against plain rounds over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from runlog.llm import clusters as C

SCHEMA = "vec_id long, embedding array<float>, cluster int, q string"
COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def expected(rows, k, rounds, dims):
    good = [(i, tuple(math.floor(256 * x) for x in v)) for i, v, *_ in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 2**18 for x in v)]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), q) for i, q in good if i is not None)
    centroids = [q for _, q in order[:k]]

    def nearest(q):
        return min((sum((a - b) ** 2 for a, b in zip(q, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for _, q in good:
            own.setdefault(nearest(q)[1], []).append(q)
        centroids = [tuple(sum(x) // len(own[n]) for x in zip(*own[n])) if n in own else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(q)[::-1]) for i, q in good]
    total = sum(d for *_, d in found)
    return sorted(((i, c, d, sum(e for _, o, e in found if o == c), total, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for i, c, d in found), key=str)


def made_up(n, dims, spread, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, dims))
    return [(k, [float(np.float32(x)) for x in centres[k % 9] + rng.normal(size=dims) * spread], 0, "") for k in range(n)]


def test_clusters_match_plain_rounds(spark):
    rows = made_up(400, 6, 0.3)
    rows += [(1000 + k, rows[7][1], 0, "") for k in range(30)]  # copies
    rows += [(2000, None, 0, ""), (2001, [], 0, ""), (2002, [1.0], 0, ""), (2003, [None] * 6, 0, ""), (2004, [float("nan")] * 6, 0, ""),
             (2005, [float("inf")] * 6, 0, ""), (2006, [3e38] * 6, 0, ""), (2007, [0.0] * 6, 0, ""), (None, [1.0] * 6, 0, ""), (3, rows[3][1], 0, "")]
    got = C.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=20, rounds=4, dims=6).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 20, 4, 6)


def test_ties_go_to_the_smaller_number(spark):
    rows = [(k, [float(k % 3), 0.0], 0, "") for k in range(12)]  # few places, so centroids coincide and tie
    got = C.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=10, rounds=3, dims=2).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 10, 3, 2)


def test_few_and_no_vectors(spark):
    rows = made_up(5, 3, 0.1)
    got = C.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dims=3).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 40, 5, 3)
    assert C.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bounds_save_distances_and_stay_exact():
    """Rounds after the first compute few distances, and the clusters are those of all distances."""
    points = np.floor(256 * np.array([v for _, v, *_ in made_up(3000, 8, 0.1)])).astype(np.int64)
    history = points[:27][None]
    bounds, computed = C.Bounds.unknown(len(points), 27), []
    for _ in range(8):
        computed.append(bounds.update(points, history))
        all_ = C.squared(points, history[-1])
        assert (bounds.cluster == all_.argmin(1)).all()
        means = [points[bounds.cluster == j].sum(0) // max(1, (bounds.cluster == j).sum()) if (bounds.cluster == j).any() else history[-1][j] for j in range(27)]
        history = np.concatenate([history, np.array(means)[None]])
    assert computed[0] > 27 * len(points) and computed[-1] < computed[0] / 4


def test_displacement_is_that_of_the_whole_way():
    history = np.array([[[0, 0]], [[30, 40]], [[0, 1]]])
    own, group = C.drifts(history)
    assert own[:, 0].tolist() == [1.0, math.hypot(30, 39), 0.0] and (own == group).all()
