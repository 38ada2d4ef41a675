"""Cluster vectors around centroids in exact integer arithmetic, skipping distances that bounds rule out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import stored

#: Centroids that share one lower bound.
TOGETHER = 8
#: Components from here on could take a squared distance of many components beyond 64 bits.
LARGEST = 1 << 27
#: Up to this size, products of components are added exactly as doubles.
EXACT = 1 << 22
#: What rounding can take from a difference of bounds: a share of them, and a constant.
SLACK = (1e-9, 1e-3)

STATE = "vec_id long, q array<int>, cluster int, near double, near_at int, far array<double>, far_at array<int>"


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and centroids."""
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT
    x, c = (points.astype(np.float64), centroids.astype(np.float64)) if small else (points, centroids)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def drifts(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far centroids now are from where they were in each round: each centroid, and the farthest of each group.

    This is the norm of a centroid's whole displacement since that round. It is never
    more than the sum of its moves, and less wherever the centroid turned back.
    """
    own = np.sqrt(((history[-1].astype(np.float64) - history) ** 2).sum(2))
    return own, np.maximum.reduceat(own, np.arange(0, own.shape[1], TOGETHER), axis=1)


def _may_win(far: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Groups whose centroids may be as near as a point's own one."""
    return far <= (near * (1 + SLACK[0]) + SLACK[1])[:, None]


class Bounds:
    """What is known of some points: their centroid, at most how far it is, and at least how far each group of others is.

    A bound keeps the round in which its distances were computed. It is loosened by the
    displacement since then, and only the groups whose loosened bound no longer rules
    them out are computed again.
    """

    def __init__(self, cluster: np.ndarray, near: np.ndarray, near_at: np.ndarray, far: np.ndarray, far_at: np.ndarray):
        self.cluster, self.near, self.near_at, self.far, self.far_at = cluster, near, near_at, far, far_at

    @classmethod
    def unknown(cls, n: int, k: int) -> Bounds:
        groups = -(-k // TOGETHER)
        return cls(np.zeros(n, np.int32), np.full(n, np.inf), np.zeros(n, np.int32), np.zeros((n, groups)), np.zeros((n, groups), np.int32))

    def update(self, points: np.ndarray, history: np.ndarray) -> int:
        """Move each point to its nearest centroid, ties to the smaller number; returns the number of distances computed."""
        now, centroids = len(history) - 1, history[-1]
        own_drift, group_drift = drifts(history)
        far = self.far - group_drift[self.far_at, np.arange(self.far.shape[1])]
        near = self.near + own_drift[self.near_at, self.cluster]
        open_ = _may_win(far, near)
        rows = np.flatnonzero(open_.any(1))
        if not len(rows):
            return 0
        # A point that any group may have won gets its exact distance to its centroid, which often settles the matter.
        best = ((points[rows] - centroids[self.cluster[rows]]) ** 2).sum(1)
        exact = np.sqrt(best.astype(np.float64))
        self.near[rows], self.near_at[rows] = exact, now
        open_ = _may_win(far[rows], exact)
        before, winner, computed = self.cluster[rows].copy(), self.cluster[rows].copy(), len(rows)
        second = np.full(open_.shape, np.iinfo(np.int64).max)
        first, first_is = second.copy(), np.full(open_.shape, -1)
        for group in range(open_.shape[1]):
            some = np.flatnonzero(open_[:, group])
            if not len(some):
                continue
            start = group * TOGETHER
            found = squared(points[rows[some]], centroids[start : start + TOGETHER])
            computed += found.size
            at = found.argmin(1)
            least = found[np.arange(len(some)), at]
            first[some, group], first_is[some, group] = least, start + at
            found[np.arange(len(some)), at] = np.iinfo(np.int64).max
            second[some, group] = found.min(1)
            wins = (least < best[some]) | ((least == best[some]) & (start + at < winner[some]))
            best[some[wins]], winner[some[wins]] = least[wins], start + at[wins]
        # Bounds hold for the centroids that a point is not with.
        fresh = np.sqrt(np.where(first_is == winner[:, None], second, first).astype(np.float64))
        self.far[rows] = np.where(open_, fresh, self.far[rows])
        self.far_at[rows] = np.where(open_, now, self.far_at[rows])
        moved = np.flatnonzero((winner != before) & ~open_[np.arange(len(rows)), before // TOGETHER])
        if len(moved):  # the centroid left behind joins its group, which was not computed
            at = (rows[moved], before[moved] // TOGETHER)
            self.far[at] = np.minimum(far[at], exact[moved])
            self.far_at[at] = now
        self.cluster[rows], self.near[rows] = winner, np.sqrt(best.astype(np.float64))
        return computed


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel()))


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Every vector with its cluster and bounds after the centroids' latest move."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (n := batch.num_rows):
                continue
            cols = {name: batch.column(name) for name in batch.schema.names}
            points = _matrix(cols["q"], n).astype(np.int64)
            if cols["cluster"].null_count:
                bounds = Bounds.unknown(n, history.shape[1])
            else:
                bounds = Bounds(*(cols[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "near", "near_at")),
                                _matrix(cols["far"], n).copy(), _matrix(cols["far_at"], n).copy())
            bounds.update(points, history)
            yield pa.RecordBatch.from_arrays(
                [cols["vec_id"], cols["q"], pa.array(bounds.cluster, pa.int32()), pa.array(bounds.near), pa.array(bounds.near_at, pa.int32()),
                 _lists(bounds.far), _lists(bounds.far_at.astype(np.int32))], ["vec_id", "q", "cluster", "near", "near_at", "far", "far_at"])

    return state.mapInArrow(update, STATE)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("q")[i].cast("long")) for i in range(centroids.shape[1])])
    out = centroids.copy()
    for row in sums.collect():  # one row per centroid
        out[row[0]] = [total // row[1] for total in row[2:]]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, vec_id: str = "vec_id", embedding: str = "embedding",
                    dims: int = 64, scale: int = 256) -> DataFrame:
    """One row per vector: vec_id, cluster, squared distance, cluster_inertia, inertia and centroid_sha256.

    Components become the integers floor(scale * x), so distances, means and ties are exact
    and any number of executors gives the same clusters. The first centroids are the k
    vectors whose hashed ids are smallest. The table is rewritten once a round, with
    each vector's bounds; only k sums of vectors reach the driver.

    Left out are null vectors, those of another length than `dims`, and those with null,
    non-finite or huge components (2**27 or more after scaling, whose distances 64 bits
    can't hold). A row without an id is clustered but starts no centroid. Repeated rows
    count each. With fewer than k vectors there are fewer clusters, without any no rows.
    """
    v = F.col(embedding).cast("array<double>")
    scaled = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(v, lambda x: F.lit(float(scale)) * x).alias("v"))
    good = (F.size("v") == dims) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST) & (x < LARGEST))
    # Null unless it is good, so that no cast meets a value that has no integer.
    q = F.when(F.coalesce(good, F.lit(False)), F.transform("v", lambda x: F.floor(x).cast("int")))
    points = stored(scaled.select("vec_id", q.alias("q")).filter("q is not null"), "points")

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.filter("vec_id is not null").orderBy(hashed, "q").limit(k).select("q").collect()
    history = np.array([[r["q"] for r in first]], np.int64).reshape(1, len(first), dims)
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    kinds = {f.split()[0]: f.split()[1] for f in STATE.split(", ")}
    state = points.select("vec_id", "q", *[F.lit(None).cast(kinds[c]).alias(c) for c in ("cluster", "near", "near_at", "far", "far_at")])
    for _ in range(rounds):
        state = stored(assign(state, history), "clusters")
        history = np.concatenate([history, moved_centroids(state, history[-1])[None]])
    centroids = [(number, c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for number, c in enumerate(history[-1])]
    known = F.broadcast(vectors.sparkSession.createDataFrame(centroids, "cluster int, c array<long>, centroid_sha256 string"))  # k rows
    apart = F.aggregate(F.zip_with("q", "c", lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda a, b: a + b)
    found = stored(assign(state, history).join(known, "cluster").select("vec_id", "cluster", apart.alias("distance"), "centroid_sha256"), "clustered")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    return (found.join(F.broadcast(sums), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))


def clustered_vectors(spark: SparkSession, path: str) -> DataFrame:
    """All embeddings in 40 clusters after 5 rounds."""
    return cluster_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
