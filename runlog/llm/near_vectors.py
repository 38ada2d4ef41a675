"""Find all vectors of a label that point nearly the same way, with cover trees."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import components, saved

#: Different vectors in one tree. A label with more has several trees, which are compared two by two.
BLOCK = 4096
#: Radius of each level of nodes; the last level's nodes are compared point by point.
RADII = (2.0, 1.0, 0.5, 0.25, 0.125)
#: What rounding can add to a distance between unit vectors.
SLACK = 1e-6


@dataclass
class CoverTree:
    """Unit vectors in an order in which every node is a range that starts with its centre.

    children[level] maps a node's start on that level to the starts of its nodes on the
    next one, the first of which has the same centre; reach[level] has the distance of
    a node's farthest point, and ends[level] where its range ends.
    """

    ids: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    children: list[dict[int, np.ndarray]]
    reach: list[np.ndarray]
    ends: list[np.ndarray]


def build(ids: np.ndarray, copies: np.ndarray, points: np.ndarray) -> CoverTree:
    """Nested levels with halving radii: each point is within a node's radius of its centre, centres of one parent are farther apart."""
    order, starts = np.arange(len(points)), np.array([0])
    children, reach, ends = [], [], []
    for level, radius in enumerate(RADII):
        below, next_starts = {}, []
        for a, b in zip(starts, np.r_[starts[1:], len(points)]):
            own, at, left = [], a, order[a:b].copy()
            while len(left):
                near = points[left] @ points[left[0]] >= 1 - radius**2 / 2
                near[0] = True
                group = left[near]
                order[at : at + len(group)] = group
                own.append(at)
                at, left = at + len(group), left[~near]
            below[int(a)] = np.array(own)
            next_starts += own
        children.append(below)
        starts = np.array(next_starts)
        end = np.r_[starts[1:], len(points)]
        far, stop = np.zeros(len(points)), np.zeros(len(points), np.int64)
        for a, b in zip(starts, end):
            if b - a > 1:
                far[a] = np.sqrt(max(0.0, 2 - 2 * (points[order[a:b]] @ points[order[a]]).min()))
        stop[starts] = end
        reach.append(far)
        ends.append(stop)
    return CoverTree(ids[order], copies[order], points[order], children, reach, ends)


def links(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copies that each point of a, and of b, is linked with in the other tree; and a group number for all points of a, then b.

    Dual traversal: a pair of nodes whose centres are too far apart for any two of their
    points is dropped, one whose points are all near enough is linked as a whole, and
    others go on to the pairs of their children.
    """
    most, n = np.sqrt(2 - 2 * cosine), len(a.ids)
    of_a, of_b, group = np.zeros(n, np.int64), np.zeros(len(b.ids), np.int64), np.arange(n + len(b.ids))

    def join(members: np.ndarray) -> None:
        own = group[members]
        if (own != own[0]).any():
            together = np.unique(own)
            group[np.isin(group, together)] = together[0]

    todo = [(0, 0, 0)]
    while todo:
        level, i, j = todo.pop()
        if level == len(RADII):
            ei, ej = a.ends[-1][i], b.ends[-1][j]
            near = a.points[i:ei] @ b.points[j:ej].T >= cosine
            of_a[i:ei] += near @ b.copies[j:ej]
            of_b[j:ej] += a.copies[i:ei] @ near
            for k in np.flatnonzero(near.any(axis=1)):
                join(np.r_[i + k, n + j + np.flatnonzero(near[k])])
            continue
        x, y = a.children[level][i], b.children[level][j]
        apart = np.sqrt(np.maximum(0, 2 - 2 * a.points[x] @ b.points[y].T))
        spread = a.reach[level][x][:, None] + b.reach[level][y][None, :] + SLACK
        whole = apart + spread <= most
        for p, q in zip(*np.nonzero(whole)):
            i2, j2, ei, ej = x[p], y[q], a.ends[level][x[p]], b.ends[level][y[q]]
            of_a[i2:ei] += b.copies[j2:ej].sum()
            of_b[j2:ej] += a.copies[i2:ei].sum()
            join(np.r_[i2:ei, n + j2 : n + ej])
        for p, q in zip(*np.nonzero((apart - spread <= most) & ~whole)):
            todo.append((level + 1, int(x[p]), int(y[q])))
    return of_a, of_b, group


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest vec_id that links reach) and kept.

    Vectors of the same label are linked if their cosine in double precision is at least
    `cosine`; the result is exact. Equal vectors count as one point with a weight. A
    label's points are dealt to trees of about BLOCK points, and each two trees of a
    label are one task, so the work of a large label is spread, and grows with the square
    of its size only where distances leave nothing to prune.

    Null, zero and non-finite vectors, and those without a label or an id, have no links
    and are kept. Vectors of different lengths are not compared. Repeated rows are
    vectors of their own: they link with each other.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    good = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
            & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    key = ["label", "same_a", "same_b"]
    rows = rows.withColumn("good", F.coalesce(good, F.lit(False))).withColumns({"same_a": F.xxhash64("v"), "same_b": F.xxhash64(F.lit(1), "v")})
    points = rows.filter("good").groupBy(*key).agg(F.min(F.struct("vec_id", "v")).alias("one"), F.count("*").alias("copies"))
    points = saved(points.select(*key, F.concat_ws(":", F.size("one.v"), "label").alias("space"), F.col("one.vec_id").alias("node"), "one.v", "copies"))
    blocks = points.groupBy("space").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    def plant(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        v = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        tree = build(table["node"].to_numpy(), table["copies"].to_numpy(), v / np.sqrt((v**2).sum(axis=1, keepdims=True)))
        return table.slice(0, 1).select(["space", "block", "blocks"]).append_column("tree", pa.array([pickle.dumps(tree)], pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        trees = [pickle.loads(t.as_py()) for t in table["tree"]]
        of_a, of_b, group = links(trees[0], trees[-1], cosine)
        ids, counts = np.r_[trees[0].ids, trees[-1].ids], np.r_[of_a, of_b]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        root = least[group]
        if len(trees) == 1:  # compared with itself: each point also met its own copies, itself included
            own = len(trees[0].ids)
            root = np.minimum(root[:own], root[own:])
            ids, counts = ids[:own], of_a - 1
            return pa.table({"node": np.r_[ids, ids], "n": np.r_[counts, 0 * counts], "root": np.r_[root, least[group][own:]]})
        return pa.table({"node": ids, "n": counts, "root": root})

    dealt = points.join(blocks, "space").select("space", F.expr("cast(pmod(xxhash64(node), blocks) as int)").alias("block"), "blocks", "node", "v", "copies")
    trees = dealt.groupBy("space", "block").applyInArrow(plant, "space string, block int, blocks int, tree binary")
    pairs = trees.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "space", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "tree")
    met = saved(pairs.groupBy("space", "low", "high").applyInArrow(compare, "node long, n long, root long"))
    counts = met.groupBy("node").agg(F.sum("n").alias("n"))
    joined = components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = points.select(*key, "node").join(counts, "node").join(joined, "node", "left").select(*key, "n", F.coalesce("component", "node").alias("c"), F.lit(True).alias("good"))
    return (rows.drop("v").join(classes, [*key, "good"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of all embeddings within their labels."""
    return near_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
