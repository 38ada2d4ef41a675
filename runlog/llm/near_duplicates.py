"""Group documents whose sets of word shingles are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from runlog.llm.frames import components, saved
from runlog.llm.hashing import U64, mix, shingle_sets

#: 32 bands of 4 coordinates find a pair of similarity 0.75 but for 5 in a million.
BANDS, ROWS = 32, 4
#: Shingles compared at once in one task; groups with more are compared block by block.
UNIT_SHINGLES = 1 << 22
#: Texts hashed at a time.
TEXTS = 256

_FIRST, _SECOND, _STEP = U64(0x5851F42D4C957F2D), U64(0x14057B7EF767814F), U64(0x9E3779B97F4A7C15)


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: the first permutation scatters the shingles, the second one, shifted k steps around, gives coordinate k."""
    shifts = (np.arange(size, dtype=np.uint64) * _STEP)[:, None]
    best = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        scattered = mix(shingles[at : at + 4096] ^ _FIRST)
        np.minimum(best, mix((scattered[None, :] + shifts) ^ _SECOND).min(axis=1), out=best)
    return best


def sketches(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, two sums that tell sets apart, and one hash for each band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                sets = list(shingle_sets(part.column(1), words))
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for own, s in zip(bands, sets):
                    for column in signature(s).reshape(BANDS, ROWS).T if len(s) else ():
                        own[:] = mix(own * _STEP + column)
                column = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64)))
                sums = [pa.array(np.array([mix(s ^ c).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)) for c in (_FIRST, _SECOND)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), *sums, column],
                                                 ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType)]
                        + [StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b")] + [StructField("bands", ArrayType(LongType()))])
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(sketch, schema)


def linked(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join all documents of the table whose sets overlap enough: each document and the smallest of its group."""
    table = table.sort_by("node")
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    of, all_ = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(all_, kind="stable")
    edge = np.flatnonzero(np.r_[True, np.diff(all_[order]) != 0, True])
    holders, count = of[order], np.repeat(np.diff(edge), np.diff(edge))
    first, shared = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    first[order], shared[order] = np.repeat(edge[:-1], np.diff(edge)), count
    group, at = np.arange(len(sets)), np.r_[0, np.cumsum(sizes)]
    for x in range(len(sets)):
        own = slice(at[x], at[x + 1])
        many = shared[own] > 1
        start, n = first[own][many], shared[own][many]
        if len(n):
            run = np.repeat(start - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            both = np.bincount(holders[run], minlength=len(sets))
            near = group[(100 * both >= percent * (sizes + sizes[x] - both)) & (both > 0)]
            if (near != group[x]).any():
                together = np.unique(near)
                group[np.isin(group, together)] = together[0]
    far = np.flatnonzero(group != np.arange(len(sets)))
    return pa.table({"a": table["node"].take(far), "b": table["node"].take(group[far])})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept (whether it is the one of its group that stays).

    Texts with equal shingle sets count as one. The others meet in groups that share a
    band of their MinHash signatures, directly or through others; inside a group all
    full sets are compared, by way of the documents that hold each shingle, so that a
    group of near copies costs no row per pair. Documents with 100 * intersection >=
    percent * union are linked. component_id is the smallest doc_id that links reach.

    Null and empty texts and texts without words have no shingles and are linked with
    nothing. Rows with the same doc_id count as one document. A null doc_id stays
    unlinked: its component_id is null and it is kept.
    """
    found = saved(sketches(docs, doc_id, text, words))
    key = ["set_a", "set_b", "n_shingles"]
    sets = saved(found.filter("n_shingles > 0 and doc_id is not null").groupBy(key).agg(F.min(F.struct("doc_id", "bands")).alias("one"))
                 .select(*key, F.col("one.doc_id").alias("node"), "one.bands"))
    members = sets.select("node", F.posexplode("bands").alias("band", "hash"))
    groups = members.groupBy("band", "hash").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    meet = members.join(groups, ["band", "hash"]).filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = saved(components(meet).join(sets.select("node", "n_shingles"), "node"))
    blocks = clusters.groupBy("component").agg(F.ceil(2 * F.sum("n_shingles") / UNIT_SHINGLES).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                own = pa.array([s.tobytes() for s in shingle_sets(part.column(3), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], own], ["node", "component", "blocks", "shingles"])

    kind = docs.schema[doc_id].dataType
    node = [StructField("node", kind), StructField("component", kind)]
    texts = docs.select(F.col(doc_id).alias("node"), F.col(text).cast("string").alias("text"))
    full = (texts.join(clusters.join(blocks, "component").select("node", "component", "blocks"), "node")
            .select("node", "component", "blocks", "text")
            .mapInArrow(full_sets, StructType([*node, *StructType.fromDDL("blocks int, shingles binary").fields])))
    mine, other = F.expr("cast(pmod(xxhash64(node), blocks) as int)"), F.col("other")
    units = (full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "shingles", "component", F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high")))
    pairs = StructType([StructField("a", kind), StructField("b", kind)])
    links = units.groupBy("component", "low", "high").applyInArrow(lambda table: linked(table, percent), pairs)
    joined = components(links)
    return (found.select("doc_id", *key).join(sets.select(*key, "node").join(joined, "node", "left"), key, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
