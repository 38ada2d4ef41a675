"""Score the quality of documents with a kernel model over text statistics."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import saved
from runlog.llm.hashing import U64, mix, text_buffer, words

TEXTS = 256
#: Groups of characters whose share of a text is a statistic.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
           "symbol": b"#*$%&|<>", "mark": b"!?", "stop": b".,;:", "quote": b"\"'()[]{}", "other": bytes(range(128, 256)),
           "line": b"\n", "code": b"=+/_\\^~@`-"}
WORD_STATISTICS = ("words", "word_length", "word_spread", "distinct", "same_as_last", "most_common", "pairs", "marked_words")
STATISTICS = (*CLASSES, *WORD_STATISTICS)
#: Cosines that stand for the kernel, its width, and the ridge penalty per labelled row.
FEATURES, WIDTH, PENALTY = 384, 3.0, 1e-4
BINS = 500


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text, all over the whole text."""
    data, offsets = text_buffer(texts)
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((len(texts), len(STATISTICS)))

    def shares(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return (total[offsets[1:]] - total[offsets[:-1]]) / size

    for k, members in enumerate(CLASSES.values()):
        table = np.zeros(256, bool)
        table[list(members)] = True
        out[:, k] = np.sqrt(shares(table[data]))
    marks = np.zeros(256, bool)
    marks[list(CLASSES["symbol"] + CLASSES["mark"])] = True
    hashes, first, end, starts = words(texts)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        if n := b - a:
            own, length = hashes[a:b], end[a:b] - first[a:b]
            _, counts = np.unique(own, return_counts=True)
            pairs = len(np.unique(mix(own[1:] + own[:-1] * U64(3)))) / (n - 1) if n > 1 else 1
            out[i, len(CLASSES):] = (np.log1p(n), np.log(length.mean()), length.std() / length.mean(), len(counts) / n,
                                     (own[1:] == own[:-1]).sum() / n, counts.max() / n, pairs, marks[data[end[a:b] - 1]].mean())
    return out


def statistics(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id and stats, an array of the text's STATISTICS."""
    from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                yield pa.RecordBatch.from_arrays([part.column(0), as_lists(text_statistics(part.column(1)))], ["doc_id", "stats"])

    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField("stats", ArrayType(DoubleType()))])
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(measure, schema)


def as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.ravel()))


def as_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Standardised statistics, random Fourier features, ridge weights and an isotonic curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(z), 1)), z, np.sqrt(2 / len(self.phase)) * np.cos(z @ self.waves + self.phase)])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def summed(rows: DataFrame, arrays) -> list[np.ndarray]:
    """Sum over all rows what arrays(batch) gives for each batch, first per partition, then in 16 tasks, then here.

    The driver receives 16 small matrices at most, whatever the number of partitions.
    """
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = arrays(batch)
                total = own if total is None else [a + b for a, b in zip(total, own)]
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(total)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in (v for b in batches for v in b.column(0)):
            own = pickle.loads(value.as_py())
            total = own if total is None else [a + b for a, b in zip(total, own)]
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(total)]})

    parts = rows.mapInArrow(per_partition, "sums binary").repartition(16).mapInArrow(merge, "sums binary").collect()
    return [sum(x) for x in zip(*(pickle.loads(r["sums"]) for r in parts))]


def isotonic(position: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of positives never falls: the middle and the share of each pool."""
    pools: list[list[float]] = []
    for x, p, n in zip(position, positive, count):
        pools.append([x * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, p, n = np.array(pools).T
    return x / n, p / n


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on rows with stats, label (0 or 1) and calibrate (boolean: the row sets the curve, not the weights).

    Tasks sum the normal equations of their rows; the driver solves one system of a
    fixed size. Without rows, or with one label only, every score is that label's share
    (1 for an empty table: nothing tells a bad document).
    """
    rng = np.random.default_rng(seed)
    k = len(STATISTICS)

    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return as_rows(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False).astype(float), batch.column(2).to_numpy(zero_copy_only=False)

    rows = labelled.select("stats", F.col("label").cast("int"), "calibrate")
    moments = summed(rows, lambda b: [np.array([len(x := columns(b)[0]), columns(b)[1].sum()]), x.sum(0), (x**2).sum(0)])
    n, positive = moments[0] if moments else (0, 0)
    mean = moments[1] / n if n else np.zeros(k)
    scale = np.sqrt(np.maximum(moments[2] / n - mean**2, 1e-8)) if n else np.ones(k)
    waves, phase = rng.normal(0, 1 / WIDTH, (k, FEATURES)) / np.sqrt(k / 8), rng.uniform(0, 2 * np.pi, FEATURES)
    share = positive / n if n else 1.0
    model = QualityModel(mean, scale, waves, phase, np.zeros(1 + k + FEATURES), np.array([0.0]), np.array([share]))
    if not 0 < positive < n:
        return model

    def equations(batch: pa.RecordBatch) -> list[np.ndarray]:
        stats, label, calibrate = columns(batch)
        f = model.features(stats[~calibrate])
        return [f.T @ f, f.T @ label[~calibrate], np.array([len(f)])]

    gram, right, used = summed(rows, equations)
    model.weights = np.linalg.solve(gram + PENALTY * max(used[0], 1000) * np.eye(len(gram)), right)

    def histogram(batch: pa.RecordBatch) -> list[np.ndarray]:
        stats, label, calibrate = columns(batch)
        bins = np.round((model.raw(stats[calibrate]) + 0.5) / 2 * BINS).astype(int)
        return [np.bincount(bins, weights=w, minlength=BINS + 1) for w in (None, label[calibrate])]

    count, good = summed(rows, histogram)
    if count.sum():
        seen = np.flatnonzero(count)
        model.knots, model.levels = isotonic(seen / BINS * 2 - 0.5, good[seen], count[seen])
    else:
        model.knots = model.levels = np.array([0.0, 1.0])
    return model


def remainder(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document, from its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 if score >= threshold).

    Folds 1 to 3 of the labelled documents fit the weights, fold 4 the isotonic curve;
    fold 0 is held out. Only statistics of the text are inputs. Null and empty texts are
    scored like any other, with all statistics 0. Null labels and ids teach nothing; a
    document with a null id counts as held out. Repeated rows each get their row.
    """
    measured = saved(statistics(docs, doc_id, text))
    known = labels.filter(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("label"))
    fold = remainder(F.col("doc_id"))
    taught = saved(measured.join(known, F.col("doc_id") == F.col("_id")).filter(fold != 0).select("stats", "label", (fold == 4).alias("calibrate")))
    model = fit(taught)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = model.score(as_rows(batch.column(1))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own)], ["doc_id", "score"])

    scored = measured.mapInArrow(score, measured.select("doc_id", F.lit(0.0).alias("score")).schema)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_scores(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))
