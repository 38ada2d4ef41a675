"""Compare what the sources of each language write about: which sources differ, and by which words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlog.llm.frames import broadcast_if_small, stored

#: Different term rows in one matrix product.
BLOCK = 512
#: Different terms a task counts before it passes them on.
HELD = 400_000
#: Shares are whole numbers out of this many.
WHOLE = 1_000_000_000

#: Bytes of words: A-Z become a-z, other letters and all bytes of other alphabets stay, the rest parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Occurrences of each term in each group, and how many documents hold it: lang, source, term, n, docs.

    A term is an unbroken series of letters A-Z, in lower case, and characters beyond ASCII.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (a, b), (n, docs) in found.items():
                terms = pa.array([t.decode("utf-8", "replace") for t in n], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([a] * len(n), pa.string()), pa.array([b] * len(n), pa.string()), terms,
                                                  pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())], schema=schema)
            found.clear()

        for batch in batches:
            for a, b, value in zip(*(c.to_pylist() for c in batch.columns)):
                n, held = found.setdefault((a, b), (Counter(), Counter()))
                words, before = value.translate(_LETTERS).split(), len(n)
                n.update(words)
                held.update(set(words))
                size += len(n) - before
                if size >= HELD:
                    yield from rows()
                    size = 0
        yield from rows()

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def level_products(terms: DataFrame) -> DataFrame:
    """How often two groups' counts meet: lang, a, n_a, b, n_b and the number of terms with n_a in a and n_b in b.

    terms: lang, groups (array of source and n) and weight, the number of terms that have these counts.
    Each distinct (group, count) is an indicator column of a block of terms. The columns' matrix,
    multiplied by its own transpose, holds the block's part of the joint tables of all pairs of groups.
    Only counts above 0 have a column; what a group lacks follows from the sums.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                groups = part.column("groups")
                row = np.repeat(np.arange(part.num_rows), groups.value_lengths().to_numpy())
                langs, sources = part.column("lang").dictionary_encode(), groups.flatten().field("source").dictionary_encode()
                keys = np.stack([langs.indices.to_numpy()[row].astype(np.int64), sources.indices.to_numpy().astype(np.int64),
                                 groups.flatten().field("n").to_numpy()])
                levels, column = np.unique(keys, axis=1, return_inverse=True)
                # 0 and 1 times whole weights: sums of doubles are exact up to 2**53 terms.
                hot = np.zeros((part.num_rows, levels.shape[1]))
                hot[row, column.ravel()] = 1
                joint = (hot.T * part.column("weight").to_numpy()) @ hot
                x, y = np.nonzero(joint)
                other = levels[1][x] != levels[1][y]
                x, y = x[other], y[other]
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(levels[0][x])), sources.dictionary.take(pa.array(levels[1][x])), pa.array(levels[2][x]),
                     sources.dictionary.take(pa.array(levels[1][y])), pa.array(levels[2][y]), pa.array(joint[x, y].astype(np.int64))],
                    ["lang", "a", "n_a", "b", "n_b", "terms"])

    return terms.select("lang", "groups", "weight").mapInArrow(multiply, "lang string, a string, n_a long, b string, n_b long, terms long")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, whole: Column) -> Column:
    """A term's smoothed share of a group's words out of a billion, at least 1."""
    large = _div(F.lit(WHOLE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), whole.cast("decimal(19,0)"))
    return 1 + F.when(n < 1 << 32, _div(F.lit(WHOLE).cast("long") * (n + 1), whole)).otherwise(large)  # beyond, 64 bits are too few


def distance(p: Column, q: Column) -> Column:
    """What a term with share p here and q there adds to the divergence, rounded down."""
    return _div((p - q) * (p - q), q)


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How far each source's use of words is from the other sources of its language, and the words it overuses.

    Columns lang, source, part, item, value and rank. Part `pair` has a row for each other
    source of the language: the chi-square distance of their shares over all terms that at
    least `least_docs` documents of the language hold. Part `term` has the `most_terms`
    terms that stand out most against the language as a whole. All arithmetic is exact.

    A term's price depends on its two counts only. So the terms are multiplied into joint
    tables of counts, and each cell is priced once for all of its terms.

    Null texts, languages and sources count as empty ones; repeated rows count each. A
    group without terms still has its pairs. An empty table gives no rows.
    """
    groups = stored(docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).distinct(), "groups")
    terms = (term_counts(docs, lang, source, text).groupBy("lang", "term")
             .agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .filter(F.col("docs") >= least_docs))
    terms = stored(terms.drop("docs"), "terms")
    alike = terms.groupBy("lang", "n", "groups").agg(F.count("*").alias("weight"))
    # Terms of similar frequency share their levels, so their blocks have small products.
    cells = stored(level_products(alike.sortWithinPartitions("lang", "n")), "joint")

    each = terms.select("lang", "term", F.col("n").alias("n_lang"), F.inline("groups"))
    levels = stored(each.groupBy("lang", "source", "n").agg(F.count("*").alias("terms")), "levels")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("n_all"))
    totals = levels.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("terms")).alias("n_own"))
    known = (groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
             .withColumn("whole", F.greatest(F.col("n_own") + F.col("kept"), F.lit(1))))
    known = stored(known.withColumn("none", share(F.lit(0), F.col("whole"))), "totals")

    # A group of a pair: its name, the sum that its shares are of, and its share for a term that it lacks.
    a = broadcast_if_small(known.select("lang", F.col("source").alias("a"), F.col("whole").alias("whole_a"), F.col("none").alias("p0"), "kept"))
    b = broadcast_if_small(known.select("lang", F.col("source").alias("b"), F.col("whole").alias("whole_b"), F.col("none").alias("q0")))
    pairs = a.join(b, "lang").filter("a != b")
    p, q, p0, q0 = share(F.col("n_a"), F.col("whole_a")), share(F.col("n_b"), F.col("whole_b")), F.col("p0"), F.col("q0")
    neither = distance(p0, q0)
    # All terms as if neither group had them, then corrected for those that one has, then for those that both have.
    priced = [(pairs, F.col("kept"), neither),
              (pairs.join(levels.select("lang", F.col("source").alias("a"), F.col("n").alias("n_a"), "terms"), ["lang", "a"]), F.col("terms"), distance(p, q0) - neither),
              (pairs.join(levels.select("lang", F.col("source").alias("b"), F.col("n").alias("n_b"), "terms"), ["lang", "b"]), F.col("terms"), distance(p0, q) - neither),
              (cells.join(a, ["lang", "a"]).join(b, ["lang", "b"]), F.col("terms"), distance(p, q) - distance(p, q0) - distance(p0, q) + neither)]
    parts = [df.select("lang", "a", "b", (n.cast("decimal(19,0)") * price.cast("decimal(19,0)")).cast("decimal(38,0)").alias("value"))
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")) for df, n, price in priced]
    apart = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "a", "b").agg(F.sum("value").cast("long").alias("value"))
    apart = apart.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")

    overall = broadcast_if_small(known.select("lang", "source", "whole", (F.col("n_all") + F.col("kept")).alias("whole_lang")))
    shares = each.join(overall, ["lang", "source"]).select("lang", "source", "term", share(F.col("n"), F.col("whole")).alias("p"), share(F.col("n_lang"), F.col("whole_lang")).alias("q"))
    used = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = used.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most_terms)
    return apart.withColumn("rank", F.row_number().over(order)).union(top)


def audited_sources(spark: SparkSession, path: str) -> DataFrame:
    """Divergence of all sources of all documents."""
    return source_divergence(spark.read.parquet(f"{path}/documents.parquet"))
