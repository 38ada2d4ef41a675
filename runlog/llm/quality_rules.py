"""Reject documents by rules on their words and by lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import let, saved
from runlog.llm.mixing import WORD

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more."""
    def count(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def again(rows: Column) -> Column:
            same = F.filter(rows, lambda r, k: ((k > 0) & (F.get(rows, k - 1)["g"] == r["g"])) | F.coalesce(F.get(rows, k + 1)["g"] == r["g"], F.lit(False)))
            return F.size(F.array_distinct(F.flatten(F.transform(same, lambda r: F.array(r["i"], r["i"] + 1, r["i"] + 2)))))

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(ordered, again))

    def windows(hashes: Column) -> Column:
        grams = F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - 2), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.when(F.size(hashes) < 4, 0).otherwise(let(grams, count))

    return let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and the lines with a word: hash of the normalised line, and its words."""
    def of_words(words: Column) -> Column:
        def of_joined(joined: Column) -> Column:
            return F.struct(F.size(words).cast("long").alias("n_words"), F.length(joined).cast("long").alias("word_chars"),
                            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                            repeated_words(words).cast("long").alias("n_repeat_words"))
        return let(F.array_join(words, ""), of_joined)

    def of_lines(lines: Column) -> Column:
        normal = F.transform(lines, lambda x: F.struct(F.xxhash64(F.regexp_replace(F.trim(F.lower(x)), r"[\x20\x09-\x0D]+", " ")).alias("line"),
                                                       F.regexp_count(x, F.lit(WORD)).alias("words")))
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), normal.alias("lines"))

    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    return F.struct(let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("w"), let(lines, of_lines).alias("l"))


def filter_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                     most_documents: int = 100, least_words: int = 50) -> DataFrame:
    """One row per document: its measures, base_failed, n_shared_words (in lines that many documents share) and kept.

    A line counts once for each doc_id of its host. One that more than most_documents
    documents of the host hold is boilerplate: it goes from all of them but
    the document with the smallest id, so that nothing vanishes from the corpus. A
    document fails the base rules with fewer than least_words words or with more than
    half of its words in repeated 3-word windows; it is depleted if its other lines
    have fewer than least_words words.

    Null and empty texts have no words and fail. A null host is a host of its own.
    Repeated rows of a doc_id are one document, each with its own row in the result;
    without a doc_id, each different text is a document.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    measured = saved(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(host), F.isnull(host)).alias("host"),
                                 F.when(F.isnull(doc_id), F.xxhash64(value)).alias("same"), measures(value).alias("m"))
                     .select("doc_id", "host", "same", "m.w.*", "m.l.*", F.monotonically_increasing_id().alias("row")))
    lines = measured.select("row", "doc_id", "host", "same", F.explode("lines").alias("l")).select("row", "doc_id", "host", "same", "l.*")
    holders = lines.select("host", "line", "doc_id", "same").distinct()
    shared = holders.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).filter(F.col("n") > most_documents)
    removed = (lines.join(shared, ["host", "line"]).filter(~F.coalesce(F.col("doc_id") == F.col("first"), F.lit(False)))
               .groupBy("row").agg(F.sum("words").cast("long").alias("n_shared_words")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_shared_words")
    return (measured.drop("lines", "host", "same").join(removed, "row", "left").drop("row")
            .withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= least_words)))


def document_rules(spark: SparkSession, path: str) -> DataFrame:
    """Measures and verdict of every document, its source being the host."""
    return filter_documents(spark.read.parquet(f"{path}/documents.parquet"))
