"""Mix the documents of many sources to target weights, to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlog.llm.frames import running_sum, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size", max_epochs: int = 3) -> DataFrame:
    """Per source: source_no, source_size and target, the number of words the mix should take from it.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the
    words of all sources by weight. A target stops at max_epochs times its source's
    size; what is above goes to the other sources by weight until none is above.
    Sources that stop are those with the least size per weight, so one pass over the
    sources in that order finds them. One row per source is sorted in one task.
    """
    totals = sizes.groupBy(source).agg(F.sum(size).alias("source_size"))
    in_order = Window.orderBy(F.col(source).asc_nulls_last())
    weighed = (totals.withColumn("source_no", F.row_number().over(in_order))
               .withColumn("_weight", (1 + (F.col("source_no") - 1) % 3).cast("double")))
    by_need = Window.orderBy(F.col("source_size") / F.col("_weight"), "source_no")
    full, rest = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - max_epochs * F.coalesce(F.sum("source_size").over(full), F.lit(0)))
             / F.sum("_weight").over(rest))
    capped = F.col("_level") * F.col("_weight") >= max_epochs * F.col("source_size")
    need = F.struct(F.col("source_size") / F.col("_weight"), "source_no")
    first = F.min_by(F.when(~capped, F.col("_level")), F.when(~capped, need)).over(everything)
    most = (max_epochs * F.col("source_size")).cast("double")
    return (weighed.withColumn("_level", level).withColumn("_first", first)
            .select(source, "source_no", "source_size",
                    F.when(capped, most).otherwise(F.col("_first") * F.col("_weight")).alias("target")))


def mix(sizes: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
        max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Decide how many words of each document the mix takes: adds source_size, target and taken.

    Documents of a source stand in the order of a hash of their id. Whole epochs of the
    source are taken while its target allows; the last one stops at the exact word, so
    one document of a source may be taken in part. The sum of taken is the target
    rounded down. The same input always gives the same mix.

    Null ids are hashed like any other value, a null source is a source of its own,
    documents without words take nothing, repeated rows are documents of their own,
    and other columns pass through.
    """
    targets = source_targets(sizes, source, size, max_epochs).withColumnRenamed(source, "_source")
    keyed = (sizes.join(targets, F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("_key", F.xxhash64(F.lit(seed), F.col(doc_id), F.col(size))))
    ordered = running_sum(keyed, "source_no", "_key", size, "_before")
    budget, whole = F.floor("target"), F.col("source_size")
    epochs = F.when(whole > 0, F.floor(budget / whole)).otherwise(0).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col(size), budget - epochs * whole - F.col("_before")))
    return (ordered.withColumn("taken", (epochs * F.col(size) + last).cast("long"))
            .drop("_source", "source_no", "_key", "_before"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                    n_chars: str | None = "n_chars", max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: one row per epoch that takes the document, its text cut where the source's target ends.

    Returns the columns of docs. Documents without words are not part of a mix.
    """
    sized = docs.withColumn("_size", word_count(F.col(text)))
    taken = mix(sized.select(F.struct(*docs.columns).alias("_row"), F.col(doc_id).alias("_id"), F.col(source).alias("_of"), "_size"),
                "_id", "_of", "_size", max_epochs, seed).filter("taken > 0")
    words = F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("_size"))),
                                  lambda k: F.least(F.col("_size"), F.col("taken") - k * F.col("_size")))).alias("_words")
    whole = F.col("_words") == F.col("_size")
    start = F.array_join(F.slice(F.regexp_extract_all(F.col(f"_row.{text}"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), F.col("_words").cast("int")), "")
    out = taken.select("_row", "_size", words).withColumn("_text", F.when(whole, F.col(f"_row.{text}")).otherwise(start))
    new = {text: F.col("_text")} | ({n_chars: F.length("_text").cast("long")} if n_chars in docs.columns else {})
    return out.select(*(new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return mix(saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))).drop("source")
