"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, path) on all documents that the stage
before it kept. Its result is written as Parquet and read again as the next one's
docs. The last stage returns the packed pieces, the others the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import saved
from runlog.llm.mixing import mixed_documents
from runlog.llm.near_duplicates import near_duplicates
from runlog.llm.packing import pack, pieces
from runlog.llm.quality_model import quality_scores
from runlog.llm.secrets import mask_secrets
from runlog.session import scratch_path


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected; those without an id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), F.col("doc_id") == F.col("_rejected"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scores = quality_scores(docs, spark.read.parquet(f"{path}/labels.parquet"))
    return without(docs, scores.filter("predicted = 0"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near copies. A document's repeated rows stay together."""
    return without(docs, near_duplicates(docs).filter("not kept"))


def secrets_masked(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with the kind of each secret in its place."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents in the numbers that the sources' target weights ask for."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pieces of at most 1,024 tokens with their ids and their places in sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(saved(pieces(docs, tokenizer, with_ids=True)))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_near_copies),
    ("secret scan", secrets_masked),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents under path."""
    docs, folder = spark.read.parquet(f"{path}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
