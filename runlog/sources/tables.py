"""Reading runlog tables.

Two layouts are supported:

* a *snapshot folder*: one Parquet file or folder per table,
  ``<path>/<table>.parquet`` (an export or a copy of a store);
* a *store*: the live, tiered layout written by runlog jobs,
  ``<root>/data/<tier>/<table>/date=YYYY-MM-DD/*.parquet`` for the dated
  tables, with tiers ``recent`` and ``archive``, and
  ``<root>/data/blobs/`` for the payload pool (see ``runlog.sources.store``).

Both hand out lazy DataFrames read with the table's explicit schema, so the
scan only reads the columns and row groups a query needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from runlog.schemas import schema_of


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's Parquet file or folder with its explicit schema."""
    return spark.read.schema(schema_of(table)).parquet(path)


class Tables:
    """Lazy access to the tables of a snapshot folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{name}.parquet", name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def runs(self) -> DataFrame:
        """The invocations view over this snapshot's attempts and outcomes."""
        return self.runs_where()

    def runs_where(self, where=None, dates=None) -> DataFrame:
        """The invocations view with predicates pushed below deduplication."""
        from runlog.operators.runs import invocations
        return invocations(self.table("attempts"), self.table("outcomes"), where, dates)


def load_tables(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)
