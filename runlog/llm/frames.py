"""Helpers that several corpus operators share: checkpoints, running sums over hot groups, connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlog.session import checkpoint_dir, scratch_path

#: Leading bits of a 64-bit sort key that deal each group out to 4,096 buckets.
BUCKET_BITS = 12
#: Largest number of narrow rows (under 200 bytes) sent to every executor.
SMALL_ROWS = 50_000


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so that a lost executor loses none."""
    if not checkpoint_dir(df.sparkSession):
        df.sparkSession.sparkContext.setCheckpointDir(scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a Parquet table in the shared folder, which takes less room than a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Hint a broadcast only where a count proves the (saved, narrow) table small; else the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body names it."""
    return F.transform(F.array(value), body)[0]


def running_sum(df: DataFrame, group: str, key: str, value: str, out: str) -> DataFrame:
    """Add the sum of `value` over the rows of the same group that come before in the order of `key`.

    `key` holds evenly spread 64-bit numbers. Their leading bits split each group into
    buckets that are sorted apart, so a group with most of the rows still uses many
    tasks; bucket totals give each bucket its start. `group` must not be null. Rows
    with equal keys are taken in the order of the other columns named by `value`.
    """
    cut = df.withColumn("_bucket", F.shiftright(key, 64 - BUCKET_BITS))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(group, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(key, value).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(starts, [group, "_bucket"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_bucket", "_start"))


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns node, component. links: columns a, b (not null).

    Each round points every node's larger neighbours, then its smaller ones, to its
    smallest neighbour. Rounds grow with the logarithm of the longest chain. Hubs are
    met only by partial minima and by joins that Spark can split.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))

    def measure(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    was = measure(down)
    while was[0]:
        both = down.union(down.select("b", "a"))
        large = (both.join(smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        down = saved(small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                     .select("e.*").filter("a != b").distinct())
        now = measure(down)
        if now == was:
            break
        was = now
    found = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
