"""The tiered, writable store.

Layout under a root folder::

    <root>/data/recent/<table>/date=YYYY-MM-DD/part-*.parquet
    <root>/data/archive/<table>/date=YYYY-MM-DD/part-*.parquet
    <root>/data/blobs/part-*.parquet          content-addressed payload pool
    <root>/data/quarantine/part-*.parquet     rejected incoming runs

Reads union both tiers by column name.  Appends are idempotent: rows whose
key the table already holds are dropped by an anti-join before writing, so
a retried or replayed job adds nothing.  There is one writer per store.

Partitions are replaced by way of ``<root>/data/replacing`` (see
:meth:`Store.replace_partitions`), so a job that stops part-way leaves every
row readable once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.functions.metadata import is_recovered
from runlog.functions.utc import utc_date
from runlog.schemas import DATED_TABLES, TABLE_DDL, TABLE_KEYS, columns_of, schema_of

TIERS = ("recent", "archive")

# Partition column of each store table: the run's start day for the dated
# tables, and the day a payload was stored for the blob pool (so garbage
# collection rewrites only the days that hold garbage).
PARTITION_COLUMN = {t: "date" for t in DATED_TABLES}
PARTITION_COLUMN["blobs"] = "stored_date"
PARTITION_COLUMN["runs"] = "date"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Paths directly below a folder; none if it does not exist."""
    fs, p = _file_system(spark, path)
    return sorted(f.getPath().toString() for f in fs.listStatus(p)) if fs.exists(p) else []


def _has_data(spark: SparkSession, path: str) -> bool:
    return bool(children(spark, path))


def key_columns(table: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The table's key, adding the derived ``_recovered`` flag for outcomes."""
    keys = list(TABLE_KEYS[table])
    if "_recovered" in keys:
        df = df.withColumn("_recovered", is_recovered(F.col("metadata")))
    return df, keys


# Tables whose key fixes the row's date partition (the run's start day), so
# a key can only ever exist in the same date: key checks join on the date
# too, which lets Spark prune the existing table to the incoming dates.
DATE_BOUND_TABLES = ("attempts", "outcomes", "outputs", "diagnostics")


def missing_rows(table: str, rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows whose key ``existing`` lacks, each key once."""
    rows_k, keys = key_columns(table, rows)
    have_k, _ = key_columns(table, existing)
    fresh = rows_k.dropDuplicates(keys)
    if table in DATE_BOUND_TABLES:
        dates = [r["date"] for r in fresh.select("date").distinct().collect()]
        have_k = have_k.filter(F.col("date").isin(dates)) if dates else have_k.limit(0)
    fresh = fresh.join(have_k.select(*keys).distinct(), keys, "left_anti")
    return fresh.select(*columns_of(table))


class Store:
    """A runlog store rooted at ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str, read_only: bool = False,
                 name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.read_only = read_only
        self.name = name or self.root

    # ------------------------------------------------------------ paths --
    def tier_path(self, table: str, tier: str = "recent") -> str:
        if table in DATED_TABLES:
            return f"{self.root}/data/{tier}/{table}"
        return f"{self.root}/data/{table}"

    # ------------------------------------------------------------ reads --
    def _read(self, table: str, path: str) -> DataFrame:
        schema = schema_of(table)
        part = PARTITION_COLUMN.get(table)
        if part and part not in schema.fieldNames():
            schema = schema.add(part, "date")
        if not _has_data(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def read_tier(self, table: str, tier: str) -> DataFrame:
        """A table's rows in one tier; partitions being replaced are read from their replacement."""
        df = self._read(table, self.tier_path(table, tier))
        for folder in self._replacing(table, tier):
            values = self._replaced_values(folder)
            df = df.filter(~F.col(PARTITION_COLUMN[table]).isin(values)).unionByName(self._read(table, f"{folder}/rows"))
        return df.select(*columns_of(table))

    def files(self, table: str, tier: str) -> DataFrame:
        """One row per data file of a tier: partition value, path and size."""
        path = self.tier_path(table, tier)
        part = PARTITION_COLUMN.get(table)
        if not _has_data(self.spark, path):
            return self.spark.createDataFrame([], f"{part or 'date'} DATE, file_path STRING, file_size BIGINT")
        schema = schema_of(table)
        if part and part not in schema.fieldNames():
            schema = schema.add(part, "date")
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return (df.select(F.col(part) if part else F.lit(None).cast("date").alias("date"),
                          F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_size").alias("file_size"))
                .distinct())

    def table(self, name: str) -> DataFrame:
        """A table across both tiers (dated tables) or the single folder."""
        if name not in DATED_TABLES:
            return self.read_tier(name, "recent")
        out = self.read_tier(name, "recent")
        arch = self.read_tier(name, "archive")
        return out.unionByName(arch)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @property
    def runs(self) -> DataFrame:
        return self.runs_where()

    def has_materialized_runs(self) -> bool:
        return _has_data(self.spark, self.tier_path("runs"))

    def runs_where(self, where=None, dates=None) -> DataFrame:
        """The invocations view; predicates are pushed below deduplication.

        When the store keeps the view materialized (see :meth:`refresh_runs`)
        it is read from there: one scan, pruned by date, with no shuffle.
        """
        if self.has_materialized_runs():
            df = self.read_tier("runs", "recent")
            for cond in (where, dates):
                if cond is not None:
                    df = df.filter(cond)
            return df
        from runlog.operators.runs import invocations
        return invocations(self.table("attempts"), self.table("outcomes"), where, dates,
                           outcomes_share_dates=True)

    def refresh_runs(self, dates: list | None = None) -> None:
        """Materialize the invocations view, for all dates or only ``dates``.

        Writers call this for the dates they touched (an outcome's date is
        its attempt's date), so a late outcome refreshes its run's day.
        """
        from pyspark.sql import functions as F
        from runlog.operators.runs import invocations
        cond = F.col("date").isin(dates) if dates is not None else None
        if dates is not None and not dates:
            return
        view = invocations(self.table("attempts"), self.table("outcomes"), dates=cond,
                           outcomes_share_dates=True)
        self.replace_partitions("runs", view)

    def refresh_touched(self, rows: DataFrame) -> None:
        """Refresh the materialized view for the dates present in ``rows``, if kept."""
        if not self.has_materialized_runs():
            return
        dates = [r["date"] for r in rows.select("date").distinct().collect()]
        self.refresh_runs(dates)

    # ----------------------------------------------------------- writes --
    def _check_writable(self):
        if self.read_only:
            raise PermissionError(f"store {self.name} is read-only")

    def write_rows(self, table: str, rows: DataFrame, tier: str = "recent",
                   mode: str = "append", lie_by_date: bool = False) -> None:
        """Write rows as they are (no key check), partitioned by date when dated.

        Rows that ``lie_by_date`` already, as those of another store do, are
        written by the tasks that read them, without a shuffle.
        """
        self._check_writable()
        self.finish_replacements(table, tier)
        out = rows.select(*columns_of(table))
        part = PARTITION_COLUMN.get(table)
        if part == "stored_date":
            out = out.withColumn(part, utc_date(F.col("stored_at")))
        if part and not lie_by_date:
            # Range-partition on (partition, key) so each date is written by
            # few tasks (few files), while a large date still spreads over many.
            out = out.repartitionByRange(part, *[k for k in TABLE_KEYS.get(table, ()) if k in out.columns])
        w = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        if part:
            w = w.partitionBy(part)
        w.parquet(self.tier_path(table, tier))

    def replace_partitions(self, table: str, rows: DataFrame, tier: str = "recent", emptied: list | None = None,
                           parts: int | None = None) -> None:
        """Replace the partitions that ``rows`` touch and empty those named, leaving all others alone.

        ``rows`` may read the very partitions being replaced.  They are first
        written to a folder of their own, which nobody reads until a notice in
        it says that it is whole.  From then on readers take its partitions
        from there, while Spark overwrites them in the table.  Then the notice
        goes, and the folder with it.  After a stop at any step, readers see
        either the old rows or the new ones, and the next write to the table
        first brings the replacement to its end.

        Rows are range-partitioned by partition and key into ``parts`` files,
        by default as many as adaptive execution finds fit.
        """
        self._check_writable()
        self.finish_replacements(table, tier)
        part = PARTITION_COLUMN[table]
        out = rows.select(*columns_of(table))
        if part == "stored_date":
            out = out.withColumn(part, utc_date(F.col("stored_at")))
        keys = [part, *[k for k in TABLE_KEYS.get(table, ()) if k in out.columns]]
        folder = f"{self._replacing_path(table, tier)}/{uuid.uuid4().hex}"
        (out.repartitionByRange(parts, *keys) if parts else out.repartitionByRange(*keys)).write.partitionBy(part).parquet(f"{folder}/rows")
        held = [r[0] for r in self._read(table, f"{folder}/rows").select(part).distinct().collect()]
        values = sorted({*held, *(emptied or [])})
        if values:
            self.spark.createDataFrame([(v,) for v in values], "value DATE").coalesce(1).write.parquet(f"{folder}/values")
            self._notice(folder, "whole")
            self._overwrite(table, tier, folder, parts)
            self._remove(f"{folder}/whole")
        self._remove(folder)

    def _overwrite(self, table: str, tier: str, folder: str, parts: int | None = None) -> None:
        """Bring the table's own partitions in line with a whole replacement; repeating it changes nothing."""
        part = PARTITION_COLUMN[table]
        rows = self._read(table, f"{folder}/rows")
        keys = [part, *[k for k in TABLE_KEYS.get(table, ()) if k in rows.columns]]
        held = {r[0] for r in rows.select(part).distinct().collect()}
        if held:
            ((rows.repartitionByRange(parts, *keys) if parts else rows.repartitionByRange(*keys))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.tier_path(table, tier)))
        self._clear(table, [v for v in self._replaced_values(folder) if v not in held], tier)

    def finish_replacements(self, table: str, tier: str = "recent") -> None:
        """Bring replacements to their end that an earlier job left whole but unfinished."""
        for folder in self._replacing(table, tier):
            self._overwrite(table, tier, folder)
            self._notice(folder, "done")

    def _replacing_path(self, table: str, tier: str) -> str:
        return f"{self.root}/data/replacing/{tier}/{table}"

    def _replacing(self, table: str, tier: str) -> list[str]:
        """Folders of replacements that readers must follow: whole and not done."""
        folders = children(self.spark, self._replacing_path(table, tier))
        notices = {f: {p.rsplit("/", 1)[-1] for p in children(self.spark, f)} for f in folders}
        return [f for f, names in notices.items() if "whole" in names and "done" not in names]

    def _replaced_values(self, folder: str) -> list:
        return [r["value"] for r in self.spark.read.schema("value DATE").parquet(f"{folder}/values").collect()]

    def _notice(self, folder: str, name: str) -> None:
        fs, p = _file_system(self.spark, f"{folder}/{name}")
        fs.createNewFile(p)

    def _remove(self, path: str) -> None:
        """Remove what this very call of a writer has made."""
        fs, p = _file_system(self.spark, path)
        fs.delete(p, True)

    def clear_partitions(self, table: str, values: list, tier: str = "recent") -> None:
        """Empty whole partitions with Spark SQL's static-partition INSERT OVERWRITE.

        The tier folder is registered as a temporary external table; Spark
        itself removes the matching partition folders, then the table entry is
        dropped (an external table's files stay).
        """
        self._check_writable()
        self.finish_replacements(table, tier)
        self._clear(table, values, tier)

    def _clear(self, table: str, values: list, tier: str) -> None:
        if not values:
            return
        part = PARTITION_COLUMN[table]
        path = self.tier_path(table, tier)
        name = f"runlog_clear_{uuid.uuid4().hex[:12]}"
        schema = schema_of(table)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                         if f.name != part)
        data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                              for f in schema.fields if f.name != part)
        self.spark.sql(f"CREATE TABLE {name} ({cols}, `{part}` DATE) USING parquet "
                       f"PARTITIONED BY (`{part}`) LOCATION '{path}'")
        try:
            for v in values:
                self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{part}` = DATE'{v}') "
                               f"SELECT {data_cols} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def append(self, table: str, rows: DataFrame) -> None:
        """Append the rows whose key the table lacks (each key once).

        The anti-join reads the table's current files, listed when the job is
        planned; new files only appear when the job commits, so reading and
        appending in one job is safe, and a retried job finds its own rows
        and adds nothing.
        """
        self._check_writable()
        self.write_rows(table, missing_rows(table, rows, self.table(table)))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise a frame under the shared checkpoint folder to cut lineage.

        Later steps read the written files, so a lost executor never forces
        the whole upstream plan to run again, and every step sees the same rows.
        """
        from runlog.session import scratch_path
        path = scratch_path(self.spark, f"stage-{name}")
        df.write.mode("errorifexists").parquet(path)
        if name in TABLE_DDL:
            return self.spark.read.schema(schema_of(name)).parquet(path)
        return self.spark.read.parquet(path)
