"""Several stores read as one, and replication between stores.

Scopes: ``local`` (this store), ``caches`` (pulled copies of other stores),
``remotes`` (other stores read in place), ``main`` = local + caches and
``unified`` = main + remotes.  A union adds ``_source``; copies stay.

Push and pull copy, per table, the rows whose key the target lacks.  Only
inserts travel.  Children (outcomes, outputs, diagnostics) follow a
qualifying parent attempt, so an interrupted sync is finished by running it
again, and a second run copies nothing.  Digests per date tell which dates
need comparing at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from runlog.functions.metadata import is_recovered
from runlog.operators.runs import invocations
from runlog.schemas import TABLE_KEYS, columns_of
from runlog.functions.utc import utc_lit
from runlog.sources.store import DATE_BOUND_TABLES

SYNC_TABLES = ("attempts", "outcomes", "outputs", "diagnostics", "shell_sessions")
# Column of each child table that names its parent attempt.
PARENT_COLUMN = {"outcomes": "attempt_id", "outputs": "invocation_id", "diagnostics": "invocation_id"}


def tagged(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("_source", F.lit(source))


def union_runs(stores: dict) -> DataFrame:
    """Runs of several stores, each formed inside its own store, tagged with the source.

    Joining within each store first means a run held by two stores gives two
    rows, never a cross-matched four.
    """
    out = None
    for name, store in stores.items():
        part = tagged(store.runs, name)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def union_table(stores: dict, table: str) -> DataFrame:
    out = None
    for name, store in stores.items():
        part = tagged(store.table(table), name)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def _canonical(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace map columns by sorted-entry JSON so rows compare by content."""
    keys = []
    for f in df.schema.fields:
        if isinstance(f.dataType, MapType):
            df = df.withColumn(f"_c_{f.name}", F.to_json(F.array_sort(F.map_entries(F.col(f.name)))))
            keys.append(f"_c_{f.name}")
        elif f.name != "_source":
            keys.append(f.name)
    return df, keys


def dedup_with_sources(tagged_rows: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but ``_source``; list their sources."""
    canon, keys = _canonical(tagged_rows)
    firsts = [F.first(c).alias(c) for c in tagged_rows.columns
              if c != "_source" and c not in keys]
    return canon.groupBy(*keys).agg(*firsts, F.array_sort(F.collect_set("_source")).alias("_sources"))


def distinct_full_rows(df: DataFrame) -> DataFrame:
    canon, keys = _canonical(df)
    return canon.dropDuplicates(keys).select(*df.columns)


def _keyed(table: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
    keys = list(TABLE_KEYS[table])
    if "_recovered" in keys:
        df = df.withColumn("_recovered", is_recovered(F.col("metadata")))
    return df, keys


def date_digests(table: str, rows: DataFrame) -> DataFrame:
    """Per date, the number of rows and sums over hashes of their keys, whatever the order of the rows.

    Two stores with equal digests hold the same keys on that date.  Only key
    columns are read, and one row per task and date is shuffled.
    """
    keyed, keys = _keyed(table, rows)
    sums = []
    for seed in (1, 2):
        hashed = F.xxhash64(F.lit(seed), *keys)
        # Halves of 32 bits, so that their sums don't overflow.
        sums += [F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(hashed, 32))]
    return keyed.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), *[x.alias(f"sum_{i}") for i, x in enumerate(sums)])


def differing_dates(source, target) -> dict[str, list]:
    """Per table, the dates on which ``source`` has rows and its keys are not just those of ``target``."""
    found = None
    for table in DATE_BOUND_TABLES:
        part = (date_digests(table, source.table(table)).subtract(date_digests(table, target.table(table)))
                .select(F.lit(table).alias("table"), "date"))
        found = part if found is None else found.unionByName(part)
    dates = {table: [] for table in DATE_BOUND_TABLES}
    for row in found.collect():
        dates[row["table"]].append(row["date"])
    return dates


def _on_dates(rows: DataFrame, dates: list) -> DataFrame:
    """Rows of the given dates, None standing for rows without one."""
    wanted = F.col("date").isin([d for d in dates if d is not None])
    return rows.filter(wanted | F.col("date").isNull() if None in dates else wanted)


def rows_target_lacks(table: str, rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Distinct rows whose key the target lacks (identical rows once)."""
    rk, keys = _keyed(table, distinct_full_rows(rows))
    tk, _ = _keyed(table, target_rows)
    return rk.join(tk.select(*keys).distinct(), keys, "left_anti").select(*columns_of(table))


def sync_delta(source, target, attempt_filter=None, session_filter=None) -> dict:
    """Per table, the rows a sync from ``source`` to ``target`` would copy.

    ``attempt_filter`` selects the qualifying attempts; children follow them.
    Sessions qualify through ``session_filter`` when given (pull), otherwise
    by being used by a qualifying attempt (push).  Dates on which both stores
    hold the same keys are left out before rows are compared.
    """
    dates = differing_dates(source, target)
    attempts = source.table("attempts")
    if attempt_filter is not None:
        attempts = attempts.filter(attempt_filter)
    ids = attempts.select("id").distinct()
    delta = {"attempts": rows_target_lacks("attempts", _on_dates(attempts, dates["attempts"]),
                                           _on_dates(target.table("attempts"), dates["attempts"]))}
    for table, parent in PARENT_COLUMN.items():
        rows = _on_dates(source.table(table), dates[table]).join(ids.withColumnRenamed("id", parent), parent, "left_semi")
        delta[table] = rows_target_lacks(table, rows, _on_dates(target.table(table), dates[table]))
    sessions = source.table("shell_sessions")
    if session_filter is not None:
        sessions = sessions.filter(session_filter)
    else:
        sessions = sessions.join(attempts.select("session_id").distinct(), "session_id", "left_semi")
    delta["shell_sessions"] = rows_target_lacks("shell_sessions", sessions,
                                                target.table("shell_sessions"))
    return delta


def apply_delta(target, delta: dict) -> dict:
    """Append a sync delta, parents last; returns rows copied per table."""
    copied = {}
    for table in ("shell_sessions", "outputs", "outcomes", "diagnostics", "attempts"):
        staged = target.stage(table, delta[table])
        copied[table] = staged.count()
        target.write_rows(table, staged)
        if table in ("attempts", "outcomes"):
            target.refresh_touched(staged)
    return copied


def push(local, target, since=None) -> dict:
    """Copy local rows the target lacks; a read-only target is refused unwritten."""
    if target.read_only:
        raise PermissionError(f"store {target.name} is read-only")
    flt = F.col("date") >= F.lit(since) if since is not None else None
    return apply_delta(target, sync_delta(local, target, flt))


def pull(remote, cache, client: str | None = None, since=None) -> dict:
    """Copy remote rows the local cache lacks, filtered by client and start date."""
    af, sf = F.lit(True), F.lit(True)
    if client is not None:
        af = af & (F.col("source_client") == F.lit(client))
        sf = sf & (F.col("client_id") == F.lit(client))
    if since is not None:
        af = af & (F.col("date") >= F.lit(since))
        sf = sf & (F.col("registered_at") >= utc_lit(since))
    return apply_delta(cache, sync_delta(remote, cache, af, sf))


def pool_of(store) -> DataFrame:
    """The blobs a store's outputs reference as pooled payloads."""
    refs = store.table("outputs").filter(F.col("storage_type") == "blob").select("content_hash")
    return store.table("blobs").join(refs.distinct(), "content_hash", "left_semi")


def blobs_target_lacks(local, target) -> DataFrame:
    """Payloads of the local pool whose hash the target's pool lacks, each once."""
    return (pool_of(local).dropDuplicates(["content_hash"])
            .join(pool_of(target).select("content_hash"), "content_hash", "left_anti"))


def push_blobs(local, target) -> DataFrame:
    """Copy referenced payloads the target lacks; returns (content_hash, byte_length)."""
    if target.read_only:
        raise PermissionError(f"store {target.name} is read-only")
    staged = target.stage("blobs", blobs_target_lacks(local, target))
    target.write_rows("blobs", staged)
    return staged.select("content_hash", F.octet_length("content").cast("bigint").alias("byte_length"))


def sync_plan(local, target) -> DataFrame:
    """What a push would copy, per table, plus blobs and their bytes; writes nothing."""
    spark = local.spark
    if target.read_only:
        rows = [(t, 0, None) for t in SYNC_TABLES] + [("blobs", 0, 0)]
        return spark.createDataFrame(rows, "table STRING, rows BIGINT, bytes BIGINT")
    delta = sync_delta(local, target)
    out = None
    for table in SYNC_TABLES:
        part = delta[table].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table"), "rows", F.lit(None).cast("bigint").alias("bytes"))
        out = part if out is None else out.unionByName(part)
    blobs = blobs_target_lacks(local, target).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("bytes"))
    return out.unionByName(blobs.select(F.lit("blobs").alias("table"), "rows", "bytes"))


def scope_counts(local, caches: dict, remotes: dict) -> DataFrame:
    """Rows per scope and table, copies included."""
    spark = local.spark
    scopes = {
        "local": {"local": local},
        "caches": caches,
        "main": {"local": local, **caches},
        "unified": {"local": local, **caches, **remotes},
    }
    out = None
    for scope, members in scopes.items():
        for table in SYNC_TABLES:
            counts = [s.table(table).agg(F.count(F.lit(1)).alias("n")) for s in members.values()]
            total = counts[0]
            for c in counts[1:]:
                total = total.unionByName(c)
            part = total.agg(F.sum("n").cast("bigint").alias("rows")).select(
                F.lit(scope).alias("scope"), F.lit(table).alias("table"),
                F.coalesce("rows", F.lit(0)).alias("rows"))
            out = part if out is None else out.unionByName(part)
    return out


def attach(spark, root: str, name: str, read_only: bool = True):
    """Another store read in place (no copy), its rows to be tagged with ``name``."""
    from runlog.sources.store import Store
    return Store(spark, root, read_only=read_only, name=name)


def attached_runs(store) -> DataFrame:
    return tagged(invocations(store.table("attempts"), store.table("outcomes")), store.name)

