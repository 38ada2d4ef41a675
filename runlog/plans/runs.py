"""Named run queries: the invocations view and selections over it.

Each function takes ``(spark, path)``, where ``path`` is a snapshot folder
holding one Parquet table per name, and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables
(DuckDB dialect); the test suite runs both and compares them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.functions.metadata import json_bool, json_string, scrub_url
from runlog.operators import runs as R
from runlog.operators import sessions as S
from runlog.plans.params import today
from runlog.sources.tables import load_tables

# The invocations view as a SQL prelude; queries below append their SELECT.
INVOCATIONS_SQL = """
WITH att_ AS (SELECT DISTINCT ON (id) * FROM attempts),
out_ AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY attempt_id
      ORDER BY coalesce(map_contains(metadata, 'recovery'), false) ASC,
               completed_at DESC, exit_code DESC NULLS LAST, duration_ms DESC NULLS LAST
    ) AS _rank FROM outcomes) WHERE _rank = 1),
invocations AS (
  SELECT a.id, a.session_id, a.timestamp, o.duration_ms, a.cwd, a.cmd, a.executable,
         o.exit_code,
         CASE WHEN o.attempt_id IS NULL THEN 'pending'
              WHEN o.exit_code IS NULL THEN 'orphaned' ELSE 'completed' END AS status,
         a.format_hint, a.source_client AS client_id, a.hostname, a.tag, o.signal,
         o.timeout, o.completed_at,
         CASE WHEN a.metadata IS NULL THEN o.metadata
              WHEN o.metadata IS NULL THEN a.metadata
              ELSE map_concat(a.metadata, o.metadata) END AS metadata,
         a.date
  FROM att_ a LEFT JOIN out_ o ON a.id = o.attempt_id)
"""

LISTING = "id, cmd, cwd, exit_code, duration_ms, status, timestamp"


def _runs(spark: SparkSession, path: str) -> DataFrame:
    return load_tables(spark, path).runs


def invocations(spark: SparkSession, path: str) -> DataFrame:
    """One row per command run: start joined to end, status and merged metadata."""
    return _runs(spark, path)


INVOCATIONS_VIEW_SQL = INVOCATIONS_SQL + "SELECT * FROM invocations"


def merge_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Each run's attempt and outcome metadata merged, the outcome winning per key."""
    return _runs(spark, path).select("id", "metadata")


MERGE_METADATA_SQL = INVOCATIONS_SQL + "SELECT id, metadata FROM invocations"

def typed_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The ``vcs`` and ``ci`` namespaces of each run as typed fields.

    A field of the wrong JSON type is NULL rather than coerced.
    """
    m = F.col("metadata")
    return _runs(spark, path).select(
        "id",
        json_string(m, "vcs", "branch").alias("vcs_branch"),
        json_string(m, "vcs", "commit").alias("vcs_commit"),
        json_bool(m, "vcs", "dirty").alias("vcs_dirty"),
        json_string(m, "vcs", "remote").alias("vcs_remote"),
        json_string(m, "ci", "provider").alias("ci_provider"),
        json_string(m, "ci", "run_id").alias("ci_run_id"),
        json_string(m, "ci", "workflow").alias("ci_workflow"),
    )


TYPED_METADATA_SQL = INVOCATIONS_SQL + """
SELECT id,
  CASE WHEN json_type(metadata['vcs'], '$.branch') = 'VARCHAR' THEN json_extract_string(metadata['vcs'], '$.branch') END AS vcs_branch,
  CASE WHEN json_type(metadata['vcs'], '$.commit') = 'VARCHAR' THEN json_extract_string(metadata['vcs'], '$.commit') END AS vcs_commit,
  CASE WHEN json_type(metadata['vcs'], '$.dirty') = 'BOOLEAN' THEN CAST(json_extract_string(metadata['vcs'], '$.dirty') AS BOOLEAN) END AS vcs_dirty,
  CASE WHEN json_type(metadata['vcs'], '$.remote') = 'VARCHAR' THEN json_extract_string(metadata['vcs'], '$.remote') END AS vcs_remote,
  CASE WHEN json_type(metadata['ci'], '$.provider') = 'VARCHAR' THEN json_extract_string(metadata['ci'], '$.provider') END AS ci_provider,
  CASE WHEN json_type(metadata['ci'], '$.run_id') = 'VARCHAR' THEN json_extract_string(metadata['ci'], '$.run_id') END AS ci_run_id,
  CASE WHEN json_type(metadata['ci'], '$.workflow') = 'VARCHAR' THEN json_extract_string(metadata['ci'], '$.workflow') END AS ci_workflow
FROM invocations
"""


def failed_invocations(spark: SparkSession, path: str) -> DataFrame:
    """Runs whose exit code is known and not zero, over all history."""
    return R.failed(_runs(spark, path)).select(*R.LISTING_COLUMNS)


FAILED_INVOCATIONS_SQL = INVOCATIONS_SQL + f"SELECT {LISTING} FROM invocations WHERE exit_code <> 0"


def recent_invocations(spark: SparkSession, path: str) -> DataFrame:
    """Runs started in the last eight calendar days, today included."""
    day = today(spark)
    dates = (F.col("date") >= F.lit(day - dt.timedelta(days=7))) & (F.col("date") <= F.lit(day))
    runs = load_tables(spark, path).runs_where(dates=dates)
    return R.recent(runs, day, days=7).select(*R.LISTING_COLUMNS)


RECENT_INVOCATIONS_SQL = INVOCATIONS_SQL + f"""
SELECT {LISTING} FROM invocations
WHERE date >= DATE '2024-03-24' AND date <= DATE '2024-03-31'"""


def invocations_today(spark: SparkSession, path: str) -> DataFrame:
    """Runs whose start date is today."""
    runs = load_tables(spark, path).runs_where(dates=F.col("date") == F.lit(today(spark)))
    return R.on_day(runs, today(spark)).select(*R.LISTING_COLUMNS)


INVOCATIONS_TODAY_SQL = INVOCATIONS_SQL + f"SELECT {LISTING} FROM invocations WHERE date = DATE '2024-03-31'"


def filter_fields(spark: SparkSession, path: str) -> DataFrame:
    """Failed runs over a minute long outside ``/tmp``: typed comparisons ANDed."""
    runs = load_tables(spark, path).runs_where(where=F.col("cwd") != "/tmp")
    return R.filter_fields(runs, [
        ("exit_code", "<>", 0), ("duration_ms", ">", 60000), ("cwd", "<>", "/tmp"),
    ]).select(*R.LISTING_COLUMNS)


FILTER_FIELDS_SQL = INVOCATIONS_SQL + f"""
SELECT {LISTING} FROM invocations
WHERE exit_code <> 0 AND duration_ms > 60000 AND cwd <> '/tmp'"""


def filter_regex(spark: SparkSession, path: str) -> DataFrame:
    """``make test`` runs (any spacing) whose exit code's text starts with 1."""
    runs = load_tables(spark, path).runs_where(where=F.col("cmd").rlike(r"make\s+test"))
    return R.filter_regex(runs, [
        ("cmd", r"make\s+test"), ("exit_code", "^1"),
    ]).select(*R.LISTING_COLUMNS)


FILTER_REGEX_SQL = INVOCATIONS_SQL + f"""
SELECT {LISTING} FROM invocations
WHERE regexp_matches(cmd, 'make\\s+test') AND regexp_matches(CAST(exit_code AS VARCHAR), '^1')"""


def filter_source(spark: SparkSession, path: str) -> DataFrame:
    """CI runs of host ``ci-pool-03``: selection by host and invoker type."""
    t = load_tables(spark, path)
    runs = t.runs_where(where=F.col("hostname") == "ci-pool-03")
    return R.filter_source(runs, t.shell_sessions, host="ci-pool-03",
                           invoker_type="ci").select("id", "hostname", "session_id",
                                                     "invoker_type")


FIRST_SESSIONS_SQL = """
first_sessions AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id
      ORDER BY registered_at, invoker_pid, client_id) AS _rank FROM shell_sessions)
  WHERE _rank = 1)
"""

FILTER_SOURCE_SQL = INVOCATIONS_SQL + "," + FIRST_SESSIONS_SQL + """
SELECT i.id, i.hostname, i.session_id, s.invoker_type
FROM invocations i JOIN first_sessions s ON s.session_id = i.session_id
WHERE i.hostname = 'ci-pool-03' AND s.invoker_type = 'ci'"""


def filter_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Runs whose ``resources.peak_memory_mb`` is at least 4096."""
    out = R.filter_metadata_number(_runs(spark, path), "resources", "peak_memory_mb", ">=", 4096)
    return out.select("id", F.col("peak_memory_mb").cast("bigint").alias("peak_memory_mb"))


FILTER_METADATA_SQL = INVOCATIONS_SQL + """
SELECT id, CAST(TRY_CAST(json_extract_string(metadata['resources'], '$.peak_memory_mb') AS DOUBLE) AS BIGINT) AS peak_memory_mb
FROM invocations
WHERE TRY_CAST(json_extract_string(metadata['resources'], '$.peak_memory_mb') AS DOUBLE) >= 4096"""


def scope_directory(spark: SparkSession, path: str, directory: str = "/work/app") -> DataFrame:
    """Runs started in ``directory`` or below it, by whole path segments."""
    base = directory.rstrip("/")
    near = (F.col("cwd") == base) | F.col("cwd").startswith(base + "/")
    return R.under_directory(load_tables(spark, path).runs_where(where=near), directory).select(
        "id", "cwd", "cmd", "status", "timestamp")


SCOPE_DIRECTORY_SQL = INVOCATIONS_SQL + """
SELECT id, cwd, cmd, status, timestamp FROM invocations
WHERE cwd = '/work/app' OR starts_with(cwd, '/work/app/')"""


def lookup_tag(spark: SparkSession, path: str, tag: str = "::release-7") -> DataFrame:
    """The newest run carrying a tag (leading colons ignored)."""
    return R.newest_by_tag(load_tables(spark, path).attempts, tag)


LOOKUP_TAG_SQL = """
SELECT DISTINCT id, tag, timestamp FROM attempts WHERE tag = 'release-7'
ORDER BY timestamp DESC, id DESC LIMIT 1"""

LOOKUP_PARAMS = ["c8", "xyz1", "D737C8", "4458c6d737c8"]


def lookup_id(spark: SparkSession, path: str) -> DataFrame:
    """Resolve short hex strings to run ids: exact id, else newest suffix match."""
    params = spark.createDataFrame([(p,) for p in LOOKUP_PARAMS], "param STRING")
    return R.resolve_ids(load_tables(spark, path).attempts, params)


LOOKUP_ID_SQL = """
WITH p AS (SELECT * FROM (VALUES ('c8'), ('xyz1'), ('D737C8'), ('4458c6d737c8')) t(param)),
a AS (SELECT DISTINCT id, timestamp FROM attempts),
c AS (
  SELECT p.param, a.id, row_number() OVER (PARTITION BY p.param
      ORDER BY (lower(a.id) = lower(p.param)) DESC, a.timestamp DESC, a.id DESC) AS r
  FROM p JOIN a ON suffix(lower(a.id), lower(p.param))
  WHERE regexp_full_match(p.param, '[0-9a-fA-F-]{4,}'))
SELECT p.param, c.id FROM p LEFT JOIN c ON c.param = p.param AND c.r = 1"""


def last_n(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """Each client's ``n`` newest runs."""
    return R.last_n(_runs(spark, path), n, per="client_id").select(
        "client_id", F.col("position").cast("int"), "id", "cmd", "timestamp")


LAST_N_SQL = INVOCATIONS_SQL + """
SELECT client_id, CAST(position AS INTEGER) AS position, id, cmd, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY timestamp DESC, id DESC) AS position
  FROM invocations) WHERE position <= 20"""

NTH_PARAMS = [0, 1, 5, 100_000_000]


def nth_recent(spark: SparkSession, path: str) -> DataFrame:
    """The single n-th newest run for several n; NULL past the end of history.

    Positions within the top-k bound share one top-k; deeper ones are ranked
    separately (or answered by a count when history is shorter).
    """
    runs = _runs(spark, path).select("id", "timestamp")
    wanted = spark.createDataFrame([(n,) for n in NTH_PARAMS], "n INT")
    positions = {n: max(n, 1) for n in NTH_PARAMS}
    shallow = [p for p in positions.values() if p <= R.TOP_K_LIMIT]
    found = None
    if shallow:
        top = R.recent_positions(runs, 1, max(shallow))
        found = top.select(F.col("position").alias("_pos"), "id")
    for p in sorted({p for p in positions.values() if p > R.TOP_K_LIMIT}):
        deep = R.recent_positions(runs, p, p).select(F.col("position").alias("_pos"), "id")
        found = deep if found is None else found.unionByName(deep)
    pos = wanted.withColumn("_pos", F.greatest(F.col("n"), F.lit(1)))
    return pos.join(found, "_pos", "left").select(F.col("n").cast("int"), "id")


NTH_RECENT_SQL = INVOCATIONS_SQL + """,
ranked AS (SELECT id, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS pos FROM invocations)
SELECT CAST(p.n AS INTEGER) AS n, r.id
FROM (VALUES (0), (1), (5), (100000000)) p(n) LEFT JOIN ranked r ON r.pos = greatest(p.n, 1)"""

RANGE_PARAMS = [(10, 5), (3, 7), (4, 0)]


def recent_range(spark: SparkSession, path: str) -> DataFrame:
    """Runs at recency positions m..n for several (n, m) pairs."""
    runs = _runs(spark, path)
    out = None
    for n, m in RANGE_PARAMS:
        part = R.recent_range(runs, n, m).select(
            F.lit(n).cast("int").alias("n"), F.lit(m).cast("int").alias("m"),
            F.col("position").cast("int"), "id")
        out = part if out is None else out.unionByName(part)
    return out


RECENT_RANGE_SQL = INVOCATIONS_SQL + """,
ranked AS (SELECT id, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS pos FROM invocations)
SELECT CAST(p.n AS INTEGER) AS n, CAST(p.m AS INTEGER) AS m, CAST(r.pos AS INTEGER) AS position, r.id
FROM (VALUES (10, 5), (3, 7), (4, 0)) p(n, m) JOIN ranked r
  ON r.pos >= greatest(p.m, 1) AND r.pos <= CASE WHEN p.m = 0 THEN p.n ELSE greatest(p.n, p.m) END"""


def pending_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Attempts with no outcome yet, newest first."""
    t = load_tables(spark, path)
    return R.pending_attempts(t.attempts, t.outcomes)


PENDING_ATTEMPTS_SQL = """
SELECT DISTINCT id, cmd, cwd, session_id, source_client, machine_id, hostname, timestamp, date
FROM attempts a WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.attempt_id = a.id)"""


def register_sessions(spark: SparkSession, path: str) -> DataFrame:
    """One registration per session: the first wins."""
    return S.first_registrations(load_tables(spark, path).shell_sessions)


REGISTER_SESSIONS_SQL = "WITH " + FIRST_SESSIONS_SQL + " SELECT * FROM first_sessions"


def clients(spark: SparkSession, path: str) -> DataFrame:
    """Per client: first and last session registration, distinct sessions."""
    return S.clients(load_tables(spark, path).shell_sessions)


CLIENTS_SQL = """
SELECT client_id, min(registered_at) AS first_seen, max(registered_at) AS last_seen,
       count(DISTINCT session_id) AS session_count
FROM shell_sessions GROUP BY client_id"""


def session_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per session with runs: who started it, when, and how many runs it holds."""
    t = load_tables(spark, path)
    return S.session_activity(t.shell_sessions, t.runs)


SESSION_ACTIVITY_SQL = INVOCATIONS_SQL + "," + FIRST_SESSIONS_SQL + """
SELECT s.session_id, s.client_id, s.registered_at AS started, count(*) AS command_count
FROM first_sessions s JOIN invocations i ON i.session_id = s.session_id
GROUP BY s.session_id, s.client_id, s.registered_at"""


def scrub_remote_urls(spark: SparkSession, path: str) -> DataFrame:
    """Repository URLs from run metadata with embedded credentials removed."""
    attempts = R.distinct_attempts(load_tables(spark, path).attempts)
    remote = json_string(F.col("metadata"), "vcs", "remote")
    return (attempts.select("id", remote.alias("remote"))
            .filter(F.col("remote").isNotNull())
            .withColumn("clean", scrub_url(F.col("remote"))))


SCRUB_REMOTE_URLS_SQL = """
WITH a AS (SELECT DISTINCT ON (id) id, metadata FROM attempts),
r AS (SELECT id, json_extract_string(metadata['vcs'], '$.remote') AS remote FROM a
      WHERE json_type(metadata['vcs'], '$.remote') = 'VARCHAR')
SELECT id, remote,
  CASE WHEN (starts_with(remote, 'https://') OR starts_with(remote, 'http://')) AND contains(remote, '@')
       THEN split_part(remote, '://', 1) || '://' || substr(remote, strpos(remote, '@') + 1)
       ELSE remote END AS clean
FROM r"""
