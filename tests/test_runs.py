"""Run queries against their SQL statements, on the sample and the odd tables."""

import pytest

from runlog.plans import runs as P
from tests.conftest import assert_same

CASES = [
    ("invocations", P.invocations, P.INVOCATIONS_VIEW_SQL),
    ("merge_metadata", P.merge_metadata, P.MERGE_METADATA_SQL),
    ("typed_metadata", P.typed_metadata, P.TYPED_METADATA_SQL),
    ("failed_invocations", P.failed_invocations, P.FAILED_INVOCATIONS_SQL),
    ("recent_invocations", P.recent_invocations, P.RECENT_INVOCATIONS_SQL),
    ("invocations_today", P.invocations_today, P.INVOCATIONS_TODAY_SQL),
    ("filter_fields", P.filter_fields, P.FILTER_FIELDS_SQL),
    ("filter_regex", P.filter_regex, P.FILTER_REGEX_SQL),
    ("filter_source", P.filter_source, P.FILTER_SOURCE_SQL),
    ("filter_metadata", P.filter_metadata, P.FILTER_METADATA_SQL),
    ("scope_directory", P.scope_directory, P.SCOPE_DIRECTORY_SQL),
    ("lookup_tag", P.lookup_tag, P.LOOKUP_TAG_SQL),
    ("lookup_id", P.lookup_id, P.LOOKUP_ID_SQL),
    ("last_n", P.last_n, P.LAST_N_SQL),
    ("nth_recent", P.nth_recent, P.NTH_RECENT_SQL),
    ("recent_range", P.recent_range, P.RECENT_RANGE_SQL),
    ("pending_attempts", P.pending_attempts, P.PENDING_ATTEMPTS_SQL),
    ("register_sessions", P.register_sessions, P.REGISTER_SESSIONS_SQL),
    ("clients", P.clients, P.CLIENTS_SQL),
    ("session_activity", P.session_activity, P.SESSION_ACTIVITY_SQL),
    ("scrub_remote_urls", P.scrub_remote_urls, P.SCRUB_REMOTE_URLS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def test_deep_positions_match_window_numbering(spark, small, monkeypatch):
    """The range-partitioned numbering used for deep positions agrees with a window."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from runlog.operators import runs as R
    runs = P.invocations(spark, small).select("id", "timestamp")
    want = {r["id"]: r["p"] for r in runs.withColumn(
        "p", F.row_number().over(Window.orderBy(*R.recency()))).collect()}
    got = {r["id"]: r["position"] for r in R.global_positions(runs, R.recency()).collect()}
    assert got == want
    monkeypatch.setattr(R, "TOP_K_LIMIT", 5)
    deep = {r["id"]: r["position"] for r in R.recent_positions(runs, 7, 40).collect()}
    assert deep == {k: v for k, v in want.items() if 7 <= v <= 40}


def test_positions_within_hot_key(spark):
    """Per-key numbering stays exact when one key holds most rows."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from runlog.operators.staging import positions_within
    rows = [("hot" if i % 10 else f"k{i % 7}", i, f"id{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "client_id STRING, started INT, id STRING")
    order = [F.col("started").desc(), F.col("id").desc()]
    want = {r["id"]: r["p"] for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("client_id").orderBy(*order))).collect()}
    got = {r["id"]: r["position"] for r in positions_within(df, "client_id", order).collect()}
    assert got == want
