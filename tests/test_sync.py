"""Copying rows between stores: only dates whose keys differ are compared."""

from __future__ import annotations

import datetime as dt

import pytest

from runlog.operators import sync as Y
from runlog.schemas import schema_of
from runlog.session import scratch_path
from runlog.sources.store import Store

FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def store_of(spark, name: str, runs: list[tuple]) -> Store:
    """A store of runs (id, date), each with an outcome and an output."""
    def rows(table, *found):
        schema = schema_of(table)
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in found], schema)

    store = Store(spark, scratch_path(spark, f"test-{name}"), name=name)
    store.write_rows("attempts", rows("attempts", *[{"id": k, "cmd": "make", "session_id": "s", "date": d} for k, d in runs]))
    store.write_rows("outcomes", rows("outcomes", *[{"attempt_id": k, "exit_code": 0, "date": d} for k, d in runs]))
    store.write_rows("outputs", rows("outputs", *[{"id": f"o{k}", "invocation_id": k, "date": d} for k, d in runs]))
    return store


@pytest.fixture(scope="module")
def mirror(spark):
    """A store, and a copy that lacks its last run and has one more without a date."""
    runs = [("a", FIRST), ("b", FIRST), ("c", SECOND), ("d", None)]
    return store_of(spark, "here", [*runs, ("e", SECOND)]), store_of(spark, "there", [*reversed(runs), ("f", None)])


def test_only_dates_with_other_keys_are_compared(mirror):
    here, there = mirror
    dates = Y.differing_dates(here, there)
    assert {t: set(d) for t, d in dates.items()} == {
        "attempts": {SECOND, None}, "outcomes": {SECOND, None}, "outputs": {SECOND, None}, "diagnostics": set()}
    assert Y.differing_dates(here, here) == dict.fromkeys(dates, [])


def test_a_changed_key_changes_the_digest(spark):
    here = store_of(spark, "one", [("a", FIRST), ("b", SECOND)])
    there = store_of(spark, "other", [("a", FIRST), ("B", SECOND)])
    assert Y.differing_dates(here, there)["attempts"] == [SECOND]
    assert [r["id"] for r in Y.sync_delta(here, there)["attempts"].collect()] == ["b"]


def test_equal_stores_are_not_joined(spark, mirror):
    delta = Y.sync_delta(mirror[0], mirror[0])
    for table in ("attempts", "outcomes", "outputs"):
        assert "Join" not in delta[table]._jdf.queryExecution().optimizedPlan().toString()


def test_push_copies_what_is_missing_once(mirror):
    here, there = mirror
    copied = Y.push(here, there)
    assert {t: n for t, n in copied.items() if n} == {"attempts": 1, "outcomes": 1, "outputs": 1}
    assert not any(Y.push(here, there).values())
    assert sorted(r["id"] for r in there.table("attempts").collect()) == ["a", "b", "c", "d", "e", "f"]
