"""Partitions are replaced without losing or doubling a row, wherever the job stops."""

from __future__ import annotations

import datetime as dt

import pytest
from runlog.schemas import schema_of
from runlog.session import scratch_path
from runlog.sources.store import Store, children

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


class Stopped(Exception):
    pass


def attempts(spark, tag: str, days=DAYS):
    cols = schema_of("attempts").fieldNames()
    rows = [{"id": f"{day}-{k}", "cmd": "make", "tag": tag, "date": day} for day in days for k in range(4)]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of("attempts"))


def seen(store: Store) -> list[tuple]:
    return sorted((r["id"], r["tag"]) for r in store.table("attempts").collect())


@pytest.fixture()
def store(spark) -> Store:
    made = Store(spark, scratch_path(spark, "test-store"))
    for part in attempts(spark, "old").randomSplit([1.0] * 3, 1):
        made.write_rows("attempts", part)
    return made


# The method at which the job stops, on which call, and whether the new rows are out by then.
STEPS = [("_notice", 1, False), ("_overwrite", 1, True), ("_clear", 1, True), ("_remove", 1, True), ("_remove", 2, True)]


@pytest.mark.parametrize("step, call, published", STEPS)
@pytest.mark.parametrize("before", [True, False], ids=["before", "after"])
def test_a_stop_leaves_every_row_once(spark, store, monkeypatch, step, call, published, before):
    old = seen(store)
    real, calls = getattr(Store, step), []

    def stop(self, *args, **options):
        calls.append(step)
        if len(calls) < call:
            return real(self, *args, **options)
        if not before:
            real(self, *args, **options)
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr(Store, step, stop)
        with pytest.raises(Stopped):
            store.replace_partitions("attempts", attempts(spark, "new", DAYS[:1]), emptied=DAYS[1:2])
    new = sorted([(f"{DAYS[0]}-{k}", "new") for k in range(4)] + [r for r in old if r[0].startswith(str(DAYS[2]))])
    again = Store(spark, store.root)
    assert seen(again) == (new if published or not before else old)
    # The next write carries on, and what it appends stays.
    late = attempts(spark, "late", DAYS[2:]).limit(1)
    was = seen(again)
    again.write_rows("attempts", late)
    assert seen(again) == sorted(was + [(r["id"], r["tag"]) for r in late.collect()])
    assert not again._replacing("attempts", "recent")
