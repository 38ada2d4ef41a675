"""Compaction plans over a store's file listing, and the functions for SQL users."""

from __future__ import annotations

import pytest
from runlog.plans import maintenance as P
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
@pytest.mark.parametrize("query, sql", [(P.compact_sessions, P.COMPACT_SESSIONS_SQL), (P.compaction_groups, P.COMPACTION_GROUPS_SQL)], ids=["sessions", "groups"])
def test_plans_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)
