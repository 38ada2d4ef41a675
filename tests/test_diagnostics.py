"""Diagnostics queries against their SQL statements."""

import pytest

from runlog.plans import diagnostics as P
from tests.conftest import assert_same

CASES = [
    ("filter_events", P.filter_events, P.FILTER_EVENTS_SQL),
    ("count_events", P.count_events, P.COUNT_EVENTS_SQL),
    ("events_with_context", P.events_with_context, P.EVENTS_WITH_CONTEXT_SQL),
    ("events_by_command", P.events_by_command, P.EVENTS_BY_COMMAND_SQL),
    ("events_for_runs", P.events_for_runs, P.EVENTS_FOR_RUNS_SQL),
    ("backfill_candidates", P.backfill_candidates, P.BACKFILL_CANDIDATES_SQL),
    ("error_frequency", P.error_frequency, P.ERROR_FREQUENCY_SQL),
    ("errors_vs_duration", P.errors_vs_duration, P.ERRORS_VS_DURATION_SQL),
    ("file_error_heatmap", P.file_error_heatmap, P.FILE_ERROR_HEATMAP_SQL),
    ("resolved_errors", P.resolved_errors, P.RESOLVED_ERRORS_SQL),
    ("flaky_tests", P.flaky_tests, P.FLAKY_TESTS_SQL),
    ("scope_directory_children", P.scope_directory_children, P.SCOPE_DIRECTORY_CHILDREN_SQL),
    ("new_errors", P.new_errors, P.NEW_ERRORS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_matches_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)
