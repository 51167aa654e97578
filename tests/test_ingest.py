"""Manifest and ledger questions: DuckDB SQL and hand-built edge rows."""

import pytest
from farelake.plans import ingest
from tests.conftest import assert_same_rows, duck

CASES = [
    (ingest.pending_files, ingest.PENDING_FILES_SQL),
    (ingest.ledger_latest_status, ingest.LEDGER_LATEST_STATUS_SQL),
    (ingest.manifest_landing_state, ingest.MANIFEST_LANDING_STATE_SQL),
    (ingest.recorded_ledger, ingest.RECORDED_LEDGER_SQL),
    (ingest.landing_daily_summary, ingest.LANDING_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_tables"])
def test_ledger_question_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_file_name_collisions(spark, sf001):
    rows = ingest.file_name_collisions(spark, sf001).collect()
    resolved = ingest.resolved_manifest(spark, sf001).collect()
    by_name = {}
    for r in resolved:
        by_name.setdefault(r.file_name, set()).add(r.resolved_url)
    expected = {k: sorted(v) for k, v in by_name.items() if len(v) >= 2}
    assert {r.file_name: list(r.urls) for r in rows} == expected
    assert all(r.n_urls == len(r.urls) for r in rows)
