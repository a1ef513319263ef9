"""Reports on single cards against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from replaylab.plans import card_reports as P
from replaylab.plans import card_reports_sql as S
from tests.conftest import assert_same_rows, duck_for, table_dir

CASES = [
    (P.run_card_performance, S.CARD_PERFORMANCE_SQL),
    (P.run_land_finder_review, S.LAND_FINDER_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql):
    root = table_dir("sf0.01")
    found = job(spark, root)
    assert found.count() > 0
    assert_same_rows(found, duck_for(root), sql, places=8)
