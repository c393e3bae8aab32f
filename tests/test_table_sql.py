"""Trusted, profiled and published tables against their DuckDB reference SQL."""

import pytest

from cardlake.plans import published, reports, statements, trusted, views
from cardlake.plans.table_sql import REFERENCE_SQL

from compare import assert_same_rows, duckdb_rows

JOBS = {
    "trusted_transactions": trusted.trusted_transactions,
    "sql_over_views": views.sql_over_views,
    "loan_share_labels": reports.loan_share_labels,
    "report_after_updates": published.report_after_updates,
    "unusual_transactions": statements.unusual_transactions,
    "dashboard_totals": statements.dashboard_totals,
    "branch_overlap": statements.branch_overlap,
    "profile_feeds": reports.profile_feeds,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = JOBS[name](spark, folder)
    cols, duck = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], duck)
