"""Every report job against its DuckDB reference SQL, on small and odd data."""

import pytest

from cardlake.plans import reports
from cardlake.plans.reference_sql import REFERENCE_SQL

from compare import assert_same_rows, duckdb_rows

# Reports with a defined row order: the columns of their sort key.
ORDER_KEYS = {"customers_per_state": [1, 0], "customer_spending": [0], "top_spenders": [0],
              "top_months_by_count": [0], "top_months_by_value": [0],
              "rank_branches_by_type": [0], "top_customer_state": [0]}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(reports, name)(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(spark_rows, duck)
    if name in ORDER_KEYS:
        keys = ORDER_KEYS[name]
        assert_same_rows([tuple(r[i] for i in keys) for r in spark_rows],
                         [tuple(r[i] for i in keys) for r in duck], ordered=True)
