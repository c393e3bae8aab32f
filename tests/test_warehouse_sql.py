"""Warehouse, update and analysis jobs against their DuckDB reference SQL."""

import pytest

from cardlake.plans import notebook, warehouse
from cardlake.plans.warehouse_sql import REFERENCE_SQL

from compare import assert_same_rows, duckdb_rows

JOBS = {
    "load_card_warehouse": warehouse.load_card_warehouse,
    "check_feed_shapes": warehouse.check_feed_shapes,
    "publish_tables_jdbc": warehouse.publish_tables_jdbc,
    "write_transactions_by_month": warehouse.write_transactions_by_month,
    "notebook_answers": notebook.notebook_answers,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = JOBS[name](spark, folder)
    cols, duck = duckdb_rows(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], duck)
