"""Customer update jobs against their DuckDB reference SQL."""

import pytest

from cardlake.plans import updates
from cardlake.plans.update_sql import REFERENCE_SQL

from compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_update_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(updates, name)(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(spark_rows, duck)
