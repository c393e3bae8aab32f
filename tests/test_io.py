"""Sources and sinks: snapshots, shape gate, JDBC, URL documents, month layout.

Rows built here are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators import quality as q
from cardlake.plans import reports, warehouse
from cardlake.sources import snapshots
from cardlake.sources.http_documents import fetch_json_documents

from compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_snapshot_commit_is_atomic_and_replaces(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    assert snapshots.current_commit(spark, table) is None
    first = snapshots.write_snapshot(spark.range(3), table)
    # A write that never commits is invisible to readers.
    spark.range(100).write.parquet(f"{table}/snapshots/99999999-unfinished")
    assert snapshots.read_current(spark, table).count() == 3
    second = snapshots.write_snapshot(spark.range(5), table)
    assert second["run_id"] > first["run_id"]
    assert snapshots.read_current(spark, table).count() == 5
    assert os.path.isdir(first["path"].replace("file:", ""))


def test_shape_gate_fails_before_any_write(spark, small_dir, scratch_dir):
    expected = warehouse.delivered_shapes(spark, small_dir)
    expected["transactions"] = (expected["transactions"][0] - 1, 9)
    with pytest.raises(q.FeedShapeError) as err:
        warehouse.load_warehouse(spark, small_dir, expected, "gate_test_db", scratch_dir)
    assert "transactions" in str(err.value)
    assert [r.feed for r in err.value.shapes.where(~F.col("ok")).collect()] == ["transactions"]
    assert not os.listdir(scratch_dir)


def test_load_twice_gives_same_tables(spark, small_dir, scratch_dir):
    first = rows(warehouse.load_card_warehouse(spark, small_dir, warehouse_dir=scratch_dir))
    again = rows(warehouse.resume_warehouse_load(spark, small_dir, warehouse_dir=scratch_dir))
    assert first == again
    published = spark.table("card_warehouse.CDW_SAPP_CUSTOMER")
    assert_same_rows(rows(published), rows(reports.curate_customers(spark, small_dir)))


def write_docs(folder, docs):
    urls = []
    for i, doc in enumerate(docs):
        path = f"{folder}/doc{i}.json"
        with open(path, "w") as fh:
            fh.write(doc if isinstance(doc, str) else json.dumps(doc))
        urls.append(f"file://{path}")
    return urls


def test_url_documents(spark, scratch_dir):
    a = [{"Application_ID": "LP1", "Gender": "Male", "Credit_History": 1}]
    b = [{"Application_ID": "LP2", "Married": None}, {"Application_ID": "LP2", "Married": None}]
    got = fetch_json_documents(spark, write_docs(scratch_dir, [a, b]))
    assert sorted(r.Application_ID for r in got.collect()) == ["LP1", "LP2", "LP2"]
    assert got.where("Application_ID = 'LP1'").first().Credit_History == 1


@pytest.mark.parametrize("bad", ["missing", '{"not": "an array"}', "not json"])
def test_url_documents_fail_on_any_bad_fetch(spark, scratch_dir, bad):
    urls = write_docs(scratch_dir, [[{"Application_ID": "LP1"}]])
    if bad == "missing":
        urls.append(f"file://{scratch_dir}/absent.json")
    else:
        urls += write_docs(f"{scratch_dir}", [bad])[-1:]
        urls[-1] = urls[-1]
    with pytest.raises(Exception):
        fetch_json_documents(spark, urls).collect()


def test_month_layout_prunes_and_replaces(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/by_month"
    first = warehouse.write_transactions_by_month(spark, small_dir, table)
    total = reports.curate_transactions(spark, small_dir).count()
    assert first.agg(F.sum("row_count")).first()[0] == total
    warehouse.write_transactions_by_month(spark, small_dir, table)
    assert snapshots.read_current(spark, table).count() == total
    month = warehouse.transactions_for_month(spark, table, 2018, 3)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan
    assert month.where(~F.col("TIMEID").startswith("201803")).count() == 0


def test_validation_routes_valid_rows_and_quarantine(spark, odd_dir, scratch_dir):
    from cardlake.plans import quality

    table = f"{scratch_dir}/checked"
    written = quality.validate_transactions(spark, odd_dir, table)
    checked = reports.validate_transactions(spark, odd_dir)
    assert_same_rows(rows(written), rows(checked))
    onward, quarantine = quality.valid_rows(spark, table), quality.quarantined_rows(spark, table)
    assert onward.count() + quarantine.count() == checked.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert "PartitionFilters: [isnotnull(valid" in onward._jdf.queryExecution().executedPlan().toString()


def test_json_lines_shape_counts_keys_present(spark, scratch_dir):
    from cardlake.sources.json_lines import json_lines_shape, scan_json_lines

    # Made-up lines: one omits a key, one is not a JSON object.
    with open(f"{scratch_dir}/part-0.json", "w") as fh:
        fh.write('{"CREDIT_CARD_NO": "4000000000000001", "DAY": 1, "MONTH": 2}\n'
                 '{"CREDIT_CARD_NO": "4000000000000002", "DAY": "x"}\n'
                 'not json\n')
    assert json_lines_shape(spark, scratch_dir) == (3, 3)
    rows = scan_json_lines(spark, scratch_dir).orderBy("CREDIT_CARD_NO").collect()
    assert len(rows) == 3 and len(rows[0]) == 9
    assert [r.DAY for r in rows] == [None, 1, None]
