"""The warehouse load keeps its promises when deliveries are wrong, corrected or empty.

All rows built or altered here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators.quality import FeedShapeError
from cardlake.plans import json_load, published, updates, warehouse
from cardlake.schemas import FEEDS, TABLE_NAMES
from cardlake.sources import catalog, feeds

from compare import assert_same_rows


def copy_feeds(spark, source, folder, **changed):
    """A delivery like ``source`` with some feeds changed by a function."""
    os.makedirs(folder, exist_ok=True)
    for feed, (stem, _) in FEEDS.items():
        df = feeds.read_feed(spark, source, feed)
        changed.get(feed, lambda x: x)(df).write.mode("overwrite").parquet(f"{folder}/{stem}.parquet")
    return folder


def tables(spark, database):
    return {name: sorted(map(str, spark.table(f"{database}.{name}").collect())) for name in TABLE_NAMES.values()}


def total(spark, database):
    return spark.table(f"{database}.CDW_SAPP_CREDIT_CARD").agg(F.sum("TRANSACTION_VALUE")).first()[0]


def test_missing_column_stops_the_load(spark, odd_dir, scratch_dir):
    folder = copy_feeds(spark, odd_dir, f"{scratch_dir}/in", customers=lambda df: df.drop("CUST_EMAIL"))
    with pytest.raises(FeedShapeError, match="customers"):
        warehouse.load_card_warehouse(spark, folder, database="missing_column", warehouse_dir=f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")
    assert not spark.catalog.databaseExists("missing_column")


def test_restart_reloads_a_corrected_feed(spark, odd_dir, scratch_dir):
    folder = copy_feeds(spark, odd_dir, f"{scratch_dir}/in")
    args = {"database": "corrected", "warehouse_dir": f"{scratch_dir}/out"}
    warehouse.load_card_warehouse(spark, folder, **args)
    first = total(spark, "corrected")
    stem = FEEDS["transactions"][0]
    doubled = feeds.transactions(spark, odd_dir).withColumn("TRANSACTION_VALUE", F.col("TRANSACTION_VALUE") * 2)
    doubled.write.mode("overwrite").parquet(f"{folder}/{stem}.parquet")
    warehouse.resume_warehouse_load(spark, folder, **args)
    assert total(spark, "corrected") == pytest.approx(2 * first)
    snapshots = {name: sorted(os.listdir(f"{scratch_dir}/out/{name}/snapshots")) for name in TABLE_NAMES.values()}
    assert [len(s) for s in snapshots.values()] == [2, 1, 1, 1]
    warehouse.resume_warehouse_load(spark, folder, **args)
    assert snapshots == {name: sorted(os.listdir(f"{scratch_dir}/out/{name}/snapshots")) for name in TABLE_NAMES.values()}


def test_table_with_other_columns_is_replaced(spark, odd_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS other_columns")
    spark.range(3).write.saveAsTable("other_columns.CDW_SAPP_BRANCH")
    warehouse.load_card_warehouse(spark, odd_dir, database="other_columns")
    assert spark.table("other_columns.CDW_SAPP_BRANCH").columns[:2] == ["BRANCH_CODE", "BRANCH_NAME"]
    # The catalog owned the old table's files, so it is kept under another name.
    kept = [t.name for t in spark.catalog.listTables("other_columns") if "replaced" in t.name]
    assert len(kept) == 1 and spark.table(f"other_columns.{kept[0]}").count() == 3


def test_tables_move_together_or_not_at_all(spark, odd_dir, scratch_dir, monkeypatch):
    warehouse.load_card_warehouse(spark, odd_dir, database="together")
    before = tables(spark, "together")
    register = catalog.register_table

    def fail_for_loans(spark, database, name, path, schema):
        if name == TABLE_NAMES["loans"] and scratch_dir in path:
            raise RuntimeError("made-up catalog failure")
        register(spark, database, name, path, schema)

    monkeypatch.setattr(catalog, "register_table", fail_for_loans)
    folder = copy_feeds(spark, odd_dir, f"{scratch_dir}/in", transactions=lambda df: df.limit(5))
    with pytest.raises(RuntimeError, match="made-up"):
        warehouse.load_card_warehouse(spark, folder, database="together", warehouse_dir=f"{scratch_dir}/out")
    assert tables(spark, "together") == before


def write_json_delivery(spark, folder, out):
    paths = {}
    for feed in ["transactions", "branches", "customers"]:
        paths[feed] = f"{out}/{feed}"
        feeds.read_feed(spark, folder, feed).write.option("ignoreNullFields", "false").json(paths[feed])
    loans = [json.loads(r) for r in feeds.loans(spark, folder).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toPandas().iloc[:, 0]]
    urls = []
    for i, part in enumerate([loans[::2], loans[1::2]]):
        with open(f"{out}/loans{i}.json", "w") as f:
            json.dump(part, f)
        urls.append(f"file://{out}/loans{i}.json")
    return paths, urls


def test_json_load_equals_parquet_load_and_fails_whole(spark, odd_dir, scratch_dir):
    expected = warehouse.delivered_shapes(spark, odd_dir)
    paths, urls = write_json_delivery(spark, odd_dir, scratch_dir)
    load = lambda urls=urls, shapes=expected: json_load.load_warehouse_from_json(spark, paths, urls, shapes, "from_json")
    load()
    warehouse.load_card_warehouse(spark, odd_dir, database="from_parquet")
    loaded = tables(spark, "from_json")
    assert loaded == tables(spark, "from_parquet")
    with pytest.raises(FeedShapeError, match="branches"):
        load(shapes=expected | {"branches": (expected["branches"][0], 7)})
    with pytest.raises(Exception, match="absent"):
        load([*urls, f"file://{scratch_dir}/absent.json"])
    with open(f"{paths['customers']}/part-extra.json", "w") as f:
        f.write('[{"SSN": 1}]\n')
    with pytest.raises(FeedShapeError, match="no JSON object"):
        load(shapes=expected | {"customers": (expected["customers"][0] + 1, 14)})
    assert tables(spark, "from_json") == loaded


def test_updates_reach_the_published_table(spark, odd_dir, scratch_dir):
    warehouse.load_card_warehouse(spark, odd_dir, database="updated")
    ssn = spark.table("updated.CDW_SAPP_CUSTOMER").agg(F.min("SSN")).first()[0]
    change = {f.name: None for f in FEEDS["profile_changes"][1].fields} | {
        "CHANGE_SEQ": 1, "SSN": ssn, "CHANGE_KIND": "name", "FULL_NAME": "zora quill", "REQUESTED_AT": dt.datetime(2019, 5, 1)}
    changes = spark.createDataFrame([change], FEEDS["profile_changes"][1])
    others = {name: rows for name, rows in tables(spark, "updated").items() if name != "CDW_SAPP_CUSTOMER"}
    result = updates.update_published_customers(spark, changes, "updated", dt.datetime(2020, 1, 1))
    assert result.stamped_rows >= 1
    assert {r.LAST_NAME for r in published.customer_by_ssn(spark, ssn, "updated").collect()} == {"Quill"}
    assert published.customer_by_name(spark, "Zora QUILL", "updated").count() == result.stamped_rows
    assert others == {name: rows for name, rows in tables(spark, "updated").items() if name != "CDW_SAPP_CUSTOMER"}
    # A reload keeps the change, as it is newer than the feed; reloading again changes nothing.
    folder = copy_feeds(spark, odd_dir, f"{scratch_dir}/in", profile_changes=lambda _: changes)
    once = published.reload_keeping_changes(spark, folder, dt.datetime(2020, 1, 1), "updated").collect()
    assert {r.LAST_NAME for r in once if r.SSN == ssn} == {"Quill"}
    again = published.reload_keeping_changes(spark, folder, dt.datetime(2020, 1, 1), "updated").collect()
    assert_same_rows([tuple(r) for r in once], [tuple(r) for r in again])
