"""Warehouse jobs: load the four feeds into published tables, restartably.

The load reads each feed with its declared schema, gates on the feeds'
shapes before writing anything, curates each feed (one projection) and
writes it as a new snapshot (``sources.snapshots``).  Only when all four are
written do the catalog tables move to them, all together: a reader sees the
four old tables or the four new ones.

A stopped load is restarted with ``resume_warehouse_load``: tables whose
last commit was made from the same rows (same fingerprint) are kept, the
others (absent, changed since, or half-written and so never committed) are
written again.  Running it once more changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..operators import curate
from ..operators import quality as q
from ..operators.customers import enriched_transactions as enrich
from ..schemas import (CURATED_BRANCHES, CURATED_CUSTOMERS, CURATED_LOANS,
                       CURATED_TRANSACTIONS, FEEDS, JDBC_COLUMN_TYPES, TABLE_NAMES)
from ..session import work_dir
from ..sources import catalog, feeds, jdbc, snapshots
from .reports import curated_branches, curated_customers, curated_transactions

log = logging.getLogger(__name__)

LOAD_FEEDS = ["transactions", "branches", "customers", "loans"]
CURATORS = {
    "transactions": curate.curate_transactions,
    "branches": curate.curate_branches,
    "customers": curate.curate_customers,
    "loans": curate.curate_loans,
}
CURATED_SCHEMAS = {
    "transactions": CURATED_TRANSACTIONS,
    "branches": CURATED_BRANCHES,
    "customers": CURATED_CUSTOMERS,
    "loans": CURATED_LOANS,
}
DEFAULT_DATABASE = "card_warehouse"

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


def delivered_shapes(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Expected (rows, columns) per feed when the sender gave none.

    Rows are those recorded in the delivered Parquet files; columns are those
    the feed is declared to have, so a missing or an extra column fails the gate.
    """
    stored = {feed: feeds.read_feed_as_stored(spark, folder, feed) for feed in LOAD_FEEDS}
    # One job counts all feeds; Parquet answers counts from file footers.
    return {r["table_name"]: (int(r["row_count"]), len(FEEDS[r["table_name"]][1]))
            for r in q.table_shape(stored).collect()}


def write_feed(raw: DataFrame, feed: str, warehouse_dir: str, skip_unchanged: bool = False,
               curator=None) -> Row:
    """Curate one raw feed and commit it as a snapshot; returns the commit record.

    With ``skip_unchanged``, a table whose last commit was made from the same
    rows is kept.  The fingerprint of the rows comes from the pass that
    writes them.
    """
    spark, table_dir = raw.sparkSession, f"{warehouse_dir}/{TABLE_NAMES[feed]}"
    head = snapshots.current_commit(spark, table_dir) if skip_unchanged else None
    if head is not None and head["fingerprint"] == snapshots.fingerprint(raw):
        log.info("%s is up to date; kept", TABLE_NAMES[feed])
        return head
    seen, fingerprint = snapshots.observe_fingerprint(raw)
    return snapshots.write_snapshot((curator or CURATORS[feed])(seen), table_dir, fingerprint=fingerprint)


def publish_feeds(spark: SparkSession, raw: dict[str, DataFrame], database: str, warehouse_dir: str,
                  skip_unchanged: bool = False, curators: dict | None = None) -> DataFrame:
    """Write all feeds, then move their catalog tables together; one result row per table."""
    commits = {feed: write_feed(df, feed, warehouse_dir, skip_unchanged, (curators or {}).get(feed))
               for feed, df in raw.items()}
    catalog.register_tables(spark, database, {
        TABLE_NAMES[feed]: (commit["path"], CURATED_SCHEMAS[feed]) for feed, commit in commits.items()})
    rows = [(TABLE_NAMES[feed], int(commit["row_count"]), len(CURATED_SCHEMAS[feed].fields))
            for feed, commit in commits.items()]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def load_warehouse(spark: SparkSession, folder: str, expected: dict[str, tuple[int, int]],
                   database: str = DEFAULT_DATABASE, warehouse_dir: str | None = None,
                   skip_unchanged: bool = False, curators: dict | None = None) -> DataFrame:
    """Gate, curate and publish the four feeds; one result row per table.

    Raises ``FeedShapeError`` before any write when a feed's shape differs
    from ``expected``.  ``curators`` replaces the curation of single feeds.
    """
    stored = {feed: feeds.read_feed_as_stored(spark, folder, feed) for feed in LOAD_FEEDS}
    q.check_feed_shapes(stored, expected)
    warehouse_dir = warehouse_dir or work_dir(spark, "warehouse")
    catalog.ensure_database(spark, database, f"{warehouse_dir}/{database}.db")
    raw = {feed: feeds.read_feed(spark, folder, feed) for feed in LOAD_FEEDS}
    return publish_feeds(spark, raw, database, warehouse_dir, skip_unchanged, curators)


def load_card_warehouse(spark: SparkSession, folder: str, expected=None,
                        database: str = DEFAULT_DATABASE,
                        warehouse_dir: str | None = None) -> DataFrame:
    """The whole load with the delivery's own expected shapes."""
    expected = expected or delivered_shapes(spark, folder)
    return load_warehouse(spark, folder, expected, database, warehouse_dir)


def resume_warehouse_load(spark: SparkSession, folder: str, expected=None,
                          database: str = DEFAULT_DATABASE,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Finish a stopped load in ``warehouse_dir``: same tables as one clean run."""
    expected = expected or delivered_shapes(spark, folder)
    return load_warehouse(spark, folder, expected, database, warehouse_dir, skip_unchanged=True)


def check_feed_shapes(spark: SparkSession, folder: str, expected=None) -> DataFrame:
    """Shape rows of the four feeds, raising ``FeedShapeError`` on a mismatch."""
    expected = expected or delivered_shapes(spark, folder)
    stored = {feed: feeds.read_feed_as_stored(spark, folder, feed) for feed in LOAD_FEEDS}
    return q.check_feed_shapes(stored, expected)


def publish_catalog_tables(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Save the four curated tables into a catalog database.

    ``database_created`` is 1 on every row when this run created the
    database, else 0.
    """
    warehouse_dir = warehouse_dir or work_dir(spark, "catalog")
    created = catalog.ensure_database(spark, database, f"{warehouse_dir}/{database}.db")
    raw = {feed: feeds.read_feed(spark, folder, feed) for feed in LOAD_FEEDS}
    saved = publish_feeds(spark, raw, database, warehouse_dir)
    return saved.select("table_name", "row_count", F.lit(created).alias("database_created"))


def publish_tables_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                        driver: str | None = jdbc.DERBY_DRIVER,
                        column_types: dict[str, str] | None = None) -> DataFrame:
    """Write the four curated tables to a database and read them back.

    Without a URL an embedded Derby database is created in the job's own
    folder; it is visible to this Spark process only.
    """
    if url is None:
        url = f"jdbc:derby:{work_dir(spark, 'jdbc')}/warehouse;create=true"
    types = dict(JDBC_COLUMN_TYPES)
    types.update(column_types or {})
    rows = []
    for feed in LOAD_FEEDS:
        name = TABLE_NAMES[feed]
        curated = CURATORS[feed](feeds.read_feed(spark, folder, feed))
        written = jdbc.publish_jdbc(curated, url, name, types[name], driver)
        read_back = jdbc.row_count(spark, url, name, driver)
        rows.append((name, written, read_back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint")


def bind_transactions_from_jdbc(spark: SparkSession, url: str, table: str = "CDW_SAPP_CREDIT_CARD",
                                partition_column: str = "TRANSACTION_ID",
                                lower_bound: int | None = None, upper_bound: int | None = None,
                                num_partitions: int = 8, driver: str | None = jdbc.DERBY_DRIVER,
                                view_name: str = "credit_tb") -> DataFrame:
    """Read the published transaction table in key ranges and name it a view."""
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = jdbc.table_key_bounds(spark, url, table, partition_column, driver)
    df = jdbc.read_jdbc(spark, url, table, partition_column, lower_bound, upper_bound,
                        num_partitions, driver)
    df.createOrReplaceTempView(view_name)
    return df


def write_transactions_by_month(spark: SparkSession, folder: str,
                                table_dir: str | None = None) -> DataFrame:
    """Write curated transactions partitioned by ``month_key`` (yyyyMM).

    No shuffle: each task writes the months it holds, which in a feed that
    arrives roughly in date order is one or two.  A rerun commits a new
    snapshot that replaces the old one for readers.  Returns rows per
    partition, read back from the written table.
    """
    table_dir = table_dir or work_dir(spark, "transactions_by_month")
    tx = curated_transactions(spark, folder).withColumn("month_key", C.month_key("TIMEID"))
    commit = snapshots.write_snapshot(tx, table_dir, partition_by=["month_key"])
    return snapshots.read_commit(spark, commit).groupBy("month_key").agg(F.count(F.lit(1)).alias("row_count"))


def transactions_for_month(spark: SparkSession, table_dir: str, year: int, month: int) -> DataFrame:
    """One month of the table that ``write_transactions_by_month`` writes.

    Only that month's folder is read (partition pruning); a month without
    transactions gives no rows.
    """
    key = f"{int(year):04d}{int(month):02d}"
    return snapshots.read_current(spark, table_dir).where(F.col("month_key") == key).drop("month_key")


def enriched_transactions(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Build the denormalised transaction table, written partitioned by month.

    Returns the written table (without its partition column).
    """
    table_dir = table_dir or work_dir(spark, "enriched_transactions")
    wide = enrich(curated_transactions(spark, folder), curated_branches(spark, folder),
                  curated_customers(spark, folder))
    # Rows of one month meet in few tasks, so that each month gets few files.
    by_month = wide.withColumn("month_key", C.month_key("TIMEID")).hint("rebalance", "month_key")
    commit = snapshots.write_snapshot(by_month, table_dir, partition_by=["month_key"])
    return snapshots.read_commit(spark, commit).drop("month_key")
