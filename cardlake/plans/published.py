"""Reports and look-ups on the published warehouse tables, and jobs that span a load and an update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers as cust
from ..operators.updates import merge_newer_changes
from ..schemas import TABLE_NAMES
from ..session import work_dir
from ..sources import catalog, feeds
from . import updates, warehouse
from .warehouse import DEFAULT_DATABASE


def published(spark: SparkSession, database: str, feed: str) -> DataFrame:
    """The published table of a feed (``transactions``, ``branches``, ``customers`` or ``loans``)."""
    return catalog.read_table(spark, database, TABLE_NAMES[feed])


def home_state_spending(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Number and value of transactions by the customer's home state, from the published tables."""
    return cust.customer_state_spending(published(spark, database, "transactions"),
                                        published(spark, database, "customers"))


def customer_by_ssn(spark: SparkSession, ssn, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The published rows of one SSN."""
    return cust.customer_by_ssn(published(spark, database, "customers"), ssn)


def customer_by_name(spark: SparkSession, full_name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The published rows of a full name, with the SSN masked."""
    return cust.customer_by_name(published(spark, database, "customers"), full_name)


def report_after_updates(spark: SparkSession, folder: str, as_of=None,
                         database: str = DEFAULT_DATABASE) -> DataFrame:
    """Spending by home state before and after the change log is applied to the published customers.

    Loads the warehouse, reports, merges the log into the published customer
    table and reports again.  Both reports read only the published tables.
    """
    warehouse.load_card_warehouse(spark, folder, database=database)
    # The first report is written before the table it reads moves on.
    saved = f"{work_dir(spark, 'home_state_reports')}/before"
    report = home_state_spending(spark, database)
    report.write.parquet(saved)
    before = spark.read.schema(report.schema).parquet(saved)
    updates.update_published_customers(spark, feeds.profile_changes(spark, folder), database, as_of)
    after = home_state_spending(spark, database)
    a, b = before.alias("a"), after.alias("b")
    return a.join(b, F.col("a.CUST_STATE").eqNullSafe(F.col("b.CUST_STATE")), "full").select(
        F.coalesce("a.CUST_STATE", "b.CUST_STATE").alias("CUST_STATE"),
        F.coalesce("a.transaction_count", F.lit(0)).cast("bigint").alias("count_before"),
        F.col("a.total_value").alias("value_before"),
        F.coalesce("b.transaction_count", F.lit(0)).cast("bigint").alias("count_after"),
        F.col("b.total_value").alias("value_after"))


def reload_keeping_changes(spark: SparkSession, folder: str, as_of, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the warehouse again without losing customer changes made since the feed was drawn.

    Each customer row starts from the feed and takes only the requests made
    after its own LAST_UPDATED; rows without one take all.  Rows that take a
    request get LAST_UPDATED = ``as_of``.  The four tables move together at
    the end, so a failed reload leaves them as they were.
    """
    changes = feeds.profile_changes(spark, folder)
    expected = warehouse.delivered_shapes(spark, folder)
    warehouse.load_warehouse(spark, folder, expected, database, curators={
        "customers": lambda raw: merge_newer_changes(warehouse.CURATORS["customers"](raw), changes, as_of)})
    return published(spark, database, "customers")
