"""Validation jobs that route rows: valid rows onward, rejects to quarantine.

The checked table is written once, partitioned by ``valid``: the
``valid=true`` folder holds the rows that go on to curation and the
``valid=false`` folder is the quarantine, each reject with its reasons.
One scan of the feed and one write produce both, and the snapshot commit
makes them appear together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..operators import updates as U
from ..session import work_dir
from ..sources import feeds, snapshots


def route_checked(checked: DataFrame, table_dir: str) -> DataFrame:
    """Write a checked table partitioned by ``valid``; returns it as written."""
    commit = snapshots.write_snapshot(checked, table_dir, partition_by=["valid"])
    return snapshots.read_commit(checked.sparkSession, commit)


def valid_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows that passed validation (only the ``valid=true`` folder is read)."""
    return snapshots.read_current(spark, table_dir).where(F.col("valid")).drop("valid", "reasons")


def quarantined_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected rows with their reasons (only the ``valid=false`` folder is read)."""
    return snapshots.read_current(spark, table_dir).where(~F.col("valid")).drop("valid")


def validate_transactions(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Validate the transaction feed and route its rows."""
    checked = q.validate_transactions(feeds.transactions(spark, folder))
    return route_checked(checked, table_dir or work_dir(spark, "checked_transactions"))


def validate_customers(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Validate the customer feed and route its rows."""
    checked = q.validate_customers(feeds.customers(spark, folder))
    return route_checked(checked, table_dir or work_dir(spark, "checked_customers"))


def validate_customer_changes(spark: SparkSession, folder: str,
                              table_dir: str | None = None) -> DataFrame:
    """Validate the change log (replays once) and route the requests."""
    checked = U.validate_customer_changes(feeds.profile_changes(spark, folder),
                                          feeds.customers(spark, folder))
    return route_checked(checked, table_dir or work_dir(spark, "checked_changes"))
