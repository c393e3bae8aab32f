"""Build the trusted transaction table and keep what was set aside, with reasons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.curate import curate_transactions
from ..operators.trusted import check_trust
from ..session import work_dir
from ..sources import feeds, snapshots

log = logging.getLogger(__name__)


def write_trusted_transactions(spark: SparkSession, folder: str, table_dir: str) -> dict:
    """Check the transaction feed and write it, with the rows set aside.

    Returns the number of rows read, repeated, set aside and trusted, which
    the write itself observes; they are also in the table's commit record.
    """
    checked = check_trust(feeds.transactions(spark, folder), feeds.customers(spark, folder),
                          feeds.branches(spark, folder))
    seen, copies = Observation(), F.col("copies")
    observed = checked.observe(
        seen, F.coalesce(F.sum(copies), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("rows_repeated"),
        F.count_if(~F.col("trusted")).alias("rows_set_aside"), F.count_if(F.col("trusted")).alias("rows_trusted"))
    snapshots.write_snapshot(observed, table_dir, observed=seen,
                             row_count=lambda: seen.get["rows_set_aside"] + seen.get["rows_trusted"])
    log.info("transactions: %s", seen.get)
    return seen.get


def set_aside(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows that are not trusted, with their reasons."""
    return snapshots.read_current(spark, table_dir).where(~F.col("trusted")).drop("trusted")


def trusted_transactions(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The transactions that bills and totals can rely on, curated, each once."""
    table_dir = table_dir or work_dir(spark, "trusted_transactions")
    write_trusted_transactions(spark, folder, table_dir)
    return curate_transactions(snapshots.read_current(spark, table_dir).where(F.col("trusted")))
