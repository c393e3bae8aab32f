"""Readers for a folder of raw feeds stored as Parquet.

A feed folder holds one Parquet dataset per feed, named after the feed's
stem (``card_transactions.parquet`` and so on).  Reading with the declared
schema skips inference and lets Spark prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import FEEDS


def feed_path(folder: str, feed: str) -> str:
    stem, _ = FEEDS[feed]
    return f"{folder.rstrip('/')}/{stem}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One raw feed (``transactions``, ``branches``, ``customers``, ``loans``
    or ``profile_changes``) from a feed folder, with its declared schema."""
    _, schema = FEEDS[feed]
    return spark.read.schema(schema).parquet(feed_path(folder, feed))


def read_feed_as_stored(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """A raw feed with the columns it really carries, for shape checks."""
    return spark.read.parquet(feed_path(folder, feed))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "transactions")


def branches(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "branches")


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "customers")


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "loans")


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "profile_changes")
