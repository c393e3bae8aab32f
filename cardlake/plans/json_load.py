"""The warehouse load from the deliveries as they arrive: three JSON feeds and loan documents at URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from ..operators.quality import FeedShapeError
from ..schemas import FEEDS
from ..session import work_dir
from ..sources import catalog
from ..sources.http_documents import fetch_json_records
from ..sources.json_lines import json_records, parse_records, records_shape
from .warehouse import DEFAULT_DATABASE, publish_feeds


def check_records(records: dict[str, DataFrame], expected: dict[str, tuple[int, int]]) -> None:
    """Raise ``FeedShapeError`` unless each feed holds as many JSON objects and keys as expected.

    An empty feed has no keys, so only its rows are compared.
    """
    wrong = []
    for feed, df in records.items():
        rows, keys, bad = records_shape(df)
        if bad:
            wrong.append(f"{feed}: {bad} records are no JSON object")
        elif rows != expected[feed][0] or (rows and keys != expected[feed][1]):
            wrong.append(f"{feed}: {rows} rows and {keys} columns instead of {expected[feed]}")
    if wrong:
        raise FeedShapeError("; ".join(wrong))


def load_warehouse_from_json(spark: SparkSession, json_paths: dict[str, str], loan_urls: list[str],
                             expected: dict[str, tuple[int, int]], database: str = DEFAULT_DATABASE,
                             warehouse_dir: str | None = None, timeout: float = 30.0) -> DataFrame:
    """Gate, curate and publish the four tables; one result row per table.

    ``json_paths`` maps transactions, branches and customers to folders of
    JSON Lines files, and ``loan_urls`` lists the documents of the loan feed,
    each a JSON array.  ``expected`` gives each feed's rows and columns.  A
    document that can't be fetched, a record that is no JSON object or a
    feed of another shape fails the load and leaves every table as it was.
    """
    # The documents are fetched once and kept on the executors' disks for the second pass.
    loans = fetch_json_records(spark, loan_urls, timeout).persist(StorageLevel.DISK_ONLY)
    records = {feed: json_records(spark, path) for feed, path in json_paths.items()} | {"loans": loans}
    check_records(records, expected)
    warehouse_dir = warehouse_dir or work_dir(spark, "warehouse")
    catalog.ensure_database(spark, database, f"{warehouse_dir}/{database}.db")
    raw = {feed: parse_records(df, FEEDS[feed][1]) for feed, df in records.items()}
    published = publish_feeds(spark, raw, database, warehouse_dir)
    loans.unpersist()
    return published
