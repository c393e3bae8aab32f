"""A Spark data source for feeds served as JSON array documents at URLs.

The loan feed is published as one or more documents, each a JSON array of
application objects.  ``json_documents`` reads a list of URLs with one input
partition per URL, so executors fetch documents in parallel and no document
passes through the driver.  Every fetch has a timeout and a status check,
and any failed fetch fails the read: a partial feed is never returned.

Usage::

    register(spark)
    df = (spark.read.format("json_documents").schema(RAW_LOANS)
          .option("urls", json.dumps(urls)).option("timeout", "30").load())
"""

from __future__ import annotations

import json
import sys
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..schemas import RAW_LOANS


class FetchError(RuntimeError):
    """A document could not be fetched or is not a JSON array."""


def fetch_document(url: str, timeout: float) -> list:
    """The JSON array at ``url``; raises ``FetchError`` on any failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None)
            if status is not None and not 200 <= status < 300:
                raise FetchError(f"{url}: HTTP status {status}")
            body = response.read()
    except FetchError:
        raise
    except Exception as exc:
        raise FetchError(f"{url}: {exc}") from exc
    try:
        doc = json.loads(body)
    except ValueError as exc:
        raise FetchError(f"{url}: not JSON ({exc})") from exc
    if not isinstance(doc, list):
        raise FetchError(f"{url}: not a JSON array")
    return doc


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return value
        if isinstance(value, float) and value.is_integer():
            return int(value)
        return None
    if isinstance(dtype, T.DoubleType):
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else json.dumps(value)
    return value


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class JsonDocumentsReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "30"))
        self.as_text = options.get("asText") == "true"

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition):
        if partition is None:  # Spark reads one empty part when there are no URLs
            return
        fields = self.schema.fields
        for element in fetch_document(partition.url, self.timeout):
            if self.as_text:
                yield (json.dumps(element, ensure_ascii=False),)
                continue
            if not isinstance(element, dict):
                yield tuple(None for _ in fields)
                continue
            yield tuple(_convert(element.get(f.name), f.dataType) for f in fields)


class JsonDocumentsSource(DataSource):
    """``spark.read.format("json_documents")``: JSON arrays at a list of URLs."""

    @classmethod
    def name(cls):
        return "json_documents"

    def schema(self):
        return RAW_LOANS

    def reader(self, schema: T.StructType):
        return JsonDocumentsReader(schema, self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its module is shipped to Python workers by value,
    so executors need not have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(JsonDocumentsSource)


def fetch_json_documents(spark: SparkSession, urls: list[str], timeout: float = 30.0,
                         schema: T.StructType = RAW_LOANS) -> DataFrame:
    """One row per array element over all documents at ``urls``."""
    register(spark)
    return (spark.read.format("json_documents").schema(schema)
            .option("urls", json.dumps(list(urls))).option("timeout", str(timeout)).load())


def fetch_json_records(spark: SparkSession, urls: list[str], timeout: float = 30.0) -> DataFrame:
    """Each array element over all documents as JSON text, in column ``value``."""
    register(spark)
    return (spark.read.format("json_documents").schema("value string").option("asText", "true")
            .option("urls", json.dumps(list(urls))).option("timeout", str(timeout)).load())
