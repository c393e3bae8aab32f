"""JSON Lines feeds read with a declared schema.

A declared schema saves Spark a full pass over the files to infer types and
keeps the types fixed when a delivery happens to hold only nulls in a column.
Every line gives exactly one row: a line that is not a JSON object gives a row
of nulls, and a value of the wrong type (text where a number belongs) gives
null in that column only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_TRANSACTIONS


def json_records(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file under ``path`` (subfolders included), as column ``value``."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of JSON objects in column ``value``, one row per record."""
    # An array holding objects would otherwise give its first element.
    is_object = F.col("value").rlike(r"^\s*\{")
    parsed = F.when(is_object, F.from_json("value", schema)).alias("record")
    return records.select(parsed).select(*[F.col(f"record.`{name}`") for name in schema.names])


def scan_json_lines(spark: SparkSession, path: str,
                    schema: T.StructType = RAW_TRANSACTIONS) -> DataFrame:
    """Rows of every JSON Lines file under ``path``."""
    return parse_records(json_records(spark, path), schema)


def records_shape(records: DataFrame) -> tuple[int, int, int]:
    """(records, different keys, records that are no JSON object) of JSON in column ``value``.

    A declared schema always reports its own width, so the keys are those
    that the records really carry.  Records with the same keys are counted
    together first, and those are nearly all of them.
    """
    keys = F.json_object_keys("value").alias("keys")
    kinds = records.select(keys).groupBy("keys").agg(F.count(F.lit(1)).alias("n"))
    row = kinds.agg(F.sum("n").alias("rows"), F.size(F.array_distinct(F.flatten(F.collect_set("keys")))).alias("keys"),
                    F.sum(F.when(F.col("keys").isNull(), F.col("n"))).alias("bad")).first()
    return int(row["rows"] or 0), max(0, int(row["keys"] or 0)), int(row["bad"] or 0)


def json_lines_shape(spark: SparkSession, path: str) -> tuple[int, int]:
    """(rows, columns) of a JSON Lines delivery as it really is."""
    return records_shape(json_records(spark, path))[:2]
