"""Immutable table snapshots with an append-only commit log.

Parquet folders cannot be updated in place, and overwriting a folder that a
job is reading from destroys it.  A table written here is instead a folder
of snapshots plus a ``_commits`` log:

    <table>/snapshots/<run id>/...      data of one write, never changed
    <table>/_commits/part-*.json        one record per finished write

A write puts its rows in a fresh snapshot folder and only then appends a
commit record, so readers (``read_current``) see either the previous
snapshot or the new one, never a partial write.  A job that stops before its
commit leaves an uncommitted folder that no reader ever sees; rerunning it
simply writes and commits a new snapshot.  Each commit carries the table's
schema, so that tables without rows can be read, and a ``fingerprint`` of its
input, so that a restarted job can tell which tables are already up to date.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_id, path_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at_us", T.LongType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("meta", T.StringType()),
    T.StructField("schema", T.StringType()),
])


def commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's commit log, or None when nothing was ever committed."""
    if not path_exists(spark, f"{table_dir}/_commits"):
        return None
    log = spark.read.schema(COMMIT_SCHEMA).json(f"{table_dir}/_commits")
    return log if log.take(1) else None


def current_commit(spark: SparkSession, table_dir: str) -> Row | None:
    """The latest commit record of a table (None if there is none)."""
    log = commits(spark, table_dir)
    if log is None:
        return None
    return log.orderBy(F.col("committed_at_us").desc(), F.col("run_id").desc()).first()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of its latest commit."""
    head = current_commit(spark, table_dir)
    if head is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return read_commit(spark, head)


def read_commit(spark: SparkSession, commit: Row) -> DataFrame:
    """The rows of one committed snapshot, with the columns and types they were written with."""
    schema = T.StructType.fromJson(json.loads(commit["schema"]))
    return spark.read.schema(schema).parquet(commit["path"]).select(*[f"`{c}`" for c in schema.names])


def _commit(spark: SparkSession, table_dir: str, run_id: str, path: str, fingerprint: str,
            row_count: int, meta: dict | None, schema: T.StructType) -> Row:
    record = Row(run_id=run_id, path=path, committed_at_us=int(time.time() * 1_000_000),
                 fingerprint=fingerprint, row_count=int(row_count),
                 meta=json.dumps(meta or {}, sort_keys=True), schema=schema.json())
    # One small file per commit; the file becomes visible when Spark commits
    # the write job, so a commit record is either complete or absent.
    (spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{table_dir}/_commits"))
    return record


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                   fingerprint: str | Callable[[], str] = "", meta: dict | None = None,
                   observed: Observation | None = None, row_count: Callable[[], int] | None = None) -> Row:
    """Write ``df`` as a new snapshot of the table and commit it.

    Returns the commit record (run id, path, row count, fingerprint).  The
    rows are counted from the written files, which is cheap for Parquet, unless
    ``row_count`` gives their number.  It and a ``fingerprint`` given as a
    function are called after the write, and the figures of ``observed`` are
    added to ``meta``, so all can come from the same pass over the data.
    """
    spark = df.sparkSession
    run_id = new_run_id()
    path = f"{table_dir}/snapshots/{run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = row_count() if row_count else spark.read.schema(df.schema).parquet(path).count()
    if observed is not None:
        meta = {**(meta or {}), **observed.get}
    return _commit(spark, table_dir, run_id, path, fingerprint() if callable(fingerprint) else fingerprint,
                   rows, meta, df.schema)


def _digest_columns(columns: list[str]) -> list[Column]:
    # The null flags tell apart rows whose values moved from one column to another.
    h = F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])
    return [F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
            F.sum((h % 1_000_003).cast("long")).alias("m")]


def _digest(figures: dict, columns: list[str]) -> str:
    return f"{figures['n']}:{figures['s']}:{figures['m']}:{','.join(columns)}"


def fingerprint(df: DataFrame) -> str:
    """An order-independent digest of a table's rows: count and hash sums.

    Computed in one distributed aggregation; equal tables give equal
    fingerprints, so a restarted load can skip tables already written from
    the same input.
    """
    return _digest(df.agg(*_digest_columns(df.columns)).first().asDict(), df.columns)


def observe_fingerprint(df: DataFrame) -> tuple[DataFrame, Callable[[], str]]:
    """``df``, and a function giving its fingerprint once a job has read it whole."""
    seen = Observation()
    return df.observe(seen, *_digest_columns(df.columns)), lambda: _digest(seen.get, df.columns)
