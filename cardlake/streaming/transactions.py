"""Streaming jobs over the transaction feed.

* ``ingest_transactions`` curates arriving transaction files into the
  month-partitioned curated table.  Spark's file sink records every finished
  micro-batch in the table's ``_spark_metadata`` log and the checkpoint
  records the source files consumed, so after any stop the restarted query
  neither loses nor repeats a file: each row lands exactly once, late rows
  in the partition of their own month.
* ``daily_card_totals`` and ``branch_state_totals`` keep running totals in
  Spark's state store (checkpointed with the query) and emit changed keys in
  ``update`` mode; no watermark is set, because a late row must still update
  its day.  Totals are kept in whole cents, so they are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions import columns as C
from ..operators.curate import curate_transactions
from ..schemas import CURATED_TRANSACTIONS, RAW_TRANSACTIONS
from .sinks import VersionedSink

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def transaction_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction files arriving in ``source_dir`` (Parquet), oldest first."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state may outgrow the executors' memory.

    Spark keeps state in memory unless told otherwise.  A query takes its
    settings when it starts, so the session's own choice is put back at once.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def ingest_transactions(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Append curated transactions to ``table_dir``, partitioned by ``month_key``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.  Read the result with ``read_ingested``.
    """
    curated = (curate_transactions(transaction_stream(spark, source_dir, max_files_per_trigger))
               .withColumn("month_key", C.month_key("TIMEID")))
    writer = (curated.writeStream.format("parquet").partitionBy("month_key")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait and available_now)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated table written by ``ingest_transactions`` (committed rows only)."""
    return spark.read.schema(CURATED_TRANSACTIONS).parquet(table_dir).select(*CURATED_TRANSACTIONS.names)


def daily_card_totals(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Keep each card's count and value per day up to date, late rows included.

    The state has a row for every card and day, so it is kept on disk.
    """
    tx = curate_transactions(transaction_stream(spark, source_dir, max_files_per_trigger))
    totals = (tx.where(F.col("TIMEID").isNotNull()).groupBy("CUST_CC_NO", "TIMEID")
              .agg(F.count(F.lit(1)).alias("transaction_count"),
                   F.sum(C.money_cents("TRANSACTION_VALUE")).alias("cents")))
    sink = VersionedSink(sink_dir, ["CUST_CC_NO", "TIMEID"])
    writer = (totals.writeStream.outputMode("update").foreachBatch(sink.write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(_start_with_state_on_disk(spark, writer), wait and available_now)


def read_daily_card_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    latest = VersionedSink(sink_dir, ["CUST_CC_NO", "TIMEID"]).latest(spark)
    return latest.select("CUST_CC_NO", "TIMEID", "transaction_count",
                         (F.col("cents") / 100.0).alias("daily_total"))


def branch_state_totals(spark: SparkSession, source_dir: str, branches: DataFrame, sink_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Keep count and value per branch state up to date.

    ``branches`` is a static, curated branch table joined to the stream;
    Spark broadcasts it when its size is under the broadcast threshold.
    """
    tx = curate_transactions(transaction_stream(spark, source_dir, max_files_per_trigger))
    states = branches.select("BRANCH_CODE", "BRANCH_STATE")
    totals = (tx.join(states, "BRANCH_CODE", "inner").groupBy("BRANCH_STATE")
              .agg(F.count(F.lit(1)).alias("Number_of_Transactions"),
                   F.sum(C.money_cents("TRANSACTION_VALUE")).alias("cents")))
    sink = VersionedSink(sink_dir, ["BRANCH_STATE"])
    writer = (totals.writeStream.outputMode("update").foreachBatch(sink.write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait and available_now)


def read_branch_state_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    latest = VersionedSink(sink_dir, ["BRANCH_STATE"]).latest(spark)
    return latest.select("BRANCH_STATE", "Number_of_Transactions",
                         (F.col("cents") / 100.0).alias("Total_USD"))
