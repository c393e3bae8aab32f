"""Apply customer change requests continuously as they arrive.

Two streaming queries read the arriving request files:

* the quarantine query appends invalid and unknown-customer requests, with
  their reasons, to a Parquet table (exactly-once through the file sink's
  log);
* the merge query keeps, per SSN, the latest valid request of each column
  group as Spark state (``max_by`` on ``REQUESTED_AT`` then ``CHANGE_SEQ``).
  A late request therefore never overrides a newer one, and a replayed
  request leaves the state unchanged.  Changed SSNs are written each
  micro-batch to a replay-safe sink together with the batch's processing
  time.

``current_customers`` joins the latest per-SSN state to the base customer
table; rows of an SSN that received a request carry the processing time of
the last micro-batch that touched it as ``LAST_UPDATED``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import updates as U
from ..schemas import RAW_PROFILE_CHANGES
from .sinks import VersionedSink


def request_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_PROFILE_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _known_customers(customers: DataFrame) -> DataFrame:
    return customers.select("SSN").distinct().withColumn("_known", F.lit(True))


def apply_change_stream(spark: SparkSession, source_dir: str, customers: DataFrame,
                        state_dir: str, quarantine_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        wait: bool = True) -> list[StreamingQuery]:
    """Start the quarantine and merge queries; ``customers`` is the curated base."""
    checked = U.check_against(request_stream(spark, source_dir, max_files_per_trigger),
                              _known_customers(customers))
    rejects = (checked.where(~F.col("valid")).drop("valid")
               .writeStream.format("parquet").option("path", quarantine_dir)
               .option("checkpointLocation", f"{checkpoint_dir}/quarantine").outputMode("append"))
    winners = U.slot_winners(checked.where("valid"))
    sink = VersionedSink(state_dir, ["SSN"])

    def write_winners(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.withColumn("processed_at", F.current_timestamp()), batch_id)

    merge = (winners.writeStream.outputMode("update").foreachBatch(write_winners)
             .option("checkpointLocation", f"{checkpoint_dir}/merge"))
    if available_now:
        rejects, merge = rejects.trigger(availableNow=True), merge.trigger(availableNow=True)
    queries = [rejects.start(), merge.start()]
    if wait and available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def current_customers(spark: SparkSession, customers: DataFrame, state_dir: str) -> DataFrame:
    """The base customer table with every change applied so far."""
    try:
        state = VersionedSink(state_dir, ["SSN"]).latest(spark)
    except AnalysisException:
        # Nothing has been merged yet.
        return customers
    return U.merge_winners(customers, state, F.col("processed_at"))


def quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected requests, one row per ``CHANGE_SEQ`` (replays once)."""
    rows = spark.read.parquet(quarantine_dir)
    return rows.dropDuplicates(["CHANGE_SEQ"])
