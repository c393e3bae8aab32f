"""A replay-safe sink for the output of streaming aggregations.

Aggregations in ``update`` mode emit, each micro-batch, the full current
value of every key that changed.  ``VersionedSink`` appends those rows with
the micro-batch id under ``<path>/batches``; readers keep, per key, the row
of the highest batch id.  When Spark re-runs a micro-batch after a failure
it produces the same rows again, so the duplicates are identical and the
result is exactly-once without deleting or rewriting any file.

``compact`` bounds the reading work of a long-running stream: it commits the
current value of every key as a snapshot under ``<path>/compacted``, and
readers then combine that snapshot with the batches written after it only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import snapshots


class VersionedSink:
    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("append").parquet(f"{self.path}/batches"))

    def _versions(self, spark: SparkSession) -> DataFrame:
        batches = spark.read.parquet(f"{self.path}/batches")
        head = snapshots.current_commit(spark, f"{self.path}/compacted")
        if head is None:
            return batches
        upto = int(json.loads(head["meta"])["upto"])
        base = snapshots.read_commit(spark, head)
        return base.unionByName(batches.where(F.col("_batch_id") > upto))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Current value per key; an aggregation, so it scales with the keys."""
        rows = self._versions(spark)
        values = [c for c in rows.columns if c not in self.keys and c != "_batch_id"]
        best = F.max_by(F.struct(*values, "_batch_id"), F.col("_batch_id")).alias("_v")
        return rows.groupBy(*self.keys).agg(best).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int:
        """Commit the current value of every key; returns the last batch id kept."""
        rows = self._versions(spark)
        upto = rows.agg(F.max("_batch_id")).first()[0]
        if upto is None:
            return -1
        values = [c for c in rows.columns if c not in self.keys and c != "_batch_id"]
        best = F.max_by(F.struct(*values, "_batch_id"), F.col("_batch_id")).alias("_v")
        current = rows.where(F.col("_batch_id") <= upto).groupBy(*self.keys).agg(best).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values],
            F.col("_v._batch_id").alias("_batch_id"))
        snapshots.write_snapshot(current, f"{self.path}/compacted", meta={"upto": int(upto)})
        return int(upto)
