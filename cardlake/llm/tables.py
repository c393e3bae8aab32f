"""Tables that a job writes for its own next steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Spark deletes the shuffle files of the write when it ends, so that the disk holds those
    of one step at a time.  Later steps never need them: they read the table.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that ``save_table`` wrote in this run and that no later step reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
