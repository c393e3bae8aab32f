"""People linked through shared card numbers, directly or through others.

Groups are found by randomised contraction: in each round every person joins
the neighbour, or themselves, that comes first in an order drawn anew, and the
links are carried over to those who were joined.  A fixed share of people is
expected to go in each round, so even a very long chain takes few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``group_id``, the smallest node connected to it.

    ``links`` has the long columns ``a`` and ``b``.  Nodes linked with nobody
    but themselves have no row.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "connected_groups")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    edges = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges-0")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        number = len(joined)

        def ranked(node: str):
            return F.struct(F.xxhash64(F.lit(number), node).alias("rank"), F.col(node).alias("node"))

        first = edges.groupBy("a").agg(F.min(ranked("b")).alias("best")) \
            .select(F.col("a").alias("node"), F.least(ranked("a"), "best")["node"].alias("target"))
        first = saved(first, f"joined-{number}")
        joined.append(first)
        edges = saved(edges.join(first.toDF("a", "to_a"), "a").join(first.toDF("b", "to_b"), "b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct(),
                      f"edges-{number + 1}")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id"))
    ends = joined.pop()
    while joined:
        ends = joined.pop().join(ends.toDF("target", "end"), "target", "left") \
            .select("node", F.coalesce("end", "target").alias("target"))
    ends = saved(ends, "ends")
    least = ends.groupBy("target").agg(F.min("node").alias("group_id"))
    return ends.join(least, "target").select("node", "group_id")


def linked_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every SSN that shares a card number with another, with its group.

    Takes the raw feeds.  An SSN holds a card number if a customer record or a
    transaction carries both.  A card held by many people links each of them
    to the smallest SSN, not all pairs.
    """
    known = customers.where("SSN is not null").select("SSN").distinct().withColumn("is_customer", F.lit(True))
    held = customers.select("CREDIT_CARD_NO", "SSN").union(transactions.select("CREDIT_CARD_NO", "CUST_SSN")) \
        .where("CREDIT_CARD_NO is not null and SSN is not null").distinct()
    shared = held.groupBy("CREDIT_CARD_NO").agg(F.min("SSN").alias("a"), F.max("SSN").alias("last")) \
        .where("a < last").drop("last")
    groups = connected_groups(held.join(shared, "CREDIT_CARD_NO").select("a", F.col("SSN").alias("b")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.withColumnRenamed("node", "SSN").join(sizes, "group_id").join(known, "SSN", "left") \
        .select("SSN", "group_id", "group_size", F.coalesce("is_customer", F.lit(False)).alias("is_customer"))
