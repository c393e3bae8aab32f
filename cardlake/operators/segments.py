"""Customer segments: k-means over what customers spend their money on.

A customer is described by the share of each transaction type in their
spending, kept in millionths.  Sums of whole numbers don't depend on the order
of rows or partitions, so the same data and seed always give the same segments.
Each round is one pass that assigns customers to the nearest centre and adds up
each segment; only k centres come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_cents
from ..schemas import TRANSACTION_TYPES
from ..session import work_dir

SCALE = 1_000_000
MAX_ROUNDS = 200
ALLOWED_ERROR = 0.01


def spending_shares(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """CUST_SSN and ``shares``, an array with one whole number per transaction type."""
    known = customers.select(F.col("SSN").alias("CUST_SSN")).distinct()
    sums = [F.coalesce(F.sum(F.when(F.col("TRANSACTION_TYPE") == t, money_cents("TRANSACTION_VALUE"))), F.lit(0))
            for t in TRANSACTION_TYPES]
    totals = tx.where(F.col("TRANSACTION_TYPE").isin(TRANSACTION_TYPES)).groupBy("CUST_SSN") \
        .agg(F.array(*sums).alias("cents")).join(known, "CUST_SSN", "left_semi") \
        .withColumn("total", F.aggregate("cents", F.lit(0).cast("long"), lambda a, b: a + b)).where("total > 0")
    return totals.select("CUST_SSN", F.transform(
        "cents", lambda c: F.rint(c * F.lit(float(SCALE)) / F.col("total")).cast("long")).alias("shares"))


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance ``d`` and number ``i`` of the centre nearest to a customer; the first on ties."""
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])

    def distance(centre: Column) -> Column:
        squares = F.zip_with("shares", centre, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

    return F.array_min(F.transform(table, lambda c, i: F.struct(distance(c).alias("d"), i.alias("i"))))


def _first_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """One description chosen by the seed, then each time the one farthest from those chosen."""
    key = F.xxhash64(F.lit(seed), "shares")
    row = points.agg(F.min(F.struct(key.alias("key"), "shares")).alias("least")).first()
    if row["least"] is None:
        return []
    centres = [[float(x) for x in row["least"]["shares"]]]
    while len(centres) < k:
        distance, far = _farthest(points, centres)
        if distance == 0:  # fewer different descriptions than segments
            break
        centres.append(far)
    return centres


def _farthest(points: DataFrame, centres: list[list[float]]) -> tuple[float, list[float]]:
    """The description farthest from its nearest centre, with that squared distance."""
    far = points.agg(F.max(F.struct(_nearest(centres)["d"].alias("d"), "shares")).alias("far")).first()["far"]
    return far["d"], [float(x) for x in far["shares"]]


def segment_customers(tx: DataFrame, customers: DataFrame, k: int = 5, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Customers with their segment, and each segment's size and mean shares.

    ``tx`` is the curated transaction table.  Segments are numbered by size,
    largest first.  No segment is empty unless there are fewer than ``k``
    different descriptions, and at most one customer in a hundred is nearer
    to the mean of another segment than to that of their own.
    """
    spark = tx.sparkSession
    path = work_dir(spark, "customer_segments")
    shares = spending_shares(tx, customers)
    shares.write.parquet(path)
    points = spark.read.schema(shares.schema).parquet(path)
    total = points.count()
    centres = _first_centres(points, k, seed)
    if not centres:
        return (spark.createDataFrame([], "CUST_SSN bigint, segment int"),
                spark.createDataFrame([], "segment int, customers bigint, shares array<double>"))
    before = None
    for _ in range(MAX_ROUNDS):
        own = _nearest(before)["i"] if before else F.lit(-1)
        assigned = points.select("shares", _nearest(centres)["i"].alias("segment"), own.alias("own"))
        sums = [F.sum(F.col("shares")[i]).alias(f"s{i}") for i in range(len(TRANSACTION_TYPES))]
        rows = assigned.groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("segment") != F.col("own")).alias("moved"), *sums).collect()
        # ``centres`` are the means of the segments in ``before``: those who moved were nearer to another mean.
        if before and sum(r["moved"] for r in rows) <= ALLOWED_ERROR / 2 * total:
            break
        means = {r["segment"]: [r[f"s{i}"] / r["n"] for i in range(len(TRANSACTION_TYPES))] for r in rows}
        filled = [means[i] for i in sorted(means)]
        if len(filled) < len(centres):  # a segment lost all its members: start it again far from the others
            before, centres = None, [*filled, _farthest(points, filled)[1]]
            continue
        before, centres = centres, filled
    else:
        raise RuntimeError(f"segments did not settle in {MAX_ROUNDS} rounds")
    sizes = points.groupBy(_nearest(before)["i"].alias("segment")).count().collect()
    order = {r["segment"]: i for i, r in enumerate(sorted(sizes, key=lambda r: (-r["count"], r["segment"])))}
    number = F.array(*[F.lit(order[i]) for i in range(len(before))])[_nearest(before)["i"]]
    summary = [(order[r["segment"]], r["count"], [x / SCALE for x in centres[r["segment"]]]) for r in sizes]
    return (points.select("CUST_SSN", number.alias("segment")),
            spark.createDataFrame(sorted(summary), "segment int, customers bigint, shares array<double>"))
