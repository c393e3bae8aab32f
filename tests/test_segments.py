"""Customer segments: repeatable, none empty, and nearly everyone in the nearest one."""

import random

from cardlake.operators.segments import segment_customers
from cardlake.schemas import TRANSACTION_TYPES


def made_up_spending(spark, customers, seed):
    """Transactions of customers who each prefer one of three types."""
    choose, rows = random.Random(seed), []
    for ssn in range(1, customers + 1):
        for t in TRANSACTION_TYPES:
            rows.append((ssn, t, round(choose.uniform(1, 20) + (200 if TRANSACTION_TYPES.index(t) == ssn % 3 else 0), 2)))
    choose.shuffle(rows)
    return spark.createDataFrame(rows, "CUST_SSN long, TRANSACTION_TYPE string, TRANSACTION_VALUE double")


def test_segments(spark):
    customers = spark.range(1, 91).withColumnRenamed("id", "SSN")
    tx = made_up_spending(spark, 100, 1)
    found, summary = segment_customers(tx, customers, k=3)
    segments = {r.CUST_SSN: r.segment for r in found.collect()}
    assert segments.keys() == set(range(1, 91))
    assert len({(ssn % 3, s) for ssn, s in segments.items()}) == 3
    again, _ = segment_customers(tx.repartition(7), customers.repartition(3), k=3)
    assert segments == {r.CUST_SSN: r.segment for r in again.collect()}
    rows = summary.collect()
    assert sum(r.customers for r in rows) == 90 and all(abs(sum(r.shares) - 1) < 0.001 for r in rows)


def test_few_customers(spark):
    customers = spark.range(1, 10).withColumnRenamed("id", "SSN")
    same = spark.createDataFrame([(1, "Gas", 5.0), (2, "Gas", 9.0), (3, "Bills", 0.0), (4, "gas", 1.0)],
                                 "CUST_SSN long, TRANSACTION_TYPE string, TRANSACTION_VALUE double")
    assert {tuple(r) for r in segment_customers(same, customers)[0].collect()} == {(1, 0), (2, 0)}
    assert segment_customers(same.limit(0), customers)[0].collect() == []
