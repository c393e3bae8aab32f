"""The hot-key split join gives the same rows as a plain join."""

from pyspark.sql import functions as F

from cardlake.operators import joins
from cardlake.operators.customers import enriched_transactions
from cardlake.plans import reports

from compare import assert_same_rows


def test_split_join_matches_plain_join(spark):
    # Made-up rows: key 1 carries most of the fact rows, key None and 9 have no match.
    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3), (9, 4)],
                                 "k bigint, v bigint")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, d string")
    assert joins.hot_keys(fact, "k", share=0.5) == [1]
    for how in ("left", "inner"):
        split = joins.skew_split_join(fact, dim, "k", how, share=0.5)
        plain = fact.join(dim, "k", how)
        assert_same_rows([tuple(r) for r in split.select("k", "v", "d").collect()],
                         [tuple(r) for r in plain.select("k", "v", "d").collect()])


def test_enriched_rows_with_a_hot_customer(spark, small_dir):
    tx = reports.curated_transactions(spark, small_dir)
    hot = joins.hot_keys(tx, "CUST_SSN", share=0.01)
    assert hot
    wide = enriched_transactions(tx, reports.curated_branches(spark, small_dir),
                                 reports.curated_customers(spark, small_dir))
    assert wide.count() == tx.count()
    assert wide.where(F.col("CUST_SSN").isin(hot) & F.col("CUST_STATE").isNull()).count() == 0
