"""The analysis job: the bank's seven standing questions answered in one run.

1. Which transaction type is used most often?
2. Which state has the most customers?
3. Which customer spent the most (and how much)?
4. What share of self-employed applicants is approved?
5. What share of married male applicants is rejected?
6. Which three calendar months have the most transactions?
7. Which branch processed the highest value of healthcare transactions?

Questions 1, 3, 6 and 7 all aggregate the transaction feed.  They are
answered from a single scan: one aggregation with four grouping sets (type;
customer; month; branch and type), checkpointed to the shared folder so
that the four answers reuse it instead of rescanning the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import customers as cust
from ..operators import loans as ln
from ..operators.dimensions import latest_customer
from ..session import shared_root
from .reports import curated_branches, curated_customers, curated_loans, curated_transactions

ANSWER_SCHEMA = "question int, topic string, rank int, answer string, value double"


def transaction_rollup(tx: DataFrame) -> DataFrame:
    """Counts and cents per type, per customer, per month and per branch-type."""
    keyed = tx.select("TRANSACTION_TYPE", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_ID",
                      C.month_of_key("TIMEID").alias("Month"),
                      C.money_cents("TRANSACTION_VALUE").alias("cents"))
    return (keyed.groupingSets([["TRANSACTION_TYPE"], ["CUST_SSN"], ["Month"],
                                ["BRANCH_CODE", "TRANSACTION_TYPE"]],
                               "TRANSACTION_TYPE", "CUST_SSN", "Month", "BRANCH_CODE")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("TRANSACTION_ID").alias("ids"),
                 F.sum("cents").alias("cents"), F.grouping_id().alias("gid")))


def _answer(df: DataFrame, question: int, topic: str, answer, value, order, k: int = 1) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.lit(question).alias("question"), F.lit(topic).alias("topic"),
                      F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      answer.cast("string").alias("answer"), value.cast("double").alias("value"))


def notebook_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per answer (question 6 has three): question, topic, rank,
    answer and its measure."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/cardlake/rdd-checkpoints")
    tx = curated_transactions(spark, folder)
    rollup = transaction_rollup(tx).checkpoint()

    # grouping_id bits follow the column order (type, ssn, month, branch);
    # a set bit marks a column that is not grouped.
    by_type = rollup.where(F.col("gid") == 0b0111)
    by_ssn = rollup.where((F.col("gid") == 0b1011) & F.col("CUST_SSN").isNotNull())
    by_month = rollup.where((F.col("gid") == 0b1101) & F.col("Month").isNotNull())
    by_branch = rollup.where((F.col("gid") == 0b0110) & (F.col("TRANSACTION_TYPE") == "Healthcare"))

    customers = curated_customers(spark, folder)
    names = latest_customer(customers, ["FIRST_NAME", "LAST_NAME"]).withColumnRenamed("SSN", "CUST_SSN")
    spenders = by_ssn.join(names, "CUST_SSN", "inner")
    known_branches = curated_branches(spark, folder).select("BRANCH_CODE")
    branches = by_branch.join(known_branches, "BRANCH_CODE", "left_semi")
    states = cust.customers_per_state(customers)
    share = ln.loan_status_share(curated_loans(spark, folder)).where(
        (F.col("Self_Employed") == "Yes") & (F.col("Application_Status") == "Y"))
    rejection = ln.loan_rejection_rate(curated_loans(spark, folder))

    parts = [
        _answer(by_type, 1, "most frequent transaction type", F.col("TRANSACTION_TYPE"),
                F.col("rows"), [F.col("rows").desc(), F.col("TRANSACTION_TYPE").asc_nulls_last()]),
        _answer(states.where(F.col("state").isNotNull()), 2, "state with most customers",
                F.col("state"), F.col("customer_count"),
                [F.col("customer_count").desc(), F.col("state").asc()]),
        _answer(spenders, 3, "customer with highest spending",
                F.concat_ws(" ", F.col("CUST_SSN").cast("string"), "FIRST_NAME", "LAST_NAME"),
                F.col("cents") / 100.0, [F.col("cents").desc_nulls_last(), F.col("CUST_SSN").asc()]),
        _answer(share, 4, "self-employed approval percentage", F.lit("Yes, Y"),
                F.col("Percentage"), [F.col("Percentage").desc()]),
        _answer(rejection, 5, "married male rejection percentage", F.lit("Yes, Male"),
                F.col("rejection_rate") * 100.0, [F.col("rejected").desc()]),
        _answer(by_month, 6, "top months by transactions", F.col("Month"), F.col("ids"),
                [F.col("ids").desc(), F.col("Month").asc()], k=3),
        _answer(branches, 7, "highest healthcare branch", F.col("BRANCH_CODE"),
                F.col("cents") / 100.0, [F.col("cents").desc_nulls_last(), F.col("BRANCH_CODE").asc()]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
