"""SQL over the curated tables, for questions that no report answers.

The text of a query may name four views: ``credit_tb`` (transactions),
``branch_tb``, ``customer_tb`` and ``loan_tb``.  Each call defines them in a
session of its own, so calls over different feed folders don't disturb each
other.  Values are bound to ``:name`` markers and are never read as SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .reports import curated_branches, curated_customers, curated_loans, curated_transactions

VIEWS = {
    "credit_tb": curated_transactions,
    "branch_tb": curated_branches,
    "customer_tb": curated_customers,
    "loan_tb": curated_loans,
}

# What customers of each state spend at branches of each state.  A customer with rows in
# several states counts in each of them, once however often a row is repeated.
SPENDING_BETWEEN_STATES = """
WITH spent AS (
  SELECT CUST_SSN, BRANCH_CODE, count(*) AS n, sum(CAST(rint(TRANSACTION_VALUE * 100) AS BIGINT)) AS cents
  FROM credit_tb GROUP BY CUST_SSN, BRANCH_CODE),
homes AS (SELECT DISTINCT SSN, CUST_STATE FROM customer_tb),
branches AS (SELECT DISTINCT BRANCH_CODE, BRANCH_STATE FROM branch_tb)
SELECT h.CUST_STATE, b.BRANCH_STATE, sum(s.n) AS transaction_count, sum(s.cents) / 100D AS total_value
FROM spent s JOIN branches b ON s.BRANCH_CODE = b.BRANCH_CODE JOIN homes h ON s.CUST_SSN = h.SSN
GROUP BY h.CUST_STATE, b.BRANCH_STATE
"""


def session_with_views(spark: SparkSession, folder: str) -> SparkSession:
    """A new session, with the settings of ``spark``, that knows the four views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    for name, read in VIEWS.items():
        read(session, folder).createOrReplaceTempView(name)
    return session


def sql_over_views(spark: SparkSession, folder: str, text: str = SPENDING_BETWEEN_STATES,
                   values: dict | None = None) -> DataFrame:
    """Everything that a SQL query over the four views returns."""
    return session_with_views(spark, folder).sql(text, args=values)
