"""Jobs on the trusted transactions: monthly statements, dashboard totals and the screening for misuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import dashboards, links
from ..operators.transactions import in_month
from ..session import work_dir
from ..sources import feeds
from .reports import curated_branches, curated_customers, curated_transactions
from .trusted import trusted_transactions
from .updates import customer_history

ITEMS = ["TIMEID", "CUST_CC_NO", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TRANSACTION_ID"]


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard_totals(trusted_transactions(spark, folder), curated_customers(spark, folder),
                                       curated_branches(spark, folder))


def branch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.branch_overlap(curated_transactions(spark, folder), curated_customers(spark, folder),
                                     curated_branches(spark, folder))


def unusual_transactions(spark: SparkSession, folder: str, days: int = 90, factor: float = 5,
                         min_past: int = 5) -> DataFrame:
    return dashboards.unusual_transactions(trusted_transactions(spark, folder), days, factor, min_past)


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    return links.linked_customers(feeds.transactions(spark, folder), feeds.customers(spark, folder))


def customer_statements(spark: SparkSession, folder: str, year: int = 2018, month: int = 2,
                        documents_dir: str | None = None) -> DataFrame:
    """One itemised statement per customer with trusted transactions in a month.

    Names and addresses are those on file when the month ended.  The
    statements are also written to ``documents_dir`` as JSON documents, one
    per customer and line, which show only the masked SSN.
    """
    items = F.sort_array(F.collect_list(F.struct("TIMEID", "TRANSACTION_ID", "CUST_CC_NO", "TRANSACTION_TYPE",
                                                 "TRANSACTION_VALUE")))
    listed = in_month(trusted_transactions(spark, folder), year, month).groupBy("CUST_SSN").agg(
        items.alias("items"), F.count(F.lit(1)).alias("transaction_count"),
        C.sum_money("TRANSACTION_VALUE").alias("total"))
    month_end = F.make_timestamp(F.lit(year + month // 12), F.lit(month % 12 + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    on_file = customer_history(spark, folder).where(
        (F.col("valid_from").isNull() | (F.col("valid_from") < month_end))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= month_end)))
    statements = listed.join(on_file.withColumnRenamed("SSN", "CUST_SSN"), "CUST_SSN").select(
        "CUST_SSN", C.mask_ssn("CUST_SSN").alias("SSN_masked"), "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME",
        "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "transaction_count", "total",
        F.transform("items", lambda t: F.struct(*[t[c].alias(c) for c in ITEMS])).alias("transactions"))
    folder = work_dir(spark, "customer_statements")
    statements.write.parquet(folder)
    statements = spark.read.schema(statements.schema).parquet(folder)
    statements.drop("CUST_SSN").write.json(documents_dir or f"{folder}-documents")
    return statements
