"""Customer reports: lookups, spending, home states and card checks.

Transactions are aggregated per SSN (or per SSN and card) before they meet
the customer table, so a customer who holds a large share of all
transactions adds one row to the join, not millions, and the join moves
rows in proportion to customers rather than transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import CUSTOMER_COLUMNS
from .dimensions import latest_customer
from .joins import skew_split_join


def customers_per_state(customers: DataFrame) -> DataFrame:
    """Distinct SSNs per state value, largest first."""
    return (customers.groupBy(F.col("CUST_STATE").alias("state"))
            .agg(F.count_distinct("SSN").alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("state").asc_nulls_last()))


def top_customer_state(customers: DataFrame) -> DataFrame:
    """The non-null state with the most distinct SSNs; ties to the first state."""
    return (customers.where(F.col("CUST_STATE").isNotNull())
            .groupBy(F.col("CUST_STATE").alias("state"))
            .agg(F.count_distinct("SSN").alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("state").asc()).limit(1))


def _spending_per_ssn(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN")
            .agg(F.sum(C.money_cents("TRANSACTION_VALUE")).alias("_cents")))


def _customer_spending_cents(tx: DataFrame, customers: DataFrame) -> DataFrame:
    names = latest_customer(customers, ["FIRST_NAME", "LAST_NAME"])
    return (_spending_per_ssn(tx)
            .join(names.withColumnRenamed("SSN", "CUST_SSN"), "CUST_SSN", "inner"))


def customer_spending(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spending of each known SSN with transactions, largest first.

    ``customers`` is the curated customer table; names come from each SSN's
    latest row, so repeated customer rows never multiply a total.
    """
    return (_customer_spending_cents(tx, customers)
            .orderBy(F.col("_cents").desc_nulls_last(), F.col("CUST_SSN").asc())
            .select("CUST_SSN", "FIRST_NAME", "LAST_NAME",
                    (F.col("_cents") / 100.0).alias("Spending")))


def top_spenders(tx: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest spending, ranked 1 to k."""
    order = [F.col("_cents").desc_nulls_last(), F.col("CUST_SSN").asc()]
    top = _customer_spending_cents(tx, customers).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("spending_rank"),
                      "CUST_SSN", "FIRST_NAME", "LAST_NAME",
                      (F.col("_cents") / 100.0).alias("Spending"))


def customer_state_spending(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transaction number and value by the customer's home state.

    The home state is the state of the SSN's latest row; null is a state of
    its own.
    """
    home = latest_customer(customers, ["CUST_STATE"]).withColumnRenamed("SSN", "CUST_SSN")
    per_ssn = (tx.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(C.money_cents("TRANSACTION_VALUE")).alias("_cents")))
    return (per_ssn.join(home, "CUST_SSN", "inner").groupBy("CUST_STATE")
            .agg(F.sum("_n").alias("transaction_count"),
                 (F.sum("_cents") / 100.0).alias("total_value")))


def transactions_by_zip_month(tx: DataFrame, customers: DataFrame, zip_code: int,
                              year: int, month: int) -> DataFrame:
    """One month's transactions by customers living in a ZIP, newest day first.

    The SSNs living in the ZIP form a small set that Spark broadcasts into
    a semi-join once its measured size is under the broadcast threshold; a
    customer with several rows in that ZIP never multiplies a transaction.
    """
    prefix = f"{int(year):04d}{int(month):02d}"
    residents = (customers.where(F.col("CUST_ZIP") == F.lit(int(zip_code)))
                 .select(F.col("SSN").alias("CUST_SSN")).distinct())
    return (tx.where(F.col("TIMEID").startswith(prefix))
            .join(residents, "CUST_SSN", "left_semi")
            .select("TRANSACTION_TYPE", "TRANSACTION_VALUE", "TRANSACTION_ID", "TIMEID",
                    F.lit(int(zip_code)).cast("int").alias("CUST_ZIP"))
            .orderBy(F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc_nulls_last()))


def masked_customer_extract(customers: DataFrame) -> DataFrame:
    """The curated customer table with ``SSN`` replaced by ``SSN_masked``."""
    return customers.select(C.mask_ssn("SSN").alias("SSN_masked"),
                            *[c for c in CUSTOMER_COLUMNS if c != "SSN"])


def customer_by_name(customers: DataFrame, full_name: str) -> DataFrame:
    """Customers matching a two- or three-word name, any case, SSN masked."""
    parts = full_name.split()
    if len(parts) not in (2, 3):
        raise ValueError("a full name has two or three words")
    first, last = parts[0], parts[-1]
    cond = ((F.col("FIRST_NAME") == C.name_case(F.lit(first)))
            & (F.col("LAST_NAME") == C.name_case(F.lit(last))))
    if len(parts) == 3:
        cond = cond & (F.col("MIDDLE_NAME") == F.lower(F.lit(parts[1])))
    return masked_customer_extract(customers.where(cond))


def customer_by_ssn(customers: DataFrame, ssn) -> DataFrame:
    """Every curated row with an SSN, given as an integer or nine-digit text."""
    text = str(ssn).strip()
    if not text.isdigit() or not 1 <= int(text) <= 999_999_999:
        raise ValueError("an SSN is an integer from 1 to 999999999")
    return customers.where(F.col("SSN") == F.lit(int(text)))


def inactive_customers(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """SSNs of the customer table with no transaction, with their row count."""
    active = tx.select(F.col("CUST_SSN").alias("SSN")).where(F.col("SSN").isNotNull()).distinct()
    return (customers.groupBy("SSN").agg(F.count(F.lit(1)).alias("customer_rows"))
            .join(active, "SSN", "left_anti"))


def stale_card_transactions(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions of known customers made with a card not on their file.

    Transactions are first reduced to one row per (SSN, card), then checked
    against the customer's cards with a semi- and an anti-join.
    """
    per_card = (tx.where(F.col("CUST_SSN").isNotNull())
                .groupBy("CUST_SSN", F.col("CUST_CC_NO").alias("CREDIT_CARD_NO"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     C.sum_money("TRANSACTION_VALUE").alias("total_value")))
    known = customers.select(F.col("SSN").alias("CUST_SSN")).distinct()
    on_file = customers.select(F.col("SSN").alias("CUST_SSN"), "CREDIT_CARD_NO").distinct()
    return (per_card.join(known, "CUST_SSN", "left_semi")
            .join(on_file, ["CUST_SSN", "CREDIT_CARD_NO"], "left_anti"))


def enriched_transactions(tx: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Each curated transaction with its branch state and the customer's home
    state and ZIP (from the SSN's latest row).

    The customer side grows with the data, so it is joined with
    ``skew_split_join``: the rows of a card holder who carries a large share
    of all transactions are joined against a broadcast of that holder's
    single customer row, the rest by an ordinary join.  The small branch
    table is then broadcast by Spark.
    """
    home = latest_customer(customers, ["CUST_STATE", "CUST_ZIP"]).withColumnRenamed("SSN", "CUST_SSN")
    with_home = skew_split_join(tx, home, "CUST_SSN", "left")
    joined = with_home.join(branches.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE", "left")
    return joined.select("CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
                         "TRANSACTION_VALUE", "TRANSACTION_ID", "BRANCH_STATE", "CUST_STATE",
                         "CUST_ZIP")
