"""Transaction reports: totals by type, branch, state, day, month and card.

All reports take the curated transaction table.  Money is summed as whole
cents (``sum_money``), which is exact, fast and independent of the order in
which partial sums arrive, so a total is already rounded to two places.
Every grouping is a hash aggregate that Spark combines on each partition
before the shuffle, so a card or branch that carries a large share of the
rows costs no more than any other key after the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import TRANSACTION_TYPES
from .dimensions import branch_states


def count_by_type(tx: DataFrame) -> DataFrame:
    """How often each transaction type value occurs, as delivered."""
    return tx.groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("transaction_count"))


def totals_by_type(tx: DataFrame) -> DataFrame:
    """Number and value of transactions for every type value at once."""
    return tx.groupBy("TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("Number_of_Transactions"),
        C.sum_money("TRANSACTION_VALUE").alias("Total_USD"))


def totals_for_type(tx: DataFrame, transaction_type: str) -> DataFrame:
    """Number (non-null ids) and value of one exact type; no row if absent."""
    return (tx.where(F.col("TRANSACTION_TYPE") == F.lit(transaction_type))
            .groupBy("TRANSACTION_TYPE")
            .agg(F.count("TRANSACTION_ID").alias("Number_of_Transactions"),
                 C.sum_money("TRANSACTION_VALUE").alias("Total_USD")))


def with_branch_state(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions of known branches with ``BRANCH_STATE`` attached.

    The branch table is small and bounded; Spark broadcasts it (its size is
    checked against the broadcast threshold), so the transactions are not
    shuffled for this join.
    """
    return tx.join(branch_states(branches), "BRANCH_CODE", "inner")


def totals_by_branch_state(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Number and value of transactions for the branches of every state."""
    return (with_branch_state(tx, branches).groupBy("BRANCH_STATE")
            .agg(F.count(F.lit(1)).alias("Number_of_Transactions"),
                 C.sum_money("TRANSACTION_VALUE").alias("Total_USD")))


def totals_for_branch_state(tx: DataFrame, branches: DataFrame, state: str) -> DataFrame:
    """Number (non-null ids) and value of transactions at one state's branches."""
    in_state = branch_states(branches).where(F.col("BRANCH_STATE") == F.lit(state.upper()))
    return (tx.join(in_state, "BRANCH_CODE", "inner")
            .groupBy("BRANCH_STATE")
            .agg(F.count("TRANSACTION_ID").alias("Number_of_Transactions"),
                 C.sum_money("TRANSACTION_VALUE").alias("Total_USD")))


def branch_totals(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Number and value of transactions per known branch, with its state.

    Transactions are aggregated per code first, so the join sees one row per
    branch instead of every transaction.
    """
    per_code = tx.groupBy("BRANCH_CODE").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(C.money_cents("TRANSACTION_VALUE")).alias("_cents"))
    return (per_code.join(branch_states(branches), "BRANCH_CODE", "inner")
            .select("BRANCH_CODE", "BRANCH_STATE", "transaction_count",
                    (F.col("_cents") / 100.0).alias("total_value")))


def branch_monthly_totals(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Number and value per known branch and ``yyyyMM`` month, with its state.

    Transactions are aggregated per (branch, month) before the small branch
    table is attached, so the join sees one row per branch and month.
    """
    per_month = (tx.where(F.col("TIMEID").isNotNull())
                 .groupBy("BRANCH_CODE", C.month_key("TIMEID").alias("month_key"))
                 .agg(F.count(F.lit(1)).alias("transaction_count"),
                      F.sum(C.money_cents("TRANSACTION_VALUE")).alias("_cents")))
    return (per_month.join(branch_states(branches), "BRANCH_CODE", "inner")
            .select("BRANCH_CODE", "BRANCH_STATE", "month_key", "transaction_count",
                    (F.col("_cents") / 100.0).alias("total_value")))


def monthly_totals_by_type(tx: DataFrame) -> DataFrame:
    """Number and value per (yyyyMM, type value), years kept apart."""
    return (tx.where(F.col("TIMEID").isNotNull())
            .groupBy(C.month_key("TIMEID").alias("month_key"), "TRANSACTION_TYPE")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 C.sum_money("TRANSACTION_VALUE").alias("total_value")))


def daily_totals(tx: DataFrame) -> DataFrame:
    """Number and value of all transactions per date key."""
    return (tx.where(F.col("TIMEID").isNotNull()).groupBy("TIMEID")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 C.sum_money("TRANSACTION_VALUE").alias("total_value")))


def customer_monthly_spending(tx: DataFrame) -> DataFrame:
    """Each SSN's number and value of transactions per yyyyMM, all cards."""
    return (tx.where(F.col("CUST_SSN").isNotNull() & F.col("TIMEID").isNotNull())
            .groupBy("CUST_SSN", C.month_key("TIMEID").alias("month_key"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 C.sum_money("TRANSACTION_VALUE").alias("total_value")))


def spending_by_customer_and_type(tx: DataFrame) -> DataFrame:
    """Each SSN's number and value of transactions per type value."""
    return (tx.where(F.col("CUST_SSN").isNotNull())
            .groupBy("CUST_SSN", "TRANSACTION_TYPE")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 C.sum_money("TRANSACTION_VALUE").alias("total_value")))


def _top_months(tx: DataFrame, measure, name: str, k: int) -> DataFrame:
    per_month = (tx.where(F.col("TIMEID").isNotNull())
                 .groupBy(C.month_of_key("TIMEID").alias("Month"))
                 .agg(measure.alias(name)))
    return per_month.orderBy(F.col(name).desc_nulls_last(), F.col("Month").asc()).limit(k)


def top_months_by_count(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k calendar months (years pooled) with the most transaction ids."""
    return _top_months(tx, F.count("TRANSACTION_ID"), "transaction_count", k)


def top_months_by_value(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k calendar months (years pooled) with the highest value."""
    return _top_months(tx, C.sum_money("TRANSACTION_VALUE"), "total_value", k)


def _branch_type_totals(tx: DataFrame, branches: DataFrame, types: list[str]) -> DataFrame:
    known = branches.select("BRANCH_CODE")
    return (tx.where(F.col("TRANSACTION_TYPE").isin(types))
            .groupBy("TRANSACTION_TYPE", "BRANCH_CODE")
            .agg(F.sum(C.money_cents("TRANSACTION_VALUE")).alias("_cents"))
            .join(known, "BRANCH_CODE", "left_semi"))


def rank_branches_by_type(tx: DataFrame, branches: DataFrame, transaction_type: str = "Healthcare",
                          k: int = 5, direction: str = "highest") -> DataFrame:
    """The k branches with the highest (or lowest) total of one type.

    ``direction='lowest'`` sorts ascending and returns the k smallest
    totals instead.
    """
    if direction not in ("highest", "lowest"):
        raise ValueError("direction must be 'highest' or 'lowest'")
    totals = _branch_type_totals(tx, branches, [transaction_type])
    value = F.col("_cents")
    order = value.desc_nulls_last() if direction == "highest" else value.asc_nulls_last()
    top = totals.orderBy(order, F.col("BRANCH_CODE").asc()).limit(k)
    # The k rows are ranked in a single small partition.
    rank = F.row_number().over(Window.orderBy(order, F.col("BRANCH_CODE").asc()))
    return top.select(rank.alias("branch_rank"), "BRANCH_CODE",
                      (value / 100.0).alias("total_value"))


def top_branches_each_type(tx: DataFrame, branches: DataFrame, k: int = 5,
                           types: list[str] | None = None) -> DataFrame:
    """For every type, the k branches with the highest total of that type."""
    totals = _branch_type_totals(tx, branches, types or TRANSACTION_TYPES)
    w = Window.partitionBy("TRANSACTION_TYPE").orderBy(
        F.col("_cents").desc_nulls_last(), F.col("BRANCH_CODE").asc())
    return (totals.withColumn("branch_rank", F.row_number().over(w))
            .where(F.col("branch_rank") <= k)
            .select("TRANSACTION_TYPE", "branch_rank", "BRANCH_CODE",
                    (F.col("_cents") / 100.0).alias("total_value")))


def approx_distinct_cards_by_state(tx: DataFrame, branches: DataFrame,
                                   relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct card numbers used at each state's branches (HLL++)."""
    return (with_branch_state(tx, branches).groupBy("BRANCH_STATE")
            .agg(F.approx_count_distinct("CUST_CC_NO", relative_error)
                 .cast("double").alias("distinct_cards")))


def approx_value_quantiles_by_type(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value per type value.

    ``percentile_approx`` returns observed values with a rank error of about
    ``1 / accuracy`` of the group size, using bounded memory per group.
    """
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], accuracy)
    return (tx.where(F.col("TRANSACTION_VALUE").isNotNull())
            .groupBy("TRANSACTION_TYPE").agg(q.alias("_q"))
            .select("TRANSACTION_TYPE", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def in_month(tx: DataFrame, year: int, month: int) -> DataFrame:
    """Rows whose date key starts with ``yyyyMM``.

    ``startswith`` reaches a Parquet scan as a pushed ``StringStartsWith``
    filter; on a table written by ``write_transactions_by_month`` a filter on
    its ``month_key`` column prunes whole partitions as well.
    """
    prefix = f"{int(year):04d}{int(month):02d}"
    return tx.where(F.col("TIMEID").startswith(prefix))


def monthly_bill(tx: DataFrame, card: str, year: int, month: int) -> DataFrame:
    """One card's spending on each day of a month; days without spending omitted."""
    return (in_month(tx, year, month).where(F.col("CUST_CC_NO") == F.lit(card))
            .groupBy("CUST_CC_NO", "TIMEID")
            .agg(C.sum_money("TRANSACTION_VALUE").alias("Daily_Total")))


def monthly_statements(tx: DataFrame, year: int, month: int) -> DataFrame:
    """Every card's count, spending days and total for one month."""
    return (in_month(tx, year, month).groupBy("CUST_CC_NO")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("TIMEID").alias("spending_days"),
                 C.sum_money("TRANSACTION_VALUE").alias("month_total")))


def transactions_between_dates(tx: DataFrame, ssn: int, start: str, end: str) -> DataFrame:
    """One SSN's transactions with ``start <= TIMEID <= end`` (as text), newest first."""
    return (tx.where((F.col("CUST_SSN") == F.lit(int(ssn)))
                     & F.col("TIMEID").between(F.lit(str(start)), F.lit(str(end))))
            .select("CUST_CC_NO", "TIMEID", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
                    "TRANSACTION_ID")
            .orderBy(F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc_nulls_last()))
