"""Loan-application analysis: counts, shares and approval or rejection rates.

Rates are computed in one aggregation with conditional counts, so a ratio
costs one scan instead of one per count, and segments are grouping keys
instead of a loop of filtered queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C

APPROVED = "Y"
REJECTED = "N"


def _status_is(value: str) -> Column:
    return F.coalesce(F.col("Application_Status") == value, F.lit(False))


def loan_counts_by_employment(loans: DataFrame) -> DataFrame:
    """Applications per (Self_Employed, Application_Status), nulls as values."""
    return loans.groupBy("Self_Employed", "Application_Status").agg(
        F.count(F.lit(1)).alias("application_count"))


def loan_counts_by_demographic(loans: DataFrame) -> DataFrame:
    """Applications per (Married, Gender, Application_Status), nulls as values."""
    return loans.groupBy("Married", "Gender", "Application_Status").agg(
        F.count(F.lit(1)).alias("application_count"))


def loan_status_share(loans: DataFrame) -> DataFrame:
    """Each status's share (percent, one place, ties to even) of its
    Self_Employed group; only ``Yes`` and ``No`` groups take part.

    The group total is a window over the already aggregated counts, a few
    rows, instead of a second pass over the applications.
    """
    counts = loan_counts_by_employment(loans.where(F.col("Self_Employed").isin("Yes", "No")))
    group_total = F.sum("application_count").over(Window.partitionBy("Self_Employed"))
    return counts.withColumn(
        "Percentage", F.bround(F.col("application_count") * 100.0 / group_total, 1))


def _rates(grouped) -> DataFrame:
    approved = F.count_if(_status_is(APPROVED))
    rejected = F.count_if(_status_is(REJECTED))
    return grouped.agg(approved.alias("approved"), rejected.alias("rejected"))


def loan_rejection_rates_by_segment(loans: DataFrame) -> DataFrame:
    """Rejected / (approved + rejected) for every (Married, Gender) pair."""
    counts = _rates(loans.groupBy("Married", "Gender"))
    return counts.withColumn("rejection_rate", F.try_divide(
        F.col("rejected").cast("double"), F.col("approved") + F.col("rejected")))


def loan_rejection_rate(loans: DataFrame, married: str = "Yes", gender: str = "Male") -> DataFrame:
    """Rejection rate of one segment, by default married men; always one row."""
    segment = loans.where((F.col("Married") == F.lit(married)) & (F.col("Gender") == F.lit(gender)))
    counts = _rates(segment.groupBy())
    return counts.select(
        F.lit(married).alias("Married"), F.lit(gender).alias("Gender"), "approved", "rejected",
        F.try_divide(F.col("rejected").cast("double"),
                     F.col("approved") + F.col("rejected")).alias("rejection_rate"))


def _approval(loans: DataFrame, keys: list[str]) -> DataFrame:
    decided = F.count_if(_status_is(APPROVED) | _status_is(REJECTED))
    return (loans.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(_status_is(APPROVED)).alias("approved"), decided.alias("_decided"))
            .withColumn("approval_rate",
                        F.try_divide(F.col("approved").cast("double"), F.col("_decided")))
            .drop("_decided"))


def loan_approval_by_credit_history(loans: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate per credit history value."""
    return _approval(loans.withColumn("Credit_History", F.col("Credit_History").cast("long")),
                     ["Credit_History"])


def loan_approval_by_area_income(loans: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate per (Property_Area, Income)."""
    return _approval(loans, ["Property_Area", "Income"])


def loan_share_labels(loans: DataFrame) -> DataFrame:
    """``loan_status_share`` with readable group names and whole-percent labels, as charts show them."""
    return loan_status_share(loans).select(
        C.recode("Self_Employed", {"Yes": "True", "No": "False"}).alias("Self_Employed"), "Application_Status",
        "application_count", "Percentage", C.percent_label("Percentage").alias("label"))
