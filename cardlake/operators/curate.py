"""Curation: raw feeds into the typed warehouse tables.

Each curation is a single ``select`` of column expressions, so Spark runs it
as one pipelined, code-generated stage with no shuffle, and a report that
reads only some curated columns makes the scan read only their sources.
Curation keeps every row: repeats, nulls and bad values pass through (bad
values become null where a type cannot hold them) and are reported by the
quality checks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import CURATED_LOANS

# Default given to branches whose ZIP is missing.
DEFAULT_BRANCH_ZIP = 99999


def cast_by_mapping(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Apply a declarative (source, target, type) mapping in one projection.

    Each target becomes ``try_cast(source AS type)``: text that does not fit
    the type gives null instead of failing the job.  Columns that are not
    mapped pass through; a target that differs from its source is added and
    the source kept.
    """
    return df.withColumns({target: F.col(source).try_cast(dtype)
                           for source, target, dtype in mapping})


def curate_transactions(raw: DataFrame) -> DataFrame:
    """Rename the card column, build the ``yyyyMMdd`` key, keep seven columns."""
    return raw.select(
        F.col("CREDIT_CARD_NO").cast("string").alias("CUST_CC_NO"),
        C.build_date_key("YEAR", "MONTH", "DAY").alias("TIMEID"),
        F.col("CUST_SSN").try_cast("long").alias("CUST_SSN"),
        F.col("BRANCH_CODE").try_cast("long").alias("BRANCH_CODE"),
        F.col("TRANSACTION_TYPE").cast("string").alias("TRANSACTION_TYPE"),
        F.col("TRANSACTION_VALUE").try_cast("double").alias("TRANSACTION_VALUE"),
        F.col("TRANSACTION_ID").try_cast("long").alias("TRANSACTION_ID"),
    )


def curate_branches(raw: DataFrame, default_zip: int = DEFAULT_BRANCH_ZIP) -> DataFrame:
    """Default missing ZIPs, format ten-digit phones, parse the update time."""
    return raw.select(
        F.col("BRANCH_CODE").try_cast("long").alias("BRANCH_CODE"),
        "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
        F.coalesce(F.col("BRANCH_ZIP").try_cast("int"), F.lit(default_zip)).alias("BRANCH_ZIP"),
        C.format_phone("BRANCH_PHONE").alias("BRANCH_PHONE"),
        C.parse_instant("LAST_UPDATED").alias("LAST_UPDATED"),
    )


def curate_customers(raw: DataFrame) -> DataFrame:
    """Case names, join street and number, format the phone, type ZIP and time."""
    return raw.select(
        F.col("SSN").try_cast("long").alias("SSN"),
        C.name_case("FIRST_NAME").alias("FIRST_NAME"),
        F.lower("MIDDLE_NAME").alias("MIDDLE_NAME"),
        C.name_case("LAST_NAME").alias("LAST_NAME"),
        "CREDIT_CARD_NO",
        C.build_street_address("STREET_NAME", "APT_NO").alias("FULL_STREET_ADDRESS"),
        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY",
        C.digits_to_int("CUST_ZIP").alias("CUST_ZIP"),
        C.format_local_phone("CUST_PHONE").alias("CUST_PHONE"),
        "CUST_EMAIL",
        C.parse_instant("LAST_UPDATED").alias("LAST_UPDATED"),
    )


def curate_loans(raw: DataFrame) -> DataFrame:
    """Keep the loan feed's values; type credit history as a 32-bit integer."""
    return cast_by_mapping(raw, [("Credit_History", "Credit_History", "int")]).select(*CURATED_LOANS.names)
