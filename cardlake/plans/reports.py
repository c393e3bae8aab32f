"""Report jobs: read a folder of raw feeds, curate what is needed, report.

Each job takes the session and the feed folder (plus the report's own
parameters with the bank's usual defaults) and returns a lazy DataFrame.
Curation is a projection, so reading raw feeds and curating them costs the
same scan as reading a curated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import key_range_scan_filter, month_scan_filter
from ..operators import curate
from ..operators import customers as cust
from ..operators import loans as ln
from ..operators import quality as q
from ..operators import transactions as txr
from ..operators.profile import profile_tables
from ..operators.segments import segment_customers
from ..schemas import FEEDS
from ..sources import feeds

# Parameters a report uses when none are given.
DEFAULT_STATE = "NY"
DEFAULT_TYPE = "Grocery"


def curated_transactions(spark: SparkSession, folder: str, scan_filter=None) -> DataFrame:
    """Curated transactions; ``scan_filter`` is applied to the raw columns
    first, where the Parquet reader can use it to skip row groups."""
    raw = feeds.transactions(spark, folder)
    return curate.curate_transactions(raw if scan_filter is None else raw.where(scan_filter))


def transactions_of_month(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    """Curated transactions read with a pushable month filter on the raw parts."""
    return curated_transactions(spark, folder, month_scan_filter(year, month))


def curated_branches(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_branches(feeds.branches(spark, folder))


def curated_customers(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_customers(feeds.customers(spark, folder))


def curated_loans(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_loans(feeds.loans(spark, folder))


# Curation

def curate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return curated_transactions(spark, folder)


def curate_branches(spark: SparkSession, folder: str) -> DataFrame:
    return curated_branches(spark, folder)


def curate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return curated_customers(spark, folder)


def curate_loans(spark: SparkSession, folder: str) -> DataFrame:
    return curated_loans(spark, folder)


# Transaction reports

def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return txr.count_by_type(curated_transactions(spark, folder))


def totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return txr.totals_by_type(curated_transactions(spark, folder))


def totals_for_type(spark: SparkSession, folder: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return txr.totals_for_type(curated_transactions(spark, folder), transaction_type)


def totals_by_branch_state(spark: SparkSession, folder: str) -> DataFrame:
    return txr.totals_by_branch_state(curated_transactions(spark, folder),
                                      curated_branches(spark, folder))


def totals_for_branch_state(spark: SparkSession, folder: str, state: str = DEFAULT_STATE) -> DataFrame:
    return txr.totals_for_branch_state(curated_transactions(spark, folder),
                                       curated_branches(spark, folder), state)


def branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return txr.branch_totals(curated_transactions(spark, folder), curated_branches(spark, folder))


def branch_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return txr.branch_monthly_totals(curated_transactions(spark, folder), curated_branches(spark, folder))


def monthly_totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return txr.monthly_totals_by_type(curated_transactions(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return txr.daily_totals(curated_transactions(spark, folder))


def customer_monthly_spending(spark: SparkSession, folder: str) -> DataFrame:
    return txr.customer_monthly_spending(curated_transactions(spark, folder))


def spending_by_customer_and_type(spark: SparkSession, folder: str) -> DataFrame:
    return txr.spending_by_customer_and_type(curated_transactions(spark, folder))


def top_months_by_count(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return txr.top_months_by_count(curated_transactions(spark, folder), k)


def top_months_by_value(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return txr.top_months_by_value(curated_transactions(spark, folder), k)


def rank_branches_by_type(spark: SparkSession, folder: str, transaction_type: str = "Healthcare",
                          k: int = 5, direction: str = "highest") -> DataFrame:
    return txr.rank_branches_by_type(curated_transactions(spark, folder),
                                     curated_branches(spark, folder), transaction_type, k, direction)


def top_branches_each_type(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return txr.top_branches_each_type(curated_transactions(spark, folder),
                                      curated_branches(spark, folder), k)


def approx_distinct_cards_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return txr.approx_distinct_cards_by_state(curated_transactions(spark, folder),
                                              curated_branches(spark, folder))


def approx_value_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return txr.approx_value_quantiles_by_type(curated_transactions(spark, folder))


def monthly_bill(spark: SparkSession, folder: str, card: str, year: int, month: int) -> DataFrame:
    return txr.monthly_bill(transactions_of_month(spark, folder, year, month), card, year, month)


def monthly_statements(spark: SparkSession, folder: str, year: int = 2018, month: int = 3) -> DataFrame:
    return txr.monthly_statements(transactions_of_month(spark, folder, year, month), year, month)


def transactions_between_dates(spark: SparkSession, folder: str, ssn: int, start: str, end: str) -> DataFrame:
    tx = curated_transactions(spark, folder, key_range_scan_filter(start, end))
    return txr.transactions_between_dates(tx, ssn, start, end)


# Customer reports

def customers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customers_per_state(feeds.customers(spark, folder))


def top_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    return cust.top_customer_state(feeds.customers(spark, folder))


def customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_spending(curated_transactions(spark, folder), curated_customers(spark, folder))


def top_spenders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return cust.top_spenders(curated_transactions(spark, folder), curated_customers(spark, folder), k)


def customer_state_spending(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_state_spending(curated_transactions(spark, folder),
                                        curated_customers(spark, folder))


def transactions_by_zip_month(spark: SparkSession, folder: str, zip_code: int, year: int,
                              month: int) -> DataFrame:
    return cust.transactions_by_zip_month(transactions_of_month(spark, folder, year, month),
                                          curated_customers(spark, folder), zip_code, year, month)


def masked_customer_extract(spark: SparkSession, folder: str) -> DataFrame:
    return cust.masked_customer_extract(curated_customers(spark, folder))


def customer_by_name(spark: SparkSession, folder: str, full_name: str) -> DataFrame:
    return cust.customer_by_name(curated_customers(spark, folder), full_name)


def customer_by_ssn(spark: SparkSession, folder: str, ssn) -> DataFrame:
    return cust.customer_by_ssn(curated_customers(spark, folder), ssn)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cust.inactive_customers(feeds.customers(spark, folder), curated_transactions(spark, folder))


def stale_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cust.stale_card_transactions(curated_transactions(spark, folder),
                                        feeds.customers(spark, folder))


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cust.enriched_transactions(curated_transactions(spark, folder),
                                      curated_branches(spark, folder), curated_customers(spark, folder))


# Loans

def loan_counts_by_employment(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_counts_by_employment(curated_loans(spark, folder))


def loan_counts_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_counts_by_demographic(curated_loans(spark, folder))


def loan_status_share(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_status_share(curated_loans(spark, folder))


def loan_share_labels(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_share_labels(curated_loans(spark, folder))


def loan_rejection_rate(spark: SparkSession, folder: str, married: str = "Yes",
                        gender: str = "Male") -> DataFrame:
    return ln.loan_rejection_rate(curated_loans(spark, folder), married, gender)


def loan_rejection_rates_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_rejection_rates_by_segment(curated_loans(spark, folder))


def loan_approval_by_credit_history(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_approval_by_credit_history(curated_loans(spark, folder))


def loan_approval_by_area_income(spark: SparkSession, folder: str) -> DataFrame:
    return ln.loan_approval_by_area_income(curated_loans(spark, folder))


# Quality

def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return q.validate_transactions(feeds.transactions(spark, folder))


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return q.validate_customers(feeds.customers(spark, folder))


def validate_branches(spark: SparkSession, folder: str) -> DataFrame:
    return q.validate_branches(feeds.branches(spark, folder))


def validate_loans(spark: SparkSession, folder: str) -> DataFrame:
    return q.validate_loans(feeds.loans(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return q.reject_summary({
        "transactions": validate_transactions(spark, folder),
        "customers": validate_customers(spark, folder),
        "branches": validate_branches(spark, folder),
        "loans": validate_loans(spark, folder),
    })


def unmatched_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.unmatched_transaction_keys(feeds.transactions(spark, folder),
                                        feeds.customers(spark, folder), feeds.branches(spark, folder))


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_transaction_ids(feeds.transactions(spark, folder))


def duplicate_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_customer_keys(feeds.customers(spark, folder))


def duplicate_loan_applications(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_loan_applications(feeds.loans(spark, folder))


def profile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank and distinct values, lengths and ranges of every feed column."""
    return profile_tables({stem: feeds.read_feed(spark, folder, feed) for feed, (stem, _) in FEEDS.items()})


def customer_segments(spark: SparkSession, folder: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers grouped by what they spend their money on."""
    return segment_customers(curated_transactions(spark, folder), feeds.customers(spark, folder), k, seed)[0]


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return q.table_shape({stem: feeds.read_feed_as_stored(spark, folder, feed)
                          for feed, stem in [("transactions", "card_transactions"),
                                             ("branches", "bank_branches"),
                                             ("customers", "card_customers"),
                                             ("loans", "loan_applications"),
                                             ("profile_changes", "profile_changes")]})


def loan_approval_model(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Held-out loan applications scored by a model trained on the rest."""
    from ..operators.loan_model import loan_approval_model as fit_and_score

    return fit_and_score(curated_loans(spark, folder), seed)
