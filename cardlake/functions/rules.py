"""Field rules of the bank's feeds as boolean column expressions.

Each ``*_rules`` function returns an ordered list of ``(code, broken)`` pairs,
where ``broken`` is a Column that is true when the row breaks the rule.  Every
expression is null-safe: a null input is decided, never left unknown, so that
a rule cannot silently pass a row.  ``reasons`` turns such a list into the
array of broken rule codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import TRANSACTION_TYPES
from ._util import as_col, ColumnOrName

CARD_NUMBER = r"^[0-9]{16}\z"
TWO_LETTERS = r"^[A-Za-z]{2}\z"
# local@domain: local of letters, digits, dot, underscore or hyphen; the
# domain holds a dot and ends in two or more letters.
EMAIL = r"^[A-Za-z0-9._-]+@[^@\s]*\.[^@\s]*[A-Za-z]{2}\z"
# An ISO-8601 instant: date, time, optional fraction and an offset or Z.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
               r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")
FULL_NAME = r"^\s*[A-Za-z]+(\s+[A-Za-z]+){1,2}\s*\z"
STREET_WORDS = r"^[A-Za-z]+( [A-Za-z]+)*\z"
ONE_WORD = r"^[A-Za-z]+\z"
COUNTRY_START = r"^[A-Za-z]{3}"

# Earliest and latest transaction dates the card system accepts.
FIRST_TRANSACTION_DATE = "2000-01-01"
LAST_TRANSACTION_DATE = "2023-01-01"

# Domains of the categorical loan-application columns.
LOAN_DOMAINS = {
    "Gender": ["Male", "Female"],
    "Married": ["Yes", "No"],
    "Dependents": ["0", "1", "2", "3+"],
    "Education": ["Graduate", "Not Graduate"],
    "Self_Employed": ["Yes", "No"],
    "Property_Area": ["Rural", "Semiurban", "Urban"],
    "Income": ["low", "medium", "high"],
    "Application_Status": ["Y", "N"],
}
CHANGE_KINDS = ["name", "card", "address", "phone", "email"]


def fails(c: ColumnOrName, pattern: str) -> Column:
    """True when the text is null or does not match the pattern."""
    col = as_col(c).cast("string")
    return F.coalesce(~col.rlike(pattern), F.lit(True))


def outside(c: ColumnOrName, low: int, high: int) -> Column:
    """True when the number is null or outside ``[low, high]``."""
    return F.coalesce(~as_col(c).between(low, high), F.lit(True))


def not_in(c: ColumnOrName, values: list) -> Column:
    """True when the value is null or not one of ``values`` (exact match)."""
    return F.coalesce(~as_col(c).isin(values), F.lit(True))


def reasons(rules: list[tuple[str, Column]], sort: bool = False) -> Column:
    """The codes of the broken rules, in rule order (or sorted), no repeats."""
    arr = F.array_compact(F.array(*[F.when(broken, F.lit(code)) for code, broken in rules]))
    arr = F.array_distinct(arr)
    return F.array_sort(arr) if sort else arr


def is_calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName,
                     first: str = FIRST_TRANSACTION_DATE,
                     last: str = LAST_TRANSACTION_DATE) -> Column:
    """True when the parts form a real date within ``[first, last]``.

    Pure integer arithmetic (days in the month with the Gregorian leap rule,
    then a ``yyyymmdd`` range test), so no date object is built per row.
    """
    # Parts outside their ranges become null first, so the arithmetic below
    # never sees a value that could overflow.
    y = F.when(as_col(year).between(1, 9999), as_col(year))
    m = F.when(as_col(month).between(1, 12), as_col(month))
    d = F.when(as_col(day).between(1, 31), as_col(day))
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_month = (F.when(m == 2, F.when(leap, 29).otherwise(28))
                     .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    stamp = y * 10000 + m * 100 + d
    low, high = int(first.replace("-", "")), int(last.replace("-", ""))
    return F.coalesce((d <= days_in_month) & stamp.between(low, high), F.lit(False))


def transaction_rules(first_date: str = FIRST_TRANSACTION_DATE,
                      last_date: str = LAST_TRANSACTION_DATE) -> list[tuple[str, Column]]:
    """Rules of the transaction feed; the accepted date range is a parameter."""
    return [
        ("card_format", fails("CREDIT_CARD_NO", CARD_NUMBER)),
        ("bad_date", ~is_calendar_date("YEAR", "MONTH", "DAY", first_date, last_date)),
        ("unknown_type", not_in("TRANSACTION_TYPE", TRANSACTION_TYPES)),
        ("bad_ssn", outside("CUST_SSN", 1, 999999999)),
        ("missing_value", F.col("TRANSACTION_VALUE").isNull()),
        ("missing_branch", F.col("BRANCH_CODE").isNull()),
    ]


def instant_fails(c: ColumnOrName) -> Column:
    """True unless the text is an ISO-8601 instant with an offset that parses."""
    return fails(c, ISO_INSTANT) | F.try_to_timestamp(as_col(c)).isNull()


def customer_rules(email_pattern: str = EMAIL) -> list[tuple[str, Column]]:
    """Rules of the customer feed; the email pattern is a parameter."""
    zip_text = F.col("CUST_ZIP").cast("string")
    return [
        ("bad_ssn", outside("SSN", 1, 999999999)),
        ("missing_name", fails("FIRST_NAME", r"\S") | fails("LAST_NAME", r"\S")),
        ("card_format", fails("CREDIT_CARD_NO", CARD_NUMBER)),
        ("state_format", fails("CUST_STATE", TWO_LETTERS)),
        ("zip_format", fails(zip_text, r"^[0-9]+\z")
         | outside(zip_text.try_cast("long"), 1000, 99999)),
        ("phone_format", fails("CUST_PHONE", r"^([0-9]{7}|[0-9]{10})\z")),
        ("email_format", fails("CUST_EMAIL", email_pattern)),
        ("bad_time", instant_fails("LAST_UPDATED")),
    ]


def branch_rules() -> list[tuple[str, Column]]:
    return [
        ("zip_missing", F.col("BRANCH_ZIP").isNull()),
        ("zip_range", F.col("BRANCH_ZIP").isNotNull() & ~F.col("BRANCH_ZIP").between(1000, 99999)),
        ("phone_format", fails("BRANCH_PHONE", r"^[0-9]{10}\z")),
        ("state_format", fails("BRANCH_STATE", TWO_LETTERS)),
        ("bad_time", instant_fails("LAST_UPDATED")),
    ]


def loan_rules() -> list[tuple[str, Column]]:
    rules = [("Application_ID", fails("Application_ID", r"^LP[0-9]+\z"))]
    for name in ["Gender", "Married", "Dependents", "Education", "Self_Employed"]:
        rules.append((name, not_in(name, LOAN_DOMAINS[name])))
    rules.append(("Credit_History", not_in("Credit_History", [0, 1])))
    for name in ["Property_Area", "Income", "Application_Status"]:
        rules.append((name, not_in(name, LOAN_DOMAINS[name])))
    return rules


def change_kind(c: ColumnOrName = "CHANGE_KIND") -> Column:
    """The kind of a change request, trimmed and lower-cased."""
    return F.lower(F.trim(as_col(c)))


def change_rules(kind: Column, known_customer: Column,
                 email_pattern: str = EMAIL) -> list[tuple[str, Column]]:
    """Rules of a change request; only the fields of its own kind are checked."""
    address_bad = (fails("STREET_NAME", STREET_WORDS) | fails("CITY", ONE_WORD)
                   | fails("STATE", TWO_LETTERS) | fails("COUNTRY", COUNTRY_START)
                   | F.col("STREET_NUMBER").isNull() | F.col("ZIP").isNull())
    return [
        ("unknown_kind", not_in(kind, CHANGE_KINDS)),
        ("unknown_customer", ~F.coalesce(known_customer, F.lit(False))),
        ("name_format", (kind == "name") & fails("FULL_NAME", FULL_NAME)),
        ("card_format", (kind == "card") & fails("CREDIT_CARD_NO", CARD_NUMBER)),
        ("address_format", (kind == "address") & address_bad),
        ("phone_format", (kind == "phone") & outside("PHONE", 1000000000, 9999999999)),
        ("email_format", (kind == "email") & fails("EMAIL", email_pattern)),
    ]
