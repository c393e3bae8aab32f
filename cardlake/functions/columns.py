"""Column expressions used by the curation, report and update jobs.

Every function returns a native ``Column`` so that Spark compiles it into
whole-stage code; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import ISO_INSTANT
from ._util import as_col, ColumnOrName

TEN_DIGITS = r"^[0-9]{10}\z"
SEVEN_DIGITS = r"^[0-9]{7}\z"
# Area code given to seven-digit local customer numbers.
LOCAL_AREA_CODE = "111"


def build_date_key(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """``yyyyMMdd`` text from three integer parts; null when any part is null.

    The key is not checked against the calendar: 2018, 4, 31 gives 20180431.
    """
    return F.concat(as_col(year).cast("string"),
                    F.lpad(as_col(month).cast("string"), 2, "0"),
                    F.lpad(as_col(day).cast("string"), 2, "0"))


def month_of_key(timeid: ColumnOrName) -> Column:
    """The two month characters (5 and 6) of a ``yyyyMMdd`` key."""
    return F.substring(as_col(timeid), 5, 2)


def month_key(timeid: ColumnOrName) -> Column:
    """The ``yyyyMM`` prefix of a date key."""
    return F.substring(as_col(timeid), 1, 6)


def parse_instant(text: ColumnOrName) -> Column:
    """ISO-8601 text with an offset as a timestamp instant; null if unparseable."""
    c = as_col(text)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def name_case(name: ColumnOrName) -> Column:
    """Capitalise each space-separated word and lower-case the rest of it."""
    return F.initcap(as_col(name))


def build_street_address(street: ColumnOrName, number: ColumnOrName) -> Column:
    """``street, number``; null when either part is null."""
    return F.concat(as_col(street), F.lit(", "), as_col(number).cast("string"))


def format_phone(phone: ColumnOrName) -> Column:
    """Exactly ten ASCII digits become ``(XXX)XXX-XXXX``; other values are kept."""
    c = as_col(phone).cast("string")
    return F.when(c.rlike(TEN_DIGITS),
                  F.regexp_replace(c, r"^([0-9]{3})([0-9]{3})([0-9]{4})\z", "($1)$2-$3")
                  ).otherwise(c)


def format_local_phone(phone: ColumnOrName, area_code: str = LOCAL_AREA_CODE) -> Column:
    """Exactly seven digits become ``(area)XXX-XXXX``; other values stay as digits."""
    c = as_col(phone).cast("string")
    return F.when(c.rlike(SEVEN_DIGITS),
                  F.regexp_replace(c, r"^([0-9]{3})([0-9]{4})\z", f"({area_code})$1-$2")
                  ).otherwise(c)


def digits_to_int(text: ColumnOrName) -> Column:
    """All-digit text as a 32-bit integer (leading zeros lost); anything else null."""
    c = as_col(text).cast("string")
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def mask_ssn(ssn: ColumnOrName) -> Column:
    """Five asterisks then the last four digits of the nine-digit, zero-padded SSN."""
    padded = F.lpad(as_col(ssn).cast("string"), 9, "0")
    return F.concat(F.lit("*****"), F.substring(padded, -4, 4))


def money_cents(value: ColumnOrName) -> Column:
    """A two-decimal amount as whole cents.

    Sums of cents are exact and independent of the order Spark adds partial
    results in, unlike sums of doubles; dividing by 100 once at the end gives
    the total already rounded to two places.  ``value * 100`` lies within a
    rounding error of a whole number, so ``rint`` (nearest integer, a plain
    machine operation) recovers it; ``round`` would go through a decimal
    object for every row.
    """
    return F.rint(as_col(value) * 100).cast("long")


def sum_money(value: ColumnOrName) -> Column:
    """Exact sum of a two-decimal amount, as a double; null if all are null."""
    return F.sum(money_cents(value)) / F.lit(100.0)


def words(text: ColumnOrName) -> Column:
    """The white-space separated words of a text, without empty strings."""
    stripped = F.regexp_replace(as_col(text), r"^\s+|\s+$", "")
    return F.split(stripped, r"\s+")


def parse_full_name(full_name: ColumnOrName) -> dict[str, Column]:
    """Split two or three words into first, middle and last name, cased.

    The first and last words are capitalised as the customer table stores
    them and a middle word is lower-cased; with two words the middle is null.
    Names of any other length give nulls; validation rejects them.
    """
    w = words(full_name)
    n = F.size(w)
    ok = n.between(2, 3)
    return {
        "FIRST_NAME": F.when(ok, name_case(F.element_at(w, 1))),
        "MIDDLE_NAME": F.when(n == 3, F.lower(F.element_at(w, 2))),
        "LAST_NAME": F.when(ok, name_case(F.element_at(w, -1))),
    }


def title_words(text: ColumnOrName) -> Column:
    """Capitalise every word (street, city and country of an address)."""
    return F.initcap(as_col(text))


def recode(column: ColumnOrName, mapping: dict[str, str]) -> Column:
    """Relabel values by a small fixed mapping; other values are kept."""
    c = as_col(column)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def percent_label(value: ColumnOrName) -> Column:
    """A percentage as a whole number followed by ``%`` (6.2 gives ``6%``)."""
    return F.format_string("%2.0f%%", F.bround(as_col(value), 0))


def month_scan_filter(year: int, month: int, year_col: str = "YEAR",
                      month_col: str = "MONTH") -> Column:
    """A filter on the raw date parts that every row whose ``yyyyMMdd`` key
    starts with ``yyyyMM`` passes, written so Parquet can apply it.

    The key is built from YEAR, MONTH and DAY, so a prefix test on it cannot
    use file statistics.  This predicate can: rows with a four-digit YEAR
    must have this year and this month (or a month of three or more digits,
    whose first two digits could form it); rows whose YEAR has another
    length keep passing, so the exact key filter applied after it still
    decides every row.
    """
    if not 1000 <= int(year) <= 9999:
        return F.lit(True)
    prefix = f"{int(year):04d}{int(month):02d}"
    other_lengths = [int(prefix[:k]) for k in (1, 2, 3, 5, 6)]
    y, m = F.col(year_col), F.col(month_col)
    return (((y == int(year)) & ((m == int(month)) | (m >= 100)))
            | y.isin(other_lengths) | (y >= 1_000_000))


def key_range_scan_filter(start: str, end: str, year_col: str = "YEAR") -> Column:
    """A filter on the raw YEAR that every row whose ``yyyyMMdd`` key lies
    from ``start`` to ``end`` (compared as text) passes; Parquet can apply it.

    Four-digit years must lie between the two keys' years; years of any
    other length pass and are decided by the exact key filter.
    """
    s, e = str(start), str(end)
    if not (s[:4].isdigit() and e[:4].isdigit()) or s[0] == "0" or e[0] == "0":
        return F.lit(True)
    y = F.col(year_col)
    return y.between(int(s[:4]), int(e[:4])) | (y < 1000) | (y > 9999)
