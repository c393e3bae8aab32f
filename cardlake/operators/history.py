"""Customer history: every version of a record and the period in which it held.

The customer table keeps only the latest values.  The history replays the
valid change requests in the order they were made.  Each customer column
carries the value of the latest request so far that sets it, which is a
running "last non-null" over the customer's requests; the record they started
from is the first row of that order, so it needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CUSTOMER_COLUMNS
from .updates import SLOTS, check_requests, new_values, slot_is_set

HISTORY_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in ("SSN", "LAST_UPDATED")]


def starting_records(customers: DataFrame) -> DataFrame:
    """One row per SSN: its latest record, ties going to the row that sorts first."""
    updated = F.unix_micros("LAST_UPDATED")
    order = F.struct(updated.isNull().alias("undated"), (-updated).alias("age"),
                     *[F.col(c) for c in HISTORY_COLUMNS])
    return customers.groupBy("SSN").agg(F.min(order).alias("first")).select(
        "SSN", F.struct(*[F.col(f"first.{c}") for c in HISTORY_COLUMNS]).alias("start"))


def requests_by_time(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Per SSN and request time, the values that the valid requests of that time set.

    Of several requests at one time, the one with the highest number decides.
    """
    values = new_values()
    slots = [F.max_by(F.struct(*[values[c].alias(c) for c in cols]), F.when(slot_is_set(slot), F.col("CHANGE_SEQ")))
             .alias(slot) for slot, cols in SLOTS.items()]
    return check_requests(changes, customers).where("valid").groupBy("SSN", "REQUESTED_AT").agg(*slots)


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer's record, with ``valid_from`` and ``valid_to``.

    ``customers`` is the curated customer table and ``changes`` the raw change
    log.  Version 1 is the starting record and has no ``valid_from``; every
    time at which the customer made valid requests opens the next version.
    """
    rows = starting_records(customers).unionByName(
        requests_by_time(changes, customers).withColumnRenamed("REQUESTED_AT", "valid_from"),
        allowMissingColumns=True)
    order = Window.partitionBy("SSN").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = {name: F.last(name, ignorenulls=True).over(so_far) for name in ["start", *SLOTS]}
    versions = rows.select(
        "SSN", F.row_number().over(order).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *[c.alias(name) for name, c in latest.items()])
    slot_of = {c: slot for slot, cols in SLOTS.items() for c in cols}
    return versions.select("SSN", "version", "valid_from", "valid_to", *[
        F.when(F.col(slot_of[c]).isNotNull(), F.col(f"{slot_of[c]}.{c}")).otherwise(F.col(f"start.{c}")).alias(c)
        for c in HISTORY_COLUMNS])
