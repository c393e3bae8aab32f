"""Customer update jobs: validate the change log, merge it, report outcomes.

``merge_changes`` is the bulk update: it validates the change requests, sets
aside invalid ones and those for unknown SSNs, merges the rest into the
customer table and writes the result as a new snapshot of the table
(``sources.snapshots``), never over the snapshot it reads.  When the table is
published in a catalog database, its entry then moves to the new snapshot, so
reports and look-ups on the published table show the new values.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import updates as U
from ..operators.history import customer_history as history_of
from ..schemas import CURATED_CUSTOMERS, TABLE_NAMES
from ..session import work_dir
from ..sources import catalog, feeds, snapshots
from .reports import curated_customers
from .warehouse import DEFAULT_DATABASE

log = logging.getLogger(__name__)


def default_as_of(changes: DataFrame) -> dt.datetime:
    """The latest request time in the log: a reproducible stamp for a batch."""
    value = changes.agg(F.max("REQUESTED_AT")).first()[0]
    return value or dt.datetime(1970, 1, 1)


@dataclass
class UpdateResult:
    snapshot: DataFrame
    stamped_rows: int
    rejected: DataFrame
    unknown: DataFrame
    table_dir: str


def merge_changes(base: DataFrame, changes: DataFrame, as_of, table_dir: str,
                  database: str | None = None) -> UpdateResult:
    """Merge a change log into the curated customer table ``base``.

    Rejected requests (with reasons) and unknown SSNs are written beside the
    table; the commit record holds the number of stamped rows and ``as_of``.
    With ``database``, the published customer table moves to the new snapshot.
    """
    spark = base.sparkSession
    # The checked request log is small next to the customer table and is
    # used three times (rejects, stamp count, merge): keep it in memory.
    checked = U.check_requests(changes, base).persist()
    rejected = snapshots.write_snapshot(checked.where(~F.col("valid")), f"{table_dir}/rejected_requests")
    unknown = snapshots.write_snapshot(U.unknown_change_keys(changes, base), f"{table_dir}/unknown_customers")

    valid = checked.where("valid")
    stamped = base.join(valid.select("SSN").distinct(), "SSN", "left_semi").count()
    merged = U.merge_winners(base, U.slot_winners(valid), as_of)
    commit = snapshots.write_snapshot(merged, f"{table_dir}/customers",
                                      meta={"stamped_rows": stamped, "as_of": str(as_of)})
    checked.unpersist()
    log.info("customer update stamped %d rows; snapshot %s", stamped, commit["path"])
    if database is not None:
        catalog.register_table(spark, database, TABLE_NAMES["customers"], commit["path"], CURATED_CUSTOMERS)
    return UpdateResult(snapshots.read_commit(spark, commit), stamped, snapshots.read_commit(spark, rejected),
                        snapshots.read_commit(spark, unknown), table_dir)


def update_customers(spark: SparkSession, folder: str, as_of=None, table_dir: str | None = None,
                     database: str | None = None) -> UpdateResult:
    """Merge the feed folder's change log into the customer table.

    The base table is the current snapshot under ``table_dir`` if there is
    one, else the curated customer feed.
    """
    table_dir = table_dir or work_dir(spark, "customer_updates")
    changes = feeds.profile_changes(spark, folder)
    if snapshots.current_commit(spark, f"{table_dir}/customers") is not None:
        base = snapshots.read_current(spark, f"{table_dir}/customers")
    else:
        base = curated_customers(spark, folder)
    return merge_changes(base, changes, as_of or default_as_of(changes), table_dir, database)


def update_published_customers(spark: SparkSession, changes: DataFrame, database: str, as_of=None,
                               table_dir: str | None = None) -> UpdateResult:
    """Merge a change log into the published customer table, in place for its readers."""
    base = catalog.read_table(spark, database, TABLE_NAMES["customers"])
    return merge_changes(base, changes, as_of or default_as_of(changes),
                         table_dir or work_dir(spark, "customer_updates"), database)


def apply_customer_changes(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The customer table after the bulk update, as published in ``database``."""
    catalog.ensure_database(spark, database, f"{work_dir(spark, 'catalog')}/{database}.db")
    return update_customers(spark, folder, database=database).snapshot


def snapshot_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed snapshots of a customer table, oldest first.

    Columns: snapshot_no (from 0), committed_at, as_of (null for a snapshot
    that no update made) and stamped_rows.  A write that stopped before its
    commit has no row.
    """
    schema = "snapshot_no int, committed_at timestamp, as_of timestamp, stamped_rows bigint"
    log_rows = snapshots.commits(spark, f"{table_dir}/customers")
    if log_rows is None:
        return spark.createDataFrame([], schema)
    meta = F.from_json("meta", "as_of timestamp, stamped_rows bigint")
    # One row per commit, so the numbering is a small window.
    order = Window.orderBy("committed_at_us", "run_id")
    return log_rows.select(
        (F.row_number().over(order) - 1).cast("int").alias("snapshot_no"),
        F.timestamp_micros("committed_at_us").alias("committed_at"), meta["as_of"].alias("as_of"),
        F.coalesce(meta["stamped_rows"], F.lit(0)).cast("bigint").alias("stamped_rows"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's record, with the period in which it held."""
    return history_of(curated_customers(spark, folder), feeds.profile_changes(spark, folder))


def change_requests_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of all change requests, counted per kind."""
    return U.change_requests_by_kind(feeds.profile_changes(spark, folder), feeds.customers(spark, folder))


def validate_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return U.validate_customer_changes(feeds.profile_changes(spark, folder),
                                       feeds.customers(spark, folder))


def unknown_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    return U.unknown_change_keys(feeds.profile_changes(spark, folder),
                                 feeds.customers(spark, folder))


def change_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return U.change_request_outcomes(feeds.profile_changes(spark, folder),
                                     feeds.customers(spark, folder))


class CustomerNotFound(LookupError):
    """The SSN of an interactive update has no customer row."""


def update_one_customer(spark: SparkSession, folder: str, ssn: int, request: dict, as_of,
                        table_dir: str | None = None) -> tuple[DataFrame, int]:
    """Apply one request to one SSN and persist the table as a new snapshot.

    Returns the SSN's rows after the update and the number of rows stamped.
    Raises ``CustomerNotFound`` for an unknown SSN (nothing is written) and
    ``ValueError`` for a request that breaks its kind's rule.
    """
    table_dir = table_dir or work_dir(spark, "customer_record_update")
    if snapshots.current_commit(spark, f"{table_dir}/customers") is not None:
        base = snapshots.read_current(spark, f"{table_dir}/customers")
    else:
        base = curated_customers(spark, folder)
    stamped = base.where(F.col("SSN") == F.lit(int(ssn))).count()
    if stamped == 0:
        raise CustomerNotFound(f"no customer with SSN {masked(ssn)}")
    updated = U.customer_record_update(base, ssn, request, as_of)
    commit = snapshots.write_snapshot(updated, f"{table_dir}/customers",
                                      meta={"stamped_rows": stamped, "ssn": masked(ssn), "as_of": str(as_of)})
    log.info("updated SSN %s: %d rows stamped", masked(ssn), stamped)
    rows = snapshots.read_commit(spark, commit).where(F.col("SSN") == F.lit(int(ssn)))
    return rows, stamped


def masked(ssn: int) -> str:
    """An SSN as logs and records may show it: only its last four digits."""
    return "*****" + f"{int(ssn):09d}"[-4:]


def customer_record_update(spark: SparkSession, folder: str, ssn: int, request: dict, as_of) -> DataFrame:
    """One change applied to one customer, as the update screen does: the SSN's rows after it.

    An unknown SSN gives no rows and writes nothing.
    """
    try:
        return update_one_customer(spark, folder, ssn, request, as_of)[0]
    except CustomerNotFound:
        log.warning("SSN %s not found; nothing changed", masked(ssn))
        return curated_customers(spark, folder).where(F.lit(False))
