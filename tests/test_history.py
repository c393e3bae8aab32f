"""Customer history and snapshot history on made-up customers and requests."""

import datetime as dt

from cardlake.operators import updates as U
from cardlake.operators.history import HISTORY_COLUMNS, customer_history
from cardlake.plans import reports, updates
from cardlake.schemas import CURATED_CUSTOMERS, RAW_PROFILE_CHANGES
from cardlake.sources import feeds, snapshots

T0 = dt.datetime(2019, 1, 1)


def customer(ssn, email, updated):
    return (ssn, "Ada", "lee", "Okafor", "4000000000000011", "Alder Way, 1", "Town", "NY", "US", 2101,
            "(111)200-0037", email, updated)


def request(seq, ssn, kind, hours, **fields):
    row = {f.name: None for f in RAW_PROFILE_CHANGES.fields}
    return row | {"CHANGE_SEQ": seq, "SSN": ssn, "CHANGE_KIND": kind, "REQUESTED_AT": T0 + dt.timedelta(hours=hours)} | fields


def test_versions(spark):
    customers = spark.createDataFrame(
        [customer(11, "old@example.com", None), customer(11, "new@example.com", T0), customer(11, "b@example.com", T0),
         customer(22, None, None)], CURATED_CUSTOMERS)
    log = [request(3, 11, "name", 2, FULL_NAME="ADA MAX SMITH"), request(1, 11, "email", 1, EMAIL="c@example.com"),
           request(2, 11, "email", 1, EMAIL="d@example.com"), request(2, 11, "email", 1, EMAIL="d@example.com"),
           request(4, 11, "name", 3, FULL_NAME="ada smith"), request(5, 11, "phone", 4, PHONE=1), request(6, 33, "fax", 1)]
    changes = spark.createDataFrame(log, RAW_PROFILE_CHANGES)
    rows = customer_history(customers, changes).orderBy("SSN", "version").collect()
    hour = lambda n: T0 + dt.timedelta(hours=n)
    assert [(r.SSN, r.version, r.valid_from, r.valid_to) for r in rows] == [
        (11, 1, None, hour(1)), (11, 2, hour(1), hour(2)), (11, 3, hour(2), hour(3)), (11, 4, hour(3), None),
        (22, 1, None, None)]
    assert [r.CUST_EMAIL for r in rows] == ["b@example.com", *["d@example.com"] * 3, None]
    assert [(r.MIDDLE_NAME, r.LAST_NAME) for r in rows[:4]] == [
        ("lee", "Okafor"), ("lee", "Okafor"), ("max", "Smith"), ("max", "Smith")]


def test_last_version_is_the_updated_record(spark, odd_dir):
    # One record per SSN, so that both start from the same one.
    records = {r.SSN: r for r in reports.curated_customers(spark, odd_dir).collect()}
    customers = spark.createDataFrame(list(records.values()), CURATED_CUSTOMERS)
    changes = feeds.profile_changes(spark, odd_dir)
    last = customer_history(customers, changes).where("valid_to is null").select("SSN", *HISTORY_COLUMNS)
    merged = U.apply_customer_changes(customers, changes, T0).select("SSN", *HISTORY_COLUMNS)
    assert sorted(map(str, last.collect())) == sorted(map(str, merged.collect()))


def test_snapshot_history(spark, scratch_dir):
    assert updates.snapshot_history(spark, scratch_dir).collect() == []
    base = spark.createDataFrame([customer(11, "a@example.com", T0)] * 2, CURATED_CUSTOMERS)
    snapshots.write_snapshot(base, f"{scratch_dir}/customers")
    log = [request(1, 11, "email", 1, EMAIL="c@example.com")]
    for n, requests in enumerate([log, []]):
        updates.merge_changes(snapshots.read_current(spark, f"{scratch_dir}/customers"),
                              spark.createDataFrame(requests, RAW_PROFILE_CHANGES), dt.datetime(2020, 1 + n, 1), scratch_dir)
    # A write that never commits is not listed.
    base.write.parquet(f"{scratch_dir}/customers/snapshots/unfinished")
    rows = updates.snapshot_history(spark, scratch_dir).orderBy("snapshot_no").collect()
    assert [(r.snapshot_no, r.as_of, r.stamped_rows) for r in rows] == [
        (0, None, 0), (1, dt.datetime(2020, 1, 1), 2), (2, dt.datetime(2020, 2, 1), 0)]
    assert rows[0].committed_at <= rows[1].committed_at <= rows[2].committed_at
