"""Properties of the bulk customer merge on a made-up change log.

Customers, SSNs, names, cards and addresses here are made up for the tests.
"""

import datetime as dt

import pytest

from cardlake.operators import curate
from cardlake.operators import updates as U
from cardlake.schemas import CUSTOMER_COLUMNS, RAW_CUSTOMERS, RAW_PROFILE_CHANGES

AS_OF = dt.datetime(2020, 1, 1)
T0 = dt.datetime(2019, 1, 1)


def customers(spark):
    rows = [(11, "ada", "lee", "okafor", "4000000000000011", "Alder Way", "1", "Town", "NY",
             "United States", "02101", 2000037, "ada@example.com", "2018-01-01T00:00:00Z"),
            (11, "ada", "lee", "okafor", "4000000000000011", "Alder Way", "1", "Town", "NY",
             "United States", "02101", 2000037, "ada@example.com", "2018-01-01T00:00:00Z"),
            (22, "boris", None, "petrov", "4000000000000022", "Birch Row", "2", "Town", "CA",
             "United States", "90001", 2000038, "boris@example.com", "2018-01-01T00:00:00Z")]
    return curate.curate_customers(spark.createDataFrame(rows, RAW_CUSTOMERS))


def request(seq, ssn, kind, hours, **fields):
    row = {f.name: None for f in RAW_PROFILE_CHANGES.fields}
    row.update(CHANGE_SEQ=seq, SSN=ssn, CHANGE_KIND=kind, REQUESTED_AT=T0 + dt.timedelta(hours=hours))
    row.update(fields)
    return row


LOG = [
    request(1, 11, "name", 1, FULL_NAME="ADA MAX OKAFOR"),
    request(2, 11, "phone", 2, PHONE=2125550100),
    request(3, 11, "name", 3, FULL_NAME="ada smith"),
    request(4, 11, "email", 5, EMAIL="new@example.com"),
    request(5, 11, "email", 4, EMAIL="late@example.com"),  # late: earlier time, higher seq
    request(6, 22, "ADDRESS", 1, STREET_NAME="oak lane", STREET_NUMBER=9, CITY="springfield",
            STATE="il", COUNTRY="united states", ZIP=62701),
    request(7, 22, "card", 2, CREDIT_CARD_NO="400000000000002"),  # 15 digits: invalid
    request(8, 99, "email", 1, EMAIL="ghost@example.com"),  # unknown customer
    request(9, 22, "fax", 1),
]


def log_df(spark, rows):
    return spark.createDataFrame(rows, RAW_PROFILE_CHANGES)


def by_ssn(df):
    return {r.SSN: r for r in df.collect()}


def test_per_column_latest_wins(spark):
    out = by_ssn(U.apply_customer_changes(customers(spark), log_df(spark, LOG), AS_OF))
    ada, boris = out[11], out[22]
    assert (ada.FIRST_NAME, ada.MIDDLE_NAME, ada.LAST_NAME) == ("Ada", "max", "Smith")
    assert ada.CUST_PHONE == "(212)555-0100"
    assert ada.CUST_EMAIL == "new@example.com"
    assert ada.LAST_UPDATED == AS_OF
    assert boris.FULL_STREET_ADDRESS == "Oak Lane, 9"
    assert (boris.CUST_CITY, boris.CUST_STATE, boris.CUST_COUNTRY, boris.CUST_ZIP) == \
        ("Springfield", "IL", "United States", 62701)
    assert boris.CREDIT_CARD_NO == "4000000000000022"


def test_row_count_kept_and_all_rows_of_ssn_stamped(spark):
    out = U.apply_customer_changes(customers(spark), log_df(spark, LOG), AS_OF)
    assert out.count() == 3
    assert out.where(out.SSN == 11).where(out.LAST_UPDATED == AS_OF).count() == 2
    assert U.stamped_rows(customers(spark), log_df(spark, LOG)).count() == 3


def test_replays_and_reruns_change_nothing(spark):
    once = U.apply_customer_changes(customers(spark), log_df(spark, LOG), AS_OF)
    replayed = U.apply_customer_changes(customers(spark), log_df(spark, LOG + LOG[:3]), AS_OF)
    rerun = U.apply_customer_changes(once, log_df(spark, LOG), AS_OF)
    key = sorted
    assert key(map(tuple, once.collect())) == key(map(tuple, replayed.collect()))
    assert key(map(tuple, once.collect())) == key(map(tuple, rerun.collect()))


def test_bulk_equals_one_by_one(spark):
    valid = [r for r in LOG if r["SSN"] in (11, 22) and r["CHANGE_SEQ"] not in (7, 9)]
    table = customers(spark)
    for r in sorted(valid, key=lambda r: (r["REQUESTED_AT"], r["CHANGE_SEQ"])):
        table = U.apply_customer_changes(table, log_df(spark, [r]), AS_OF)
        table = spark.createDataFrame(table.collect(), table.schema)
    bulk = U.apply_customer_changes(customers(spark), log_df(spark, LOG), AS_OF)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, bulk.collect()))


def test_outcomes(spark):
    got = {r.CHANGE_SEQ: r.outcome for r in
           U.change_request_outcomes(log_df(spark, LOG + LOG[:1]), customers(spark)).collect()}
    assert got == {1: "applied", 2: "applied", 3: "applied", 4: "applied", 5: "superseded",
                   6: "applied", 7: "invalid", 8: "unknown_customer", 9: "invalid"}


def test_validation_reasons_and_unknown_keys(spark):
    checked = {r.CHANGE_SEQ: r for r in
               U.validate_customer_changes(log_df(spark, LOG), customers(spark)).collect()}
    assert checked[7].reasons == ["card_format"]
    assert checked[8].reasons == ["unknown_customer"]
    assert checked[9].reasons == ["unknown_kind"]
    assert checked[6].kind == "address" and checked[6].valid
    unknown = U.unknown_change_keys(log_df(spark, LOG), customers(spark)).collect()
    assert [(r.SSN, r.requests) for r in unknown] == [(99, 1)]


def test_record_update(spark):
    base = customers(spark)
    out = U.customer_record_update(base, 22, {"CHANGE_KIND": "email", "EMAIL": "b@example.org"}, AS_OF)
    rows = by_ssn(out)
    assert rows[22].CUST_EMAIL == "b@example.org" and rows[22].LAST_UPDATED == AS_OF
    assert rows[11].CUST_EMAIL == "ada@example.com"
    with pytest.raises(ValueError):
        U.customer_record_update(base, 22, {"CHANGE_KIND": "phone", "PHONE": 123}, AS_OF)
    unchanged = U.customer_record_update(base, 12345, {"CHANGE_KIND": "email",
                                                       "EMAIL": "x@example.org"}, AS_OF)
    assert sorted(map(tuple, unchanged.select(*CUSTOMER_COLUMNS).collect())) == \
        sorted(map(tuple, base.collect()))
