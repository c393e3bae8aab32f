"""Hand-built odd rows through curation, formatting, validation and reports.

All names, card numbers, SSNs and addresses below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.functions import columns as C
from cardlake.functions import rules as R
from cardlake.operators import curate, customers as cust, loans as ln
from cardlake.operators import quality as q, transactions as txr
from cardlake.schemas import RAW_BRANCHES, RAW_CUSTOMERS, RAW_LOANS, RAW_TRANSACTIONS


def tx_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def one(spark, expr, schema="a string"):
    return spark.createDataFrame([(None,)], schema).select(expr.alias("v")).first()["v"]


def test_date_key_is_not_checked_against_calendar(spark):
    df = tx_rows(spark, [("4000000000000001", 3, 2, 2018, 1, 1, "Gas", 1.0, 1),
                         ("4000000000000001", 30, 2, 2018, 1, 1, "Gas", 1.0, 2),
                         ("4000000000000001", None, 2, 2018, 1, 1, "Gas", 1.0, 3)])
    keys = [r.TIMEID for r in curate.curate_transactions(df).orderBy("TRANSACTION_ID").collect()]
    assert keys == ["20180203", "20180230", None]


def test_month_of_key(spark):
    assert one(spark, C.month_of_key(F.lit("20180203"))) == "02"
    assert one(spark, C.month_of_key(F.lit("2018"))) == ""


def test_instant_parsing_applies_offset(spark):
    got = one(spark, C.parse_instant(F.lit("2020-03-09T22:15:30.000-04:00")))
    assert got == dt.datetime(2020, 3, 10, 2, 15, 30)
    assert one(spark, C.parse_instant(F.lit("not a time"))) is None


def test_name_case(spark):
    names = ["mcDONALD", "o'neil", "smith-jones", "josé", "van der HOLT"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.v for r in df.select(C.name_case("n").alias("v")).collect()] == \
        ["Mcdonald", "O'neil", "Smith-jones", "José", "Van Der Holt"]


def test_street_address_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Alder Way", "12"), ("Alder Way", None)], "s string, n string")
    assert [r.v for r in df.select(C.build_street_address("s", "n").alias("v")).collect()] == \
        ["Alder Way, 12", None]


def test_phone_formats_are_anchored(spark):
    df = spark.createDataFrame([("5550007919",), ("15550007919",), ("555-000-7919",), (None,)],
                               "p string")
    assert [r.v for r in df.select(C.format_phone("p").alias("v")).collect()] == \
        ["(555)000-7919", "15550007919", "555-000-7919", None]
    local = spark.createDataFrame([(2000037,), (1234567890,), (None,)], "p bigint")
    assert [r.v for r in local.select(C.format_local_phone("p").alias("v")).collect()] == \
        ["(111)200-0037", "1234567890", None]


def test_mask_pads_short_ssns(spark):
    df = spark.createDataFrame([(900000042,), (12345678,)], "s bigint")
    assert [r.v for r in df.select(C.mask_ssn("s").alias("v")).collect()] == \
        ["*****0042", "*****5678"]


def test_branch_zip_default_and_types(spark):
    raw = spark.createDataFrame(
        [(1, "B", "S", "C", "NY", None, "5550007919", "2018-02-06T09:58:30.000-05:00"),
         (2, "B", "S", "C", "NY", 1234, "5550007919", "garbage")], RAW_BRANCHES)
    rows = curate.curate_branches(raw).orderBy("BRANCH_CODE").collect()
    assert [r.BRANCH_ZIP for r in rows] == [99999, 1234]
    assert rows[0].LAST_UPDATED == dt.datetime(2018, 2, 6, 14, 58, 30)
    assert rows[1].LAST_UPDATED is None


def test_customer_zip_and_phone(spark):
    base = (1, "ada", None, "okafor", "4000000000000001", "Alder Way", "1", "Town", "NY", "US",
            None, 2000037, "a@b.com", "2018-01-01T00:00:00.000Z")
    rows = [base[:10] + (z,) + base[11:] for z in ["02101", "x12", None, "99999999999"]]
    got = curate.curate_customers(spark.createDataFrame(rows, RAW_CUSTOMERS)).collect()
    assert [r.CUST_ZIP for r in got] == [2101, None, None, None]
    assert got[0].CUST_PHONE == "(111)200-0037"
    assert got[0].MIDDLE_NAME is None and got[0].FIRST_NAME == "Ada"


def test_cast_by_mapping_gives_null_for_bad_text(spark):
    df = spark.createDataFrame([("x",), ("1.5",), ("4000000000",), ("7",)], "v string")
    got = curate.cast_by_mapping(df, [("v", "i", "int")]).select("i").collect()
    assert [r.i for r in got] == [None, None, None, 7]


def test_transaction_rules(spark):
    rows = [("4000000000000001", 28, 2, 2018, 5, 1, "Gas", 1.0, 1),
            ("400000000000001", 30, 2, 2018, 5, 1, "gas", None, 2),
            ("4000000000000001", 31, 4, 2018, None, None, "Gas ", 1.0, 3),
            ("4000000000000001", 1, 1, 1999, 1000000000, 1, "Bills", 1.0, 4),
            ("4000000000000001", 1, 1, 2023, 5, 1, "Bills", 1.0, 5),
            ("4000000000000001", 2, 1, 2023, 5, 1, "Bills", 1.0, 6)]
    got = q.validate_transactions(tx_rows(spark, rows)).orderBy("TRANSACTION_ID").collect()
    assert [r.reasons for r in got] == [
        [], ["card_format", "bad_date", "unknown_type", "missing_value"],
        ["bad_date", "unknown_type", "bad_ssn", "missing_branch"], ["bad_date", "bad_ssn"],
        [], ["bad_date"]]
    assert [r.valid for r in got] == [True, False, False, False, True, False]
    valid, rejects = q.split_valid(q.validate_transactions(tx_rows(spark, rows)))
    assert valid.count() + rejects.count() == len(rows)


def test_email_rule(spark):
    df = spark.createDataFrame([("a@b.com",), ("a@bcdef",), (" a@b.com",), ("A.B-c@x.co.UK",)],
                               "e string")
    got = [r.v for r in df.select(R.fails("e", R.EMAIL).alias("v")).collect()]
    assert got == [False, True, True, False]


def test_loan_share_rounds_half_even(spark):
    rows = [("LP1", "Male", "Yes", "0", "Graduate", "Yes", 1, "Urban", "low", "Y")] \
        + [("LP2", "Male", "Yes", "0", "Graduate", "Yes", 1, "Urban", "low", "N")] * 15
    got = ln.loan_status_share(spark.createDataFrame(rows, RAW_LOANS)).orderBy("Application_Status").collect()
    assert [(r.Application_Status, r.Percentage) for r in got] == [("N", 93.8), ("Y", 6.2)]


def test_rejection_rate_edges(spark):
    rows = [("LP1", "Male", "Yes", "0", "Graduate", "No", 1, "Urban", "low", "Y")]
    loans = spark.createDataFrame(rows, RAW_LOANS)
    assert ln.loan_rejection_rate(loans).first().rejection_rate == 0.0
    assert ln.loan_rejection_rate(loans, "No", "Female").first().rejection_rate is None


def test_spending_drops_unknown_ssn_and_never_doubles(spark):
    tx = curate.curate_transactions(tx_rows(spark, [
        ("4000000000000001", 1, 1, 2018, 7, 1, "Gas", 10.0, 1),
        ("4000000000000001", 1, 1, 2018, 7, 1, "Gas", 10.0, 1),
        ("4000000000000002", 1, 1, 2018, 8, 1, "Gas", 5.0, 2),
        ("4000000000000003", 1, 1, 2018, None, 1, "Gas", 5.0, 3)]))
    base = (7, "ada", None, "okafor", "4000000000000001", "Alder Way", "1", "Town", "NY", "US",
            "02101", 2000037, "a@b.com")
    customers = curate.curate_customers(spark.createDataFrame(
        [base + ("2018-01-01T00:00:00Z",), base + ("2019-01-01T00:00:00Z",)], RAW_CUSTOMERS))
    got = cust.customer_spending(tx, customers).collect()
    assert [(r.CUST_SSN, r.Spending) for r in got] == [(7, 20.0)]


def test_top_months_pool_years_and_break_ties_on_month(spark):
    tx = curate.curate_transactions(tx_rows(spark, [
        ("4000000000000001", 1, 1, 2018, 7, 1, "Gas", 1.0, 1),
        ("4000000000000001", 1, 1, 2019, 7, 1, "Gas", 1.0, 2),
        ("4000000000000001", 1, 3, 2018, 7, 1, "Gas", 1.0, 3),
        ("4000000000000001", 1, 2, 2018, 7, 1, "Gas", 1.0, 4),
        ("4000000000000001", 1, 4, 2018, 7, 1, "Gas", 1.0, 5)]))
    got = [tuple(r) for r in txr.top_months_by_count(tx).collect()]
    assert got == [("01", 2), ("02", 1), ("03", 1)]


def test_rank_branches_both_directions(spark):
    tx = curate.curate_transactions(tx_rows(spark, [
        ("4000000000000001", 1, 1, 2018, 7, b, "Healthcare", float(v), i)
        for i, (b, v) in enumerate([(1, 5), (2, 9), (3, 1), (4, 9), (99, 100)])]))
    branches = curate.curate_branches(spark.createDataFrame(
        [(b, "B", "S", "C", "NY", 10001, "5550007919", "2018-01-01T00:00:00Z") for b in range(1, 5)],
        RAW_BRANCHES))
    high = [(r.branch_rank, r.BRANCH_CODE) for r in txr.rank_branches_by_type(tx, branches, k=3).collect()]
    low = [(r.branch_rank, r.BRANCH_CODE) for r in
           txr.rank_branches_by_type(tx, branches, k=2, direction="lowest").collect()]
    assert high == [(1, 2), (2, 4), (3, 1)]
    assert low == [(1, 3), (2, 1)]


def test_customer_by_name_needs_two_or_three_words(spark):
    base = (7, "ada", "lee", "okafor", "4000000000000001", "Alder Way", "1", "Town", "NY", "US",
            "02101", 2000037, "a@b.com", "2018-01-01T00:00:00Z")
    customers = curate.curate_customers(spark.createDataFrame([base], RAW_CUSTOMERS))
    assert cust.customer_by_name(customers, "ADA okafor").count() == 1
    assert cust.customer_by_name(customers, "ada LEE okafor").count() == 1
    assert cust.customer_by_name(customers, "ada max okafor").count() == 0
    with pytest.raises(ValueError):
        cust.customer_by_name(customers, "ada")


def test_daily_totals_add_up_to_month_statement(spark, small_dir):
    from cardlake.plans import reports

    tx = reports.curated_transactions(spark, small_dir)
    bills = txr.monthly_statements(tx, 2018, 3)
    card = bills.orderBy(F.col("transaction_count").desc(), "CUST_CC_NO").first()
    daily = txr.monthly_bill(tx, card.CUST_CC_NO, 2018, 3).agg(F.sum("Daily_Total")).first()[0]
    assert round(daily, 2) == card.month_total


def test_rules_take_parameters(spark):
    rows = [("4000000000000001", 1, 1, 2030, 5, 1, "Gas", 1.0, 1)]
    assert q.validate_transactions(tx_rows(spark, rows)).first().reasons == ["bad_date"]
    wide = q.validate_transactions(tx_rows(spark, rows), last_date="2030-12-31").first()
    assert wide.reasons == []
    base = (7, "ada", None, "okafor", "4000000000000001", "Alder Way", "1", "Town", "NY", "US",
            "02101", 2000037, "a@bcdef", "2018-01-01T00:00:00Z")
    customers = spark.createDataFrame([base], RAW_CUSTOMERS)
    assert q.validate_customers(customers).first().reasons == ["email_format"]
    lenient = q.validate_customers(customers, email_pattern=r"^[^@\s]+@[^@\s]+$").first()
    assert lenient.reasons == []


def test_patterns_refuse_a_trailing_newline(spark):
    from cardlake.functions import columns, rules

    # Made-up values; each is valid without the newline at its end.
    values = {rules.CARD_NUMBER: "4210653349028689\n", rules.TWO_LETTERS: "NY\n",
              rules.EMAIL: "a@b.com\n", rules.ISO_INSTANT: "2018-04-21T12:49:02Z\n",
              columns.TEN_DIGITS: "1234567890\n", columns.SEVEN_DIGITS: "1234567\n"}
    rows = spark.createDataFrame([(p, v) for p, v in values.items()], "pattern string, value string")
    found = rows.selectExpr("count_if(value rlike pattern)", "count_if(rtrim('\\n', value) rlike pattern)").first()
    assert tuple(found) == (0, len(values))


def test_partial_instants_give_null(spark):
    from cardlake.functions.columns import parse_instant

    rows = spark.createDataFrame([("2018",), ("10:00",), ("2018-04-21T12:49:02.000-04:00",)], "t string")
    found = [row[0] for row in rows.select(parse_instant("t").isNull()).collect()]
    assert found == [True, True, False]
