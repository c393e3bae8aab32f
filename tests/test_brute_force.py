"""Column rules against plain-Python versions over many edge values."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cardlake.functions import columns as C
from cardlake.functions import rules as R


def python_is_valid(y, m, d):
    if y is None or m is None or d is None:
        return False
    try:
        day = dt.date(y, m, d)
    except (ValueError, OverflowError, TypeError):
        return False
    return dt.date(2000, 1, 1) <= day <= dt.date(2023, 1, 1)


def python_key(y, m, d):
    if y is None or m is None or d is None:
        return None
    return str(y) + str(m).rjust(2, "0")[:2] + str(d).rjust(2, "0")[:2]  # lpad cuts to 2


def test_calendar_rule_and_date_key_match_python(spark):
    rnd = random.Random(7)
    huge = 2 ** 62
    years = [None, -1, 0, 1, 1900, 1999, 2000, 2004, 2020, 2022, 2023, 2024, 9999, 10000, huge]
    months = [None, -1, 0, 1, 2, 4, 12, 13, 123, huge]
    days = [None, -1, 0, 1, 28, 29, 30, 31, 32, 123, huge]
    rows = [(y, m, d) for y in years for m in months for d in days]
    rows += [(rnd.randint(1995, 2025), rnd.randint(0, 13), rnd.randint(0, 32)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "y bigint, m bigint, d bigint")
    got = df.select("y", "m", "d", R.is_calendar_date("y", "m", "d").alias("ok"),
                    C.build_date_key("y", "m", "d").alias("key")).collect()
    for r in got:
        assert r.ok == python_is_valid(r.y, r.m, r.d), (r.y, r.m, r.d)
        assert r.key == python_key(r.y, r.m, r.d), (r.y, r.m, r.d)


def test_money_cents_match_decimal_sums(spark):
    from decimal import Decimal

    rnd = random.Random(11)
    values = [round(rnd.uniform(-5000, 5000), 2) for _ in range(5000)] + [0.1, 0.2, 78.9, 1e-2, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(C.sum_money("v")).first()[0]
    want = float(sum(Decimal(str(v)) for v in values if v is not None))
    assert got == want


def test_scan_filters_never_drop_a_matching_row(spark):
    rnd = random.Random(3)
    odd_years = [None, -2018, 0, 2, 20, 201, 2018, 2019, 20180, 201803, 2018031, 20180399, 999]
    months = [None, -3, 0, 1, 3, 10, 12, 30, 31, 120, 123]
    days = [None, 0, 1, 3, 12, 31, 123]
    rows = [(y, m, d) for y in odd_years for m in months for d in days]
    rows += [(rnd.randint(2016, 2020), rnd.randint(0, 13), rnd.randint(0, 32)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "YEAR bigint, MONTH bigint, DAY bigint").withColumn(
        "k", C.build_date_key("YEAR", "MONTH", "DAY"))
    for year, month in [(2018, 3), (2018, 12), (2019, 1), (2020, 10)]:
        prefix = f"{year:04d}{month:02d}"
        missed = df.where(F.col("k").startswith(prefix) & ~F.coalesce(
            C.month_scan_filter(year, month), F.lit(False)))
        assert missed.count() == 0, (year, month, missed.collect()[:3])
        assert df.where(F.col("k").startswith(prefix)).count() > 0
    for start, end in [("20180101", "20181231"), ("20171215", "20190105"), ("20190101", "20180101")]:
        inside = F.col("k").between(start, end)
        missed = df.where(inside & ~F.coalesce(C.key_range_scan_filter(start, end), F.lit(False)))
        assert missed.count() == 0, (start, end, missed.collect()[:3])
