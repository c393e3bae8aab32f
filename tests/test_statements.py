"""Monthly statements: every trusted transaction once, addresses as on file, SSNs masked in documents."""

import itertools
import json

from pyspark.sql import functions as F

from cardlake.operators.dashboards import DIMENSIONS, branch_overlap, dashboard_totals, unusual_transactions
from cardlake.plans import statements
from cardlake.plans.trusted import set_aside, trusted_transactions, write_trusted_transactions
from cardlake.sources import snapshots


def test_statements(spark, odd_dir, scratch_dir):
    trusted = trusted_transactions(spark, odd_dir, f"{scratch_dir}/trusted")
    key = trusted.groupBy(F.substring("TIMEID", 1, 6).alias("m")).count().orderBy(F.desc("count")).first().m
    found = statements.customer_statements(spark, odd_dir, int(key[:4]), int(key[4:]), f"{scratch_dir}/documents")
    rows = found.collect()
    listed = sorted((r.CUST_SSN, t.TRANSACTION_ID) for r in rows for t in r.transactions)
    expected = trusted.where(F.col("TIMEID").startswith(key)).select("CUST_SSN", "TRANSACTION_ID").collect()
    assert listed == sorted(map(tuple, expected)) and listed
    for r in rows:
        assert r.transaction_count == len(r.transactions)
        assert [(t.TIMEID, t.TRANSACTION_ID) for t in r.transactions] == sorted((t.TIMEID, t.TRANSACTION_ID) for t in r.transactions)
    documents = [json.loads(line.value) for line in spark.read.text(f"{scratch_dir}/documents").collect()]
    assert len(documents) == len(rows)
    assert all("CUST_SSN" not in d and d["SSN_masked"].startswith("*****") for d in documents)
    assert statements.customer_statements(spark, odd_dir, 1990, 12).count() == 0


def test_every_row_is_trusted_or_has_reasons(spark, odd_dir, scratch_dir):
    trusted = trusted_transactions(spark, odd_dir, scratch_dir).count()
    aside = set_aside(spark, scratch_dir)
    assert aside.where(F.size("reasons") == 0).count() == 0
    read = spark.read.parquet(f"{odd_dir}/card_transactions.parquet").count()
    assert trusted + aside.count() <= read


def test_trusted_rows_are_counted_while_they_are_written(spark, odd_dir, scratch_dir, monkeypatch):
    given = []
    write = snapshots.write_snapshot
    monkeypatch.setattr(snapshots, "write_snapshot", lambda *a, **b: given.append(b["row_count"]) or write(*a, **b))
    write_trusted_transactions(spark, odd_dir, scratch_dir)
    assert given[0]() == snapshots.current_commit(spark, scratch_dir).row_count
    assert given[0]() == snapshots.read_current(spark, scratch_dir).count()


def test_screening_does_not_shuffle_all_transactions_again(spark, scratch_dir):
    day = F.date_format(F.date_add(F.lit("2018-01-01").cast("date"), (F.col("id") % 100).cast("int")), "yyyyMMdd")
    value = F.when(F.col("id").isin(1050, 19_999), 500.25).otherwise(10.5)
    spark.range(20_000).select(
        F.col("id").alias("TRANSACTION_ID"), F.lit("4000000000000000").alias("CUST_CC_NO"), day.alias("TIMEID"),
        F.expr("id div 100").alias("CUST_SSN"), F.lit(1).alias("BRANCH_CODE"), F.lit("Gas").alias("TRANSACTION_TYPE"),
        value.alias("TRANSACTION_VALUE")).write.parquet(f"{scratch_dir}/trusted")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        found = unusual_transactions(spark.read.parquet(f"{scratch_dir}/trusted"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.select("TRANSACTION_ID", "past_count", "past_mean").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, rows)) == [(1050, 50, 10.5), (19_999, 90, 10.5)]
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_branches_that_share_customers_are_counted_once_and_given_both_ways(spark):
    # Visits made up for this test: repeats, no customer, no branch, an unknown customer and an unknown branch.
    visits = [(1, 10), (1, 20), (1, 20), (1, 30), (2, 20), (2, 10), (3, 10), (4, 40), (None, 10), (None, 20), (1, None),
              (9, 10), (9, 20), (1, 99), (3, 99)]
    tx = spark.createDataFrame(visits, "CUST_SSN long, BRANCH_CODE long")
    customers = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (5,), (None,)], "SSN long")
    branches = spark.createDataFrame([(10,), (20,), (30,), (40,), (50,)], "BRANCH_CODE long")
    found = branch_overlap(tx, customers, branches)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(codes" in plan
    assert sorted(map(tuple, found.collect())) == [
        (10, 20, 3, 2, 2 / 3), (10, 30, 3, 1, 1 / 3), (20, 10, 2, 2, 1.0), (20, 30, 2, 1, 0.5), (30, 10, 1, 1, 1.0),
        (30, 20, 1, 1, 1.0)]
    assert branch_overlap(tx.where("false"), customers, branches).count() == 0


def test_dashboard_totals_count_each_customer_once_per_choice(spark):
    # Rows made up for this test: customer, branch, type, day and value; some have no type, date or known customer.
    made_up = [(1, 10, "Gas", "20180101", 1.5), (1, 10, "Gas", "20180131", 2.25), (1, 20, "Gas", "20180201", 3.0),
               (1, 30, "Bills", "20180201", 4.0), (2, 10, "Gas", "20180102", 5.0), (2, 30, None, "20180102", 6.0),
               (2, 30, None, None, 7.0), (3, 20, "Bills", "20180301", 8.0), (3, 20, "Bills", "20180301", 8.0),
               (3, 40, "Gas", "20180301", 9.0), (None, 10, "Gas", "20180101", 10.0), (8, 10, "Gas", "20180101", 11.0),
               (1, 99, "Gas", "20180101", 12.0)]
    homes, places = {1: "NY", 2: "NY", 3: None}, {10: "NY", 20: "CA", 30: "NY", 40: None}
    tx = spark.createDataFrame(made_up, "CUST_SSN long, BRANCH_CODE long, TRANSACTION_TYPE string, TIMEID string, "
                                        "TRANSACTION_VALUE double")
    customers = spark.createDataFrame([*homes.items(), (1, "NY")], "SSN long, CUST_STATE string") \
        .withColumn("LAST_UPDATED", F.lit(None).cast("timestamp"))
    branches = spark.createDataFrame([*places.items()], "BRANCH_CODE long, BRANCH_STATE string")
    expected = {}
    for ssn, branch, kind, day, value in made_up:
        if ssn in homes and branch in places:
            values = (places[branch], homes[ssn], kind, day and day[:6])
            for chosen in itertools.product([True, False], repeat=4):
                key = (",".join(itertools.compress(DIMENSIONS, chosen)), *[v if c else None for v, c in zip(values, chosen)])
                expected.setdefault(key, []).append((ssn, value))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in dashboard_totals(tx, customers, branches).collect()}
    assert found == {k: (len(v), sum(x for _, x in v), len({ssn for ssn, _ in v})) for k, v in expected.items()}
    assert dashboard_totals(tx.where("false"), customers, branches).count() == 0
