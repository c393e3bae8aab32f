"""Physical plans: pushdown, pruning, broadcast, top-k, no Python in reports."""

import re

import pytest
from pyspark.sql import functions as F

from cardlake.operators.dashboards import branch_overlap, dashboard_totals
from cardlake.operators.trusted import check_trust
from cardlake.plans import reports
from cardlake.schemas import RAW_TRANSACTIONS
from cardlake.session import work_dir
from cardlake.sources import feeds


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(reports.totals_for_type(spark, small_dir))
    assert "PushedFilters: [IsNotNull(TRANSACTION_TYPE), EqualTo(TRANSACTION_TYPE,Grocery)]" in plan
    assert "ReadSchema: struct<TRANSACTION_TYPE:string,TRANSACTION_VALUE:double,TRANSACTION_ID:bigint>" in plan


def test_branch_table_is_broadcast(spark, small_dir):
    plan = plan_of(reports.totals_by_branch_state(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.customer_spending(spark, small_dir))
    assert "partial_sum" in plan


def test_top_k_is_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(reports.top_months_by_value(spark, small_dir))


@pytest.mark.parametrize("name", ["count_by_type", "customer_spending", "validate_customers",
                                  "enriched_transactions", "reject_summary", "top_branches_each_type"])
def test_reports_run_without_python(spark, small_dir, name):
    plan = plan_of(getattr(reports, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_month_reports_push_a_filter_on_the_date_parts(spark, small_dir):
    plan = plan_of(reports.monthly_statements(spark, small_dir, 2018, 3))
    assert "PushedFilters: [Or(Or(And(EqualTo(YEAR,2018)" in plan
    plan = plan_of(reports.transactions_between_dates(spark, small_dir, 1, "20180101", "20180630"))
    assert "GreaterThanOrEqual(YEAR,2018)" in plan


def test_profile_brings_no_columns_values_together(spark, small_dir):
    assert "Join" not in plan_of(reports.profile_feeds(spark, small_dir))


def test_transactions_with_an_id_of_their_own_are_judged_where_they_are_read(spark, small_dir):
    # Rows made up for this test; ids 1 to 8 occur once, id 9 twice.
    made_up = [("4" * 16, 1, 2, 2018, 123456789, 1, "Gas", 5.0, i) for i in [*range(1, 9), 9, 9]]
    raw = spark.createDataFrame(spark.sparkContext.parallelize(made_up, 5), RAW_TRANSACTIONS)
    place = F.spark_partition_id()
    read = {r[0]: r[1] for r in raw.where("TRANSACTION_ID < 9").select("TRANSACTION_ID", place).collect()}
    checked = check_trust(raw, feeds.customers(spark, small_dir), feeds.branches(spark, small_dir))
    found = checked.select("TRANSACTION_ID", place, "copies").collect()
    assert len(set(read.values())) > 1 and {r[0]: r[1] for r in found if r[0] < 9} == read
    assert [r.copies for r in found if r[0] == 9] == [2]


def test_transactions_are_judged_in_one_pass_once_repeated_ids_are_known(spark):
    # Rows made up for this test.
    def row(number, value=5.0, month=2, ssn=7):
        return "4" * 16, 1, month, 2018, ssn, 1, "Gas", value, number

    made_up = [row(1), row(2), row(2), row(3), row(3, 6.0), row(4), row(4, month=13), row(None), row(None),
               row(5, ssn=None), row(5, ssn=None), row(6, ssn=8)]
    folder = f"{work_dir(spark, 'made_up')}/card_transactions.parquet"
    spark.createDataFrame(made_up, RAW_TRANSACTIONS).write.parquet(folder)
    known = spark.createDataFrame([(7, 1)], "SSN int, BRANCH_CODE int")
    raw = spark.read.schema(RAW_TRANSACTIONS).parquet(folder)
    checked = check_trust(raw, known, known)
    plan = checked._sc._jvm.PythonSQLUtils.explainString(checked._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"Location: .*card_transactions", plan)) == 1
    found = [(r.TRANSACTION_ID, r.copies, r.reasons) for r in checked.collect()]
    assert sorted(found, key=str) == sorted([
        (1, 1, []), (2, 2, []), (3, 1, ["conflicting_id"]), (3, 1, ["conflicting_id"]), (4, 1, []),
        (4, 1, ["bad_date"]), (None, 2, []), (5, 2, ["bad_ssn", "unknown_customer"]), (6, 1, ["unknown_customer"])], key=str)
    assert check_trust(raw.where("false"), known, known).count() == 0


def test_dashboard_choices_are_made_on_combinations_not_on_customers(spark, small_dir):
    totals = dashboard_totals(reports.curated_transactions(spark, small_dir), reports.curated_customers(spark, small_dir),
                              reports.curated_branches(spark, small_dir))
    plan = totals._sc._jvm.PythonSQLUtils.explainString(totals._jdf.queryExecution(), "formatted")
    spread = re.findall(r"\) Expand\s+Input \[\d+\]: (.*)", plan)
    assert spread and not any("CUST_SSN" in columns for columns in spread)
    # Sorts hold the customers' rows; values of earlier windows and home states would make these wider.
    held = [columns for columns in re.findall(r"\) Sort\s+Input \[\d+\]: (.*)", plan) if "month_key" in columns]
    assert len(held) == 3 and not any("_we" in columns or "CUST_STATE" in columns for columns in held)


def test_visits_are_shuffled_once_to_find_each_customers_branches(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = branch_overlap(reports.curated_transactions(spark, small_dir), reports.curated_customers(spark, small_dir),
                               reports.curated_branches(spark, small_dir))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert any("SSN" in k for k in keys) and not any("SSN" in k and "BRANCH_CODE" in k for k in keys)
