"""Approximate aggregates against exact answers, and the loan model's laws."""

from pyspark.sql import functions as F

from cardlake.operators.transactions import with_branch_state
from cardlake.plans import reports


def test_distinct_cards_within_five_percent(spark, small_dir):
    got = {r.BRANCH_STATE: r.distinct_cards
           for r in reports.approx_distinct_cards_by_state(spark, small_dir).collect()}
    tx = reports.curated_transactions(spark, small_dir)
    exact = {r.BRANCH_STATE: r.n for r in with_branch_state(tx, reports.curated_branches(spark, small_dir))
             .groupBy("BRANCH_STATE").agg(F.count_distinct("CUST_CC_NO").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    got = {r.TRANSACTION_TYPE: r for r in reports.approx_value_quantiles_by_type(spark, small_dir).collect()}
    tx = reports.curated_transactions(spark, small_dir).where(F.col("TRANSACTION_VALUE").isNotNull())
    values = {}
    for r in tx.select("TRANSACTION_TYPE", "TRANSACTION_VALUE").collect():
        values.setdefault(r.TRANSACTION_TYPE, []).append(r.TRANSACTION_VALUE)
    assert got.keys() == values.keys()
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[t][col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (t, col)
            assert min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1)


def test_loan_model_laws(spark, small_dir):
    big = small_dir.replace("sf0.001", "sf0.1")
    scored = reports.loan_approval_model(spark, big)
    rows = scored.collect()
    assert rows and all(0.0 <= r.approval_probability <= 1.0 for r in rows)
    accuracy = sum(r.predicted_status == r.actual_status for r in rows) / len(rows)
    loans = reports.curated_loans(spark, big)
    held = {r.Application_ID for r in rows}
    train = [r for r in loans.select("Application_ID", "Application_Status").collect()
             if r.Application_ID not in held and r.Application_Status in ("Y", "N")]
    majority = max(("Y", "N"), key=lambda s: sum(r.Application_Status == s for r in train))
    baseline = sum(r.actual_status == majority for r in rows) / len(rows)
    assert accuracy >= baseline
    history = {r.Application_ID: r.Credit_History for r in loans.collect()}
    by_history = {}
    for r in rows:
        by_history.setdefault(history[r.Application_ID], []).append(r.approval_probability)
    mean = {k: sum(v) / len(v) for k, v in by_history.items()}
    assert mean[1] > mean[0]
