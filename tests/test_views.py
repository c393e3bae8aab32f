"""SQL over the named views."""

from cardlake.plans import reports, views

from compare import assert_same_rows

BRANCH_STATE_SQL = """
SELECT b.BRANCH_STATE, count(t.TRANSACTION_ID) AS n, sum(CAST(rint(t.TRANSACTION_VALUE * 100) AS BIGINT)) / 100D AS usd
FROM credit_tb t JOIN branch_tb b ON t.BRANCH_CODE = b.BRANCH_CODE WHERE b.BRANCH_STATE = upper(:state)
GROUP BY b.BRANCH_STATE
"""


def test_own_text_with_bound_values(spark, small_dir):
    found = views.sql_over_views(spark, small_dir, BRANCH_STATE_SQL, {"state": "ny"})
    expected = reports.totals_for_branch_state(spark, small_dir, "ny")
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])
    # A value is never read as SQL.
    assert views.sql_over_views(spark, small_dir, BRANCH_STATE_SQL, {"state": "ny' OR 'a' = 'a"}).count() == 0


def test_calls_do_not_share_views(spark, small_dir, odd_dir):
    first = views.sql_over_views(spark, small_dir, "SELECT count(*) FROM loan_tb")
    views.sql_over_views(spark, odd_dir, "SELECT count(*) FROM loan_tb").collect()
    assert first.first()[0] == reports.curate_loans(spark, small_dir).count()
    assert not spark.catalog.tableExists("loan_tb")
