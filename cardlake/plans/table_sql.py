"""Reference SQL for the trusted, profiled and published tables, in DuckDB's dialect.

Each constant states what a job returns over the feed views; tests run the job
and the SQL and compare.
"""

from __future__ import annotations

from ..schemas import FEEDS
from .reference_sql import CUSTOMER_STATE_SPENDING_SQL, LOAN_STATUS_SHARE_SQL, VALIDATE_TRANSACTIONS_SQL, _TIMEID
from .update_sql import APPLY_CUSTOMER_CHANGES_SQL

TRUSTED_TRANSACTIONS_SQL = f"""
WITH original AS (SELECT * FROM card_transactions),
named AS (SELECT *, regexp_replace(TRANSACTION_TYPE, '^\\s+|\\s+$', '', 'g') AS name FROM original),
repaired AS (
  SELECT DISTINCT * EXCLUDE name REPLACE (
    CASE WHEN lower(name) IN ('education', 'entertainment', 'healthcare', 'grocery', 'test', 'gas', 'bills')
         THEN upper(left(name, 1)) || lower(substr(name, 2)) ELSE TRANSACTION_TYPE END AS TRANSACTION_TYPE)
  FROM named),
passing AS (
  SELECT * FROM ({VALIDATE_TRANSACTIONS_SQL.replace("FROM card_transactions)", "FROM repaired)")})
  WHERE valid AND CUST_SSN IN (SELECT SSN FROM card_customers)
    AND BRANCH_CODE IN (SELECT BRANCH_CODE FROM bank_branches)),
single AS (SELECT TRANSACTION_ID AS id FROM passing GROUP BY 1 HAVING count(*) = 1)
SELECT CREDIT_CARD_NO AS CUST_CC_NO, {_TIMEID} AS TIMEID, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE,
       TRANSACTION_VALUE, TRANSACTION_ID
FROM passing JOIN single ON TRANSACTION_ID IS NOT DISTINCT FROM id
"""

SQL_OVER_VIEWS_SQL = """
SELECT h.CUST_STATE, b.BRANCH_STATE, count(*) AS transaction_count,
       sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2)))::DOUBLE AS total_value
FROM card_transactions t JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
JOIN (SELECT DISTINCT SSN, CUST_STATE FROM card_customers) h ON t.CUST_SSN = h.SSN
GROUP BY h.CUST_STATE, b.BRANCH_STATE
"""

LOAN_SHARE_LABELS_SQL = f"""
SELECT CASE Self_Employed WHEN 'Yes' THEN 'True' ELSE 'False' END AS Self_Employed, Application_Status,
       application_count, Percentage,
       printf('%2d%%', CAST(round_even(Percentage, 0) AS INTEGER)) AS label
FROM ({LOAN_STATUS_SHARE_SQL})
"""

# The second report counts the updated customers: home states come from the merged table.
REPORT_AFTER_UPDATES_SQL = f"""
WITH before AS ({CUSTOMER_STATE_SPENDING_SQL}),
merged AS ({APPLY_CUSTOMER_CHANGES_SQL}),
home AS (
  SELECT SSN, CUST_STATE FROM (
    SELECT SSN, CUST_STATE, row_number() OVER (PARTITION BY SSN ORDER BY
        LAST_UPDATED DESC NULLS LAST, CUST_STATE NULLS LAST) AS rn FROM merged) WHERE rn = 1),
after AS (
  SELECT h.CUST_STATE, count(*) AS transaction_count,
         sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2)))::DOUBLE AS total_value
  FROM card_transactions t JOIN home h ON t.CUST_SSN = h.SSN GROUP BY h.CUST_STATE)
SELECT COALESCE(a.CUST_STATE, b.CUST_STATE) AS CUST_STATE, COALESCE(b.transaction_count, 0) AS count_before,
       b.total_value AS value_before, COALESCE(a.transaction_count, 0) AS count_after, a.total_value AS value_after
FROM before b FULL JOIN after a ON a.CUST_STATE IS NOT DISTINCT FROM b.CUST_STATE
"""


_TRUSTED = f"""
t AS ({TRUSTED_TRANSACTIONS_SQL}),
d AS (SELECT *, make_date(CAST(left(TIMEID, 4) AS INT), CAST(substr(TIMEID, 5, 2) AS INT),
                          CAST(right(TIMEID, 2) AS INT)) AS day, CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS v FROM t)
"""

UNUSUAL_TRANSACTIONS_SQL = f"""
WITH {_TRUSTED},
past AS (SELECT a.TRANSACTION_ID AS id, count(*) AS past_count, sum(b.v) AS total FROM d a JOIN d b
         ON a.CUST_SSN = b.CUST_SSN AND b.day BETWEEN a.day - 90 AND a.day - 1 GROUP BY 1)
SELECT TRANSACTION_ID, CUST_CC_NO, TIMEID, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE,
       past_count, total::DOUBLE / past_count AS past_mean
FROM d JOIN past ON TRANSACTION_ID = id WHERE past_count >= 5 AND v * past_count > 5 * total
"""

DASHBOARD_TOTALS_SQL = f"""
WITH {_TRUSTED},
home AS (
  SELECT SSN, CUST_STATE FROM (
    SELECT SSN, CUST_STATE, row_number() OVER (PARTITION BY SSN ORDER BY
        TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST, CUST_STATE NULLS LAST) AS rn
    FROM card_customers) WHERE rn = 1),
j AS (SELECT b.BRANCH_STATE, h.CUST_STATE, TRANSACTION_TYPE, left(TIMEID, 6) AS month_key, CUST_SSN, v
      FROM d JOIN bank_branches b ON d.BRANCH_CODE = b.BRANCH_CODE JOIN home h ON d.CUST_SSN = h.SSN)
SELECT concat_ws(',', CASE WHEN grouping(BRANCH_STATE) = 0 THEN 'BRANCH_STATE' END,
                 CASE WHEN grouping(CUST_STATE) = 0 THEN 'CUST_STATE' END,
                 CASE WHEN grouping(TRANSACTION_TYPE) = 0 THEN 'TRANSACTION_TYPE' END,
                 CASE WHEN grouping(month_key) = 0 THEN 'month_key' END) AS chosen,
       BRANCH_STATE, CUST_STATE, TRANSACTION_TYPE, month_key, count(*) AS transaction_count,
       sum(v)::DOUBLE AS total_value, count(DISTINCT CUST_SSN) AS customer_count
FROM j GROUP BY CUBE (BRANCH_STATE, CUST_STATE, TRANSACTION_TYPE, month_key) HAVING count(*) > 0
"""

BRANCH_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT CUST_SSN, BRANCH_CODE FROM card_transactions
           WHERE CUST_SSN IN (SELECT SSN FROM card_customers) AND BRANCH_CODE IN (SELECT BRANCH_CODE FROM bank_branches)),
n AS (SELECT BRANCH_CODE, count(*) AS customer_count FROM u GROUP BY 1)
SELECT a.BRANCH_CODE, b.BRANCH_CODE AS OTHER_BRANCH_CODE, any_value(customer_count) AS customer_count,
       count(*) AS shared_customers, count(*) / any_value(customer_count)::DOUBLE AS share
FROM u a JOIN u b ON a.CUST_SSN = b.CUST_SSN AND a.BRANCH_CODE != b.BRANCH_CODE
JOIN n ON n.BRANCH_CODE = a.BRANCH_CODE GROUP BY 1, 2
"""


def _profile_sql(table: str, column: str, kind: str) -> str:
    text, number = kind == "string", kind in ("bigint", "double")
    c = f'"{column}"'
    blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "NULL"
    lengths = f"min(length({c})), max(length({c}))" if text else "NULL, NULL"
    values = f"min({c})::DOUBLE, max({c})::DOUBLE" if number else "NULL, NULL"
    return (f"SELECT '{table}', '{column}', count(*), count(*) - count({c}), count(DISTINCT {c}), "
            f"{blank}, {lengths}, {values} FROM {table}")


PROFILE_FEEDS_SQL = (
    "SELECT * FROM (" + "\nUNION ALL ".join(
        _profile_sql(stem, field.name, field.dataType.simpleString())
        for stem, schema in FEEDS.values() for field in schema.fields)
    + ") p(table_name, column_name, row_count, null_count, distinct_count, blank_count, "
      "min_length, max_length, min_value, max_value)")

# Query name -> reference SQL of its job.
REFERENCE_SQL = {
    "trusted_transactions": TRUSTED_TRANSACTIONS_SQL,
    "sql_over_views": SQL_OVER_VIEWS_SQL,
    "loan_share_labels": LOAN_SHARE_LABELS_SQL,
    "report_after_updates": REPORT_AFTER_UPDATES_SQL,
    "unusual_transactions": UNUSUAL_TRANSACTIONS_SQL,
    "dashboard_totals": DASHBOARD_TOTALS_SQL,
    "branch_overlap": BRANCH_OVERLAP_SQL,
    "profile_feeds": PROFILE_FEEDS_SQL,
}
