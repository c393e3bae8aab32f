"""Reference SQL for the warehouse and analysis jobs, in DuckDB's dialect.

Each constant states what a job returns over the feed views
(``card_transactions``, ``bank_branches``, ``card_customers``,
``loan_applications``); tests run the job and the SQL and compare.
"""

from __future__ import annotations

from .reference_sql import LOAN_REJECTION_RATE_SQL, LOAN_STATUS_SHARE_SQL, _TIMEID, _initcap

LOAD_CARD_WAREHOUSE_SQL = """
SELECT 'CDW_SAPP_CREDIT_CARD' AS table_name, count(*) AS row_count, 7 AS column_count FROM card_transactions
UNION ALL SELECT 'CDW_SAPP_BRANCH', count(*), 8 FROM bank_branches
UNION ALL SELECT 'CDW_SAPP_CUSTOMER', count(*), 13 FROM card_customers
UNION ALL SELECT 'CDW_SAPP_loan_application', count(*), 10 FROM loan_applications
"""

CHECK_FEED_SHAPES_SQL = """
SELECT 'transactions' AS feed, count(*) AS actual_rows, 9 AS actual_columns,
       count(*) AS expected_rows, 9 AS expected_columns, TRUE AS ok FROM card_transactions
UNION ALL SELECT 'branches', count(*), 8, count(*), 8, TRUE FROM bank_branches
UNION ALL SELECT 'customers', count(*), 14, count(*), 14, TRUE FROM card_customers
UNION ALL SELECT 'loans', count(*), 10, count(*), 10, TRUE FROM loan_applications
"""

PUBLISH_TABLES_JDBC_SQL = """
SELECT 'CDW_SAPP_CREDIT_CARD' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back
FROM card_transactions
UNION ALL SELECT 'CDW_SAPP_BRANCH', count(*), count(*) FROM bank_branches
UNION ALL SELECT 'CDW_SAPP_CUSTOMER', count(*), count(*) FROM card_customers
UNION ALL SELECT 'CDW_SAPP_loan_application', count(*), count(*) FROM loan_applications
"""

WRITE_TRANSACTIONS_BY_MONTH_SQL = f"""
SELECT substr({_TIMEID}, 1, 6) AS month_key, count(*) AS row_count
FROM card_transactions GROUP BY 1
"""

NOTEBOOK_ANSWERS_SQL = f"""
WITH t AS (SELECT {_TIMEID} AS TIMEID, TRANSACTION_TYPE, CUST_SSN, BRANCH_CODE, TRANSACTION_ID,
                  CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS v FROM card_transactions),
latest AS (
  SELECT SSN, FIRST_NAME, LAST_NAME FROM (
    SELECT SSN, {_initcap('FIRST_NAME')} AS FIRST_NAME, {_initcap('LAST_NAME')} AS LAST_NAME,
           row_number() OVER (PARTITION BY SSN ORDER BY
               TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST,
               {_initcap('FIRST_NAME')} NULLS LAST, {_initcap('LAST_NAME')} NULLS LAST) AS rn
    FROM card_customers) WHERE rn = 1),
q1 AS (SELECT TRANSACTION_TYPE AS answer, count(*) AS value FROM t GROUP BY 1
       ORDER BY value DESC, answer NULLS LAST LIMIT 1),
q2 AS (SELECT CUST_STATE AS answer, count(DISTINCT SSN) AS value FROM card_customers
       WHERE CUST_STATE IS NOT NULL GROUP BY 1 ORDER BY value DESC, answer LIMIT 1),
q3 AS (SELECT CAST(s.CUST_SSN AS VARCHAR) || ' ' || l.FIRST_NAME || ' ' || l.LAST_NAME AS answer,
              s.v AS value
       FROM (SELECT CUST_SSN, sum(v) AS v FROM t WHERE CUST_SSN IS NOT NULL GROUP BY 1) s
       JOIN latest l ON l.SSN = s.CUST_SSN ORDER BY s.v DESC NULLS LAST, s.CUST_SSN LIMIT 1),
q4 AS (SELECT 'Yes, Y' AS answer, Percentage AS value FROM ({LOAN_STATUS_SHARE_SQL})
       WHERE Self_Employed = 'Yes' AND Application_Status = 'Y'),
q5 AS (SELECT 'Yes, Male' AS answer, rejection_rate * 100.0 AS value FROM ({LOAN_REJECTION_RATE_SQL})),
q6 AS (SELECT substr(TIMEID, 5, 2) AS answer, count(TRANSACTION_ID) AS value,
              row_number() OVER (ORDER BY count(TRANSACTION_ID) DESC, substr(TIMEID, 5, 2)) AS rank
       FROM t WHERE TIMEID IS NOT NULL GROUP BY 1 ORDER BY rank LIMIT 3),
q7 AS (SELECT CAST(BRANCH_CODE AS VARCHAR) AS answer, sum(v) AS value FROM t
       WHERE TRANSACTION_TYPE = 'Healthcare' AND BRANCH_CODE IN (SELECT BRANCH_CODE FROM bank_branches)
       GROUP BY BRANCH_CODE ORDER BY value DESC NULLS LAST, BRANCH_CODE LIMIT 1)
SELECT 1 AS question, 'most frequent transaction type' AS topic, 1 AS rank, answer,
       CAST(value AS DOUBLE) AS value FROM q1
UNION ALL SELECT 2, 'state with most customers', 1, answer, CAST(value AS DOUBLE) FROM q2
UNION ALL SELECT 3, 'customer with highest spending', 1, answer, CAST(value AS DOUBLE) FROM q3
UNION ALL SELECT 4, 'self-employed approval percentage', 1, answer, CAST(value AS DOUBLE) FROM q4
UNION ALL SELECT 5, 'married male rejection percentage', 1, answer, CAST(value AS DOUBLE) FROM q5
UNION ALL SELECT 6, 'top months by transactions', CAST(rank AS INTEGER), answer, CAST(value AS DOUBLE) FROM q6
UNION ALL SELECT 7, 'highest healthcare branch', 1, answer, CAST(value AS DOUBLE) FROM q7
"""

# Query name -> reference SQL of its job.
REFERENCE_SQL = {
    "load_card_warehouse": LOAD_CARD_WAREHOUSE_SQL,
    "check_feed_shapes": CHECK_FEED_SHAPES_SQL,
    "publish_tables_jdbc": PUBLISH_TABLES_JDBC_SQL,
    "write_transactions_by_month": WRITE_TRANSACTIONS_BY_MONTH_SQL,
    "notebook_answers": NOTEBOOK_ANSWERS_SQL,
}
