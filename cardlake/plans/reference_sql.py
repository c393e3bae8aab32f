"""Reference SQL for the report jobs, in DuckDB's dialect.

Each constant states, independently of the Spark code, what one report job
returns when its tables are registered as views under their feed names
(``card_transactions``, ``bank_branches``, ``card_customers``,
``loan_applications``, ``profile_changes``).  Tests run both and compare.
Money is summed as ``DECIMAL(18,2)``, the exact arithmetic the reports
promise, and rounded half-up to two places.
"""

from __future__ import annotations


def _initcap(x: str) -> str:
    # Capitalise each space-separated word, lower-case the rest.
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


_TIMEID = ("CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') "
           "|| lpad(CAST(DAY AS VARCHAR), 2, '0')")

CURATE_TRANSACTIONS_SQL = f"""
SELECT CREDIT_CARD_NO AS CUST_CC_NO, {_TIMEID} AS TIMEID, CUST_SSN, BRANCH_CODE,
       TRANSACTION_TYPE, TRANSACTION_VALUE, TRANSACTION_ID
FROM card_transactions
"""

CURATE_BRANCHES_SQL = """
SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
       COALESCE(TRY_CAST(BRANCH_ZIP AS INTEGER), 99999) AS BRANCH_ZIP,
       CASE WHEN regexp_full_match(BRANCH_PHONE, '[0-9]{10}')
            THEN '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3)
                 || '-' || substr(BRANCH_PHONE, 7, 4)
            ELSE BRANCH_PHONE END AS BRANCH_PHONE,
       TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS LAST_UPDATED
FROM bank_branches
"""

CURATE_CUSTOMERS_SQL = f"""
SELECT SSN, {_initcap('FIRST_NAME')} AS FIRST_NAME, lower(MIDDLE_NAME) AS MIDDLE_NAME,
       {_initcap('LAST_NAME')} AS LAST_NAME, CREDIT_CARD_NO,
       STREET_NAME || ', ' || APT_NO AS FULL_STREET_ADDRESS,
       CUST_CITY, CUST_STATE, CUST_COUNTRY,
       CASE WHEN regexp_full_match(CUST_ZIP, '[0-9]+') THEN TRY_CAST(CUST_ZIP AS INTEGER) END
           AS CUST_ZIP,
       CASE WHEN regexp_full_match(CAST(CUST_PHONE AS VARCHAR), '[0-9]{{7}}')
            THEN '(111)' || substr(CAST(CUST_PHONE AS VARCHAR), 1, 3) || '-'
                 || substr(CAST(CUST_PHONE AS VARCHAR), 4, 4)
            ELSE CAST(CUST_PHONE AS VARCHAR) END AS CUST_PHONE,
       CUST_EMAIL,
       TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS LAST_UPDATED
FROM card_customers
"""

CURATE_LOANS_SQL = """
SELECT Application_ID, Gender, Married, Dependents, Education, Self_Employed,
       TRY_CAST(Credit_History AS INTEGER) AS Credit_History, Property_Area, Income,
       Application_Status
FROM loan_applications
"""

_MONEY = "round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))), 2)::DOUBLE"

COUNT_BY_TYPE_SQL = """
SELECT TRANSACTION_TYPE, count(*) AS transaction_count
FROM card_transactions GROUP BY TRANSACTION_TYPE
"""

TOTALS_BY_TYPE_SQL = f"""
SELECT TRANSACTION_TYPE, count(*) AS Number_of_Transactions, {_MONEY} AS Total_USD
FROM card_transactions GROUP BY TRANSACTION_TYPE
"""

TOTALS_FOR_TYPE_SQL = f"""
SELECT 'Grocery' AS TRANSACTION_TYPE, count(TRANSACTION_ID) AS Number_of_Transactions,
       {_MONEY} AS Total_USD
FROM card_transactions WHERE TRANSACTION_TYPE = 'Grocery'
HAVING count(*) > 0
"""

TOTALS_BY_BRANCH_STATE_SQL = f"""
SELECT b.BRANCH_STATE, count(*) AS Number_of_Transactions, {_MONEY} AS Total_USD
FROM card_transactions t JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
GROUP BY b.BRANCH_STATE
"""

TOTALS_FOR_BRANCH_STATE_SQL = f"""
SELECT b.BRANCH_STATE, count(t.TRANSACTION_ID) AS Number_of_Transactions, {_MONEY} AS Total_USD
FROM card_transactions t JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE b.BRANCH_STATE = upper('ny')
GROUP BY b.BRANCH_STATE
"""

BRANCH_TOTALS_SQL = f"""
SELECT b.BRANCH_CODE, b.BRANCH_STATE, count(*) AS transaction_count, {_MONEY} AS total_value
FROM card_transactions t JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
GROUP BY b.BRANCH_CODE, b.BRANCH_STATE
"""

BRANCH_MONTHLY_TOTALS_SQL = f"""
WITH t AS (SELECT BRANCH_CODE, {_TIMEID} AS TIMEID, TRANSACTION_VALUE FROM card_transactions)
SELECT b.BRANCH_CODE, b.BRANCH_STATE, substr(TIMEID, 1, 6) AS month_key, count(*) AS transaction_count,
       {_MONEY} AS total_value
FROM t JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE TIMEID IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_TOTALS_BY_TYPE_SQL = f"""
WITH t AS (SELECT {_TIMEID} AS TIMEID, TRANSACTION_TYPE, TRANSACTION_VALUE FROM card_transactions)
SELECT substr(TIMEID, 1, 6) AS month_key, TRANSACTION_TYPE, count(*) AS transaction_count,
       {_MONEY} AS total_value
FROM t WHERE TIMEID IS NOT NULL GROUP BY 1, 2
"""

DAILY_TOTALS_SQL = f"""
WITH t AS (SELECT {_TIMEID} AS TIMEID, TRANSACTION_VALUE FROM card_transactions)
SELECT TIMEID, count(*) AS transaction_count, {_MONEY} AS total_value
FROM t WHERE TIMEID IS NOT NULL GROUP BY TIMEID
"""

CUSTOMER_MONTHLY_SPENDING_SQL = f"""
WITH t AS (SELECT CUST_SSN, {_TIMEID} AS TIMEID, TRANSACTION_VALUE FROM card_transactions)
SELECT CUST_SSN, substr(TIMEID, 1, 6) AS month_key, count(*) AS transaction_count,
       {_MONEY} AS total_value
FROM t WHERE CUST_SSN IS NOT NULL AND TIMEID IS NOT NULL GROUP BY 1, 2
"""

SPENDING_BY_CUSTOMER_AND_TYPE_SQL = f"""
SELECT CUST_SSN, TRANSACTION_TYPE, count(*) AS transaction_count, {_MONEY} AS total_value
FROM card_transactions WHERE CUST_SSN IS NOT NULL GROUP BY 1, 2
"""

TOP_MONTHS_BY_COUNT_SQL = f"""
WITH t AS (SELECT {_TIMEID} AS TIMEID, TRANSACTION_ID FROM card_transactions)
SELECT substr(TIMEID, 5, 2) AS Month, count(TRANSACTION_ID) AS transaction_count
FROM t WHERE TIMEID IS NOT NULL GROUP BY 1
ORDER BY transaction_count DESC, Month LIMIT 3
"""

TOP_MONTHS_BY_VALUE_SQL = f"""
WITH t AS (SELECT {_TIMEID} AS TIMEID, TRANSACTION_VALUE FROM card_transactions)
SELECT substr(TIMEID, 5, 2) AS Month, {_MONEY} AS total_value
FROM t WHERE TIMEID IS NOT NULL GROUP BY 1
ORDER BY sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) DESC NULLS LAST, Month LIMIT 3
"""

RANK_BRANCHES_BY_TYPE_SQL = """
WITH s AS (
  SELECT t.BRANCH_CODE, sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) AS v
  FROM card_transactions t WHERE TRANSACTION_TYPE = 'Healthcare'
    AND t.BRANCH_CODE IN (SELECT BRANCH_CODE FROM bank_branches)
  GROUP BY t.BRANCH_CODE)
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, BRANCH_CODE) AS INTEGER) AS branch_rank,
       BRANCH_CODE, round(v, 2)::DOUBLE AS total_value
FROM s ORDER BY branch_rank LIMIT 5
"""

TOP_BRANCHES_EACH_TYPE_SQL = """
WITH s AS (
  SELECT TRANSACTION_TYPE, t.BRANCH_CODE, sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) AS v
  FROM card_transactions t
  WHERE TRANSACTION_TYPE IN ('Education', 'Entertainment', 'Healthcare', 'Grocery', 'Test',
                             'Gas', 'Bills')
    AND t.BRANCH_CODE IN (SELECT BRANCH_CODE FROM bank_branches)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE
                                   ORDER BY v DESC NULLS LAST, BRANCH_CODE) AS rk FROM s)
SELECT TRANSACTION_TYPE, CAST(rk AS INTEGER) AS branch_rank, BRANCH_CODE,
       round(v, 2)::DOUBLE AS total_value
FROM r WHERE rk <= 5
"""

MONTHLY_STATEMENTS_SQL = f"""
WITH t AS (SELECT CREDIT_CARD_NO AS CUST_CC_NO, {_TIMEID} AS TIMEID, TRANSACTION_VALUE
           FROM card_transactions)
SELECT CUST_CC_NO, count(*) AS transaction_count, count(DISTINCT TIMEID) AS spending_days,
       {_MONEY} AS month_total
FROM t WHERE starts_with(TIMEID, '201803') GROUP BY CUST_CC_NO
"""

CUSTOMERS_PER_STATE_SQL = """
SELECT CUST_STATE AS state, count(DISTINCT SSN) AS customer_count
FROM card_customers GROUP BY CUST_STATE
ORDER BY customer_count DESC, state NULLS LAST
"""

TOP_CUSTOMER_STATE_SQL = """
SELECT CUST_STATE AS state, count(DISTINCT SSN) AS customer_count
FROM card_customers WHERE CUST_STATE IS NOT NULL GROUP BY CUST_STATE
ORDER BY customer_count DESC, state LIMIT 1
"""

_LATEST_NAMES = f"""
latest AS (
  SELECT SSN, FIRST_NAME, LAST_NAME FROM (
    SELECT SSN, {_initcap('FIRST_NAME')} AS FIRST_NAME, {_initcap('LAST_NAME')} AS LAST_NAME,
           row_number() OVER (PARTITION BY SSN ORDER BY
               TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST,
               {_initcap('FIRST_NAME')} NULLS LAST, {_initcap('LAST_NAME')} NULLS LAST) AS rn
    FROM card_customers) WHERE rn = 1),
spend AS (
  SELECT CUST_SSN, sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) AS s
  FROM card_transactions WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN)
"""

CUSTOMER_SPENDING_SQL = f"""
WITH {_LATEST_NAMES}
SELECT s.CUST_SSN, l.FIRST_NAME, l.LAST_NAME, round(s.s, 2)::DOUBLE AS Spending
FROM spend s JOIN latest l ON l.SSN = s.CUST_SSN
ORDER BY s.s DESC NULLS LAST, s.CUST_SSN
"""

TOP_SPENDERS_SQL = f"""
WITH {_LATEST_NAMES}
SELECT CAST(row_number() OVER (ORDER BY s.s DESC NULLS LAST, s.CUST_SSN) AS INTEGER) AS spending_rank,
       s.CUST_SSN, l.FIRST_NAME, l.LAST_NAME, round(s.s, 2)::DOUBLE AS Spending
FROM spend s JOIN latest l ON l.SSN = s.CUST_SSN
ORDER BY spending_rank LIMIT 10
"""

CUSTOMER_STATE_SPENDING_SQL = f"""
WITH home AS (
  SELECT SSN, CUST_STATE FROM (
    SELECT SSN, CUST_STATE, row_number() OVER (PARTITION BY SSN ORDER BY
        TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST, CUST_STATE NULLS LAST) AS rn
    FROM card_customers) WHERE rn = 1)
SELECT h.CUST_STATE, count(*) AS transaction_count, {_MONEY} AS total_value
FROM card_transactions t JOIN home h ON t.CUST_SSN = h.SSN
GROUP BY h.CUST_STATE
"""

_CUSTOMER_ZIP = ("CASE WHEN regexp_full_match(CUST_ZIP, '[0-9]+') "
                 "THEN TRY_CAST(CUST_ZIP AS INTEGER) END")

MASKED_CUSTOMER_EXTRACT_SQL = f"""
WITH c AS ({CURATE_CUSTOMERS_SQL})
SELECT '*****' || right(lpad(CAST(SSN AS VARCHAR), 9, '0'), 4) AS SSN_masked,
       FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, FULL_STREET_ADDRESS, CUST_CITY,
       CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED
FROM c
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT SSN, count(*) AS customer_rows FROM card_customers
WHERE SSN NOT IN (SELECT CUST_SSN FROM card_transactions WHERE CUST_SSN IS NOT NULL)
GROUP BY SSN
"""

STALE_CARD_TRANSACTIONS_SQL = f"""
SELECT t.CUST_SSN, t.CREDIT_CARD_NO, count(*) AS row_count, {_MONEY} AS total_value
FROM card_transactions t
WHERE t.CUST_SSN IN (SELECT SSN FROM card_customers)
  AND NOT EXISTS (SELECT 1 FROM card_customers c
                  WHERE c.SSN = t.CUST_SSN AND c.CREDIT_CARD_NO = t.CREDIT_CARD_NO)
GROUP BY 1, 2
"""

ENRICHED_TRANSACTIONS_SQL = f"""
WITH home AS (
  SELECT SSN, CUST_STATE, zip FROM (
    SELECT SSN, CUST_STATE, {_CUSTOMER_ZIP} AS zip,
           row_number() OVER (PARTITION BY SSN ORDER BY
               TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST, CUST_STATE NULLS LAST,
               {_CUSTOMER_ZIP} NULLS LAST) AS rn
    FROM card_customers) WHERE rn = 1),
t AS ({CURATE_TRANSACTIONS_SQL})
SELECT t.*, b.BRANCH_STATE, h.CUST_STATE, h.zip AS CUST_ZIP
FROM t LEFT JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
LEFT JOIN home h ON t.CUST_SSN = h.SSN
"""

UNMATCHED_TRANSACTION_KEYS_SQL = """
SELECT 'customer' AS key_kind, CUST_SSN AS key_value, count(*) AS row_count
FROM card_transactions t
WHERE NOT EXISTS (SELECT 1 FROM card_customers c WHERE c.SSN = t.CUST_SSN)
GROUP BY CUST_SSN
UNION ALL
SELECT 'branch', BRANCH_CODE, count(*)
FROM card_transactions t
WHERE NOT EXISTS (SELECT 1 FROM bank_branches b WHERE b.BRANCH_CODE = t.BRANCH_CODE)
GROUP BY BRANCH_CODE
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH v AS (SELECT TRANSACTION_ID, count(*) AS n FROM card_transactions
           GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT TRANSACTION_ID, sum(n)::BIGINT AS copies, count(*) AS distinct_versions
FROM v GROUP BY TRANSACTION_ID HAVING sum(n) > 1
""".replace("ALL_COLUMNS_PLACEHOLDER",
            "CREDIT_CARD_NO, DAY, MONTH, YEAR, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, "
            "TRANSACTION_VALUE, TRANSACTION_ID")

DUPLICATE_CUSTOMER_KEYS_SQL = """
WITH v AS (SELECT SSN, count(*) AS n FROM card_customers
           GROUP BY SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, STREET_NAME, APT_NO,
                    CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL,
                    LAST_UPDATED),
d AS (SELECT SSN, sum(n)::BIGINT AS copies, count(*) AS distinct_versions FROM v
      GROUP BY SSN HAVING sum(n) > 1),
l AS (SELECT SSN, max(TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS latest_update
      FROM card_customers GROUP BY SSN)
SELECT d.SSN, copies, distinct_versions, latest_update FROM d JOIN l ON d.SSN = l.SSN
"""

DUPLICATE_LOAN_APPLICATIONS_SQL = """
WITH v AS (SELECT Application_ID, count(*) AS n FROM loan_applications
           GROUP BY Application_ID, Gender, Married, Dependents, Education, Self_Employed,
                    Credit_History, Property_Area, Income, Application_Status)
SELECT Application_ID, sum(n)::BIGINT AS copies, count(*) AS distinct_versions
FROM v GROUP BY Application_ID HAVING sum(n) > 1
"""

TABLE_SHAPE_SQL = """
SELECT 'card_transactions' AS table_name, count(*) AS row_count, 9 AS column_count FROM card_transactions
UNION ALL SELECT 'bank_branches', count(*), 8 FROM bank_branches
UNION ALL SELECT 'card_customers', count(*), 14 FROM card_customers
UNION ALL SELECT 'loan_applications', count(*), 10 FROM loan_applications
UNION ALL SELECT 'profile_changes', count(*), 14 FROM profile_changes
"""

LOAN_COUNTS_BY_EMPLOYMENT_SQL = """
SELECT Self_Employed, Application_Status, count(*) AS application_count
FROM loan_applications GROUP BY 1, 2
"""

LOAN_COUNTS_BY_DEMOGRAPHIC_SQL = """
SELECT Married, Gender, Application_Status, count(*) AS application_count
FROM loan_applications GROUP BY 1, 2, 3
"""

LOAN_STATUS_SHARE_SQL = """
WITH c AS (SELECT Self_Employed, Application_Status, count(*) AS application_count
           FROM loan_applications WHERE Self_Employed IN ('Yes', 'No') GROUP BY 1, 2)
SELECT *, round_even(100.0 * application_count
                     / sum(application_count) OVER (PARTITION BY Self_Employed), 1) AS Percentage
FROM c
"""

LOAN_REJECTION_RATE_SQL = """
SELECT 'Yes' AS Married, 'Male' AS Gender,
       count(*) FILTER (WHERE Application_Status = 'Y') AS approved,
       count(*) FILTER (WHERE Application_Status = 'N') AS rejected,
       CASE WHEN count(*) FILTER (WHERE Application_Status IN ('Y', 'N')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Application_Status = 'N'))::DOUBLE
                 / count(*) FILTER (WHERE Application_Status IN ('Y', 'N')) END AS rejection_rate
FROM loan_applications WHERE Married = 'Yes' AND Gender = 'Male'
"""

LOAN_REJECTION_RATES_BY_SEGMENT_SQL = """
SELECT Married, Gender,
       count(*) FILTER (WHERE Application_Status = 'Y') AS approved,
       count(*) FILTER (WHERE Application_Status = 'N') AS rejected,
       CASE WHEN count(*) FILTER (WHERE Application_Status IN ('Y', 'N')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Application_Status = 'N'))::DOUBLE
                 / count(*) FILTER (WHERE Application_Status IN ('Y', 'N')) END AS rejection_rate
FROM loan_applications GROUP BY 1, 2
"""

_APPROVAL = """
       count(*) AS applications,
       count(*) FILTER (WHERE Application_Status = 'Y') AS approved,
       CASE WHEN count(*) FILTER (WHERE Application_Status IN ('Y', 'N')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Application_Status = 'Y'))::DOUBLE
                 / count(*) FILTER (WHERE Application_Status IN ('Y', 'N')) END AS approval_rate
"""

LOAN_APPROVAL_BY_CREDIT_HISTORY_SQL = f"""
SELECT Credit_History, {_APPROVAL} FROM loan_applications GROUP BY 1
"""

LOAN_APPROVAL_BY_AREA_INCOME_SQL = f"""
SELECT Property_Area, Income, {_APPROVAL} FROM loan_applications GROUP BY 1, 2
"""

_CARD = "regexp_full_match(COALESCE(CREDIT_CARD_NO, ''), '[0-9]{16}')"
_EMAIL = r"regexp_full_match(COALESCE(CUST_EMAIL, ''), '[A-Za-z0-9._-]+@[^@\s]*\.[^@\s]*[A-Za-z]{2}')"
_INSTANT = (r"(regexp_full_match(COALESCE(LAST_UPDATED, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:"
            r"[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') "
            r"AND TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) IS NOT NULL)")

VALIDATE_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN NOT {_CARD} THEN 'card_format' END,
    CASE WHEN COALESCE(TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE)
                       BETWEEN DATE '2000-01-01' AND DATE '2023-01-01', FALSE) = FALSE
         THEN 'bad_date' END,
    CASE WHEN COALESCE(TRANSACTION_TYPE IN ('Education', 'Entertainment', 'Healthcare',
                       'Grocery', 'Test', 'Gas', 'Bills'), FALSE) = FALSE THEN 'unknown_type' END,
    CASE WHEN COALESCE(CUST_SSN BETWEEN 1 AND 999999999, FALSE) = FALSE THEN 'bad_ssn' END,
    CASE WHEN TRANSACTION_VALUE IS NULL THEN 'missing_value' END,
    CASE WHEN BRANCH_CODE IS NULL THEN 'missing_branch' END], lambda x: x IS NOT NULL) AS reasons
  FROM card_transactions)
SELECT CREDIT_CARD_NO, DAY, MONTH, YEAR, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE,
       TRANSACTION_VALUE, TRANSACTION_ID, len(reasons) = 0 AS valid, reasons
FROM r
"""

VALIDATE_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN COALESCE(SSN BETWEEN 1 AND 999999999, FALSE) = FALSE THEN 'bad_ssn' END,
    CASE WHEN COALESCE(trim(FIRST_NAME) = '', TRUE) OR COALESCE(trim(LAST_NAME) = '', TRUE)
         THEN 'missing_name' END,
    CASE WHEN NOT {_CARD} THEN 'card_format' END,
    CASE WHEN NOT regexp_full_match(COALESCE(CUST_STATE, ''), '[A-Za-z]{{2}}') THEN 'state_format' END,
    CASE WHEN NOT regexp_full_match(COALESCE(CUST_ZIP, ''), '[0-9]+')
              OR COALESCE(TRY_CAST(CUST_ZIP AS BIGINT) BETWEEN 1000 AND 99999, FALSE) = FALSE
         THEN 'zip_format' END,
    CASE WHEN NOT regexp_full_match(COALESCE(CAST(CUST_PHONE AS VARCHAR), ''),
                                    '[0-9]{{7}}|[0-9]{{10}}') THEN 'phone_format' END,
    CASE WHEN NOT {_EMAIL} THEN 'email_format' END,
    CASE WHEN NOT {_INSTANT} THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM card_customers)
SELECT SSN, CREDIT_CARD_NO, CUST_EMAIL, len(reasons) = 0 AS valid, reasons FROM r
"""

VALIDATE_BRANCHES_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN BRANCH_ZIP IS NULL THEN 'zip_missing' END,
    CASE WHEN BRANCH_ZIP IS NOT NULL AND BRANCH_ZIP NOT BETWEEN 1000 AND 99999 THEN 'zip_range' END,
    CASE WHEN NOT regexp_full_match(COALESCE(BRANCH_PHONE, ''), '[0-9]{{10}}') THEN 'phone_format' END,
    CASE WHEN NOT regexp_full_match(COALESCE(BRANCH_STATE, ''), '[A-Za-z]{{2}}') THEN 'state_format' END,
    CASE WHEN NOT {_INSTANT} THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM bank_branches)
SELECT BRANCH_CODE, len(reasons) = 0 AS valid, reasons FROM r
"""


def _not_in(col: str, values: list) -> str:
    vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
    return f"CASE WHEN COALESCE({col} IN ({vals}), FALSE) = FALSE THEN '{col}' END"


VALIDATE_LOANS_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN NOT regexp_full_match(COALESCE(Application_ID, ''), 'LP[0-9]+') THEN 'Application_ID' END,
    {_not_in('Gender', ['Male', 'Female'])},
    {_not_in('Married', ['Yes', 'No'])},
    {_not_in('Dependents', ['0', '1', '2', '3+'])},
    {_not_in('Education', ['Graduate', 'Not Graduate'])},
    {_not_in('Self_Employed', ['Yes', 'No'])},
    {_not_in('Credit_History', [0, 1])},
    {_not_in('Property_Area', ['Rural', 'Semiurban', 'Urban'])},
    {_not_in('Income', ['low', 'medium', 'high'])},
    {_not_in('Application_Status', ['Y', 'N'])}], lambda x: x IS NOT NULL) AS reasons
  FROM loan_applications)
SELECT Application_ID, len(reasons) = 0 AS valid, reasons FROM r
"""

REJECT_SUMMARY_SQL = f"""
WITH t AS ({VALIDATE_TRANSACTIONS_SQL}), c AS ({VALIDATE_CUSTOMERS_SQL}),
b AS ({VALIDATE_BRANCHES_SQL}), l AS ({VALIDATE_LOANS_SQL}),
allr AS (
  SELECT 'transactions' AS feed, reasons FROM t UNION ALL
  SELECT 'customers', reasons FROM c UNION ALL
  SELECT 'branches', reasons FROM b UNION ALL
  SELECT 'loans', reasons FROM l),
totals AS (SELECT feed, count(*) AS total_rows FROM allr GROUP BY feed),
per AS (SELECT feed, unnest(reasons) AS reason FROM allr)
SELECT per.feed, reason, count(*) AS rejected_rows, any_value(totals.total_rows) AS total_rows
FROM per JOIN totals ON per.feed = totals.feed GROUP BY per.feed, reason
"""

# Query name -> reference SQL of its report job.
REFERENCE_SQL = {
    "curate_transactions": CURATE_TRANSACTIONS_SQL,
    "curate_branches": CURATE_BRANCHES_SQL,
    "curate_customers": CURATE_CUSTOMERS_SQL,
    "curate_loans": CURATE_LOANS_SQL,
    "count_by_type": COUNT_BY_TYPE_SQL,
    "totals_by_type": TOTALS_BY_TYPE_SQL,
    "totals_for_type": TOTALS_FOR_TYPE_SQL,
    "totals_by_branch_state": TOTALS_BY_BRANCH_STATE_SQL,
    "totals_for_branch_state": TOTALS_FOR_BRANCH_STATE_SQL,
    "branch_totals": BRANCH_TOTALS_SQL,
    "monthly_totals_by_type": MONTHLY_TOTALS_BY_TYPE_SQL,
    "branch_monthly_totals": BRANCH_MONTHLY_TOTALS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "customer_monthly_spending": CUSTOMER_MONTHLY_SPENDING_SQL,
    "spending_by_customer_and_type": SPENDING_BY_CUSTOMER_AND_TYPE_SQL,
    "top_months_by_count": TOP_MONTHS_BY_COUNT_SQL,
    "top_months_by_value": TOP_MONTHS_BY_VALUE_SQL,
    "rank_branches_by_type": RANK_BRANCHES_BY_TYPE_SQL,
    "top_branches_each_type": TOP_BRANCHES_EACH_TYPE_SQL,
    "monthly_statements": MONTHLY_STATEMENTS_SQL,
    "customers_per_state": CUSTOMERS_PER_STATE_SQL,
    "top_customer_state": TOP_CUSTOMER_STATE_SQL,
    "customer_spending": CUSTOMER_SPENDING_SQL,
    "top_spenders": TOP_SPENDERS_SQL,
    "customer_state_spending": CUSTOMER_STATE_SPENDING_SQL,
    "masked_customer_extract": MASKED_CUSTOMER_EXTRACT_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "stale_card_transactions": STALE_CARD_TRANSACTIONS_SQL,
    "enriched_transactions": ENRICHED_TRANSACTIONS_SQL,
    "unmatched_transaction_keys": UNMATCHED_TRANSACTION_KEYS_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "duplicate_customer_keys": DUPLICATE_CUSTOMER_KEYS_SQL,
    "duplicate_loan_applications": DUPLICATE_LOAN_APPLICATIONS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "loan_counts_by_employment": LOAN_COUNTS_BY_EMPLOYMENT_SQL,
    "loan_counts_by_demographic": LOAN_COUNTS_BY_DEMOGRAPHIC_SQL,
    "loan_status_share": LOAN_STATUS_SHARE_SQL,
    "loan_rejection_rate": LOAN_REJECTION_RATE_SQL,
    "loan_rejection_rates_by_segment": LOAN_REJECTION_RATES_BY_SEGMENT_SQL,
    "loan_approval_by_credit_history": LOAN_APPROVAL_BY_CREDIT_HISTORY_SQL,
    "loan_approval_by_area_income": LOAN_APPROVAL_BY_AREA_INCOME_SQL,
    "validate_transactions": VALIDATE_TRANSACTIONS_SQL,
    "validate_customers": VALIDATE_CUSTOMERS_SQL,
    "validate_branches": VALIDATE_BRANCHES_SQL,
    "validate_loans": VALIDATE_LOANS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
}
