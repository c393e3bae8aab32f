"""Reference SQL for the customer update jobs, in DuckDB's dialect.

Written from the rules of the change log independently of the Spark code:
requests count once per ``CHANGE_SEQ``, are checked against their kind's
rules and the customer table, and each customer column takes the value of
the latest valid request that sets it.  The bulk update stamps with the
latest request time of the log.
"""

from __future__ import annotations

from .reference_sql import CURATE_CUSTOMERS_SQL, _initcap

_EMAIL = r"'[A-Za-z0-9._-]+@[^@\s]*\.[^@\s]*[A-Za-z]{2}'"

CHECKED_REQUESTS = rf"""
req AS (
  SELECT CHANGE_SEQ, any_value(SSN) AS SSN, any_value(CHANGE_KIND) AS CHANGE_KIND,
         any_value(FULL_NAME) AS FULL_NAME, any_value(CREDIT_CARD_NO) AS CREDIT_CARD_NO,
         any_value(STREET_NAME) AS STREET_NAME, any_value(STREET_NUMBER) AS STREET_NUMBER,
         any_value(CITY) AS CITY, any_value(STATE) AS STATE, any_value(COUNTRY) AS COUNTRY,
         any_value(ZIP) AS ZIP, any_value(PHONE) AS PHONE, any_value(EMAIL) AS EMAIL,
         any_value(REQUESTED_AT) AS REQUESTED_AT, count(*) AS copies
  FROM profile_changes GROUP BY CHANGE_SEQ),
k AS (
  SELECT *, lower(trim(CHANGE_KIND)) AS kind,
         SSN IN (SELECT SSN FROM card_customers) AS known FROM req),
checked AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN kind NOT IN ('name', 'card', 'address', 'phone', 'email') THEN 'unknown_kind' END,
    CASE WHEN NOT known THEN 'unknown_customer' END,
    CASE WHEN kind = 'name' AND NOT regexp_full_match(COALESCE(FULL_NAME, ''),
         '\s*[A-Za-z]+(\s+[A-Za-z]+){{1,2}}\s*') THEN 'name_format' END,
    CASE WHEN kind = 'card' AND NOT regexp_full_match(COALESCE(CREDIT_CARD_NO, ''), '[0-9]{{16}}')
         THEN 'card_format' END,
    CASE WHEN kind = 'address' AND (
           NOT regexp_full_match(COALESCE(STREET_NAME, ''), '[A-Za-z]+( [A-Za-z]+)*')
           OR NOT regexp_full_match(COALESCE(CITY, ''), '[A-Za-z]+')
           OR NOT regexp_full_match(COALESCE(STATE, ''), '[A-Za-z]{{2}}')
           OR NOT regexp_matches(COALESCE(COUNTRY, ''), '^[A-Za-z]{{3}}')
           OR STREET_NUMBER IS NULL OR ZIP IS NULL) THEN 'address_format' END,
    CASE WHEN kind = 'phone' AND COALESCE(PHONE BETWEEN 1000000000 AND 9999999999, FALSE) = FALSE
         THEN 'phone_format' END,
    CASE WHEN kind = 'email' AND NOT regexp_full_match(COALESCE(EMAIL, ''), {_EMAIL})
         THEN 'email_format' END], lambda x: x IS NOT NULL)) AS reasons
  FROM k)
"""

VALIDATE_CUSTOMER_CHANGES_SQL = f"""
WITH {CHECKED_REQUESTS}
SELECT CHANGE_SEQ, SSN, kind, len(reasons) = 0 AS valid, reasons FROM checked
"""

UNKNOWN_CHANGE_KEYS_SQL = f"""
WITH {CHECKED_REQUESTS}
SELECT SSN, count(*) AS requests, min(REQUESTED_AT) AS first_requested_at,
       max(REQUESTED_AT) AS last_requested_at
FROM checked WHERE NOT known GROUP BY SSN
"""

_WINNERS = rf"""
valid AS (
  SELECT *, string_split(regexp_replace(regexp_replace(FULL_NAME, '^\s+|\s+$', '', 'g'),
                                        '\s+', ' ', 'g'), ' ') AS w
  FROM checked WHERE len(reasons) = 0),
name_w AS (SELECT * FROM (SELECT SSN, CHANGE_SEQ AS seq, {_initcap('w[1]')} AS FIRST_NAME,
                  {_initcap('w[-1]')} AS LAST_NAME, row_number() OVER (PARTITION BY SSN
                  ORDER BY REQUESTED_AT DESC, CHANGE_SEQ DESC) AS rn
           FROM valid WHERE kind = 'name') WHERE rn = 1),
middle_w AS (SELECT * FROM (SELECT SSN, CHANGE_SEQ AS seq, lower(w[2]) AS MIDDLE_NAME,
                  row_number() OVER (PARTITION BY SSN ORDER BY REQUESTED_AT DESC, CHANGE_SEQ DESC) AS rn
           FROM valid WHERE kind = 'name' AND len(w) = 3) WHERE rn = 1),
card_w AS (SELECT * FROM (SELECT SSN, CHANGE_SEQ AS seq, CREDIT_CARD_NO,
                  row_number() OVER (PARTITION BY SSN ORDER BY REQUESTED_AT DESC, CHANGE_SEQ DESC) AS rn
           FROM valid WHERE kind = 'card') WHERE rn = 1),
address_w AS (SELECT * FROM (SELECT SSN, CHANGE_SEQ AS seq,
                  {_initcap('STREET_NAME')} || ', ' || CAST(STREET_NUMBER AS VARCHAR) AS FULL_STREET_ADDRESS,
                  {_initcap('CITY')} AS CUST_CITY, upper(STATE) AS CUST_STATE,
                  {_initcap('COUNTRY')} AS CUST_COUNTRY, TRY_CAST(ZIP AS INTEGER) AS CUST_ZIP,
                  row_number() OVER (PARTITION BY SSN ORDER BY REQUESTED_AT DESC, CHANGE_SEQ DESC) AS rn
           FROM valid WHERE kind = 'address') WHERE rn = 1),
phone_w AS (SELECT * FROM (SELECT SSN, CHANGE_SEQ AS seq,
                  '(' || substr(CAST(PHONE AS VARCHAR), 1, 3) || ')' || substr(CAST(PHONE AS VARCHAR), 4, 3)
                  || '-' || substr(CAST(PHONE AS VARCHAR), 7, 4) AS CUST_PHONE,
                  row_number() OVER (PARTITION BY SSN ORDER BY REQUESTED_AT DESC, CHANGE_SEQ DESC) AS rn
           FROM valid WHERE kind = 'phone') WHERE rn = 1),
email_w AS (SELECT * FROM (SELECT SSN, CHANGE_SEQ AS seq, EMAIL AS CUST_EMAIL,
                  row_number() OVER (PARTITION BY SSN ORDER BY REQUESTED_AT DESC, CHANGE_SEQ DESC) AS rn
           FROM valid WHERE kind = 'email') WHERE rn = 1)
"""

CHANGE_REQUEST_OUTCOMES_SQL = f"""
WITH {CHECKED_REQUESTS}, {_WINNERS},
won AS (SELECT seq FROM name_w UNION SELECT seq FROM middle_w UNION SELECT seq FROM card_w
        UNION SELECT seq FROM address_w UNION SELECT seq FROM phone_w UNION SELECT seq FROM email_w)
SELECT CHANGE_SEQ, SSN,
       CASE WHEN NOT known THEN 'unknown_customer'
            WHEN len(reasons) > 0 THEN 'invalid'
            WHEN CHANGE_SEQ IN (SELECT seq FROM won) THEN 'applied'
            ELSE 'superseded' END AS outcome,
       copies
FROM checked
"""

CHANGE_REQUESTS_BY_KIND_SQL = f"""
WITH {CHECKED_REQUESTS}, o AS ({CHANGE_REQUEST_OUTCOMES_SQL})
SELECT kind, count(*) FILTER (WHERE outcome = 'applied') AS applied,
       count(*) FILTER (WHERE outcome = 'superseded') AS superseded,
       count(*) FILTER (WHERE outcome = 'invalid') AS invalid,
       count(*) FILTER (WHERE outcome = 'unknown_customer') AS unknown_customer
FROM o JOIN checked USING (CHANGE_SEQ) GROUP BY kind
"""

APPLY_CUSTOMER_CHANGES_SQL = f"""
WITH {CHECKED_REQUESTS}, {_WINNERS},
cust AS ({CURATE_CUSTOMERS_SQL}),
stamp AS (SELECT max(REQUESTED_AT) AT TIME ZONE 'UTC' AS as_of FROM profile_changes),
touched AS (SELECT DISTINCT SSN FROM valid)
SELECT c.SSN,
       CASE WHEN n.SSN IS NOT NULL THEN n.FIRST_NAME ELSE c.FIRST_NAME END AS FIRST_NAME,
       CASE WHEN m.SSN IS NOT NULL THEN m.MIDDLE_NAME ELSE c.MIDDLE_NAME END AS MIDDLE_NAME,
       CASE WHEN n.SSN IS NOT NULL THEN n.LAST_NAME ELSE c.LAST_NAME END AS LAST_NAME,
       CASE WHEN cd.SSN IS NOT NULL THEN cd.CREDIT_CARD_NO ELSE c.CREDIT_CARD_NO END AS CREDIT_CARD_NO,
       CASE WHEN a.SSN IS NOT NULL THEN a.FULL_STREET_ADDRESS ELSE c.FULL_STREET_ADDRESS END
           AS FULL_STREET_ADDRESS,
       CASE WHEN a.SSN IS NOT NULL THEN a.CUST_CITY ELSE c.CUST_CITY END AS CUST_CITY,
       CASE WHEN a.SSN IS NOT NULL THEN a.CUST_STATE ELSE c.CUST_STATE END AS CUST_STATE,
       CASE WHEN a.SSN IS NOT NULL THEN a.CUST_COUNTRY ELSE c.CUST_COUNTRY END AS CUST_COUNTRY,
       CASE WHEN a.SSN IS NOT NULL THEN a.CUST_ZIP ELSE c.CUST_ZIP END AS CUST_ZIP,
       CASE WHEN p.SSN IS NOT NULL THEN p.CUST_PHONE ELSE c.CUST_PHONE END AS CUST_PHONE,
       CASE WHEN e.SSN IS NOT NULL THEN e.CUST_EMAIL ELSE c.CUST_EMAIL END AS CUST_EMAIL,
       CASE WHEN c.SSN IN (SELECT SSN FROM touched) THEN (SELECT as_of FROM stamp)
            ELSE c.LAST_UPDATED END AS LAST_UPDATED
FROM cust c
LEFT JOIN name_w n ON c.SSN = n.SSN LEFT JOIN middle_w m ON c.SSN = m.SSN
LEFT JOIN card_w cd ON c.SSN = cd.SSN LEFT JOIN address_w a ON c.SSN = a.SSN
LEFT JOIN phone_w p ON c.SSN = p.SSN LEFT JOIN email_w e ON c.SSN = e.SSN
"""

# Query name -> reference SQL of its update job.
REFERENCE_SQL = {
    "validate_customer_changes": VALIDATE_CUSTOMER_CHANGES_SQL,
    "unknown_change_keys": UNKNOWN_CHANGE_KEYS_SQL,
    "change_request_outcomes": CHANGE_REQUEST_OUTCOMES_SQL,
    "change_requests_by_kind": CHANGE_REQUESTS_BY_KIND_SQL,
    "apply_customer_changes": APPLY_CUSTOMER_CHANGES_SQL,
}
