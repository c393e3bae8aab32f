"""Declared schemas of the raw feeds and the curated tables.

Feeds are read with these schemas instead of inferring types, which saves a
full pass over every file and keeps types stable when a file happens to hold
only nulls in a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feeds, columns in feed order.
RAW_TRANSACTIONS = T.StructType([
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("DAY", T.LongType()),
    T.StructField("MONTH", T.LongType()),
    T.StructField("YEAR", T.LongType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("TRANSACTION_ID", T.LongType()),
])

RAW_BRANCHES = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.LongType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.StringType()),
    T.StructField("CUST_PHONE", T.LongType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

RAW_LOANS = T.StructType([
    T.StructField("Application_ID", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Married", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("Education", T.StringType()),
    T.StructField("Self_Employed", T.StringType()),
    T.StructField("Credit_History", T.LongType()),
    T.StructField("Property_Area", T.StringType()),
    T.StructField("Income", T.StringType()),
    T.StructField("Application_Status", T.StringType()),
])

RAW_PROFILE_CHANGES = T.StructType([
    T.StructField("CHANGE_SEQ", T.LongType()),
    T.StructField("SSN", T.LongType()),
    T.StructField("CHANGE_KIND", T.StringType()),
    T.StructField("FULL_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("STREET_NUMBER", T.LongType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("ZIP", T.LongType()),
    T.StructField("PHONE", T.LongType()),
    T.StructField("EMAIL", T.StringType()),
    T.StructField("REQUESTED_AT", T.TimestampType()),
])

# Feed name -> (file stem in a feed folder, declared schema).
FEEDS = {
    "transactions": ("card_transactions", RAW_TRANSACTIONS),
    "branches": ("bank_branches", RAW_BRANCHES),
    "customers": ("card_customers", RAW_CUSTOMERS),
    "loans": ("loan_applications", RAW_LOANS),
    "profile_changes": ("profile_changes", RAW_PROFILE_CHANGES),
}

# Curated tables, columns in output order.
CURATED_TRANSACTIONS = T.StructType([
    T.StructField("CUST_CC_NO", T.StringType()),
    T.StructField("TIMEID", T.StringType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("TRANSACTION_ID", T.LongType()),
])

CURATED_BRANCHES = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.IntegerType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
])

CURATED_CUSTOMERS = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("FULL_STREET_ADDRESS", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.IntegerType()),
    T.StructField("CUST_PHONE", T.StringType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
])

CURATED_LOANS = T.StructType([
    T.StructField("Application_ID", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Married", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("Education", T.StringType()),
    T.StructField("Self_Employed", T.StringType()),
    T.StructField("Credit_History", T.IntegerType()),
    T.StructField("Property_Area", T.StringType()),
    T.StructField("Income", T.StringType()),
    T.StructField("Application_Status", T.StringType()),
])

CUSTOMER_COLUMNS = [f.name for f in CURATED_CUSTOMERS.fields]
TRANSACTION_COLUMNS = [f.name for f in CURATED_TRANSACTIONS.fields]

# Published table names of the warehouse, one per curated feed.
TABLE_NAMES = {
    "transactions": "CDW_SAPP_CREDIT_CARD",
    "branches": "CDW_SAPP_BRANCH",
    "customers": "CDW_SAPP_CUSTOMER",
    "loans": "CDW_SAPP_loan_application",
}

# Declared database column types of the published tables.  Integer keys are
# BIGINT because the feeds carry 64-bit keys, and the street address holds
# 200 characters because delivered street addresses exceed 100.
JDBC_COLUMN_TYPES = {
    "CDW_SAPP_CREDIT_CARD": (
        "CUST_CC_NO VARCHAR(16), TIMEID VARCHAR(10), CUST_SSN BIGINT, BRANCH_CODE BIGINT, "
        "TRANSACTION_TYPE VARCHAR(50), TRANSACTION_VALUE DOUBLE, TRANSACTION_ID BIGINT"),
    "CDW_SAPP_BRANCH": (
        "BRANCH_CODE BIGINT, BRANCH_NAME VARCHAR(50), BRANCH_STREET VARCHAR(100), "
        "BRANCH_CITY VARCHAR(50), BRANCH_STATE VARCHAR(10), BRANCH_ZIP INT, "
        "BRANCH_PHONE VARCHAR(50), LAST_UPDATED TIMESTAMP"),
    "CDW_SAPP_CUSTOMER": (
        "SSN BIGINT, FIRST_NAME VARCHAR(50), MIDDLE_NAME VARCHAR(50), LAST_NAME VARCHAR(50), "
        "CREDIT_CARD_NO VARCHAR(16), FULL_STREET_ADDRESS VARCHAR(200), CUST_CITY VARCHAR(50), "
        "CUST_STATE VARCHAR(10), CUST_COUNTRY VARCHAR(50), CUST_ZIP INT, "
        "CUST_PHONE VARCHAR(50), CUST_EMAIL VARCHAR(100), LAST_UPDATED TIMESTAMP"),
    "CDW_SAPP_loan_application": (
        "Application_ID VARCHAR(20), Gender VARCHAR(20), Married VARCHAR(20), "
        "Dependents VARCHAR(20), Education VARCHAR(20), Self_Employed VARCHAR(20), "
        "Credit_History INT, Property_Area VARCHAR(20), Income VARCHAR(20), "
        "Application_Status VARCHAR(20)"),
}

# The seven transaction types the card system issues.
TRANSACTION_TYPES = ["Education", "Entertainment", "Healthcare", "Grocery", "Test", "Gas", "Bills"]
