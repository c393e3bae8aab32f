"""Data-quality checks: field rules, duplicate keys, unmatched keys, shapes.

Validation never drops a row: it adds ``reasons`` (the codes of the broken
rules) and ``valid``, and ``split_valid`` divides the result into rows to
load and rejects to quarantine.  Rules are plain column expressions
(``functions.rules``), so a validation is one projection fused into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_instant
from ..functions import rules as R


def _with_reasons(df: DataFrame, rules) -> DataFrame:
    checked = df.select("*", R.reasons(rules).alias("reasons"))
    return checked.select(*df.columns, (F.size("reasons") == 0).alias("valid"), "reasons")


def validate_transactions(raw: DataFrame, first_date: str = R.FIRST_TRANSACTION_DATE,
                          last_date: str = R.LAST_TRANSACTION_DATE) -> DataFrame:
    """Raw transactions with ``valid`` and the codes of the rules they break."""
    return _with_reasons(raw, R.transaction_rules(first_date, last_date))


def validate_customers(raw: DataFrame, email_pattern: str = R.EMAIL) -> DataFrame:
    """SSN, card and email of each raw customer row with rule codes."""
    checked = raw.select("*", R.reasons(R.customer_rules(email_pattern)).alias("reasons"))
    return checked.select("SSN", "CREDIT_CARD_NO", "CUST_EMAIL",
                          (F.size("reasons") == 0).alias("valid"), "reasons")


def validate_branches(raw: DataFrame) -> DataFrame:
    """Branch codes with the rules each raw branch row breaks."""
    checked = raw.select("*", R.reasons(R.branch_rules()).alias("reasons"))
    return checked.select("BRANCH_CODE", (F.size("reasons") == 0).alias("valid"), "reasons")


def validate_loans(raw: DataFrame) -> DataFrame:
    """Application ids with the columns whose value is outside its domain."""
    checked = raw.select("*", R.reasons(R.loan_rules()).alias("reasons"))
    return checked.select("Application_ID", (F.size("reasons") == 0).alias("valid"), "reasons")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, rejected rows with reasons)."""
    valid = checked.where("valid").drop("valid", "reasons")
    rejects = checked.where(~F.col("valid")).drop("valid")
    return valid, rejects


def reject_summary(checked: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule, per feed, next to the feed's row count.

    ``checked`` maps a feed name to its validation output.  Each feed is
    read once: rows are counted per combination of reasons, and only those few
    combinations are taken apart.  A null entry in each counts all its rows; the
    feed total is then spread over the reason rows.
    """
    parts = []
    for feed, df in checked.items():
        entries = F.concat(F.array(F.lit(None).cast("string")), F.col("reasons"))
        counts = (df.groupBy("reasons").agg(F.count(F.lit(1)).alias("n"))
                  .select("n", F.explode(entries).alias("reason"))
                  .groupBy("reason").agg(F.sum("n").alias("rejected_rows")))
        total = F.max(F.when(F.col("reason").isNull(), F.col("rejected_rows"))).over(
            Window.partitionBy(F.lit(feed)))
        parts.append(counts.select(F.lit(feed).alias("feed"), "reason", "rejected_rows",
                                   total.alias("total_rows"))
                     .where(F.col("reason").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def full_row_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key carried by two or more rows: ``copies`` and ``distinct_versions``.

    Identical rows are first grouped on every column (null equals null in a
    grouping), which spreads even a hot key over many tasks; the second
    grouping then sees one row per distinct version.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") > 1))


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows, with copies and distinct versions.

    Ids are counted first (one narrow column); only rows of repeated ids are
    compared in full.  The set of repeated ids is small and is broadcast by
    Spark when its measured size allows, else joined by sort-merge.
    """
    repeated = (raw.groupBy("TRANSACTION_ID").count().where(F.col("count") > 1)
                .select("TRANSACTION_ID"))
    candidates = raw.join(repeated, "TRANSACTION_ID", "left_semi")
    return full_row_versions(candidates, "TRANSACTION_ID")


def duplicate_customer_keys(raw: DataFrame) -> DataFrame:
    """SSNs on two or more customer rows with their latest update instant."""
    latest = (raw.groupBy("SSN")
              .agg(F.max(parse_instant("LAST_UPDATED")).alias("latest_update")))
    return (full_row_versions(raw, "SSN").join(latest, "SSN", "inner")
            .select("SSN", "copies", "distinct_versions", "latest_update"))


def duplicate_loan_applications(raw: DataFrame) -> DataFrame:
    """Application ids on two or more loan rows."""
    return full_row_versions(raw, "Application_ID")


def unmatched_transaction_keys(tx: DataFrame, customers: DataFrame,
                               branches: DataFrame) -> DataFrame:
    """Transaction SSNs and branch codes with no match, with their row counts.

    Transactions are counted per key before the anti-joins, so the joins see
    one row per key value.
    """
    ssn_counts = tx.groupBy(F.col("CUST_SSN").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    code_counts = tx.groupBy(F.col("BRANCH_CODE").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    known_ssn = customers.select(F.col("SSN").alias("key_value")).distinct()
    known_code = branches.select(F.col("BRANCH_CODE").alias("key_value"))
    # A null key never matches: the anti-join keeps it.
    return (ssn_counts.join(known_ssn, "key_value", "left_anti")
            .select(F.lit("customer").alias("key_kind"), "key_value", "row_count")
            .unionByName(code_counts.join(known_code, "key_value", "left_anti")
                         .select(F.lit("branch").alias("key_kind"), "key_value", "row_count")))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table, one output row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


class FeedShapeError(RuntimeError):
    """Raised when a feed does not have the expected rows and columns."""


def feed_shapes(feeds: dict[str, DataFrame], expected: dict[str, tuple[int, int]]) -> DataFrame:
    """Actual against expected (rows, columns) per feed, with ``ok``.

    ``feeds`` must be read as stored, so that the column count is what the
    feed really carries rather than a declared schema's.
    """
    parts = []
    for name, df in feeds.items():
        rows, cols = expected[name]
        parts.append(df.agg(F.count(F.lit(1)).alias("actual_rows")).select(
            F.lit(name).alias("feed"), "actual_rows",
            F.lit(len(df.columns)).cast("int").alias("actual_columns"),
            F.lit(int(rows)).cast("long").alias("expected_rows"),
            F.lit(int(cols)).cast("int").alias("expected_columns")))
    shapes = reduce(DataFrame.unionByName, parts)
    return shapes.withColumn("ok", (F.col("actual_rows") == F.col("expected_rows"))
                             & (F.col("actual_columns") == F.col("expected_columns")))


def check_feed_shapes(feeds: dict[str, DataFrame],
                      expected: dict[str, tuple[int, int]]) -> DataFrame:
    """Gate a load: return the shape rows, raising if any feed mismatches.

    The shapes are computed once and returned as a small local DataFrame so
    that the caller can show them; the error names the failing feeds.
    """
    shapes = feed_shapes(feeds, expected)
    rows = shapes.collect()
    result = shapes.sparkSession.createDataFrame(rows, shapes.schema)
    bad = [r["feed"] for r in rows if not r["ok"]]
    if bad:
        err = FeedShapeError(f"feed shape mismatch: {', '.join(bad)}")
        err.shapes = result
        raise err
    return result
