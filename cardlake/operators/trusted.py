"""The clean transaction table: re-deliveries once, type names repaired, doubtful rows set aside.

Few transactions need a comparison with others: those whose id occurs more
than once.  The repeated ids and the unknown customers are therefore listed
first, from one narrow column each, and saved, so that Spark knows the size of
the lists and can broadcast them.  All other rows are then judged where they
are read, without a shuffle.  The rows with a repeated id are saved too once
they are judged, because they are needed twice: to find ids whose rows differ,
and as rows of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..schemas import TRANSACTION_TYPES
from ..session import work_dir
from .joins import save_list


def repair_type(column: str = "TRANSACTION_TYPE") -> Column:
    """The exact name of a type written in another case or with white space around it."""
    name = F.initcap(F.regexp_replace(column, r"^\s+|\s+$", ""))
    return F.when(name.isin(TRANSACTION_TYPES), name).otherwise(F.col(column))


def check_trust(raw: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each different raw transaction once, with ``copies``, ``reasons`` and ``trusted``.

    Reasons are the codes of broken field rules, ``unknown_customer``,
    ``unknown_branch`` and, for rows that pass these but differ under one
    TRANSACTION_ID, ``conflicting_id``.
    """
    folder = work_dir(raw.sparkSession, "trust_lists")
    ssns = customers.select(F.col("SSN").alias("_ssn"))
    unknown = save_list(raw.select(F.col("CUST_SSN").alias("_ssn")).distinct().join(ssns, "_ssn", "left_anti"),
                        f"{folder}/unknown_customers").withColumn("_unknown", F.lit(True))
    repeated = save_list(raw.groupBy(F.col("TRANSACTION_ID").alias("_id")).count().where("count > 1").select("_id"),
                         f"{folder}/repeated_ids")
    codes = branches.select("BRANCH_CODE").distinct().withColumn("_branch", F.lit(True))
    rules = [*R.transaction_rules(), ("unknown_customer", F.col("_unknown").isNotNull()),
             ("unknown_branch", F.col("_branch").isNull())]

    def checked(rows: DataFrame) -> DataFrame:
        known = rows.join(codes, "BRANCH_CODE", "left") \
            .join(unknown, F.col("CUST_SSN").eqNullSafe(F.col("_ssn")), "left")
        return known.select(*raw.columns, "copies", R.reasons(rules).alias("reasons"))

    repaired = raw.withColumn("TRANSACTION_TYPE", repair_type())
    same_id = F.col("TRANSACTION_ID").eqNullSafe(F.col("_id"))
    single = checked(repaired.join(repeated, same_id, "left_anti").withColumn("copies", F.lit(1).cast("long")))
    several = save_list(checked(repaired.join(repeated, same_id, "left_semi").groupBy(*raw.columns)
                                .agg(F.count(F.lit(1)).alias("copies"))), f"{folder}/repeated_rows")
    conflicts = several.where(F.size("reasons") == 0).groupBy(F.col("TRANSACTION_ID").alias("_id")).count() \
        .where("count > 1").select("_id", F.lit(True).alias("_conflict"))
    conflict = (F.size("reasons") == 0) & F.col("_conflict").isNotNull()
    reasons = F.when(conflict, F.array(F.lit("conflicting_id"))).otherwise(F.col("reasons"))
    compared = several.join(conflicts, same_id, "left").select(*raw.columns, "copies", reasons.alias("reasons"))
    return single.unionByName(compared).withColumn("trusted", F.size("reasons") == 0)
