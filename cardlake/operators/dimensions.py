"""One-row-per-key views of the customer and branch tables.

The customer feed may deliver an SSN more than once (a later row with a new
email, or an exact repeat).  Reports that attach customer attributes to
transactions must not multiply a transaction by such repeats, so they join to
``latest_customer``: the SSN's row with the latest ``LAST_UPDATED`` instant.
It is a grouped ``min`` over an ordering struct, which Spark aggregates
partially on each partition before the shuffle, with no sort or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def latest_per_key(df: DataFrame, key: str, instant: str, ties: list[str],
                   keep: list[str]) -> DataFrame:
    """For each ``key``, the ``keep`` columns of its row with the latest
    ``instant`` (null instants last); ties go to the least ``ties`` values,
    nulls last."""
    order = [F.col(instant).isNull(), -F.unix_micros(F.col(instant))]
    for t in ties:
        order += _asc_nulls_last(F.col(t))
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in keep]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def latest_customer(customers: DataFrame, columns: list[str],
                    ties: list[str] | None = None) -> DataFrame:
    """SSN plus ``columns`` from each SSN's latest curated customer row."""
    return latest_per_key(customers, "SSN", "LAST_UPDATED", ties or columns, columns)


def branch_states(branches: DataFrame) -> DataFrame:
    """``BRANCH_CODE``, ``BRANCH_STATE``; the branch feed has unique codes."""
    return branches.select("BRANCH_CODE", "BRANCH_STATE")
