"""Join policy: size-checked broadcasts and hot-key splitting.

Broadcasts.  Operators write plain joins and let Spark choose the strategy.
Spark broadcasts a side only when its size is known to be small: at planning
from file sizes (``spark.sql.autoBroadcastJoinThreshold``), and with
adaptive execution from the actual size of the side's shuffle output
(``spark.sql.adaptive.autoBroadcastJoinThreshold``).  Anything larger stays
a sort-merge join.  The branch table and sets derived from the change log
are broadcast this way; the customer table, which grows with the data, is
broadcast only when it really is small.

Hot keys.  One card holder may carry a tenth or more of all transactions.
Aggregations handle this by combining on the map side.  Row-level joins to
the customer table use ``skew_split_join``: keys carrying a large share of
the fact rows are found with a partially aggregated count, their rows are
joined against a broadcast of only their dimension rows (at most
``1 / share`` keys, one row each), rows without a key skip the join, and the
remaining rows take an ordinary join.  No task receives all the rows of a
hot key.  The share alone decides, so every table size takes the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it carries at least this share of the fact rows.
HOT_KEY_SHARE = 0.01


def save_list(rows: DataFrame, path: str) -> DataFrame:
    """Save a short list in a new folder and read it back, so that Spark knows its size and can broadcast it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hot_keys(fact: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys carrying at least ``share`` of the rows.

    At most ``1 / share`` keys qualify, so the list brought to the driver is
    bounded whatever the data size.
    """
    threshold = fact.count() * share
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") >= threshold).select(key).collect()]


def skew_split_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                    share: float = HOT_KEY_SHARE) -> DataFrame:
    """Join ``fact`` to a one-row-per-key ``dim`` on ``key``, hot keys split off.

    The result has the fact's rows (``how='left'``) or its matched rows
    (``how='inner'``), each once.
    """
    is_hot = F.col(key).isin(hot_keys(fact, key, share))
    hot_rows = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_rows = fact.where(~is_hot).join(dim.where(~is_hot), key, how)
    joined = hot_rows.unionByName(cold_rows)
    if how == "left":
        joined = joined.unionByName(fact.where(F.col(key).isNull()), allowMissingColumns=True)
    return joined
