"""Tables behind dashboards: totals for every choice of filters, branches that share customers, unusual spending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import work_dir
from .dimensions import latest_customer
from .joins import save_list

DIMENSIONS = ["BRANCH_STATE", "CUST_STATE", "TRANSACTION_TYPE", "month_key"]


def _mark_first_rows(sums: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Mark, for each choice of branch state, type and month, every customer's first row with the same values.

    ``sums`` has one row per customer and combination of the three.  Returns
    it with a column of ones and zeros for each choice, and their names by
    choice.  Sorted by all three dimensions, a customer's rows show the first
    ones for every leading part of that order, so three orders serve all
    choices.  Each order is added by itself, so that the next sort holds its
    marks but not the values compared to find them.
    """
    dimensions = [d for d in DIMENSIONS if d != "CUST_STATE"]
    names = {",".join(dimensions): "customers"}
    marked = sums.withColumn("customers", F.lit(1))
    for i in range(len(dimensions)):
        order = dimensions[i:] + dimensions[:i]
        rows = Window.partitionBy("CUST_SSN").orderBy(*order)
        first = F.row_number().over(rows) == 1
        marks = {} if "" in names else {"": first}
        for n, d in enumerate(order[:-1], 1):
            first = first | ~F.lag(d).over(rows).eqNullSafe(F.col(d))
            marks[",".join(x for x in dimensions if x in order[:n])] = first
        names |= {choice: f"customers_{len(names) + k}" for k, choice in enumerate(marks)}
        marked = marked.withColumns({names[choice]: mark.cast("int") for choice, mark in marks.items()})
    return marked, names


def _chosen(dimensions: list[str]) -> Column:
    return F.array_join(F.array_compact(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])), ",")


def dashboard_totals(trusted: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions, value and different customers for every choice of the four dimensions.

    ``trusted`` and ``customers`` are curated.  Transactions are first summed
    up per customer, branch state, type and month.  A customer is counted on
    the first of their rows with the same values, which turns the number of
    different customers into a sum; the sixteen groupings then work on one row
    per combination of the dimensions, however many customers there are.
    ``chosen`` names the dimensions of a row; the others are null in it.
    """
    home = latest_customer(customers, ["CUST_STATE"]).withColumnRenamed("SSN", "CUST_SSN")
    states = branches.select("BRANCH_CODE", "BRANCH_STATE").distinct()
    sums = trusted.join(states, "BRANCH_CODE").groupBy(
        "CUST_SSN", "BRANCH_STATE", "TRANSACTION_TYPE", C.month_key("TIMEID").alias("month_key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(C.money_cents("TRANSACTION_VALUE")).alias("cents"))
    marked, counted = _mark_first_rows(sums)
    # Home states come last: the rows are in order of customers by then and need no further sort.
    combinations = marked.join(home, "CUST_SSN") \
        .groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("n", "cents", *counted.values())])
    # A customer has one home state, so choosing it too changes no customer's first row.
    choice = _chosen([d for d in DIMENSIONS if d != "CUST_STATE"])
    customer_count = F.coalesce(*[F.when(choice == c, F.sum(name)) for c, name in counted.items()])
    return combinations.cube(*DIMENSIONS).agg(
        _chosen(DIMENSIONS).alias("chosen"), F.sum("n").alias("transaction_count"),
        (F.sum("cents") / 100.0).alias("total_value"), customer_count.alias("customer_count")) \
        .where("transaction_count > 0").select(
        "chosen", *DIMENSIONS, "transaction_count", "total_value", "customer_count")


def branch_overlap(tx: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """For each ordered pair of branches, how many customers of the first also use the second.

    Customers who use the same set of branches are counted together before
    pairs are formed, so the number of pairs depends on the branches and not
    on how many customers or transactions there are.
    """
    used = tx.select(F.col("CUST_SSN").alias("SSN"), "BRANCH_CODE") \
        .join(branches.select("BRANCH_CODE").distinct(), "BRANCH_CODE", "left_semi") \
        .groupBy("SSN").agg(F.sort_array(F.collect_set("BRANCH_CODE")).alias("codes")) \
        .join(customers.select("SSN").distinct(), "SSN", "left_semi")
    sets = used.groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    # Each pair is counted once, under its lower code, and then given in both directions.
    others = F.explode(F.slice("codes", F.col("place") + 1, F.size("codes"))).alias("higher")
    counted = sets.select("codes", "n", F.posexplode("codes").alias("place", "lower")).select("lower", "n", others) \
        .groupBy("lower", "higher").agg(F.sum("n").alias("shared_customers"))
    pairs = counted.select("shared_customers", F.stack(F.lit(2), "lower", "higher", "higher", "lower").alias(
        "BRANCH_CODE", "OTHER_BRANCH_CODE"))
    # A branch paired with itself counts all its customers.
    own = F.max(F.when(F.col("BRANCH_CODE") == F.col("OTHER_BRANCH_CODE"), F.col("shared_customers")))
    return pairs.withColumn("customer_count", own.over(Window.partitionBy("BRANCH_CODE"))) \
        .where("BRANCH_CODE != OTHER_BRANCH_CODE").select(
        "BRANCH_CODE", "OTHER_BRANCH_CODE", "customer_count", "shared_customers",
        (F.col("shared_customers") / F.col("customer_count")).alias("share"))


def unusual_transactions(trusted: DataFrame, days: int = 90, factor: float = 5, min_past: int = 5) -> DataFrame:
    """Transactions above ``factor`` times the customer's mean of the ``days`` days before.

    The past of a transaction needs ``min_past`` transactions or more and
    leaves out its own day.  It is summed up per customer and day first, so a
    customer with very many transactions is a few hundred rows in the window.
    Few days hold an unusual transaction, which the day's largest value tells;
    only these days are saved and joined to the transactions again.
    """
    day = F.unix_date(F.to_date("TIMEID", "yyyyMMdd")).alias("_day")
    dated = trusted.select("*", day)
    cents = C.money_cents("TRANSACTION_VALUE")
    daily = dated.groupBy("CUST_SSN", "_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents).alias("cents"), F.max(cents).alias("largest"))
    past = Window.partitionBy("CUST_SSN").orderBy("_day").rangeBetween(-days, -1)

    def above(value: Column) -> Column:
        # Whole cents on both sides, so that equal amounts compare as equal.
        return value * F.col("past_count") > F.lit(factor) * F.col("_past_cents")

    before = daily.select("CUST_SSN", "_day", "largest", F.sum("n").over(past).alias("past_count"),
                          F.sum("cents").over(past).alias("_past_cents")) \
        .where((F.col("past_count") >= min_past) & above(F.col("largest"))).drop("largest")
    unusual_days = save_list(before, work_dir(trusted.sparkSession, "unusual_days"))
    return dated.join(unusual_days, ["CUST_SSN", "_day"]).where(above(cents)).select(
        "TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
        "past_count", (F.col("_past_cents") / 100.0 / F.col("past_count")).alias("past_mean"))
