"""Customer updates: validate change requests and merge them in bulk.

A change request names an SSN, a kind (name, card, address, phone or email)
and that kind's fields.  Requests are merged into the curated customer table
column by column: each column takes the value of the latest valid request
that sets it (latest ``REQUESTED_AT``, then highest ``CHANGE_SEQ``), so a
phone change never erases an earlier name change, a late request never
overrides a newer one, and a replayed request changes nothing.

The merge is a grouped ``max_by`` per column over the request log (small
next to the customer table), followed by one join that the customer table
streams through; no customer row is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules as R
from ..schemas import CUSTOMER_COLUMNS

# Groups of customer columns that one kind of request sets together.  A name
# request sets the first and last name, and the middle name only when it
# has three words, so the middle name is a slot of its own.
SLOTS = {
    "name": ["FIRST_NAME", "LAST_NAME"],
    "middle": ["MIDDLE_NAME"],
    "card": ["CREDIT_CARD_NO"],
    "address": ["FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP"],
    "phone": ["CUST_PHONE"],
    "email": ["CUST_EMAIL"],
}


def distinct_requests(changes: DataFrame) -> DataFrame:
    """One row per ``CHANGE_SEQ`` with ``copies``: replays count once."""
    cols = [c for c in changes.columns if c != "CHANGE_SEQ"]
    return changes.groupBy("CHANGE_SEQ").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def known_ssns(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Requested SSNs that the customer table carries.

    The requested SSNs (bounded by the request log) are the small side of a
    semi-join over the customer table, which Spark broadcasts once their
    size is measured, so the customer table is scanned but not shuffled.
    """
    wanted = requests.select("SSN").distinct()
    return (customers.select("SSN").join(wanted, "SSN", "left_semi")
            .distinct().withColumn("_known", F.lit(True)))


def check_against(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Requests with ``kind``, ``reasons`` (sorted codes) and ``valid``.

    ``known`` holds the known SSNs with a true ``_known`` column; it is the
    static side of the join, so this also validates a stream of requests.
    """
    with_known = requests.join(known, "SSN", "left")
    checked = with_known.withColumn("kind", R.change_kind("CHANGE_KIND"))
    rules = R.change_rules(F.col("kind"), F.col("_known"))
    checked = checked.withColumn("reasons", R.reasons(rules, sort=True))
    return checked.withColumn("valid", F.size("reasons") == 0).drop("_known")


def check_requests(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct requests with ``kind``, ``reasons`` (sorted codes) and ``valid``."""
    requests = distinct_requests(changes)
    return check_against(requests, known_ssns(requests, customers))


def validate_customer_changes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Per distinct request: SSN, kind, ``valid`` and sorted rule codes."""
    return check_requests(changes, customers).select("CHANGE_SEQ", "SSN", "kind", "valid", "reasons")


def unknown_change_keys(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """SSNs requested but absent from the customer table, with their requests."""
    requests = distinct_requests(changes)
    return (requests.join(known_ssns(requests, customers), "SSN", "left_anti")
            .groupBy("SSN")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("REQUESTED_AT").alias("first_requested_at"),
                 F.max("REQUESTED_AT").alias("last_requested_at")))


def new_values(kind: Column | None = None) -> dict[str, Column]:
    """The customer column values a request sets, normalised like curation."""
    name = C.parse_full_name("FULL_NAME")
    return {
        "FIRST_NAME": name["FIRST_NAME"],
        "LAST_NAME": name["LAST_NAME"],
        "MIDDLE_NAME": name["MIDDLE_NAME"],
        "CREDIT_CARD_NO": F.col("CREDIT_CARD_NO"),
        "FULL_STREET_ADDRESS": C.build_street_address(C.title_words("STREET_NAME"), "STREET_NUMBER"),
        "CUST_CITY": C.title_words("CITY"),
        "CUST_STATE": F.upper("STATE"),
        "CUST_COUNTRY": C.title_words("COUNTRY"),
        "CUST_ZIP": F.col("ZIP").try_cast("int"),
        "CUST_PHONE": C.format_phone("PHONE"),
        "CUST_EMAIL": F.col("EMAIL"),
    }


def slot_is_set(slot: str) -> Column:
    """True when a (valid) request sets the slot's columns."""
    kind = F.col("kind")
    if slot == "middle":
        return (kind == "name") & (F.size(C.words("FULL_NAME")) == 3)
    return kind == slot


def slot_winners(valid: DataFrame, keys: tuple[str, ...] = ("SSN",)) -> DataFrame:
    """Per SSN (or ``keys``) and slot, the values and ``CHANGE_SEQ`` of the latest request.

    ``max_by`` skips requests whose ordering is null, i.e. those that do not
    set the slot; it is a declarative aggregate, partially combined before
    the shuffle and usable as streaming state.
    """
    values = new_values()
    order = F.struct("REQUESTED_AT", "CHANGE_SEQ")
    aggs = []
    for slot, cols in SLOTS.items():
        payload = F.struct(*[values[c].alias(c) for c in cols], F.col("CHANGE_SEQ").alias("seq"),
                           F.col("REQUESTED_AT").alias("at"))
        aggs.append(F.max_by(payload, F.when(slot_is_set(slot), order)).alias(slot))
    return valid.groupBy(*keys).agg(*aggs)


def merge_winners(customers: DataFrame, winners: DataFrame, as_of,
                  keys: tuple[str, ...] = ("SSN",)) -> DataFrame:
    """Apply per-SSN slot winners to the curated customers, stamping ``as_of``.

    ``as_of`` may be a Python datetime or a Column.  Every row of an SSN
    with a winner is stamped, even if no value changes.
    """
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    w = winners.withColumn("_matched", F.lit(True))
    joined = customers.join(w, list(keys), "left")
    out = []
    for c in CUSTOMER_COLUMNS:
        slot = next((s for s, cols in SLOTS.items() if c in cols), None)
        if slot is not None:
            out.append(F.when(F.col(slot).isNotNull(), F.col(f"{slot}.{c}"))
                       .otherwise(F.col(c)).alias(c))
        elif c == "LAST_UPDATED":
            out.append(F.when(F.col("_matched"), stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def valid_requests(changes: DataFrame, customers: DataFrame) -> DataFrame:
    return check_requests(changes, customers).where("valid")


def apply_customer_changes(customers: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The curated customer table after merging every valid change request."""
    return merge_winners(customers, slot_winners(valid_requests(changes, customers)), as_of)


def merge_newer_changes(customers: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Merge, into each customer row, only the requests made after the row's own LAST_UPDATED.

    Rows of one SSN may therefore take different requests; a row without a
    LAST_UPDATED takes all of them.
    """
    since = F.coalesce(F.unix_micros("LAST_UPDATED"), F.lit(-2**62)).alias("_since")
    dated = customers.select("*", since)
    newer = valid_requests(changes, customers).join(dated.select("SSN", "_since").distinct(), "SSN") \
        .where(F.unix_micros("REQUESTED_AT") > F.col("_since"))
    keys = ("SSN", "_since")
    return merge_winners(dated, slot_winners(newer, keys), as_of, keys)


def stamped_rows(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Customer rows that a bulk merge stamps: those of SSNs with a valid request."""
    ssns = valid_requests(changes, customers).select("SSN").distinct()
    return customers.join(ssns, "SSN", "left_semi")


def _outcomes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct requests with their ``kind`` and ``outcome``."""
    checked = check_requests(changes, customers)
    winners = slot_winners(checked.where("valid"))
    winning = winners.select(F.explode(F.array_distinct(F.array_compact(
        F.array(*[F.col(f"{s}.seq") for s in SLOTS])))).alias("CHANGE_SEQ")).withColumn(
        "_won", F.lit(True))
    outcome = (F.when(F.array_contains("reasons", "unknown_customer"), "unknown_customer")
               .when(~F.col("valid"), "invalid")
               .when(F.coalesce(F.col("_won"), F.lit(False)), "applied")
               .otherwise("superseded"))
    return checked.join(winning, "CHANGE_SEQ", "left").withColumn("outcome", outcome)


def change_request_outcomes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """What became of each distinct request: ``unknown_customer``, ``invalid``,
    ``applied`` (it supplies at least one column's final value) or
    ``superseded``."""
    return _outcomes(changes, customers).select("CHANGE_SEQ", "SSN", "outcome", "copies")


def change_requests_by_kind(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of distinct requests with each outcome, per kind of request."""
    outcomes = ["applied", "superseded", "invalid", "unknown_customer"]
    return _outcomes(changes, customers).groupBy("kind").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])


def customer_record_update(customers: DataFrame, ssn: int, request: dict, as_of) -> DataFrame:
    """One request applied to every row of one SSN (the interactive update).

    ``request`` holds ``CHANGE_KIND`` and that kind's fields as in the change
    log.  An invalid request raises ``ValueError``; an unknown SSN leaves
    the table unchanged.  Returns the whole updated table.
    """
    spark = customers.sparkSession
    from ..schemas import RAW_PROFILE_CHANGES

    row = {f.name: None for f in RAW_PROFILE_CHANGES.fields}
    row.update(request)
    row.update({"SSN": int(ssn), "CHANGE_SEQ": row.get("CHANGE_SEQ") or 0})
    if row.get("REQUESTED_AT") is None:
        row["REQUESTED_AT"] = as_of
    one = spark.createDataFrame([row], RAW_PROFILE_CHANGES)
    checked = check_requests(one, customers).first()
    problems = [r for r in checked["reasons"] if r != "unknown_customer"]
    if problems:
        raise ValueError(f"invalid {checked['kind']} change: {', '.join(problems)}")
    if not checked["valid"]:
        return customers
    return merge_winners(customers, slot_winners(check_requests(one, customers).where("valid")),
                         as_of)
