"""Groups of people who share card numbers, against a plain search."""

from collections import defaultdict

import pytest

from cardlake.operators import links
from cardlake.plans import statements
from cardlake.sources import feeds


def plain_groups(held):
    """Group each SSN with all that it can reach; ``held`` has (card, SSN) pairs."""
    people, cards = defaultdict(set), defaultdict(set)
    for card, ssn in held:
        people[card].add(ssn)
        cards[ssn].add(card)
    found = {}
    for ssn in sorted(cards):
        if ssn in found:
            continue
        group, rest = {ssn}, [ssn]
        while rest:
            new = {other for card in cards[rest.pop()] for other in people[card]} - group
            group |= new
            rest += new
        found |= {member: (ssn, len(group)) for member in group}
    return {(s, g, n) for s, (g, n) in found.items() if n > 1}


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_feeds_match_plain_search(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    customers = feeds.customers(spark, folder).select("CREDIT_CARD_NO", "SSN").collect()
    used = feeds.transactions(spark, folder).select("CREDIT_CARD_NO", "CUST_SSN").distinct().collect()
    known = {r.SSN for r in customers}
    expected = {(*row, row[0] in known) for row in plain_groups(
        [tuple(r) for r in customers + used if None not in tuple(r)])}
    found = [tuple(r) for r in statements.linked_customers(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_chains_stars_and_nulls(spark):
    # Made-up card holders: a chain of 300 people, one card with 50 holders, a card of one person, nulls.
    customers = [(f"c{i}", i) for i in range(1, 301)] + [("star", i) for i in range(1000, 1050)]
    customers += [("own", 5000), ("own", 5000), (None, 5001), ("nobody", None), (" own", 5002)]
    used = [(f"c{i}", i + 1) for i in range(1, 300)] + [("star", 7000), (None, 5002), ("own", None)]
    found = links.linked_customers(spark.createDataFrame(used, "CREDIT_CARD_NO string, CUST_SSN long"),
                                   spark.createDataFrame(customers, "CREDIT_CARD_NO string, SSN long"))
    expected = {(i, 1, 300, True) for i in range(1, 301)} | {(i, 1000, 51, True) for i in range(1000, 1050)}
    assert {tuple(r) for r in found.collect()} == expected | {(7000, 1000, 51, False)}


def test_nobody_shares_a_card(spark):
    customers = spark.createDataFrame([("a", 1), ("b", 2)], "CREDIT_CARD_NO string, SSN long")
    used = spark.createDataFrame([], "CREDIT_CARD_NO string, CUST_SSN long")
    assert links.linked_customers(used, customers).collect() == []
