"""Listings that share guests against counting every pair. Visits are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from staywise.operators.guests import also_reviewed

VISITS = "city string, id long, guest string"


def counted_pairs(visits, k):
    guests, shared = defaultdict(set), defaultdict(dict)
    for city, listing, guest in visits:
        guests[city, listing].add(guest)
    for (a, b) in permutations(guests, 2):
        if a[0] == b[0] and guests[a] & guests[b]:
            shared[a][b[1]] = len(guests[a] & guests[b])
    return sorted(
        (*listing, rank, other, n)
        for listing, others in shared.items()
        for rank, (other, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:k], 1)
    )


@pytest.mark.parametrize("busy", [0, 3, 8, 1000])
def test_busy_guests_count_like_all_others(spark, busy):
    draw = random.Random(busy)
    visits = [(draw.choice("aab"), draw.randint(1, 40), f"g{int(30 * draw.random() ** 2)}") for _ in range(260)]
    visits += [("a", k, "everywhere") for k in range(1, 41)] + [("lone", 1, "g1")] + visits[:30]
    found = also_reviewed(spark.createDataFrame(visits, VISITS), k=4, busy=busy)
    assert sorted(map(tuple, found.select("city", "id", "rank", "other_id", "shared").collect())) == counted_pairs(visits, 4)


def test_no_visits(spark):
    assert also_reviewed(spark.createDataFrame([], VISITS)).count() == 0
