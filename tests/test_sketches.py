"""Approximate sketches checked against exact values within their stated tolerance."""

from __future__ import annotations

import math

import pytest

from staywise.plans import rentals, reports

from .compare import duck
from .conftest import sample_dir


def _within_rank(values, got, q):
    """True when ``got`` is a value of the sorted group whose position is within
    max(1, 1% of n) of the exact q-quantile position ceil(q * n)."""
    n = len(values)
    exact = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - exact) <= slack for p in positions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles(spark, folder):
    src = sample_dir(folder)
    groups = {}
    for r in rentals.cleaned_listings(spark, src).collect():
        if r.price is not None and r.neighbourhood is not None:
            groups.setdefault((r.city, r.neighbourhood), []).append(r.price)
    got = reports.price_quantiles_by_neighbourhood(spark, src).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.city, r.neighbourhood)])
        assert r.rows == len(values)
        assert _within_rank(values, r.p50, 0.5) and _within_rank(values, r.p90, 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles(spark, folder):
    src = sample_dir(folder)
    groups = {}
    for r in rentals.scored_listings(spark, src).collect():
        if r.final_score is not None:
            groups.setdefault(r.city, []).append(r.final_score)
    for r in reports.score_quantiles_by_city(spark, src).collect():
        values = sorted(groups[r.city])
        assert r.rows == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, v, q)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_reviewers(spark, folder):
    src = sample_dir(folder)
    exact = dict(duck(src).execute("""
        SELECT city, count(DISTINCT nullif(reviewer_id, '')) FROM listing_reviews
        WHERE nullif(id, '') IS NOT NULL AND nullif(comments, '') IS NOT NULL GROUP BY city
    """).fetchall())
    rows = dict(duck(src).execute("""
        SELECT city, count(*) FROM listing_reviews
        WHERE nullif(id, '') IS NOT NULL AND nullif(comments, '') IS NOT NULL GROUP BY city
    """).fetchall())
    got = reports.approx_distinct_reviewers(spark, src).collect()
    assert {r.city for r in got} == set(rows)
    for r in got:
        assert r.rows == rows[r.city]
        assert abs(r.reviewers - exact[r.city]) <= 0.02 * exact[r.city]
