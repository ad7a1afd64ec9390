"""Scalar scoring rules shared by the listing and map jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .casts import col_of


def rating_score(rating_sum: Column | str, rating_pairs: Column | str) -> Column:
    """Mean rating scaled from 0-100 to 0-5: sum / (20 x count), divided once."""
    return col_of(rating_sum).cast("double") / (F.lit(20.0) * col_of(rating_pairs).cast("double"))


def popularity(number_of_reviews: Column | str, max_number: Column | str) -> Column:
    """5 x reviews / neighbourhood maximum; NULL when the maximum is 0."""
    mx = col_of(max_number)
    return F.when(mx != F.lit(0), F.lit(5.0) * col_of(number_of_reviews).cast("double") / mx.cast("double"))


def score_tier(score: Column | str, clamp: bool = False) -> Column:
    """Map tier 1..5 of a score: [0,2) is 1, ..., [8,10) is 5.

    NULL and negative scores get tier 1. A score of 10 or more gets tier 1, as
    the map's legend does, unless ``clamp`` keeps it in the top tier.
    """
    s = col_of(score)
    tier = (F.floor(s / F.lit(2.0)) + F.lit(1)).cast("int")
    if clamp:
        return F.when(s >= F.lit(0.0), F.least(tier, F.lit(5))).otherwise(F.lit(1))
    return F.when((s >= F.lit(0.0)) & (s < F.lit(10.0)), tier).otherwise(F.lit(1))


def event_class(event_type: Column | str) -> Column:
    """Type 1 is an incident; anything else is a complaint."""
    return F.when(col_of(event_type) == F.lit(1), F.lit("incident")).otherwise(F.lit("complaint"))
