"""Cleaning of raw rental dumps: snapshots, rating details and reviews.

Every operator takes the raw text table (all cities at once) and returns a
typed, deduplicated DataFrame keyed by ``city``. Nothing is collected; every
step is a projection, a filter, an aggregate or an equi-join that Catalyst can
prune and push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import blank_to_null, lenient_double, lenient_int

LISTING_COLUMNS = [
    "city", "id", "name", "host_name", "neighbourhood", "latitude", "longitude",
    "room_type", "price", "minimum_nights", "number_of_reviews",
]
DETAIL_COLUMNS = ["city", "id", "listing_url", "review_scores_rating"]
REVIEW_COLUMNS = ["city", "listing_id", "date", "comments"]

# Order that picks one deterministic row among tied latest snapshots.
SINGLE_ROW_ORDER = [
    "name", "host_name", "neighbourhood", "latitude", "longitude", "room_type", "price", "minimum_nights",
]


def typed_snapshots(raw: DataFrame, *extra: Column) -> DataFrame:
    """Every snapshot row with typed columns, and any ``extra`` columns."""
    return raw.select(
        *extra,
        F.col("city"),
        lenient_int("id", "bigint").alias("id"),
        blank_to_null("name").alias("name"),
        blank_to_null("host_name").alias("host_name"),
        blank_to_null("neighbourhood").alias("neighbourhood"),
        lenient_double("latitude").alias("latitude"),
        lenient_double("longitude").alias("longitude"),
        blank_to_null("room_type").alias("room_type"),
        lenient_int("price").alias("price"),
        lenient_int("minimum_nights").alias("minimum_nights"),
        lenient_int("number_of_reviews").alias("number_of_reviews"),
    )


def type_snapshots(raw: DataFrame, *extra: Column) -> DataFrame:
    """Typed snapshot rows with a usable id and review count, and any ``extra`` columns."""
    return typed_snapshots(raw, *extra).where(F.col("id").isNotNull() & F.col("number_of_reviews").isNotNull())


def clean_listings(raw: DataFrame) -> DataFrame:
    """Latest version of every listing per city, ties kept.

    The review count only grows, so the rows at a listing's highest count are
    its latest snapshots. Each task keeps only its own highest rows before the
    shuffle, so a listing with a huge history moves little data, and the final
    distinct runs where the rows already are.
    """
    return keep_latest(type_snapshots(raw))


def keep_latest(typed: DataFrame) -> DataFrame:
    """Distinct typed rows at their listing's highest review count."""
    newest = Window.partitionBy("city", "id").orderBy(F.desc("number_of_reviews"))
    ranked = typed.withColumn("_rank", F.rank().over(newest))
    return ranked.where(F.col("_rank") == 1).select(*LISTING_COLUMNS).distinct()


def latest_single(listings: DataFrame) -> DataFrame:
    """Exactly one row per (city, id): the first tied row in a fixed column order.

    Implemented as ``min`` over a struct whose fields put NULLs last, which is
    an ordinary partial aggregate and therefore safe for listings with many
    tied rows.
    """
    parts = []
    for name in SINGLE_ROW_ORDER:
        parts.append(F.col(name).isNull().alias(f"_null_{name}"))
        parts.append(F.col(name).alias(name))
    parts.append(F.col("number_of_reviews").alias("number_of_reviews"))
    first = listings.groupBy("city", "id").agg(F.min(F.struct(*parts)).alias("_first"))
    return first.select(
        "city", "id", *[F.col(f"_first.{n}").alias(n) for n in SINGLE_ROW_ORDER + ["number_of_reviews"]]
    ).select(*LISTING_COLUMNS)


def type_details(raw: DataFrame, *extra: Column) -> DataFrame:
    return raw.select(
        *extra,
        F.col("city"),
        lenient_int("id", "bigint").alias("id"),
        blank_to_null("listing_url").alias("listing_url"),
        lenient_int("review_scores_rating").alias("review_scores_rating"),
    )


def clean_listing_details(raw: DataFrame, inclusive: bool = False) -> DataFrame:
    """Distinct (city, id, url, rating) rows with a valid rating.

    By default both bounds are strict (0 < rating < 100), so 0 and 100 are
    dropped; ``inclusive`` keeps 0 <= rating <= 100.
    """
    r = F.col("review_scores_rating")
    valid = (r >= 0) & (r <= 100) if inclusive else (r > 0) & (r < 100)
    return type_details(raw).where(valid).select(*DETAIL_COLUMNS).distinct()


def _commented(raw: DataFrame) -> DataFrame:
    return raw.where(blank_to_null("id").isNotNull() & blank_to_null("comments").isNotNull())


def guest_visits(raw: DataFrame) -> DataFrame:
    """``city``, listing ``id`` and ``guest`` of every commented review that names both; repeats stay."""
    visits = _commented(raw).select("city", lenient_int("listing_id", "bigint").alias("id"), blank_to_null("reviewer_id").alias("guest"))
    return visits.where("id is not null and guest is not null")


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Distinct commented reviews; repeats carried by later dumps collapse."""
    return (
        _commented(raw)
        .select(
            F.col("city"),
            lenient_int("listing_id", "bigint").alias("listing_id"),
            blank_to_null("date").alias("date"),
            F.col("comments"),
        )
        .distinct()
    )


def snapshot_ties(listings: DataFrame) -> DataFrame:
    """Listings whose latest snapshot is ambiguous (several distinct tied rows)."""
    return (
        listings.groupBy("city", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("price").alias("prices"),
            F.count_distinct("neighbourhood").alias("neighbourhoods"),
        )
        .where(F.col("rows") > 1)
    )
