"""Rental-side queries over a folder of raw tables.

Every function takes the session and the folder holding the raw tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import guests as G
from ..operators import listings as L
from ..operators import offers as O
from ..operators import scoring as S
from ..sources import tables as T


def cleaned_listings(spark: SparkSession, source: str) -> DataFrame:
    """Latest version of each listing per city, typed and deduplicated; ties kept."""
    return L.clean_listings(T.read_table(spark, source, T.LISTING_SNAPSHOTS))


def cleaned_details(spark: SparkSession, source: str, inclusive: bool = False) -> DataFrame:
    """Distinct valid (city, id, url, rating) rows."""
    return L.clean_listing_details(T.read_table(spark, source, T.LISTING_DETAILS), inclusive)


def cleaned_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Distinct commented reviews per listing."""
    return L.clean_reviews(T.read_table(spark, source, T.LISTING_REVIEWS))


def latest_single(spark: SparkSession, source: str) -> DataFrame:
    """One deterministic latest row per (city, id)."""
    return L.latest_single(cleaned_listings(spark, source))


def snapshot_ties(spark: SparkSession, source: str) -> DataFrame:
    return L.snapshot_ties(cleaned_listings(spark, source))


def listing_rating(spark: SparkSession, source: str) -> DataFrame:
    return S.listing_ratings(cleaned_details(spark, source))


def neighbourhood_popularity(spark: SparkSession, source: str) -> DataFrame:
    return S.neighbourhood_popularity(cleaned_listings(spark, source))


def scored_listings(spark: SparkSession, source: str, cities: list[str] | None = None,
                    inclusive: bool = False) -> DataFrame:
    """Scored latest listings of every city, or of ``cities`` only.

    The city filter is applied to the raw scans, so it reaches the Parquet
    reader (and prunes ``city`` partitions when the raw tables are partitioned).
    """
    listings = cleaned_listings(spark, source)
    details = cleaned_details(spark, source, inclusive)
    reviews = cleaned_reviews(spark, source)
    if cities:
        keep = F.col("city").isin(list(cities))
        listings, details, reviews = listings.where(keep), details.where(keep), reviews.where(keep)
    return S.score_listings(listings, details, reviews)


def score_tiers(spark: SparkSession, source: str) -> DataFrame:
    return S.score_tiers(scored_listings(spark, source))


def scored_inclusive(spark: SparkSession, source: str) -> DataFrame:
    """Score variant that accepts ratings of exactly 0 and 100; tiers clamped at 5."""
    scored = scored_listings(spark, source, inclusive=True)
    return scored.select(
        "city", "id", "neighbourhood", "number_of_reviews", "final_score",
        S.score_tier("final_score", clamp=True).alias("tier"),
    )


def listings_by_city(spark: SparkSession, source: str, city: str = "sf") -> DataFrame:
    """Scored listings of one city, in the map's shape."""
    scored = scored_listings(spark, source)
    return scored.where(F.col("city") == F.lit(city)).select(
        "id", "latitude", "longitude", "name", F.col("final_score").alias("score"), "city"
    )


def neighbourhood_score_summary(spark: SparkSession, source: str) -> DataFrame:
    return scored_listings(spark, source).groupBy("city", "neighbourhood").agg(
        F.count_distinct("id").alias("listings"),
        F.count(F.lit(1)).alias("score_rows"),
        F.avg("final_score").alias("avg_score"),
        F.max("final_score").alias("max_score"),
    )


def top_listings_per_neighbourhood(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The ``k`` best-scored listings of each neighbourhood (a top-k report)."""
    best = (
        scored_listings(spark, source)
        .where(F.col("final_score").isNotNull())
        .groupBy("city", "neighbourhood", "id")
        .agg(F.max("final_score").alias("best"))
    )
    w = Window.partitionBy("city", "neighbourhood").orderBy(F.col("best").desc(), F.col("id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", "neighbourhood", "rank", "id", "best")
    )


def tier_distribution(spark: SparkSession, source: str) -> DataFrame:
    return score_tiers(spark, source).groupBy("city", "tier").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings")
    )


def unscored_listings(spark: SparkSession, source: str) -> DataFrame:
    listings = cleaned_listings(spark, source)
    details = cleaned_details(spark, source)
    reviews = cleaned_reviews(spark, source)
    return S.unscored_reasons(listings, details, reviews, S.score_listings(listings, details, reviews))


def orphan_reviews(spark: SparkSession, source: str) -> DataFrame:
    return S.orphan_reviews(cleaned_reviews(spark, source), cleaned_listings(spark, source))


def review_volume_by_month(spark: SparkSession, source: str) -> DataFrame:
    reviews = cleaned_reviews(spark, source)
    return reviews.groupBy("city", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings")
    )


def listing_score_history(spark: SparkSession, source: str) -> DataFrame:
    """Score of each listing in every monthly dump, as it stood then, and its change."""
    month = S.month_of_dump().alias("month")
    snapshots = L.type_snapshots(T.read_table(spark, source, T.LISTING_SNAPSHOTS), month).where("month is not null")
    details = L.type_details(T.read_table(spark, source, T.LISTING_DETAILS), month)
    valid = details.where("month is not null and review_scores_rating > 0 and review_scores_rating < 100")
    return S.score_history(snapshots, valid, cleaned_reviews(spark, source))


def listing_changes(spark: SparkSession, source: str) -> DataFrame:
    """How long each listing kept its name, host, place, price and terms, dump by dump, with removals and returns."""
    raw = T.read_table(spark, source, T.LISTING_SNAPSHOTS)
    return O.offer_changes(L.typed_snapshots(raw, S.month_of_dump().alias("month")))


def also_reviewed(spark: SparkSession, source: str) -> DataFrame:
    """The ten other listings of its city that share most guests with each listing, to suggest where else to stay."""
    return G.also_reviewed(L.guest_visits(T.read_table(spark, source, T.LISTING_REVIEWS)))
