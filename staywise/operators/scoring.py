"""Listing scores: rating, neighbourhood-relative popularity and their sum.

The inputs are the cleaned tables. Ratings and review presence are reduced
to one row per listing key before any join (partial aggregation absorbs
listings with huge review counts), so the listing rows are joined against
narrow key tables only. The neighbourhood maxima table has one row per
neighbourhood; adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import popularity, rating_score, score_tier
from .listings import LISTING_COLUMNS


def listing_ratings(details: DataFrame) -> DataFrame:
    """Mean of the distinct valid ratings per (city, id), scaled to 0.05-4.95."""
    return (
        details.where(F.col("id").isNotNull())
        .groupBy("city", "id")
        .agg(F.sum("review_scores_rating").alias("_rating_sum"), F.count(F.lit(1)).alias("rating_pairs"))
        .select("city", "id", rating_score("_rating_sum", "rating_pairs").alias("rating_score"), "rating_pairs")
    )


def neighbourhood_maxima(listings: DataFrame) -> DataFrame:
    """Highest review count per (city, neighbourhood) over all latest listing rows."""
    return (
        listings.where(F.col("neighbourhood").isNotNull())
        .groupBy("city", "neighbourhood")
        .agg(F.max("number_of_reviews").alias("max_number"))
    )


def neighbourhood_popularity(listings: DataFrame) -> DataFrame:
    """Each latest row's review count relative to its neighbourhood's busiest listing."""
    return (
        listings.where(F.col("neighbourhood").isNotNull())
        .join(neighbourhood_maxima(listings), ["city", "neighbourhood"])
        .select(
            "city", "id", "neighbourhood", "number_of_reviews", "max_number",
            popularity("number_of_reviews", "max_number").alias("popularity"),
        )
    )


def reviewed_keys(reviews: DataFrame) -> DataFrame:
    """Distinct (city, id) pairs that have at least one cleaned review."""
    return reviews.where(F.col("listing_id").isNotNull()).select("city", F.col("listing_id").alias("id")).distinct()


def score_listings(listings: DataFrame, details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score every latest listing row that has a rating, a neighbourhood and a review.

    ``final_score = rating_score + popularity``; each tied snapshot row keeps its
    own score. Neighbourhoods match by exact equality.
    """
    ratings = listing_ratings(details).select("city", "id", "rating_score")
    scored = (
        listings.where(F.col("neighbourhood").isNotNull())
        .join(ratings, ["city", "id"])
        .join(reviewed_keys(reviews), ["city", "id"], "left_semi")
        .join(neighbourhood_maxima(listings), ["city", "neighbourhood"])
        .withColumn("final_score", F.col("rating_score") + popularity("number_of_reviews", "max_number"))
    )
    return scored.select(*LISTING_COLUMNS, "final_score")


def score_tiers(scored: DataFrame, clamp: bool = False) -> DataFrame:
    return scored.select("city", "id", "final_score", score_tier("final_score", clamp).alias("tier"))


def tone_adjusted(scored: DataFrame, mean_tones: DataFrame) -> DataFrame:
    """final_score x (1 + 0.5 x mean review tone); listings without scored reviews drop out."""
    tones = mean_tones.select("city", F.col("listing_id").alias("id"), "mean_tone")
    return (
        scored.join(tones, ["city", "id"])
        .withColumn("tone_adjusted_score", F.col("final_score") * (F.lit(1.0) + F.lit(0.5) * F.col("mean_tone")))
        .select(*LISTING_COLUMNS, "final_score", "mean_tone", "tone_adjusted_score")
    )


def unscored_reasons(listings: DataFrame, details: DataFrame, reviews: DataFrame, scored: DataFrame) -> DataFrame:
    """Why each cleaned listing key received no score."""
    keys = listings.groupBy("city", "id").agg(
        F.max(F.col("neighbourhood").isNotNull().cast("int")).alias("_has_neighbourhood")
    )
    scored_keys = scored.select("city", "id").distinct()
    rated = details.where(F.col("id").isNotNull()).select("city", "id").distinct().withColumn("_rated", F.lit(True))
    reviewed = reviewed_keys(reviews).withColumn("_reviewed", F.lit(True))
    return (
        keys.join(scored_keys, ["city", "id"], "left_anti")
        .join(rated, ["city", "id"], "left")
        .join(reviewed, ["city", "id"], "left")
        .select(
            "city", "id",
            F.col("_rated").isNull().alias("no_rating"),
            (F.col("_has_neighbourhood") == 0).alias("no_neighbourhood"),
            F.col("_reviewed").isNull().alias("no_review"),
        )
    )


def orphan_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Cleaned reviews whose listing has no cleaned row in the same city."""
    keys = listings.select("city", F.col("id").alias("listing_id")).distinct()
    return (
        reviews.join(keys, ["city", "listing_id"], "left_anti")
        .groupBy("city", "listing_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def safety_scores(counts: DataFrame) -> DataFrame:
    """Rows with a ``safety_score``: ten times the share of the city's other rows that have as many ``events`` or more.

    NULL where a city has one row or no events at all. Ranks come from how many rows
    have each number of events, so no task sorts the rows of a city.
    """
    whole = Window.partitionBy("city")
    numbers = counts.groupBy("city", "events").agg(F.count("*").alias("_rows")).select(
        "city",
        "events",
        F.sum("_rows").over(whole.orderBy(F.desc("events"))).alias("_worse"),
        F.sum("_rows").over(whole).alias("_all"),
        F.max("events").over(whole).alias("_most"),
    )
    known = (F.col("_all") > 1) & (F.col("_most") > 0)
    score = F.when(known, F.lit(10.0) * (F.col("_worse") - 1) / F.greatest(F.col("_all") - 1, F.lit(1)))
    return counts.join(numbers, ["city", "events"]).withColumn("safety_score", score).drop("_worse", "_all", "_most")


def month_of_dump(source_file: str = "source_file") -> Column:
    """The month a dump's file name ends with, such as 2017-03; NULL for other names."""
    return F.nullif(F.regexp_extract(source_file, r"([0-9]{4}-[0-9]{2})\.csv\z", 1), F.lit(""))


def score_history(snapshots: DataFrame, details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score of each listing in every month that scored it, and the change since the month before.

    ``snapshots`` are typed and have a ``month``, ``details`` are valid ratings with the ``month`` of their
    dump, ``reviews`` are cleaned. A month sees its own snapshots and what was known of
    ratings and reviews by then. A rating counts from the first month that has it, so
    running sums over a listing's months give all of them in one pass.
    """
    key, listing = ["city", "id", "month"], ["city", "id"]
    newest = Window.partitionBy(*key).orderBy(F.desc("number_of_reviews"))
    latest = snapshots.withColumn("_rank", F.rank().over(newest)).where("_rank = 1 and neighbourhood is not null")
    busiest = latest.groupBy("city", "month", "neighbourhood").agg(F.max("number_of_reviews").alias("max_number"))
    popular = latest.join(busiest, ["city", "month", "neighbourhood"]).groupBy(*key).agg(
        F.max(popularity("number_of_reviews", "max_number")).alias("popularity")
    )
    first_seen = details.where("id is not null").groupBy(*listing, "listing_url", "review_scores_rating").agg(F.min("month").alias("month"))
    rated = first_seen.groupBy(*key).agg(F.sum("review_scores_rating").alias("sum"), F.count("*").alias("n"))
    by_then = Window.partitionBy(*listing).orderBy("month")
    months = popular.withColumn("scored", F.lit(True)).unionByName(rated, allowMissingColumns=True).groupBy(*key).agg(
        F.max("popularity").alias("popularity"), F.max("scored").alias("scored"), F.sum("sum").alias("sum"), F.sum("n").alias("n")
    )
    known = months.select(*key, "popularity", "scored", F.sum("sum").over(by_then).alias("_sum"), F.sum("n").over(by_then).alias("_n"))
    reviewed = reviews.groupBy("city", F.col("listing_id").alias("id")).agg(F.min(F.substring("date", 1, 7)).alias("_reviewed"))
    scored = known.where("scored and _n > 0").join(reviewed, listing).where("_reviewed <= month")
    scored = scored.select(*key, (rating_score("_sum", "_n") + F.col("popularity")).alias("final_score"))
    return scored.withColumn("change", F.col("final_score") - F.lag("final_score").over(by_then))
