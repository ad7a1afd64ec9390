"""Reports, sketches, sentiment and map exports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import blank_to_null
from ..operators import quality as Q
from ..operators import scoring as S
from ..operators import sentiment as ST
from ..operators import tone as TN
from ..sources import feeds as FD
from ..sources import tables as T
from . import rentals, safety

# Relative accuracy of the quantile sketches: a returned value's rank is
# within n / accuracy of the exact rank.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.004


# --------------------------------------------------------------------------- data quality


def rejected_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every raw row that a cleaning or feed job rejects: source, reason and the row as JSON."""
    parts = [
        Q.rejects(T.read_table(spark, source, T.LISTING_SNAPSHOTS), T.LISTING_SNAPSHOTS, Q.snapshot_reason()),
        Q.rejects(T.read_table(spark, source, T.LISTING_DETAILS), T.LISTING_DETAILS, Q.detail_reason()),
        Q.rejects(T.read_table(spark, source, T.LISTING_REVIEWS), T.LISTING_REVIEWS, Q.review_reason()),
    ]
    for spec in FD.FIXED_FEEDS:
        parts.append(Q.rejects(T.read_table(spark, source, spec.name), spec.name, Q.feed_reason(spec)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    return Q.reject_counts(rejected_rows(spark, source))


# --------------------------------------------------------------------------- sketches


def price_quantiles_by_neighbourhood(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile nightly price per city and neighbourhood."""
    rows = rentals.cleaned_listings(spark, source).where(
        F.col("price").isNotNull() & F.col("neighbourhood").isNotNull()
    )
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("city", "neighbourhood").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "city", "neighbourhood", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_distinct_reviewers(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct reviewers per city over the reviews the cleaning keeps
    (an empty reviewer id counts as missing, as when read from CSV)."""
    raw = T.read_table(spark, source, T.LISTING_REVIEWS)
    kept = raw.where(Q.review_reason().isNull())
    return kept.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(blank_to_null("reviewer_id"), DISTINCT_RSD).cast("double").alias("reviewers"),
    )


def score_quantiles_by_city(spark: SparkSession, source: str) -> DataFrame:
    rows = rentals.scored_listings(spark, source).where(F.col("final_score").isNotNull())
    q = F.percentile_approx("final_score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "city", "rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


# --------------------------------------------------------------------------- sentiment


def _lexicon(spark: SparkSession, source: str) -> DataFrame:
    return T.read_table(spark, source, T.SENTIMENT_LEXICON)


def _terms(spark: SparkSession, source: str) -> ST.ToneTerms:
    return ST.tone_terms(T.read_table(spark, source, T.TONE_RULES))


def review_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Tone in [-1, 1] of every cleaned review."""
    return ST.review_tones(rentals.cleaned_reviews(spark, source), _lexicon(spark, source), _terms(spark, source))


def listing_mean_tone(spark: SparkSession, source: str) -> DataFrame:
    """Mean review tone per listing."""
    return ST.mean_tones(rentals.cleaned_reviews(spark, source), _lexicon(spark, source), _terms(spark, source))


def tone_adjusted_score(spark: SparkSession, source: str) -> DataFrame:
    """final_score x (1 + 0.5 x mean tone) for scored listings."""
    return S.tone_adjusted(rentals.scored_listings(spark, source), listing_mean_tone(spark, source))


# --------------------------------------------------------------------------- map exports


def heat_cells_export(spark: SparkSession, source: str) -> DataFrame:
    """Heat cells in the map's record shape."""
    return safety.safety_heatmap(spark, source).select(
        F.col("latitude").cast("float").alias("latitude"),
        F.col("longitude").cast("float").alias("longitude"),
        F.col("weight").try_cast("int").alias("weight"),
        "city",
    )


def listings_export(spark: SparkSession, source: str) -> DataFrame:
    """Scored listings in the map's record shape."""
    return rentals.scored_listings(spark, source).select(
        F.col("id").cast("string").alias("id"),
        F.col("latitude").cast("float").alias("latitude"),
        F.col("longitude").cast("float").alias("longitude"),
        F.col("final_score").cast("float").alias("score"),
        "name",
        "city",
    )


def events_export(spark: SparkSession, source: str) -> DataFrame:
    """Located full-load events in the map's pop-up record shape."""
    events = safety.full_load_events(spark, source)
    return events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id",
        F.col("occur_date").alias("date"),
        "description",
        "city",
        F.col("latitude").cast("float").alias("latitude"),
        F.col("longitude").cast("float").alias("longitude"),
    )


def review_sentiment_scored(spark: SparkSession, source: str) -> DataFrame:
    """Every cleaned review with the tone that the fixed rules give it, in one pass over the reviews."""
    rules = TN.ToneRules.from_tables(_lexicon(spark, source), T.read_table(spark, source, T.TONE_RULES))
    return rentals.cleaned_reviews(spark, source).withColumn("tone", TN.tone(F.col("comments"), rules, spark))
