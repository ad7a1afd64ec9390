"""Data quality: raw rows the cleaning and feed jobs reject, with the reason.

Each raw row is classified once, under the first rule it fails, using the
same casts and shape checks as the job that reads it. Rows removed only as
duplicates or older snapshots are not rejects. The classification is a
projection, so counting is a partial aggregate and the quarantine table is a
plain filter of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import blank_to_null, lenient_int
from ..sources.feeds import FeedSpec


def snapshot_reason() -> Column:
    return F.when(lenient_int("id", "bigint").isNull(), F.lit("bad_id")).when(
        lenient_int("number_of_reviews").isNull(), F.lit("no_review_count")
    )


def detail_reason() -> Column:
    r = lenient_int("review_scores_rating")
    return F.when(r.isNull() | (r <= 0) | (r >= 100), F.lit("bad_rating"))


def review_reason() -> Column:
    return F.when(blank_to_null("id").isNull(), F.lit("no_review_id")).when(
        blank_to_null("comments").isNull(), F.lit("no_comment")
    )


def feed_reason(spec: FeedSpec) -> Column:
    missing = blank_to_null(spec.latitude_column).isNull() | blank_to_null(spec.longitude_column).isNull()
    shaped = F.coalesce(blank_to_null(spec.date_column).like(spec.date_like), F.lit(False))
    return F.when(missing, F.lit("missing_coordinates")).when(~shaped, F.lit("bad_date_shape"))


def rejects(raw: DataFrame, source: str, reason: Column) -> DataFrame:
    """Rejected raw rows with their source name and reason; every raw column kept as JSON text."""
    return raw.select(
        F.lit(source).alias("source"),
        reason.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"}).alias("row"),
    ).where(F.col("reason").isNotNull())


def reject_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))
