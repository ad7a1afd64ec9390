"""Review tone scored as review dumps arrive; per-listing mean tone kept current.

Review dumps land as files of raw review rows. The stream keeps the rows the
cleaning keeps (a review id and a non-empty comment) and drops reviews it has
already seen with a stateful ``dropDuplicates`` on the review's identity, so
a review repeated by later dumps is scored once. No watermark is set: old
reviews in new dumps are legitimate.

Every micro-batch scores its new reviews with the lexicon job
(``operators.sentiment``) and folds them into a versioned state of tone sums
and counts per listing; replaying a batch recomputes the same version. The
mean tones of the listings a batch touched are then republished.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.casts import blank_to_null, lenient_int
from ..operators import sentiment as ST
from ..sinks.writers import write_parquet_by_city
from .ingest import finish

REVIEW_DUMP_SCHEMA = StructType([
    StructField(c, StringType())
    for c in ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments", "tone", "city", "source_file")
])
STATE_SCHEMA = "city string, listing_id bigint, tone_sum double, reviews bigint"


@dataclass(frozen=True)
class ReviewStreamPaths:
    landing: str
    state: str
    checkpoint: str
    tones: str


def _version(paths: ReviewStreamPaths, batch_id: int) -> str:
    return os.path.join(paths.state, f"version={batch_id}")


def landed_reviews(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Cleaned, first-seen reviews of newly landed dumps, as a stream."""
    raw = (
        spark.readStream.schema(REVIEW_DUMP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    cleaned = raw.where(blank_to_null("id").isNotNull() & blank_to_null("comments").isNotNull()).select(
        "city", lenient_int("listing_id", "bigint").alias("listing_id"), blank_to_null("date").alias("date"),
        "comments",
    )
    keyed = cleaned.withColumn("_rid", ST.review_key("city", "listing_id", "date", "comments"))
    return keyed.dropDuplicates(["_rid"])


def run_review_tone_stream(spark: SparkSession, lexicon: DataFrame, paths: ReviewStreamPaths,
                           files_per_batch: int = 1, timeout_s: float | None = None,
                           terms: ST.ToneTerms = ST.DEFAULT_TERMS) -> None:
    """Score every newly landed dump and update mean tones, then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tones = ST.word_valences(batch, lexicon, terms=terms)
        delta = tones.groupBy("city", "listing_id").agg(
            F.sum("tone").alias("tone_sum"), F.count(F.lit(1)).alias("reviews")
        )
        if batch_id == 0:
            previous = spark.createDataFrame([], STATE_SCHEMA)
        else:
            previous = spark.read.schema(STATE_SCHEMA).parquet(_version(paths, batch_id - 1))
        merged = previous.unionByName(delta).groupBy("city", "listing_id").agg(
            F.sum("tone_sum").alias("tone_sum"), F.sum("reviews").alias("reviews")
        )
        merged.write.mode("overwrite").parquet(_version(paths, batch_id))
        current = spark.read.schema(STATE_SCHEMA).parquet(_version(paths, batch_id))
        touched = delta.select("city").distinct()
        published = current.join(touched, "city", "left_semi").select(
            "city", "listing_id", (F.col("tone_sum") / F.col("reviews")).alias("mean_tone"), "reviews"
        )
        write_parquet_by_city(published, paths.tones)

    query = (
        landed_reviews(spark, paths.landing, files_per_batch)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def read_mean_tones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("city", "listing_id", "mean_tone", "reviews")
