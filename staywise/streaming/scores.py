"""Listing scores kept current as monthly rental dumps arrive.

Dumps land as files of raw rows, one folder for each raw table. A batch merges
what is new into the cleaned state of the cities it names and scores these cities
again from their state, since a new neighbourhood maximum, a first rating or a first
review changes listings that the dump doesn't mention. Neither the dumps of earlier
batches nor other cities are read.

All merges are maxima and distinct rows, so the order of dumps doesn't matter and
a dump delivered twice changes nothing. The state of a city is written anew for
each batch that touches it, and a batch reads only what earlier ones wrote. So a
batch that was cut off can run again. Tables are rebalanced by city before they are
written, or each task would write a small file for every city.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import listings as L
from ..operators import scoring as S
from ..sinks.writers import path_exists, write_parquet_by_city
from ..sources import tables as T
from .ingest import finish

#: Columns of the raw dumps that scoring needs, by table.
DUMPS = {
    T.LISTING_SNAPSHOTS: (
        "city", "id", "name", "host_name", "neighbourhood", "latitude", "longitude", "room_type", "price", "minimum_nights", "number_of_reviews",
    ),
    T.LISTING_DETAILS: ("city", "id", "listing_url", "review_scores_rating"),
    T.LISTING_REVIEWS: ("city", "listing_id", "id", "date", "comments"),
}

LISTINGS = (
    "city string, id bigint, name string, host_name string, neighbourhood string, latitude double, longitude double, "
    "room_type string, price int, minimum_nights int, number_of_reviews int"
)
STATES = {
    T.LISTING_SNAPSHOTS: LISTINGS,
    T.LISTING_DETAILS: "city string, id bigint, listing_url string, review_scores_rating int",
    T.LISTING_REVIEWS: "city string, listing_id bigint",
}
SCORES = LISTINGS + ", final_score double"


@dataclass(frozen=True)
class ScoreStreamPaths:
    """``landing`` has a folder of Parquet files for each raw table; all others belong to the stream."""

    landing: str
    state: str
    checkpoint: str
    scores: str


def _landed(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """New rows of all three tables as one stream; ``kind`` names the table."""
    every = None
    for kind, columns in DUMPS.items():
        schema = StructType([StructField(name, StringType()) for name in columns])
        files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
        rows = files.parquet(os.path.join(landing, kind)).withColumn("kind", F.lit(kind))
        every = rows if every is None else every.unionByName(rows, allowMissingColumns=True)
    return every


def _version(root: str, kind: str, batch_id: int) -> str:
    return os.path.join(root, kind, f"version={batch_id}")


def _held(spark: SparkSession, root: str, kind: str, cities: dict[str, int]) -> DataFrame:
    """State of some cities, each from the version that the batch given for it wrote."""
    found = spark.createDataFrame([], STATES[kind])
    versions: dict[int, list[str]] = {}
    for city, batch_id in cities.items():
        versions.setdefault(batch_id, []).append(city)
    for batch_id, own in versions.items():
        if path_exists(spark, _version(root, kind, batch_id)):
            written = spark.read.schema(STATES[kind]).parquet(_version(root, kind, batch_id))
            found = found.unionByName(written.where(F.col("city").isin(own)))
    return found


def _merged(kind: str, held: DataFrame, new: DataFrame) -> DataFrame:
    """Cleaned rows of a table: what is held and what a batch adds."""
    if kind == T.LISTING_SNAPSHOTS:
        return L.keep_latest(held.unionByName(L.type_snapshots(new)))
    if kind == T.LISTING_DETAILS:
        return held.unionByName(L.clean_listing_details(new)).distinct()
    reviewed = S.reviewed_keys(L.clean_reviews(new)).withColumnRenamed("id", "listing_id")
    return held.unionByName(reviewed).distinct()


def run_score_stream(spark: SparkSession, paths: ScoreStreamPaths, files_per_batch: int = 1000, timeout_s: float | None = None) -> None:
    """Merge every newly landed dump, publish the scores of the cities concerned, then stop."""
    log = os.path.join(paths.state, "cities")
    log_schema = "city string, batch bigint"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        named = [row["city"] for row in batch.select("city").distinct().collect()]
        # The log has a small row for each city and batch; a batch ignores what it or a later one wrote before it was cut off.
        earlier: dict[str, int] = {}
        if path_exists(spark, log):
            before = spark.read.schema(log_schema).parquet(log).where((F.col("batch") < batch_id) & F.col("city").isin(named))
            earlier = {row["city"]: row["last"] for row in before.groupBy("city").agg(F.max("batch").alias("last")).collect()}
        state = {}
        for kind in DUMPS:
            new = batch.where(F.col("kind") == kind)
            path = _version(paths.state, kind, batch_id)
            merged = _merged(kind, _held(spark, paths.state, kind, earlier), new)
            merged.hint("rebalance", "city").write.mode("overwrite").partitionBy("city").parquet(path)
            state[kind] = _held(spark, paths.state, kind, dict.fromkeys(named, batch_id))
        scored = S.score_listings(*state.values())
        # A city whose listings all lost their scores keeps one row without an id, so that its earlier scores go.
        unscored = batch.select("city").distinct().join(scored.select("city").distinct(), "city", "left_anti")
        write_parquet_by_city(scored.unionByName(unscored, allowMissingColumns=True).hint("rebalance", "city"), paths.scores)
        spark.createDataFrame([(city, batch_id) for city in named], log_schema).coalesce(1).write.mode("append").parquet(log)
        batch.unpersist()

    query = (
        _landed(spark, paths.landing, files_per_batch)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scored listings as the stream last published them."""
    names = [field.split()[0] for field in SCORES.split(", ")]
    return spark.read.schema(SCORES).parquet(path).where("id is not null").select(*names)
