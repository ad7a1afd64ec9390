"""Raw CSV exports to the raw tables that all queries and jobs read.

Each import replaces the tables it writes in the folder of raw tables, so the
CSV files are parsed once, however many jobs follow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import blank_to_null
from ..operators import events as E
from ..operators import heatmap as H
from ..operators import listings as L
from ..operators import manifest as M
from ..operators import scoring as S
from ..sinks.writers import path_exists, write_parquet_by_city
from ..sources import tables as T
from ..sources.csv_dumps import read_fixed_feed, read_manifest, read_publisher_lines, read_rental_dumps
from ..sources.feeds import FIXED_FEEDS, FeedSpec
from ..streaming.ingest import land_lines
from . import jobs

#: File names of the monthly rental dumps by the table they fill.
RENTAL_DUMPS = {
    T.LISTING_SNAPSHOTS: "listing*.csv",
    T.LISTING_DETAILS: "detaillisting*.csv",
    T.LISTING_REVIEWS: "review*.csv",
}


#: Folder of each kind of dump in a partitioned archive, and the columns that its records share.
KINDS = ("listings", "details", "reviews")
RECORD_COLUMNS = (
    "id", "listing_id", "name", "host_name", "neighbourhood", "latitude", "longitude", "room_type", "price", "minimum_nights",
    "number_of_reviews", "listing_url", "review_scores_rating", "date", "comments",
)


def rental_records(spark: SparkSession, archive: str) -> DataFrame:
    """Every record of an archive of rental dumps as text, with its ``kind``, ``city`` and ``source_file``.

    A dump is one CSV file or several in ``<archive>/<kind>/city=<city>/source_file=<name>/``; these two
    names are written as Spark writes partitions. Columns may come in any order. Fields that are
    empty, or that a kind of dump doesn't have, are NULL; other text stays as it is.
    """
    every = None
    for kind in KINDS:
        found = read_rental_dumps(spark, f"{archive.rstrip('/')}/{kind}/city=*/source_file=*/*.csv")
        place = [F.regexp_extract("source_file", rf"/{name}=([^/]+)/", 1) for name in ("city", "source_file")]
        city, source = (F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))) for part in place)
        fields = [blank_to_null(name).alias(name) if name in found.columns else F.lit(None).cast("string").alias(name) for name in RECORD_COLUMNS]
        rows = found.select(F.lit(kind).alias("kind"), city.alias("city"), source.alias("source_file"), *fields)
        every = rows if every is None else every.unionByName(rows)
    return every


def score_records(records: DataFrame) -> DataFrame:
    """Scored listings of imported records, by the rules that the raw tables are scored with."""
    listings, details, reviews = (records.where(F.col("kind") == kind) for kind in KINDS)
    return S.score_listings(L.clean_listings(listings), L.clean_listing_details(details), L.clean_reviews(reviews))


def _replace(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").parquet(T.table_path(folder, name))


def import_rentals(spark: SparkSession, dumps: str, folder: str) -> None:
    """Fill the three rental tables from ``<dumps>/<city>/*.csv``; the city code is the name of a file's folder."""
    for name, files in RENTAL_DUMPS.items():
        _replace(read_rental_dumps(spark, f"{dumps.rstrip('/')}/*/{files}", r"/([^/]+)/[^/]+$"), folder, name)


def import_feed(spark: SparkSession, path: str, spec: FeedSpec, folder: str, names: Mapping[str, str] | None = None) -> None:
    """Fill a fixed feed's table from its CSV export; ``names`` maps the export's header names to the layout's."""
    _replace(read_fixed_feed(spark, path, spec, names), folder, spec.name)


def import_publisher_files(spark: SparkSession, root: str, pattern: str, manifest: str, folder: str) -> None:
    """Fill the tables of publisher files from the files under ``root`` that match ``pattern``, and their JSON manifest."""
    _replace(read_publisher_lines(spark, f"{root.rstrip('/')}/{pattern}", root), folder, T.FEED_FILES)
    _replace(read_manifest(spark, manifest), folder, T.FEED_MANIFEST)


def archived_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Lines of publisher files in ``<archive>/file_name=<name>/``, one text file each, the name written as Spark writes partitions."""
    lines = read_publisher_lines(spark, f"{archive.rstrip('/')}/file_name=*/*", archive)
    name = F.regexp_extract("file_name", r"file_name=([^/]+)/", 1)
    return lines.withColumn("file_name", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def import_safety_events(spark: SparkSession, exports: Mapping[str, str], lines: DataFrame, manifest: str, target: str) -> DataFrame:
    """Load CSV exports of the fixed feeds and the publisher files of a JSON manifest into one event table.

    ``exports`` gives the path of each fixed feed by its name, and ``lines`` are those of the publisher
    files. The lines land in ``<target>/landing``, where the incremental ingest picks them up; the
    events, with the feed or file they come from as ``source``, replace ``<target>/imported_events``, and their
    heatmap ``<target>/imported_heatmap``. A missing manifest or file, or a feed of another width than its
    layout, is an error, found before anything is written. Returns the written events.
    """
    if not path_exists(spark, manifest):
        raise jobs.ManifestError(f"no manifest at {manifest}")
    feeds = [(spec, read_fixed_feed(spark, exports[spec.name], spec)) for spec in FIXED_FEEDS]
    entries = read_manifest(spark, manifest)
    # The check, the landing folder and the events all need the lines, whose files are read and numbered once.
    lines = lines.persist(StorageLevel.DISK_ONLY)
    try:
        return _write_safety_events(feeds, entries, lines, target.rstrip("/"))
    finally:
        lines.unpersist()


def _write_safety_events(feeds: list[tuple[FeedSpec, DataFrame]], entries: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    jobs.check_manifest(entries, lines)
    land_lines(lines, f"{target}/landing")
    events = M.manifest_events(entries, lines).withColumnRenamed("file_name", "source").select("source", *E.EVENT_COLUMNS)
    for spec, raw in feeds:
        events = events.unionByName(E.normalise_feed(raw, spec).withColumn("source", F.lit(spec.name)))
    written = write_parquet_by_city(events, f"{target}/imported_events", whole=True)
    write_parquet_by_city(H.heatmap(written), f"{target}/imported_heatmap", whole=True)
    return written
