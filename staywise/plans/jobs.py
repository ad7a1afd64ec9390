"""End-to-end jobs: read raw tables, write cleaned and derived tables, publish.

Each job takes the folder of raw tables and an output folder, plus optional
relational publishing settings. Outputs are Parquet partitioned by city and
written with dynamic partition overwrite, so a rerun on unchanged input leaves
every output unchanged, a full run drops cities that left the input, and a
run restricted to some cities replaces only those cities. Later steps read the
tables earlier steps wrote, so each step's lineage starts from Parquet rather
than from the raw text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as E
from ..operators import heatmap as H
from ..operators import manifest as M
from ..operators import scoring as S
from ..sinks.writers import (
    path_exists,
    publish_jdbc,
    read_file_events,
    write_file_events,
    write_json_by_city,
    write_parquet_by_city,
)
from ..sources import tables as T
from . import rentals, reports, safety


@dataclass(frozen=True)
class Publish:
    """Where to publish result tables: a JDBC URL, connection properties and
    table names per result."""

    url: str
    properties: dict = field(default_factory=dict)
    tables: dict = field(default_factory=lambda: {
        "scored_listings": "listings", "events": "safety_events", "heatmap": "heatmap",
    })


class ManifestError(ValueError):
    """The manifest cannot be loaded as described."""


def _out(target: str, name: str) -> str:
    return os.path.join(target, name)


def _publish(df: DataFrame, publish: Publish | None, key: str) -> None:
    if publish is not None:
        publish_jdbc(df, publish.url, publish.tables[key], publish.properties)


def clean_rentals(spark: SparkSession, source: str, target: str, cities: list[str] | None = None) -> dict[str, DataFrame]:
    """Write cleaned listings, details and reviews, partitioned by city, and return the written tables."""
    parts = {
        "listings": rentals.cleaned_listings(spark, source),
        "details": rentals.cleaned_details(spark, source),
        "reviews": rentals.cleaned_reviews(spark, source),
    }
    for name, df in parts.items():
        if cities:
            df = df.where(F.col("city").isin(list(cities)))
        parts[name] = write_parquet_by_city(df, _out(target, name), whole=not cities)
    return parts


def score_rentals(spark: SparkSession, source: str, target: str, cities: list[str] | None = None,
                  publish: Publish | None = None) -> DataFrame:
    """Clean, then score from the cleaned tables; write and publish the scored listings."""
    listings, details, reviews = clean_rentals(spark, source, target, cities).values()
    if cities:
        keep = F.col("city").isin(list(cities))
        listings, details, reviews = listings.where(keep), details.where(keep), reviews.where(keep)
    scored = S.score_listings(listings, details, reviews)
    result = write_parquet_by_city(scored, _out(target, "scored_listings"), whole=not cities)
    _publish(result, publish, "scored_listings")
    return result


def safety_full_load(spark: SparkSession, source: str, target: str, publish: Publish | None = None) -> DataFrame:
    """Unify the fixed feeds, write and publish the events, then their heatmap.

    ``full_load_heatmap`` covers these events only, ``heatmap`` those of the
    manifest's files too.
    """
    events = write_parquet_by_city(safety.full_load_events(spark, source), _out(target, "events"), whole=True)
    events = events.select(*E.CLASSED_EVENT_COLUMNS)
    _publish(events, publish, "events")
    write_parquet_by_city(H.heatmap(events), _out(target, "full_load_heatmap"), whole=True)
    rebuild_heatmap(spark, target, publish)
    return events


def check_manifest(manifest: DataFrame, files: DataFrame, fatal=("missing_file",)) -> DataFrame:
    """Validate the manifest; raise when any entry has a fatal problem.

    Returns all problems (including non-fatal ones) for reporting. Only a
    bounded sample of offending file names is brought to the driver.
    """
    problems = M.validate(manifest, files)
    bad = problems.where(F.col("problem").isin(list(fatal)))
    sample = bad.limit(20).collect()
    if sample:
        listed = ", ".join(f"{r.file_name} ({r.problem})" for r in sample)
        raise ManifestError(f"manifest cannot be loaded: {listed}")
    return problems


def manifest_update(spark: SparkSession, source: str, target: str, publish: Publish | None = None) -> DataFrame:
    """Load the manifest's files into the event tables and rebuild the heatmap.

    Loading a file again replaces its rows, also when its entry now names another
    city or window, while other files' rows stay: new files append.
    """
    manifest_path = T.table_path(source, T.FEED_MANIFEST)
    if not path_exists(spark, manifest_path):
        raise ManifestError(f"no manifest at {manifest_path}")
    manifest = T.read_table(spark, source, T.FEED_MANIFEST)
    files = T.read_table(spark, source, T.FEED_FILES)
    check_manifest(manifest, files)
    write_file_events(M.manifest_events(manifest, files), manifest, _out(target, "manifest_events"))
    rebuild_heatmap(spark, target, publish)
    return read_file_events(spark, _out(target, "manifest_events"))


def rebuild_heatmap(spark: SparkSession, target: str, publish: Publish | None = None) -> None:
    """Heatmap over the written full-load events and manifest events, replacing the whole table."""
    parts = []
    if path_exists(spark, _out(target, "events")):
        parts.append(spark.read.schema("city string, latitude double, longitude double").parquet(_out(target, "events")))
    if path_exists(spark, _out(target, "manifest_events")):
        parts.append(read_file_events(spark, _out(target, "manifest_events")))
    if not parts:
        return
    cells = write_parquet_by_city(H.heatmap_of_parts(parts), _out(target, "heatmap"), whole=True)
    _publish(cells.select(*H.CELL_COLUMNS), publish, "heatmap")


def quarantine(spark: SparkSession, source: str, target: str) -> None:
    """Write every rejected raw row with its source and reason, and the manifest rejects."""
    reports.rejected_rows(spark, source).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("source").parquet(_out(target, "quarantine"))
    M.rejected_records(T.read_table(spark, source, T.FEED_MANIFEST), T.read_table(spark, source, T.FEED_FILES)) \
        .write.mode("overwrite").parquet(_out(target, "manifest_quarantine"))


def export_map_json(spark: SparkSession, source: str, target: str) -> None:
    """Write heat cells, scored listings and located events as JSON records per city.

    Records carry exactly the map's fields, NULLs written as ``null``; each
    city's folder is replaced on every run.
    """
    write_json_by_city(reports.heat_cells_export(spark, source), _out(target, "heat_cells_json"))
    write_json_by_city(reports.listings_export(spark, source), _out(target, "listings_json"))
    write_json_by_city(reports.events_export(spark, source), _out(target, "events_json"))
