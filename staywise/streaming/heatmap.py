"""A heatmap kept current while publisher files stream in.

The state holds event counts per city and cell: those of the full load, and
those of each publisher file in a partition of its own. A micro-batch counts the
files it has lines of anew, with all their parts, and replaces their partitions,
so neither a replayed batch nor a file in several parts is counted twice. After
every batch the heatmap of the cities the batch touched is republished,
replacing those cities only.

The state has a row per non-empty cell of a file, not per event.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geohash as gh
from ..operators import heatmap as H
from ..operators import manifest as M
from ..sinks.writers import write_parquet_by_city
from .ingest import FILES_PER_BATCH, finish, landed_lines, whole_files

STATE_SCHEMA = "city string, _x bigint, _y bigint, weight bigint"


@dataclass(frozen=True)
class HeatmapStreamPaths:
    landing: str
    state: str
    checkpoint: str
    heatmap: str


def _full_load(paths: HeatmapStreamPaths) -> str:
    return os.path.join(paths.state, "full_load")


def _files(paths: HeatmapStreamPaths) -> str:
    return os.path.join(paths.state, "files")


def write_base(full_load_events: DataFrame, paths: HeatmapStreamPaths) -> None:
    """Starting state: cell counts of the full load, and its published heatmap."""
    H.cell_counts(full_load_events).write.mode("overwrite").parquet(_full_load(paths))
    _publish(full_load_events.sparkSession.read.schema(STATE_SCHEMA).parquet(_full_load(paths)), paths.heatmap)


def _publish(counts: DataFrame, heatmap_path: str) -> None:
    cells = counts.select(
        "city",
        gh.spell("_x", "_y").alias("cell"),
        gh.centre_latitude("_y").alias("latitude"),
        gh.centre_longitude("_x").alias("longitude"),
        "weight",
    )
    write_parquet_by_city(cells, heatmap_path)


def run_heatmap_stream(spark: SparkSession, manifest: DataFrame, paths: HeatmapStreamPaths,
                       files_per_batch: int = FILES_PER_BATCH, timeout_s: float | None = None) -> None:
    """Fold every newly landed file into the heatmap, then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        events = M.manifest_events(manifest, whole_files(batch, paths.landing))
        counted = write_parquet_by_city(H.cell_counts(events, gh.DEFAULT_PRECISION, "file_name"), _files(paths), ("file_name",))
        touched = counted.join(batch.select("file_name").distinct(), "file_name", "left_semi").select("city").distinct()
        counts = spark.read.schema(STATE_SCHEMA).parquet(_full_load(paths)).unionByName(counted.drop("file_name"))
        current = counts.join(touched, "city", "left_semi").groupBy("city", "_x", "_y")
        _publish(current.agg(F.sum("weight").alias("weight")), paths.heatmap)

    query = (
        landed_lines(spark, paths.landing, files_per_batch)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def read_heatmap(spark: SparkSession, heatmap_path: str) -> DataFrame:
    return spark.read.schema(
        "city string, cell string, latitude double, longitude double, weight bigint"
    ).parquet(heatmap_path).select(*H.CELL_COLUMNS)
