"""Geohash heatmaps: event counts per city and cell.

Events are bucketed by integer cell indices and counted with an ordinary
``groupBy().count()``: the partial aggregate reduces millions of events at a
hot address to one row per task before the shuffle, and the cell string and
centre are spelled once per cell after the reduction. Coarser zoom levels are
rolled up from the finest cells (a right shift of the indices), so events are
scanned and shuffled once whatever the number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import geohash as gh
from ..functions.scores import event_class

CELL_COLUMNS = ["city", "cell", "latitude", "longitude", "weight"]


def locate(events: DataFrame, precision: int = gh.DEFAULT_PRECISION, lat: str = "latitude",
           lon: str = "longitude") -> DataFrame:
    """Rows with an encodable point, plus their cell indices ``_x`` and ``_y``.

    The indices are computed in two projections (a floor estimate, then its
    exact correction) so that each generated expression stays small enough
    for whole-stage code generation, even when fused into an aggregate.
    """
    bx, by = gh.lon_bits(precision), gh.lat_bits(precision)
    staged = events.where(gh.is_encodable(lat, lon)).select(
        "*",
        gh.wrapped_longitude(lon).alias("_wlon"),
        F.col(lat).alias("_lat"),
    ).select(
        "*",
        F.expr(gh.index_guess_sql("_wlon", -180.0, 360.0, bx)).alias("_gx"),
        F.expr(gh.index_guess_sql("_lat", -90.0, 180.0, by)).alias("_gy"),
    )
    return staged.select(
        "*",
        F.expr(gh.index_fix_sql("_wlon", "_gx", -180.0, 360.0, bx)).alias("_x"),
        F.expr(gh.index_fix_sql("_lat", "_gy", -90.0, 180.0, by)).alias("_y"),
    ).drop("_wlon", "_lat", "_gx", "_gy")


def with_cell(df: DataFrame, precision: int = gh.DEFAULT_PRECISION, name: str = "cell") -> DataFrame:
    """Rows with an encodable point and their geohash text; the indices are
    computed once in their own projection and the text is spelled from them."""
    return locate(df, precision).select("*", gh.spell("_x", "_y", precision).alias(name)).drop("_x", "_y")


def geohash_cells(events: DataFrame, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Every encodable event with its cell and the cell's centre; repeats kept."""
    located = locate(events, precision)
    return located.select(
        "id", "occur_date", "city", "type", "latitude", "longitude",
        gh.spell("_x", "_y", precision).alias("cell"),
        gh.centre_latitude("_y", precision).alias("cell_latitude"),
        gh.centre_longitude("_x", precision).alias("cell_longitude"),
    )


def _spell_cells(counts: DataFrame, precision: int) -> DataFrame:
    return counts.select(
        "city",
        gh.spell("_x", "_y", precision).alias("cell"),
        gh.centre_latitude("_y", precision).alias("latitude"),
        gh.centre_longitude("_x", precision).alias("longitude"),
        F.col("weight"),
    )


def cell_counts(events: DataFrame, precision: int = gh.DEFAULT_PRECISION, *extra_keys) -> DataFrame:
    """Event counts per (city, _x, _y, *extra_keys)."""
    return locate(events, precision).groupBy("city", "_x", "_y", *extra_keys).agg(
        F.count(F.lit(1)).alias("weight")
    )


def heatmap(events: DataFrame, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """One row per non-empty (city, cell) with the cell centre and event count."""
    return _spell_cells(cell_counts(events, precision), precision)


def counts_of_parts(parts, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Event counts per (city, _x, _y) over several event tables, pre-aggregated per table.

    Each source is reduced to cell counts on its own (smaller generated code
    per stage, fewer rows in the shuffle), then the counts are summed.
    """
    counts = None
    for part in parts:
        c = cell_counts(part.select("city", "latitude", "longitude"), precision)
        counts = c if counts is None else counts.unionByName(c)
    return counts.groupBy("city", "_x", "_y").agg(F.sum("weight").alias("weight"))


def heatmap_of_parts(parts, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Heatmap over several event tables."""
    return _spell_cells(counts_of_parts(parts, precision), precision)


def heatmap_levels(events: DataFrame, precisions=(5, 6, 7)) -> DataFrame:
    """Heatmaps at several precisions from one scan and one aggregation.

    Each located event is assigned its finest cell, then fanned out to that
    cell's parents (right shifts of the indices) before a single partial
    aggregation, so events are read and shuffled once whatever the number of
    levels. Because parents are derived from the finest cell, a cell's weight
    always equals the sum of its children's weights at the next precision.
    """
    finest = max(precisions)
    located = locate(events, finest)
    fan = F.explode(F.array(*[
        F.struct(
            F.lit(p).alias("precision"),
            gh.parent_index("_x", gh.lon_bits(finest), gh.lon_bits(p)).alias("x"),
            gh.parent_index("_y", gh.lat_bits(finest), gh.lat_bits(p)).alias("y"),
        )
        for p in sorted(precisions)
    ])).alias("_c")
    counts = located.select("city", fan).groupBy("city", "_c.precision", "_c.x", "_c.y").agg(
        F.count(F.lit(1)).alias("weight")
    )
    spelled, lat, lon = None, None, None
    for p in sorted(precisions):
        is_p = F.col("precision") == F.lit(p)
        spelled = (F.when(is_p, gh.spell("x", "y", p)) if spelled is None
                   else spelled.when(is_p, gh.spell("x", "y", p)))
        lat = F.when(is_p, gh.centre_latitude("y", p)) if lat is None else lat.when(is_p, gh.centre_latitude("y", p))
        lon = F.when(is_p, gh.centre_longitude("x", p)) if lon is None else lon.when(is_p, gh.centre_longitude("x", p))
    return counts.select(
        "city", F.col("precision").cast("int").alias("precision"), spelled.alias("cell"),
        lat.alias("latitude"), lon.alias("longitude"), "weight",
    )


def heatmap_by_type_month(events: DataFrame, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Weights split by event type and calendar month (first day of the month)."""
    month = F.trunc(F.col("occur_date"), "month").alias("month")
    counts = locate(events, precision).groupBy("city", "_x", "_y", "type", month).agg(
        F.count(F.lit(1)).alias("weight")
    )
    return counts.select("city", gh.spell("_x", "_y", precision).alias("cell"), "type", "month", "weight")


def heatmap_by_class_hour(events: DataFrame, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Weights split by event class and hour of day; events without a valid time form a group of their own."""
    counts = cell_counts(events, precision, event_class("type").alias("class"), "hour")
    return counts.select(
        "city",
        gh.spell("_x", "_y", precision).alias("cell"),
        "class",
        "hour",
        gh.centre_latitude("_y", precision).alias("latitude"),
        gh.centre_longitude("_x", precision).alias("longitude"),
        "weight",
    )


def hottest_cells(cells: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest cells of every city, ties broken by cell text."""
    w = Window.partitionBy("city").orderBy(F.col("weight").desc(), F.col("cell").asc())
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", "rank", "cell", "latitude", "longitude", "weight")
    )


def cells_of_city(cells: DataFrame, city: str) -> DataFrame:
    return cells.where(F.col("city") == F.lit(city))
