"""Safety events: normalising fixed feeds and unifying them into one table.

An event row is ``(id, occur_date, description, city, type, latitude,
longitude)``. Each feed keeps rows with both coordinates and a date of the
right shape, removes duplicates over the five raw texts *before* any parsing
(so two records that differ only in the time part of a timestamp stay two
events), and only then parses the date and rounds the coordinates through
32-bit float.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import blank_to_null, float32_double, hour_of_day, shaped_date
from ..functions.scores import event_class
from ..sources.feeds import FeedSpec, check_layout

EVENT_COLUMNS = ["id", "occur_date", "description", "city", "type", "latitude", "longitude"]
CLASSED_EVENT_COLUMNS = ["id", "occur_date", "description", "city", "type", "class", "latitude", "longitude"]


def normalise_feed(raw: DataFrame, spec: FeedSpec, hours: bool = False) -> DataFrame:
    """Events of one fixed feed, duplicates removed over raw text.

    With ``hours``, events have the ``hour`` of their time text, the earliest valid one of their duplicates.
    """
    check_layout(raw, spec)
    time = F.col(spec.time_column) if spec.time_column else F.substring(spec.date_column, spec.date_prefix + 1, 100)
    hour = [hour_of_day(time, spec.half_days).alias("hour")] if hours else []
    picked = raw.select(
        *hour,
        blank_to_null(spec.id_column).alias("_id"),
        blank_to_null(spec.date_column).alias("_date"),
        blank_to_null(spec.description_column).alias("_description"),
        blank_to_null(spec.latitude_column).alias("_latitude"),
        blank_to_null(spec.longitude_column).alias("_longitude"),
    )
    usable = picked.where(
        F.col("_latitude").isNotNull() & F.col("_longitude").isNotNull() & F.col("_date").like(spec.date_like)
    )
    texts = ["_id", "_date", "_description", "_latitude", "_longitude"]
    single = usable.groupBy(*texts).agg(F.min("hour").alias("hour")) if hours else usable.distinct()
    return single.select(
        F.col("_id").alias("id"),
        shaped_date("_date", spec.date_format, spec.date_prefix).alias("occur_date"),
        F.col("_description").alias("description"),
        F.lit(spec.city).alias("city"),
        F.lit(spec.event_type).cast("int").alias("type"),
        float32_double("_latitude").alias("latitude"),
        float32_double("_longitude").alias("longitude"),
        *(["hour"] if hours else []),
    )


def with_class(events: DataFrame) -> DataFrame:
    return events.withColumn("class", event_class("type")).select(*CLASSED_EVENT_COLUMNS)


def unify(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of normalised feeds: duplicates within and across feeds remain."""
    out = feeds[0].select(*EVENT_COLUMNS)
    for f in feeds[1:]:
        out = out.unionByName(f.select(*EVENT_COLUMNS))
    return out


def without_overlap(current: DataFrame, historical: DataFrame, complaints: DataFrame,
                    cut_date: str | dt.date = "2018-01-01") -> DataFrame:
    """Unified events where the historical feed stops at ``cut_date``.

    The two police feeds overlap; keeping historical rows dated strictly before
    the cut (undated ones dropped) counts each overlapping incident once.
    """
    cut = F.lit(str(cut_date)).cast("date")
    early = historical.where(F.col("occur_date") < cut)
    return with_class(unify(early, current, complaints))


def feed_overlap(current: DataFrame, historical: DataFrame) -> DataFrame:
    """Incident numbers present in both police feeds, with row counts and boundary dates."""
    cur = current.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("current_rows"), F.min("occur_date").alias("current_first_date")
    )
    hist = historical.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.max("occur_date").alias("history_last_date")
    )
    return cur.join(hist, "id").select(
        "id", "current_rows", "history_rows", "current_first_date", "history_last_date"
    )


def in_date_range(events: DataFrame, from_date, to_date, city: str | None = None) -> DataFrame:
    """Located events whose date lies in the inclusive window (undated rows excluded)."""
    lo, hi = F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")
    cond = (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("occur_date") >= lo) & (F.col("occur_date") <= hi)
    )
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    return events.where(cond)


def yearly_summary(events: DataFrame) -> DataFrame:
    """Events per (city, type, year) and how many of them carry both coordinates."""
    located = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("long")
    return events.groupBy("city", "type", F.year("occur_date").alias("year")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(located).alias("located")
    )
