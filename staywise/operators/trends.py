"""Monthly events of heat cells against what is usual there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geohash as gh
from .heatmap import cell_counts

#: Months that tell what is usual.
YEAR = 12


def _with_year_before(counts: DataFrame, *keys: str) -> DataFrame:
    """``weight`` of each month and ``before``, the sum over the year before it, for months in which either is above 0."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(YEAR))).alias("_ahead")
    own = F.col("_ahead") == 0
    return (
        counts.select(*keys, "_month", "weight", ahead)
        .groupBy(*keys, (F.col("_month") + F.col("_ahead")).alias("_month"))
        .agg(F.sum(F.when(own, F.col("weight")).otherwise(0)).alias("weight"), F.sum(F.when(~own, F.col("weight")).otherwise(0)).alias("before"))
    )


def heat_trend(events: DataFrame, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Events per city, cell, type and month, and how many there would be had the cell its usual share of the city's.

    The usual share is that of the year before, so a feed that grows everywhere
    changes nothing. A type's first year in a city is left out, as are months in which the
    city has no event of the type, or had none in the year before. Undated events don't count.
    """
    month = (F.year("occur_date") * 12 + F.month("occur_date") - 1).alias("_month")
    counts = cell_counts(events.where("occur_date is not null"), precision, "type", month)
    of_city = counts.groupBy("city", "type", "_month").agg(F.sum("weight").alias("weight"))
    first = F.min("_month").over(Window.partitionBy("city", "type"))
    totals = (
        _with_year_before(of_city, "city", "type")
        .withColumn("_first", first)
        .where((F.col("weight") > 0) & (F.col("before") > 0) & (F.col("_month") >= F.col("_first") + YEAR))
        .select(F.col("city").alias("_city"), F.col("type").alias("_type"), F.col("_month").alias("_at"), F.col("weight").alias("_now"), F.col("before").alias("_before"))
    )
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("type").eqNullSafe(F.col("_type")) & (F.col("_month") == F.col("_at"))
    return _with_year_before(counts, "city", "_x", "_y", "type").join(totals, same).select(
        "city",
        gh.spell("_x", "_y", precision).alias("cell"),
        "type",
        F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)).alias("month"),
        gh.centre_latitude("_y", precision).alias("latitude"),
        gh.centre_longitude("_x", precision).alias("longitude"),
        "weight",
        (F.col("before") * F.col("_now") / F.col("_before")).alias("usual"),
    )
