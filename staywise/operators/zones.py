"""Hot heat cells and the connected areas that they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geohash as gh
from ..sinks.lineage import cut_lineage
from .components import connected_components

#: A cell is hot if at most this part of its city's cells, itself included, weigh as much or more.
HOTTEST = 10


def hot_cells(cells: DataFrame, part: int = HOTTEST) -> DataFrame:
    """The hot ones among ``cells``, which have ``city`` and ``weight``; a city of equal cells has none.

    The limit of a city follows from how many cells have each weight, so its cells are never sorted.
    """
    weights = cells.groupBy("city", "weight").agg(F.count("*").alias("n"))
    heavier = Window.partitionBy("city").orderBy(F.desc("weight"))
    counted = weights.select(
        "city", "weight", F.sum("n").over(heavier).alias("above"), F.sum("n").over(Window.partitionBy("city")).alias("all")
    )
    limits = counted.where(F.col("above") * part <= F.col("all")).groupBy("city").agg(F.min("weight").alias("_limit"))
    return cells.join(limits, "city").where(F.col("weight") >= F.col("_limit")).drop("_limit")


def hot_zones(counts: DataFrame, precision: int = gh.DEFAULT_PRECISION) -> DataFrame:
    """Hot cells with the zone of adjoining hot cells that each belongs to.

    ``counts`` has ``city``, the cell indices ``_x`` and ``_y``, and ``weight``. Cells adjoin when
    they share an edge or a corner, also across the 180° meridian. A zone is named
    by its smallest cell code and never spans two cities.
    """
    hot = hot_cells(counts).withColumn("cell", gh.spell("_x", "_y", precision))
    hot = cut_lineage(hot.withColumn("_node", F.concat_ws("/", "city", "cell")))
    around = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((1, -1), (1, 0), (1, 1), (0, 1))))
    near = hot.select("city", "_x", "_y", F.col("_node").alias("a"), F.explode(around).alias("_by")).select(
        "city", "a", F.pmod(F.col("_x") + F.col("_by.dx"), F.lit(1 << gh.lon_bits(precision))).alias("_x"), (F.col("_y") + F.col("_by.dy")).alias("_y")
    )
    links = near.join(hot.select("city", "_x", "_y", F.col("_node").alias("b")), ["city", "_x", "_y"]).select("a", "b")
    zones = connected_components(links).select(F.col("node").alias("_node"), F.right("component", F.lit(precision)).alias("_zone"))
    placed = hot.join(zones, "_node", "left").withColumn("zone", F.coalesce("_zone", "cell"))
    totals = placed.groupBy("city", "zone").agg(F.count("*").alias("zone_cells"), F.sum("weight").alias("zone_weight"))
    return placed.join(totals, ["city", "zone"]).select(
        "city",
        "cell",
        gh.centre_latitude("_y", precision).alias("latitude"),
        gh.centre_longitude("_x", precision).alias("longitude"),
        "weight",
        "zone",
        "zone_cells",
        "zone_weight",
    )
