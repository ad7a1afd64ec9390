"""Listings that share guests, counted over all pairs of listings without spelling out the pairs of busy guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.lineage import cut_lineage

#: A guest of more listings than this is busy.
BUSY = 100


def also_reviewed(visits: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For each listing the ``k`` others of its city that share most guests with it, ties by smaller id.

    ``visits`` has ``city``, ``id`` and ``guest``, none of them null; repeats count once. Listings
    that share no guest with another have no row.

    The pairs of all but busy guests are joined and counted. Of a busy guest only
    the kinds of listings are paired, a kind being the set of busy guests that
    listings have in common. The first ``k`` + 1 of the listings that a kind meets
    are enough: one further back has ``k`` others before it, unless it also shares
    another guest, and then it is among the joined pairs.
    """
    visits = cut_lineage(visits.select("city", "id", "guest").distinct())
    busy_guests = visits.groupBy("city", "guest").count().where(F.col("count") > busy).select("city", "guest")
    kinds = visits.join(busy_guests, ["city", "guest"]).groupBy("city", "id").agg(F.sort_array(F.collect_set("guest")).alias("kind"))
    kinds = cut_lineage(kinds)
    pairs = _joined_pairs(visits.join(busy_guests, ["city", "guest"], "left_anti"), kinds).unionByName(_first_of_kinds(kinds, k + 1))
    best = Window.partitionBy("city", "id").orderBy(F.desc("shared"), "other_id")
    # A pair may stand here twice, once with its busy guests only, so twice as many rows hold the best k.
    nearest = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2 * k)
    counted = nearest.groupBy("city", "id", "other_id").agg(F.max("shared").alias("shared"))
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("city", "id", "rank", "other_id", "shared")


def _joined_pairs(visits: DataFrame, kinds: DataFrame) -> DataFrame:
    """Pairs of listings with a guest who isn't busy, in both directions, and all guests that they share."""
    known = visits.join(kinds, ["city", "id"], "left").withColumn("kind", F.coalesce("kind", F.array().cast("array<string>")))
    others = known.select("city", "guest", F.col("id").alias("other_id"), F.col("kind").alias("other_kind"))
    pairs = known.join(others, ["city", "guest"]).where(F.col("id") < F.col("other_id"))
    in_both = F.size(F.array_intersect("kind", "other_kind")).alias("busy")
    counted = pairs.select("city", "id", "other_id", in_both).groupBy("city", "id", "other_id").agg((F.count("*") + F.max("busy")).alias("shared"))
    ways = F.array(F.struct("id", "other_id"), F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id")))
    return counted.select("city", F.explode(ways).alias("_pair"), "shared").select("city", "_pair.id", "_pair.other_id", "shared")


def _first_of_kinds(kinds: DataFrame, k: int) -> DataFrame:
    """For each listing with busy guests the first ``k`` listings by the number of busy guests shared, without itself."""
    by_id = Window.partitionBy("city", "kind").orderBy("id")
    first = kinds.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k).select("city", F.col("kind").alias("other_kind"), F.col("id").alias("other_id"))
    guests = kinds.select("city", "kind").distinct().withColumn("guest", F.explode("kind"))
    met = guests.join(guests.withColumnRenamed("kind", "other_kind"), ["city", "guest"]).groupBy("city", "kind", "other_kind").agg(F.count("*").alias("shared"))
    best = Window.partitionBy("city", "kind").orderBy(F.desc("shared"), "other_id")
    nearest = met.join(first, ["city", "other_kind"]).withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k)
    return kinds.join(nearest.select("city", "kind", "other_id", "shared"), ["city", "kind"]).where("id <> other_id").select("city", "id", "other_id", "shared")
