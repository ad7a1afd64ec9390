"""How the offers of listings change from one monthly dump to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("name", "host_name", "neighbourhood", "room_type", "price", "minimum_nights")


def offer_changes(snapshots: DataFrame) -> DataFrame:
    """One row for each time that an attribute of a listing kept its value over successive dumps of its city.

    ``snapshots`` has ``city``, ``id``, ``month`` and the attributes, typed. Rows
    without an id or month are left out. Where a dump has several values of an
    attribute, the smallest counts. ``ended`` tells how a run ended: the value
    ``changed``, the listing was ``removed``, or NULL for the city's last dump.
    """
    known = snapshots.where("id is not null and month is not null")
    offers = known.groupBy("city", "id", "month").agg(*(F.min(name).alias(name) for name in ATTRIBUTES))
    of_city = Window.partitionBy("city")
    dumps = known.select("city", "month").distinct().select(
        "city", "month", F.row_number().over(of_city.orderBy("month")).alias("_dump"), F.count("*").over(of_city).alias("_dumps")
    )
    history = Window.partitionBy("city", "id").orderBy("_dump")
    stays = F.lead("_dump").over(history).eqNullSafe(F.col("_dump") + 1)
    ended = F.when(F.col("_dump") < F.col("_dumps"), F.when(stays, "changed").otherwise("removed"))
    was_there = F.lag("_dump").over(history).eqNullSafe(F.col("_dump") - 1)
    starts = [(~(was_there & F.lag(name).over(history).eqNullSafe(F.col(name)))).cast("int").alias(f"_new_{name}") for name in ATTRIBUTES]
    marked = offers.join(dumps, ["city", "month"]).select("city", "id", "month", "_dump", *ATTRIBUTES, ended.alias("_ended"), *starts)
    numbered = marked.select("*", *(F.sum(f"_new_{name}").over(history).alias(f"_run_{name}") for name in ATTRIBUTES))
    values = [
        F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value"), F.col(f"_run_{name}").alias("run")) for name in ATTRIBUTES
    ]
    each = numbered.select("city", "id", "month", "_ended", F.explode(F.array(*values)).alias("_of")).select("city", "id", "month", "_ended", "_of.*")
    return each.groupBy("city", "id", "attribute", "value", "run").agg(
        F.min("month").alias("from_month"), F.max("month").alias("to_month"), F.max_by("_ended", "month").alias("ended")
    ).drop("run")
