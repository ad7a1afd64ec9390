"""Comparing the members of groups when some groups fit no single task, and storing what several steps read."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.sinks.lineage import ensure_checkpoint_dir

#: Small groups are dealt out to so many tasks.
TASKS = 4096


def deal_groups(items: DataFrame, members: DataFrame, block_size: int) -> DataFrame:
    """Copy items to the tasks that compare them: adds ``pair`` and ``task``.

    Takes ``group`` and ``id``; ``members`` has a row with ``group`` for each item
    and is read for the sizes of the groups only. A group of up to ``block_size``
    items is compared in one task, together with other small groups. A larger one is cut
    into blocks by a hash of the id, and each two blocks meet in a task of their
    own, so that any two items of a group meet and no task grows with its group.
    """
    # Few groups are large. Once written, their list has a known size, and Spark need not shuffle the items to join a short one.
    large = write_shared(
        members.groupBy(F.col("group").alias("_group")).agg(F.ceil(F.count("*") / block_size).alias("_blocks")).where("_blocks > 1")
    )
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other: other != own)
    pairs = F.when(F.col("_blocks").isNull(), F.array(F.lit(""))).otherwise(
        F.transform(others, lambda other: F.concat_ws("-", F.least(other, own).cast("string"), F.greatest(other, own).cast("string")))
    )
    task = F.when(F.col("_blocks").isNull(), F.pmod(F.xxhash64("group"), F.lit(TASKS))).otherwise(F.xxhash64("group", "pair"))
    return (
        items.join(large, F.col("group") == F.col("_group"), "left")
        .withColumn("pair", F.explode(pairs))
        .withColumn("task", task)
        .drop("_group", "_blocks")
    )


def write_shared(df: DataFrame) -> DataFrame:
    """Write rows as Parquet to the shared checkpoint folder and read them back.

    Unlike a checkpoint this is compressed, which pays for repeated texts. The
    folder belongs to the session's checkpoints and goes when these are cleared.
    """
    path = posixpath.join(ensure_checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
