"""Rows that no other row of their group beats: as good in everything, and better in something."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sinks.lineage import cut_lineage

#: Rows that one task compares with each other, or with as many others.
BLOCK_ROWS = 4000


def beaten(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``rows`` some row of ``others`` beats. Both are tables of numbers where less is better."""
    found = np.zeros(len(rows), bool)
    for k in range(0, len(rows), 256):
        some = rows[k : k + 256, None, :]
        found[k : k + 256] = ((others <= some).all(2) & (others < some).any(2)).any(1)
    return found


def _in_blocks(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows with their ``_block`` and the number of ``_blocks`` of their group; each has about ``BLOCK_ROWS`` rows."""
    sizes = rows.groupBy(*(F.col(name).alias(f"_{name}") for name in group)).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in group]
    return rows.join(sizes, same).drop(*(f"_{name}" for name in group)).withColumn("_block", F.pmod(F.xxhash64(*rows.columns), "_blocks"))


def unbeaten(rows: DataFrame, group: list[str], costs: list[str]) -> DataFrame:
    """Rows that no row with the same ``group`` beats in ``costs``, numbers that are never null and where less is better.

    Nulls in ``group`` are a value of their own, and equal rows don't beat each other.
    A large group is cut into blocks. Each block first keeps its own best rows, which are
    few; then every two blocks of what is left are compared in a task of their own.
    """
    # Both the sizes of groups and their blocks need the rows, which can be costly to compute.
    rows = cut_lineage(rows)
    keys, names = ["_block", "_blocks", *group], rows.columns

    def best(block: pd.DataFrame) -> pd.DataFrame:
        values = block[costs].to_numpy(float)
        distinct = np.unique(values, axis=0)
        return block[~beaten(values, distinct)][names]

    # A block is named by hash, since pandas groups have no null keys.
    first = _in_blocks(rows, group).withColumn("_task", F.xxhash64(*keys))
    left = cut_lineage(first.groupBy("_task", *keys).applyInPandas(best, rows.schema))

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    blocks = _in_blocks(left, group)
    tested = blocks.select("*", F.lit(True).alias("_tested"), F.col("_block").alias("_own"), every.alias("_other"))
    testers = blocks.select("*", F.lit(False).alias("_tested"), every.alias("_own"), F.col("_block").alias("_other"))
    pairs = tested.unionByName(testers).withColumn("_task", F.xxhash64(*group, "_own", "_other"))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        own, others = both[both["_tested"]], both[~both["_tested"]]
        passes = ~beaten(own[costs].to_numpy(float), np.unique(others[costs].to_numpy(float), axis=0))
        return own[passes][[*names, "_blocks", "_other"]]

    schema = StructType([*rows.schema.fields, pairs.schema["_blocks"], pairs.schema["_other"]])
    passed = pairs.groupBy("_task").applyInPandas(compare, schema)
    # A row stays if it passes in all its tasks. Equal rows count together.
    counted = passed.groupBy(*rows.columns, "_blocks").agg(F.count("*").alias("_n"), F.count_distinct("_other").alias("_passed"))
    kept = counted.where("_passed = _blocks")
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.expr("_n div _blocks")))).select(*rows.columns)
