"""Cutting lineage in iterative jobs.

Iterative operators (rounds of a spatial search, micro-batch bookkeeping)
materialise intermediate results with reliable checkpoints, written to the
shared folder the cluster names in ``spark.checkpoint.dir``. That survives
the loss of an executor, unlike local checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class CheckpointDirMissing(RuntimeError):
    """No shared checkpoint folder is configured for the session."""


def ensure_checkpoint_dir(spark) -> str:
    """The session's checkpoint folder, registered with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the checkpointed frame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
