"""Hashed three-byte grams of texts, and bounded samples of labelled ones to train on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places that grams are hashed to.
DIMS = 2048

#: Most texts of a sample over all labels, and rows beyond twice the wanted ones that its first cut leaves.
TOTAL, SPARE = 20_000, 50
_SHIFT = np.uint32(32 - 11)


def gram_counts(text: bytes) -> np.ndarray:
    """How often the grams of each place occur in a text."""
    if len(text) < 3:
        return np.zeros(DIMS, np.float32)
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> _SHIFT, minlength=DIMS).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, per_label: int, total: int = TOTAL) -> DataFrame:
    """``text`` and ``label`` of at most ``per_label`` documents of each label, the same ones in every run.

    With many labels each gets an equal part of ``total``. ``labels`` has the key and
    the label. The rows with the smallest hashes of their keys are taken. A first
    cut by hash leaves about twice as many as wanted, so no task ranks all rows of
    a common label. Only the chosen keys are sent to the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).alias("_label"), F.xxhash64(key).alias("_hash")
    )
    sizes = known.groupBy("_label").agg(F.count("*").alias("_size"))
    part = F.floor(F.lit(total) / F.count("*").over(Window.partitionBy(F.lit(0))))
    wanted = sizes.select(F.col("_label").alias("_of"), "_size", F.greatest(F.lit(1), F.least(F.lit(per_label), part)).alias("_wanted"))
    place = F.col("_hash") / 2.0**64 + 0.5
    near = known.join(F.broadcast(wanted), F.col("_label") == F.col("_of")).where(place * F.col("_size") <= 2 * F.col("_wanted") + SPARE)
    order = Window.partitionBy("_label").orderBy("_hash", "_key")
    chosen = near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.col("_wanted")).select("_key", "_label")
    return docs.where("text is not null").join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        "text", F.col("_label").alias("label")
    )


def collect_features(sample: DataFrame, features: Callable[[bytes], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels (as text) of a bounded sample; only features reach the driver, as half floats."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["features", "label"])

    found = sample.select("text", F.col("label").cast("string").alias("label")).mapInArrow(rows, "features binary, label string")
    collected = sorted((row["label"], bytes(row["features"])) for row in found.collect())
    matrix = np.array([np.frombuffer(row, np.float16) for _, row in collected], np.float32)
    return matrix, np.array([label for label, _ in collected])
