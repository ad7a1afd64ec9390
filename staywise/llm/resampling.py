"""Draw the documents that look most like a target collection, with exact ranks.

Each document gets an importance weight: how much likelier its word runs are in
the target than in the corpus. Word runs are counted in hashed buckets, so that
two arrays of counts give one array of gains, and a document is scored by looking
up its buckets there. Gumbel noise on the weights makes the highest scores a
sample without replacement, in proportion to the exponentials of the weights.

The scores are ranked by parallel sorting with regular sampling. Every task sorts
its own run of scores and gives rows at regular distances; these yield
splitters, and counts between splitters show which segments the draw reaches.
Only these are exchanged, one segment to a task, where they are merged. Counts
of the segments before give the ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import write_shared

BUCKETS = 10_000

#: Longest run of words that counts as a feature.
LONGEST_RUN = 3

#: Words are runs of digits, letters a to z and all characters beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Rows in a segment that one task merges, and splitter candidates of all runs together, whatever the number of rows.
SEGMENT_ROWS, SAMPLES = 500_000, 50_000


def run_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of up to ``LONGEST_RUN`` words."""
    words = text.translate(_WORD_BYTES).split()
    following = [b" " + word for word in words]
    hashes = list(map(crc32, words))
    found = [hashes]
    for k in range(1, LONGEST_RUN):
        hashes = list(map(crc32, following[k:], hashes))  # goes on from the run that is a word shorter
        found.append(hashes)
    return len(words), np.fromiter((h for part in found for h in part), np.int64, sum(map(len, found))) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often the word runs of all texts fall in each bucket.

    A task sends one row for each bucket that it met, and only the ``BUCKETS`` sums
    reach the driver.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                total += np.bincount(run_buckets(text.as_py() or b"")[1], minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    sums = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[row["bucket"]] = row["n"]
    return sums


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in the target and in the corpus."""
    own, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * own / ((s + 1.0) * wanted) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the key: the same in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", seed: int = 42) -> DataFrame:
    """Key, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document, all but the key long.

    ``docs`` has the key and ``text``, ``target`` has ``text``; both are read whole, the
    documents twice. Texts that are null or have no words weigh 0. Every input row gives a row.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def scored(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            n_words, buckets = run_buckets(text.as_py() or b"")
            rows.append((n_words, len(buckets), int(gains.value[buckets].sum())))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["n_words", "n_features", "weight"])

    found = docs.select(F.col(key), scored.asNondeterministic()(F.col("text")).alias("found"))
    return found.select(key, "found.*", (F.col("found.weight") + _noise(F.col(key), seed)).alias("score"))


def _splitters(scores: DataFrame, key: str, rows: int) -> list[tuple[int, object]]:
    """Keys that cut all scores, highest first, into segments of about ``SEGMENT_ROWS`` rows."""
    n_segments = math.ceil(rows / SEGMENT_ROWS)
    step = max(1, rows // max(SAMPLES, 8 * n_segments))
    if n_segments < 2:
        return []

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs start at different places, so that short ones are heard too.
        place = None
        for batch in batches:
            if place is None and len(batch):
                place = crc32(repr(batch.slice(0, 1).to_pylist()).encode()) % step
            if len(batch):
                yield batch.take(pa.array(range(place, len(batch), step), pa.int64()))
                place = (place - len(batch)) % step

    runs = scores.where(F.col(key).isNotNull()).select("score", key).sortWithinPartitions(F.desc("score"), key)
    samples = sorted(((-row[0], row[1]) for row in runs.mapInArrow(regular, runs.schema).collect()))
    return samples[len(samples) // n_segments :: max(1, len(samples) // n_segments)]


def _segment(splitters: list[tuple[int, object]], key: str) -> Column:
    """Number of the segment that a row with a score and a key belongs to."""
    bounds = np.array([low for low, _ in splitters], np.int64)

    @F.arrow_udf("int")
    def segment(scores: pa.Array, keys: pa.Array) -> pa.Array:
        low = -scores.to_numpy()
        found = np.searchsorted(bounds, low, "right")
        for k in np.flatnonzero(np.searchsorted(bounds, low, "left") < found):  # as high as a splitter: the key decides
            own = keys[int(k)].as_py()
            if own is not None:
                found[k] = bisect_right(splitters, (int(low[k]), own))
        return pa.array(found, pa.int32())

    return segment(F.col("score"), F.col(key)) if splitters else F.lit(0)


def rank_highest(scores: DataFrame, drawn: int, key: str = "doc_id") -> DataFrame:
    """Rows with a long ``rank``: 1, 2, 3 ... for the ``drawn`` highest scores, null for the others.

    Ties go to the smaller key, null keys last; rows that repeat both get ranks of
    their own. ``scores`` is read several times, so it should be a written table. At most
    ``SAMPLES`` keys, or 8 for each segment, reach the driver.
    """
    split = scores.withColumn("_segment", _segment(_splitters(scores, key, scores.count()), key))
    sizes = sorted(split.groupBy("_segment").count().collect())
    before = dict(zip((row[0] for row in sizes), accumulate((row[1] for row in sizes), initial=0), strict=False))
    reached = {segment: n for segment, n in before.items() if n < drawn}
    if not reached:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    offsets = F.broadcast(
        scores.sparkSession.createDataFrame(list(reached.items()), "_segment int, _before long")
    )
    merged = Window.partitionBy("_segment").orderBy(F.desc("score"), F.col(key).asc_nulls_last())
    place = F.row_number().over(merged) + F.col("_before")
    ranked = split.join(offsets, "_segment").withColumn("rank", F.when(place <= drawn, place)).select(*scores.columns, "rank")
    others = split.where(F.col("_segment") > max(reached)).select(*scores.columns, F.lit(None).cast("long").alias("rank"))
    return ranked.unionByName(others)


def rank_documents(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, key: str = "doc_id", seed: int = 42
) -> DataFrame:
    """Scores of every document, with a ``rank`` for the drawn ones: ``percent`` % of those with ``min_words`` words or more.

    Columns as in ``score_documents``, then ``rank``. Nothing is drawn from an empty table.
    """
    scores = write_shared(score_documents(docs, target, key, seed))
    enough = F.col("n_words") >= min_words
    candidates = scores.where(enough)
    ranked = rank_highest(candidates, percent * candidates.count() // 100, key)
    return ranked.unionByName(scores.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, key: str = "doc_id", seed: int = 42) -> DataFrame:
    """The drawn documents with all their columns. Of repeated keys, all rows stay when one is drawn."""
    drawn = rank_documents(docs, target, percent, min_words, key, seed).where("rank is not null").select(F.col(key).alias("_drawn")).distinct()
    return docs.join(drawn, F.col(key).eqNullSafe(F.col("_drawn")), "left_semi")
