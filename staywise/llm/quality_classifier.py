"""Text quality from the nearest labelled texts in a latent-semantic space.

Labelled texts become vectors of weighted byte grams and a few ratios on
repetition, and a singular value decomposition keeps their main directions. All
labelled vectors are sent to the tasks; every document is compared with each of
them, in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grams import DIMS, collect_features, gram_counts, labelled_sample
from .quality_rules import text_measures
from .words import WordNumbers

PER_LABEL = 1500
DIRECTIONS = 64
NEIGHBOURS = 15

#: Documents compared with the labelled vectors at once.
BLOCK = 500

#: Weight of the ratios beside the grams, whose vector has length 1.
RATIO_WEIGHT = 1.0


def text_features(text: bytes, numbers: WordNumbers | None = None) -> np.ndarray:
    """Square roots of gram counts, then shares of repeated, stuttered and symbol characters, and of repeated lines."""
    n_words, _, symbols, lines, repeated_lines, repeated, stutter = text_measures(text, numbers or WordNumbers())
    words = max(n_words, 1)
    ratios = [repeated / words, stutter / words, min(1.0, symbols / words), repeated_lines / max(lines, 1)]
    return np.concatenate([np.sqrt(gram_counts(text)), np.array(ratios, np.float32)])


class NeighbourModel:
    """Labelled vectors and the projection onto them; its size is bounded by the sample."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.labels = (labels == "1").astype(np.float32)
        self.usual = float(self.labels.mean()) if len(labels) else 0.5
        if not len(labels):
            return
        self.rarity = np.log((1 + len(labels)) / (1 + (features[:, :DIMS] > 0).sum(0))).astype(np.float32) + 0.1
        weighted = self._weighted(features)
        values, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.directions = np.ascontiguousarray(vectors[:, np.argsort(values)[::-1][:DIRECTIONS]], np.float32)
        self.vectors = self._scaled(weighted @ self.directions)

    def _weighted(self, features: np.ndarray) -> np.ndarray:
        return np.hstack([self._scaled(features[:, :DIMS] * self.rarity), RATIO_WEIGHT * features[:, DIMS:]])

    @staticmethod
    def _scaled(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Share of the votes for label 1; the sample's share for a text without any similar one."""
        if not len(self.labels):
            return np.full(len(features), self.usual)
        cosines = self._scaled(self._weighted(features) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** 4
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(1) / np.maximum(total, 1e-12), self.usual)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", per_label: int = PER_LABEL) -> NeighbourModel:
    """Learn from at most ``per_label`` texts of each value of ``labels.quality`` (1: good, 0: bad)."""
    return NeighbourModel(*collect_features(labelled_sample(docs, labels, key, "quality", per_label), text_features))


def score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Documents with ``quality_score`` from 0 to 1; every row stays, an earlier column of that name is replaced.

    Null texts count as empty. Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        numbers, found = WordNumbers(), [np.empty(0)]
        texts = texts.cast(pa.binary())
        for k in range(0, len(texts), BLOCK):
            features = [text_features(text.as_py() or b"", numbers) for text in texts[k : k + BLOCK]]
            found.append(shared.value.scores(np.array(features, np.float32)))
        return pa.array(np.clip(np.concatenate(found), 0, 1), pa.float64())

    return docs.withColumn("quality_score", scored(F.col("text")))
