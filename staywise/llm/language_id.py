"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier on byte grams
predicts each bit, and a text's language is the one whose codeword costs least
over all bits, a bit weighing more the better its classifier is. Single wrong
bits are so corrected, and a second codeword almost as near marks a text as
ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .grams import collect_features, gram_counts, labelled_sample

#: Only letters tell: ASCII letters in lower case and all bytes beyond ASCII, anything else is a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

UNDETERMINED = "und"
PER_LANGUAGE = 1000

#: Least bits of a codeword, and bits for each doubling of the languages.
BITS, BITS_PER_DOUBLING = 15, 6
RIDGE = 0.3

#: Steepness of the loss of a bit, and the score below which a text is ambiguous.
STEEPNESS, SURE = 4.0, 0.7


def letter_grams(text: bytes) -> np.ndarray:
    """Square roots of gram counts, scaled to length 1."""
    roots = np.sqrt(gram_counts(b" " + b" ".join(text.translate(_LETTERS).split()) + b" "))
    return roots / max(float(np.linalg.norm(roots)), 1e-9)


def codewords(n_languages: int) -> np.ndarray:
    """Rows of -1 and 1 that are far apart: the best of many draws. Every bit splits the languages.

    Codewords are longer the more languages there are, so that wrong bits can still be put right.
    """
    bits = max(BITS, BITS_PER_DOUBLING * (n_languages - 1).bit_length())
    draw, best, apart = np.random.default_rng(7), None, -1
    for _ in range(500):
        code = draw.choice([-1, 1], (n_languages, bits))
        distances = (bits - code @ code.T) // 2 + bits * np.eye(n_languages, dtype=int)
        if distances.min() > apart and (n_languages < 2 or (np.abs(code.sum(0)) < n_languages).all()):
            best, apart = code, int(distances.min())
    return best if best is not None else draw.choice([-1, 1], (n_languages, bits))


class LanguageModel:
    """Codewords and their bits' classifiers; its size depends on the number of languages only."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.languages = sorted(set(labels.tolist()))
        if not self.languages:
            return
        self.code = codewords(len(self.languages))
        wanted = self.code[np.searchsorted(self.languages, labels)].astype(np.float32)
        self.mean = features.mean(0)
        centred = features - self.mean
        squares = centred.T @ centred + RIDGE * np.eye(features.shape[1], dtype=np.float32)
        self.weights = np.linalg.solve(squares, centred.T @ (wanted - wanted.mean(0))).astype(np.float32)
        self.bias = wanted.mean(0)
        right = (np.sign(centred @ self.weights + self.bias) == wanted).mean(0)
        self.trust = np.maximum(2 * right - 1, 0.01)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another one is almost as likely."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        bits = (letter_grams(text.encode()) - self.mean) @ self.weights + self.bias
        costs = np.logaddexp(0, -STEEPNESS * self.code * bits) @ self.trust
        odds = np.exp(costs.min() - costs)
        best = int(costs.argmin())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score < SURE


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language in ``labels`` (key and ``lang``), 20,000 over all."""
    return LanguageModel(*collect_features(labelled_sample(docs, labels, key, "lang", per_language), letter_grams))


_PREDICTED = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents with a struct ``language``: ``lang``, ``score``, ``ambiguous``.

    Every row stays, repeated ones too, and equal texts get equal results; an earlier
    ``language`` column is replaced. Texts are read whole, however long. Those that are
    null or have no letter are ``und`` with score 0, as all are without a training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTED)
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [shared.value.predict(text.as_py()) for text in texts]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
        return pa.StructArray.from_arrays(arrays, ["lang", "score", "ambiguous"])

    return docs.withColumn("language", predicted(F.col("text")))
