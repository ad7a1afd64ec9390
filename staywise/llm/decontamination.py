"""Find benchmark passages in training documents, also with some words changed.

Spaced seeds decide where to look: a mask marks which words of a stretch count,
the others may differ. The marked words of every stretch of the benchmark and of
the documents are hashed and joined. Around each hit the passage is laid over the
document at that place and compared word by word.

The benchmark is read in blocks of bounded size, and each block's seeds are sent
to all tasks. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordNumbers, mixed

#: Words are letters and digits, lower-cased in ASCII: punctuation and layout don't hide a passage.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: 1: the word counts, 0: it may differ. Wherever they stand, differences in up to every fourth word of a
#: passage of 8 or more words leave a place where one of these masks matches.
MASKS = ("1111", "11101", "1010011")

#: An item is found when this share of its words stands in place,
LEAST_PERCENT = 75

#: and a part of a longer one when so many words match, at most every fourth one differing.
LEAST_MATCHES = 13

#: Items with fewer words are found word for word only.
LEAST_WORDS = 8

#: Items with fewer words stand in unrelated texts too, so they don't make a document unclean.
LEAST_TELLING_WORDS = 5

#: Words of benchmark text whose seeds are sent to the tasks at once; their tables take about 100 bytes a word.
BLOCK_WORDS = 1_000_000

#: Words of items compared at once in a document.
COMPARED_WORDS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def seeds(numbers: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the marked words of each stretch, by the place it starts at."""
    n = len(numbers) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, len(mask), np.uint64)
    for k, mark in enumerate(mask):
        if mark == "1":
            total = total * _STEP + numbers[k : k + n]
    return mixed(total + np.uint64(int(mask, 2)))


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and matches of the stretch with the highest score: 1 for a match, -3 for a difference."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    gain = sums - np.minimum.accumulate(sums)
    end = int(gain.argmax())
    start = int(np.flatnonzero(sums[: end + 1] == sums[: end + 1].min())[-1])
    return start, end, int(same[start:end].sum())


class BenchmarkBlock:
    """Seeds of some benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, str]]):
        numbers = WordNumbers()
        known = [(item_id, words) for item_id, text in items if len(words := numbers.of(text_words(text.encode())))]
        self.ids = [item_id for item_id, _ in known]
        self.words = np.concatenate([np.empty(0, np.uint64), *(words for _, words in known)])
        self.sizes = np.array([len(words) for _, words in known], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        long = self.sizes >= LEAST_WORDS
        self.least = np.where(long, np.minimum(LEAST_MATCHES, -(-LEAST_PERCENT * self.sizes // 100)), self.sizes)

        item_of = np.repeat(np.arange(len(known)), self.sizes)
        left = (self.begins + self.sizes)[item_of] - np.arange(len(self.words))
        members = {mask: long for mask in MASKS}
        for size in np.unique(self.sizes[~long]).tolist():
            members["1" * size] = members.get("1" * size, False) | (self.sizes == size)
        places = {mask: np.flatnonzero(some[item_of] & (left >= len(mask))) for mask, some in members.items()}
        self.masks = [mask for mask, at in places.items() if len(at)]
        found = np.concatenate([np.empty(0, np.uint64), *(seeds(self.words, mask)[places[mask]] for mask in self.masks)])
        order = np.argsort(found)
        at = np.concatenate([np.empty(0, np.int64), *(places[mask] for mask in self.masks)])[order]
        self.seeds, self.item, self.place = found[order], item_of[at], at - self.begins[item_of[at]]
        # Seeds are first looked up by their highest bits, in a table that stays mostly empty.
        bits = min(24, max(16, (8 * len(found)).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.places = np.zeros(1 << bits, bool)
        self.places[self.seeds >> self.shift] = True

    def overlaps(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(item, first word, end, matches, item's words) of each passage in a document."""
        laid = [np.empty(0, np.int64)]
        for mask in self.masks:
            hashed = seeds(words, mask)
            starts = np.flatnonzero(self.places[hashed >> self.shift])
            low = np.searchsorted(self.seeds, hashed[starts], "left")
            counts = np.searchsorted(self.seeds, hashed[starts], "right") - low
            hits = _ranges(low, counts)
            # An item and where it would begin, in one number; it may begin before the document.
            laid.append(np.unique((self.item[hits] << 32) + np.repeat(starts, counts) - self.place[hits] + (1 << 31)))
        laid = np.unique(np.concatenate(laid))
        items, begins = laid >> 32, (laid & 0xFFFFFFFF) - (1 << 31)
        ends = np.cumsum(self.sizes[items])
        cuts = np.searchsorted(ends, np.arange(COMPARED_WORDS, ends[-1], COMPARED_WORDS)) if len(laid) else []
        for some, at in zip(np.split(items, cuts), np.split(begins, cuts), strict=True):
            enough = self._matches(words, some, at) >= self.least[some]
            for item, begin in zip(some[enough].tolist(), at[enough].tolist(), strict=True):
                size = int(self.sizes[item])
                passage = self.words[self.begins[item] :][:size]
                first, end = max(0, begin), min(len(words), begin + size)
                same = words[first:end] == passage[first - begin : end - begin]
                if 100 * same.sum() >= LEAST_PERCENT * size:
                    there = np.flatnonzero(same)
                    start, stop, matches = int(there[0]), int(there[-1]) + 1, len(there)
                else:
                    start, stop, matches = best_stretch(same)
                    if matches < LEAST_MATCHES:
                        continue
                yield self.ids[item], first + start, first + stop, matches, size

    def _matches(self, words: np.ndarray, items: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """How many words of each item stand in place when it begins at this word of a document."""
        if not len(items):
            return np.empty(0, np.int64)
        skipped = np.maximum(0, -begins)
        counts = np.minimum(self.sizes[items], len(words) - begins) - skipped
        same = words[_ranges(begins + skipped, counts)] == self.words[_ranges(self.begins[items] + skipped, counts)]
        return np.add.reduceat(same, np.cumsum(counts) - counts, dtype=np.int64)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, in one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct texts of the benchmark, each with its smallest item_id, in blocks of bounded size."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"]) // 4 + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in documents, one row for each place.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    benchmark. Returns ``doc_id``, ``item_id``, ``first_word`` and ``end_word``
    (counted in words of letters and digits), ``n_matches`` and ``item_words``.
    Items of fewer than ``LEAST_WORDS`` words are found word for word, down to a single word.
    Null and empty texts match nothing; equal benchmark texts count as one item,
    the smallest id; repeated documents give repeated rows.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word long, end_word long, n_matches long, item_words long"
    texts = docs.where("text is not null").select("doc_id", "text")
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, block_words):
        found = found.unionByName(texts.mapInArrow(_search(spark.sparkContext.broadcast(BenchmarkBlock(items))), schema))
    return found


def _search(shared):
    names = ["doc_id", "item_id", "first_word", "end_word", "n_matches", "item_words"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, block = WordNumbers(), shared.value
        for batch in batches:
            rows, overlaps = [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                for overlap in block.overlaps(numbers.of(text_words(text.as_py()))):
                    rows.append(row)
                    overlaps.append(overlap)
            if rows:
                columns = [pa.array(column) for column in zip(*overlaps, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], names)

    return search


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with.

    Items of fewer than ``LEAST_TELLING_WORDS`` words don't count. Documents without ``doc_id``
    can't be told apart, so they stay unless another such one has a passage.
    """
    telling = find_passages(docs, benchmark).where(F.col("item_words") >= LEAST_TELLING_WORDS)
    hit = telling.select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit"]), "left_anti")
