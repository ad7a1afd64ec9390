"""Remove passages that stand in more than one place of a corpus.

A window is a fixed number of consecutive words. Every word goes that lies in a
window whose words also stand elsewhere, in another document or the same one.

Suffix automata of reference shards find these windows. An automaton of the whole
corpus fits no machine, and one automaton for each piece would have to see every
document. So the corpus is cut into shards that can only match themselves: each
window is filed under its anchor, the short run of words in it with the lowest
hash, which equal windows share. Anchors that occur once are dropped. For every
other anchor, the text of its windows is the reference shard, an automaton is
built from it, and the same text is streamed through: the longest suffix that
occurs twice, at each word, tells the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .blocks import deal_groups, write_shared
from .words import WordNumbers, windows

WINDOW_WORDS = 35

#: Words of an anchor.
ANCHOR_WORDS = 8

#: Different passages of one anchor that a task puts in one automaton, about 60 words each.
BLOCK_PASSAGES = 5_000

#: Bits that hold a place in a text while hashes are compared by the others.
_PLACE = np.uint64((1 << 28) - 1)

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def anchored_runs(numbers: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first word, end) of each run of windows with the same anchor; every window is in one run."""
    n_windows = len(numbers) - size + 1
    if n_windows < 1:
        return
    short = min(ANCHOR_WORDS, size)
    hashes, reach = windows(numbers, short), size - short + 1
    # The lowest hash of each window with its place; of equal ones the first. Minima of 2, 4, ... neighbours give that of all.
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    spanned = 1
    while 2 * spanned <= reach:
        lowest = np.minimum(lowest[:-spanned], lowest[spanned:])
        spanned *= 2
    lowest = np.minimum(lowest[:n_windows], lowest[reach - spanned :])
    anchors = (lowest & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    ends = np.append(starts[1:], n_windows) - 1 + size
    yield from zip(hashes[anchors[starts]].view(np.int64).tolist(), starts.tolist(), ends.tolist(), strict=True)


class SuffixAutomaton:
    """All runs of words of some passages, each with the number of places it occurs in."""

    def __init__(self) -> None:
        self.arcs: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def _state(self, length: int, arcs: dict[bytes, int], link: int) -> int:
        self.arcs.append(arcs)
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for what ``state`` reads before ``word``, apart from the longer runs that end in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], copies: int) -> None:
        """Add a passage that occurs ``copies`` times."""
        last = 0
        for word in words:
            known = self.arcs[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                state, new = last, self._state(self.length[last] + 1, {}, 0)
                while state >= 0 and word not in self.arcs[state]:
                    self.arcs[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.arcs[state][word])
                last = new
            self.places[last] += copies

    def sum_places(self) -> None:
        """A run occurs wherever a longer one that ends with it does."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated(self, words: list[bytes], size: int) -> list[tuple[int, int]]:
        """Longest spans of a passage whose windows all occur twice or more."""
        spans: list[tuple[int, int]] = []
        state = 0
        for end, word in enumerate(words, 1):
            state = self.arcs[state][word]
            longest, common = end, state
            while self.places[common] < 2 and common:
                common = self.link[common]
                longest = self.length[common]
            if longest >= size:
                start = end - longest
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans


def shard_spans(passages: list[bytes], copies: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """(passage, first word, end) of the spans to remove in the passages of one anchor."""
    split = [passage.split() for passage in passages]
    if len(split) == 1:
        if copies[0] > 1:
            yield 0, 0, len(split[0])
        return
    automaton = SuffixAutomaton()
    for words, n in zip(split, copies, strict=True):
        automaton.add(words, n)
    automaton.sum_places()
    for k, words in enumerate(split):
        for start, end in automaton.repeated(words, size):
            yield k, start, end


def _anchors(size: int):
    """Runs of each text; ``again`` marks anchors that a batch already holds twice.

    Of these only one a batch has to meet the same anchor of other batches, at
    ``spread`` 0. The others are spread out, so that no task gets all runs of a
    very common anchor.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            rows, runs = [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                for run in anchored_runs(numbers.of((text.as_py() or b"").split()), size):
                    rows.append(row)
                    runs.append(run)
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*runs, strict=True), kinds, strict=True)]
                _, leads, which, counts = np.unique(columns[0].to_numpy(), return_index=True, return_inverse=True, return_counts=True)
                again = counts[which] > 1
                spread = np.where(again, np.arange(1, len(again) + 1, dtype=np.int32), np.int32(0))
                spread[leads] = 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(rows)), *columns, pa.array(again), pa.array(spread)],
                    ["key", "anchor", "first", "end", "again", "spread"],
                )

    return anchors


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted runs of each text."""
    for batch in batches:
        rows, anchors, firsts, passages = [], [], [], []
        for row, (text, runs) in enumerate(zip(batch.column("text").cast(pa.binary()), batch.column("runs"), strict=True)):
            words = text.as_py().split()
            for run in runs.as_py():
                rows.append(row)
                anchors.append(run["anchor"])
                firsts.append(run["first"])
                passages.append(b" ".join(words[run["first"] : run["end"]]))
        arrays = [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(anchors, pa.int64()), pa.array(firsts, pa.int64()), pa.array(passages, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["key", "anchor", "first", "passage"])


def _search(size: int):
    def search(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, shard in task.groupby(["group", "pair"], sort=False):
            ids = shard["id"].to_numpy()
            for k, start, end in shard_spans(shard["passage"].tolist(), shard["copies"].tolist(), size):
                found.append((int(ids[k]), int(shard["group"].iloc[0]), start, end))
        return pd.DataFrame(found, columns=["id", "anchor", "start", "stop"]).astype("int64")

    return search


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Where texts repeat: ``key`` (MD5 of a text) and ``spans``, the words to remove as ``start`` and ``stop``."""
    texts = docs.where("text is not null").select(F.unhex(F.md5("text")).alias("key"), "text")
    runs = texts.mapInArrow(_anchors(size), "key binary, anchor long, first int, end int, again boolean, spread int")
    again = runs.withColumn("_n", F.count("*").over(Window.partitionBy("anchor", "spread"))).where("again or _n > 1")
    wanted = again.groupBy("key").agg(F.collect_set(F.struct("anchor", "first", "end")).alias("runs"))
    passages = write_shared(
        texts.join(wanted, "key")
        .mapInArrow(_passages, "key binary, anchor long, first long, passage binary")
        .withColumn("id", F.xxhash64("passage"))
    )
    shards = passages.groupBy(F.col("anchor").alias("group"), "id").agg(F.first("passage").alias("passage"), F.count("*").alias("copies"))
    spans = (
        deal_groups(shards, passages.select(F.col("anchor").alias("group"), "id").distinct(), BLOCK_PASSAGES)
        .groupBy("task")
        .applyInPandas(_search(size), "id long, anchor long, start long, stop long")
    )
    places = passages.select("key", "anchor", "id", "first").distinct().join(spans, ["anchor", "id"])
    span = F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop"))
    return places.groupBy("key").agg(F.collect_set(span).alias("spans"))


def without_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int, int]:
    """The text that is left, its words before, and the words removed. Kept stretches keep their layout."""
    if not spans:
        return text, len(text.split()), 0
    words = [match.span() for match in _WORD.finditer(text)]
    gone = np.zeros(len(words) + 1, bool)
    for span in spans:
        gone[span["start"] : span["stop"]] = True
    gone[-1] = True
    turns = np.flatnonzero(np.diff(gone, prepend=True))
    kept = [text[words[a][0] : words[b - 1][1]] for a, b in turns.reshape(-1, 2).tolist()]
    return b" ".join(kept), len(words), int(gone[:-1].sum())


_CUT = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [without_spans(text.as_py() or b"", some.as_py() or []) for text, some in zip(texts.cast(pa.binary()), spans, strict=True)]
    text, n_words, n_removed = zip(*rows, strict=True) if rows else ((), (), ())
    arrays = [pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
    return pa.StructArray.from_arrays(arrays, ["text", "n_words", "n_removed"])


def remove_repeated(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents with a struct ``cut``: the ``text`` that is left, ``n_words`` before, ``n_removed``.

    Takes ``text``; every row and other column stays, an earlier ``cut`` is
    replaced. Null texts count as empty. Equal texts, also repeated rows, repeat
    each other, so all their words go if they are as long as a window.
    """
    found = repeated_spans(docs, size).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    keyed = docs.withColumn("_text_key", F.unhex(F.md5("text")))
    joined = keyed.join(found, F.col("_text_key") == F.col("_key"), "left")
    return joined.withColumn("cut", _cut(F.col("text"), F.col("_spans"))).drop("_text_key", "_key", "_spans")
