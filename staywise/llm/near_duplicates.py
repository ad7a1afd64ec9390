"""Near-duplicate documents: all links of a Jaccard similarity join on word shingles.

The join is exact. It narrows down in steps that lose no link:

1. Documents with equal shingle sets become one.
2. A shingle that occurs in one set only can't be shared. Sets whose shared
   shingles are too few for any partner drop out, which are most.
3. Two similar sets have one of their rarest shingles in common. Sets joined by
   such shingles, directly or through others, form a candidate group.
4. In a group, shingles are hashed into places and each set becomes a point, its
   number of shingles in each place. The sum of the smaller coordinates bounds the
   overlap of two sets, and of a set with a whole box of points. An R-tree of such
   boxes yields the pairs worth comparing, whose shingles are then intersected.

Groups too large for one task are cut into blocks, and every two blocks are
compared in a task of their own. A task returns only links that connect sets not
yet connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from staywise.operators.components import connected_components
from staywise.sinks.lineage import cut_lineage

from .blocks import deal_groups
from .words import LOWER, WordNumbers, windows

SHINGLE_WORDS = 5

#: Two sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75

#: Documents whose shingles are dealt out together, and the shingles that one task counts at a time, about.
DEALT_DOCS, COUNTED_SHINGLES = 2_000, 500_000

#: Sets of a candidate group that one task compares with each other or with another block.
BLOCK_SETS = 4_000

#: Sets in a leaf of the R-tree.
LEAF = 16


def shingle_set(text: bytes, numbers: WordNumbers) -> np.ndarray:
    """Distinct shingles of a text as sorted 64-bit numbers; a text with fewer words is one shingle."""
    words = numbers.of(text.translate(LOWER).split())
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words))) ^ np.uint64(min(SHINGLE_WORDS, len(words))))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers by byte position, so that Spark's compression finds the zeros of small ones."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def deal_shingles(docs: DataFrame, n_parts: int) -> DataFrame:
    """Shingles of documents, dealt out to ``n_parts`` parts by value.

    A row holds the shingles of one part for some documents together (``chunk``),
    as steps from one to the next, with the places of their documents in the chunk. Rows with a negative part
    list a chunk's documents: id, number of shingles and digest of the set.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, k = WordNumbers(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin in range(0, len(batch), DEALT_DOCS):
                some = batch.slice(begin, DEALT_DOCS)
                sets = [shingle_set(text.as_py() or b"", numbers) for text in some.column("text").cast(pa.binary())]
                sizes = np.array([len(shingles) for shingles in sets], np.int64)
                digests = b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets)
                shingles, places = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
                order = np.argsort(shingles)
                shingles, places = shingles[order], places[order]
                parts = ((shingles >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(parts, prepend=np.uint64(n_parts)))
                cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(parts)], strict=True)) if len(parts) else []
                ids = some.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([-1 - k, *(int(parts[a]) for a, _ in cuts)], pa.int64()),
                        pa.array([k] * (len(cuts) + 1), pa.int64()),
                        pa.array([ids.tobytes() + sizes.tobytes(), *(packed(np.diff(shingles[a:b], prepend=np.uint64(0))) for a, b in cuts)], pa.binary()),
                        pa.array([digests, *(places[a:b].tobytes() for a, b in cuts)], pa.binary()),
                    ],
                    ["part", "chunk", "shingles", "places"],
                )
                k += 1

    return docs.select("doc_id", "text").mapInArrow(deal, "part long, chunk long, shingles binary, places binary")


def _shared_only(part: pd.DataFrame) -> pd.DataFrame:
    """Of one part's shingles those in several documents, with the number of documents; lists of documents pass."""
    if part["part"].iloc[0] < 0:
        return part[["chunk", "shingles", "places"]].assign(counts=None)
    rows = [np.cumsum(unpacked(row, np.uint64)) for row in part["shingles"]]
    every = np.concatenate(rows)
    _, which, counts = np.unique(every, return_inverse=True, return_counts=True)
    counts = np.split(counts[which].astype(np.int32), np.cumsum([len(row) for row in rows])[:-1])
    kept = [count > 1 for count in counts]
    places = [np.frombuffer(row, np.uint16) for row in part["places"]]
    return pd.DataFrame(
        {
            "chunk": part["chunk"].to_numpy(),
            "shingles": [packed(np.diff(row[keep], prepend=np.uint64(0))) for row, keep in zip(rows, kept, strict=True)],
            "places": [row[keep].tobytes() for row, keep in zip(places, kept, strict=True)],
            "counts": [packed(row[keep]) for row, keep in zip(counts, kept, strict=True)],
        }
    )


def _documents(chunk: pd.DataFrame) -> pd.DataFrame:
    """A chunk's documents again, each with its shared shingles, rarest first, if these could suffice for a link."""
    listed = chunk["counts"].isna()
    head, rest = chunk[listed].iloc[0], chunk[~listed]
    numbers = np.frombuffer(head["shingles"], np.int64)
    ids, sizes = numbers[: len(numbers) // 2], numbers[len(numbers) // 2 :]
    shingles = np.concatenate([np.empty(0, np.uint64), *(np.cumsum(unpacked(row, np.uint64)) for row in rest["shingles"])])
    places = np.frombuffer(b"".join(rest["places"]), np.uint16)
    counts = np.concatenate([np.empty(0, np.int32), *(unpacked(row, np.int32) for row in rest["counts"])])
    order = np.lexsort((shingles, counts, places))
    shingles, ends = shingles[order], np.searchsorted(places[order], np.arange(len(ids) + 1))
    shared, n_rarest = [], []
    for k, size in enumerate(sizes.tolist()):
        own = shingles[ends[k] : ends[k + 1]]
        enough = size > 0 and 100 * len(own) >= PERCENT * size
        shared.append(own.tobytes() if enough else None)
        # Of any partner's shingles one is among the size - least + 1 rarest; unshared ones come first.
        least = -(-PERCENT * size // 100)
        n_rarest.append(max(0, len(own) - least + 1) if enough else 0)
    digests = [head["places"][16 * k : 16 * k + 16] for k in range(len(ids))]
    return pd.DataFrame({"doc_id": ids, "n_shingles": sizes, "digest": digests, "shared": shared, "n_rarest": n_rarest})


def similar(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> bool:
    """Whether two sets with these sorted shared shingles and sizes are linked."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (size_a + size_b - both)


class CountTree:
    """R-tree of two levels over sets as points: how many of a set's shingles fall in each place."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        places = 1 << int(np.clip(np.ceil(np.log2(max(1, np.median(sizes)))), 4, 10))
        self.sizes = sizes
        self.points = np.array([np.bincount((s & np.uint64(places - 1)).astype(np.int64), minlength=places) for s in sets], np.int32)
        starts = np.arange(0, len(sets), LEAF)
        self.boxes = np.maximum.reduceat(self.points, starts, axis=0)
        self.smallest = np.minimum.reduceat(sizes, starts)

    def _near(self, k: int, corners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the bound on the overlap with set ``k`` allows a link."""
        bound = np.minimum(self.points[k], corners).sum(1)
        return (100 + PERCENT) * bound >= PERCENT * (self.sizes[k] + sizes)

    def candidates(self, k: int, others: np.ndarray) -> np.ndarray:
        """Sets among ``others`` that may be linked with set ``k``."""
        leaves = np.unique(others // LEAF)
        leaves = leaves[self._near(k, self.boxes[leaves], self.smallest[leaves])]
        others = others[np.isin(others // LEAF, leaves)]
        return others[self._near(k, self.points[others], self.sizes[others])]


def connecting_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among some sets, without links inside what is connected already."""
    order = sorted(range(len(ids)), key=lambda k: (sets[k][:1].tolist(), sizes[k], ids[k]))  # copies stand together
    ids, sizes, sets = ids[order], sizes[order], [sets[k] for k in order]
    tree = CountTree(sets, sizes)
    label, links = np.arange(len(ids)), []
    for k in range(1, len(ids)):
        near = np.arange(max(0, k - 3), k)
        for others in (near[::-1], None):
            if others is None:
                others = np.flatnonzero(label[:k] != label[k])
                others = tree.candidates(k, others) if len(others) else others
            for other in others.tolist():
                if label[other] != label[k] and similar(sets[k], sets[other], sizes[k], sizes[other]):
                    links.append((int(ids[k]), int(ids[other])))
                    label[label == label[k]] = label[other]
    return links


def _link_groups(task: pd.DataFrame) -> pd.DataFrame:
    links = []
    for _, group in task.groupby(["group", "pair"], sort=False):
        sets = [np.sort(np.frombuffer(shared, np.uint64)) for shared in group["shared"]]
        links += connecting_links(group["id"].to_numpy(), group["n_shingles"].to_numpy(), sets)
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of linked documents for each document: ``doc_id``, ``n_shingles``, ``component_id``.

    Takes ``doc_id`` (an integer) and ``text``. ``component_id`` is the smallest id
    reachable by links. Null and empty texts have no shingle and no link. Rows
    without an id are left out; rows with the same id count as linked.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = deal_shingles(docs, max(64, characters // 6 // COUNTED_SHINGLES))
    shared = dealt.groupBy("part").applyInPandas(_shared_only, "chunk long, shingles binary, places binary, counts binary")
    sets = cut_lineage(
        shared.groupBy("chunk").applyInPandas(
            _documents, "doc_id long, n_shingles long, digest binary, shared binary, n_rarest long"
        )
    )

    open_sets = sets.where("shared is not null")
    first = open_sets.groupBy("digest").agg(F.min("doc_id").alias("a"))
    copies = open_sets.select("doc_id", "digest").join(first, "digest").select("a", F.col("doc_id").alias("b"))
    # Rows with the same id may have different texts, and each has links of its own.
    one_each = first.select(F.col("a").alias("doc_id"), "digest")
    distinct = open_sets.join(one_each, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])

    rarest = distinct.where("n_rarest > 0").select("doc_id", F.explode(_rarest("shared", "n_rarest")).alias("shingle"))
    lowest = rarest.groupBy("shingle").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_last")).where("a < _last")
    groups = connected_components(rarest.join(lowest, "shingle").select("a", F.col("doc_id").alias("b")).distinct())

    groups = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
    grouped = distinct.select(F.col("doc_id").alias("id"), "n_shingles", "shared").join(groups, "id")
    links = deal_groups(grouped, groups, BLOCK_SETS).groupBy("task").applyInPandas(_link_groups, "a long, b long")
    components = connected_components(copies.unionByName(links))
    ids = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return ids.join(components, ids["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


@F.arrow_udf(ArrayType(LongType()))
def _rarest(shared: pa.Array, n_rarest: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(s.as_py(), np.int64)[: n.as_py()] for s, n in zip(shared, n_rarest, strict=True)], pa.list_(pa.int64())
    )


def first_documents(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id, with the columns it came with.

    Rows without an id can't be compared and stay; of rows with the same id one stays.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    kept = docs.join(first, docs["doc_id"] == first["_first"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
