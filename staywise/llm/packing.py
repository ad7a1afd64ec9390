"""Pack tokenized documents into training sequences of a fixed length, with little padding.

Documents are encoded, ended with a separator, and cut only if they are longer
than a sequence. The pieces are dealt out to tasks at random, and every task packs
its own by best fit: the largest piece first, each into the fullest sequence that
has room. Nearly full sequences are done. The few others count as items of a next
round, where the ones of several tasks are packed together, and so on up a tree
of merges until one task has the last of them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from .blocks import write_shared
from .bpe import SPLIT_PATTERN, default_tokenizer_file, letter_bytes

#: Items that one task packs, and tasks whose underfull sequences meet in the next round.
ITEMS, FAN_IN = 20_000, 16

#: A sequence with this share of its length free or less counts as full.
SPARE = 1 / 128

#: Underfull sequences that a task hands on, emptiest first. After best fit at most one is under half full, so the next
#: round has few to place, and fuller ones are of no use to it.
HANDED_ON = 2000


def fast_encoder(path: str) -> tiktoken.Encoding:
    """Encoder for a tokenizer JSON file with a byte-level BPE model whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"]["vocab"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in spec["model"]["merges"])
    merged = [vocab[x + y] for x, y in pairs]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} don't follow its merges")
    special = {token["content"]: token["id"] for token in spec.get("added_tokens") or ()}
    ranks = {letter_bytes(token): k for token, k in vocab.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, length: int = 2048, separator: int = 0, key: str = "doc_id", tokenizer_file: str | None = None) -> DataFrame:
    """Key, ``piece``, ``start``, ``length`` and ``ids`` of each document's parts, none longer than ``length``.

    A document is its token ids and then the separator, so a null or empty text
    has a piece as well. Of a document that is cut, only the first piece may be shorter.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(fast_encoder(tokenizer_file or default_tokenizer_file()))

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: array<int>>>")
    def pieces(texts: pa.Array) -> pa.Array:
        per_text, starts, ids = [], [], []
        for text in texts:
            own = np.array([*encoder.value.encode(text.as_py() or "", allowed_special="all"), separator], np.int32)
            cuts = [0, *range(len(own) % length or length, len(own), length)]
            per_text.append(len(cuts))
            starts += cuts
            ids.append(own)
        numbers = np.concatenate([np.arange(n) for n in per_text]) if per_text else np.zeros(0)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        begins = np.repeat(np.cumsum([0, *map(len, ids)])[:-1], per_text) + np.array(starts, np.int64)
        ends = np.append(begins, len(flat)).astype(np.int32)
        columns = {"piece": pa.array(numbers, pa.int32()), "start": pa.array(starts, pa.int64()), "length": pa.array(np.diff(ends), pa.int64())}
        columns["ids"] = pa.ListArray.from_arrays(ends, flat)
        parts = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(np.cumsum([0, *per_text]).astype(np.int32), parts)

    return docs.select(F.col(key), F.explode(pieces.asNondeterministic()(F.col("text"))).alias("_part")).select(key, "_part.*")


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids, written as little-endian 32-bit numbers."""
    return pa.array([crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists], pa.int64())


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """Number of the sequence that each item goes to, largest items first, each to the fullest sequence with room."""
    placed = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, opened = 0, 0  # bit r: some sequence has room for exactly r more
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, opened = length, opened, opened + 1
        placed[k] = sequence
        with_room[room - size].append(sequence)
        rooms |= 1 << (room - size)
    return placed


def _merge(length: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Function that packs one group's items. Items are sequences themselves, with ``size`` and ``members``, which move together."""

    def merge(items: pa.Table) -> pa.Table:
        sizes = items["size"].to_numpy()
        placed = best_fit(sizes, length)
        order = np.argsort(placed, kind="stable")
        members = items["members"].combine_chunks().take(pa.array(order))
        counts = pc.list_value_length(members).to_numpy()
        first = np.flatnonzero(np.diff(placed[order], prepend=-1))
        before = np.cumsum(sizes[order]) - sizes[order]
        begins = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
        flat = members.flatten()
        offsets = pc.add(flat.field("offset"), pa.array(np.repeat(begins, counts)))
        ends = np.append((np.cumsum(counts) - counts)[first], len(flat)).astype(np.int32)
        used = np.add.reduceat(sizes[order], first)
        handed = np.zeros(len(used), bool)
        if not last:
            handed[np.argsort(used, kind="stable")[:HANDED_ON]] = True
            handed &= length - used > length * SPARE
        return pa.table({
            "group": pa.array(np.full(len(used), items["group"][0].as_py() // FAN_IN)),
            "size": pa.array(used),
            "members": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([flat.field("row"), offsets], ["row", "offset"])),
            "done": pa.array(~handed),
        })

    return merge


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """All rows of ``pieces`` with a ``sequence_id`` and their ``offset`` there, without gaps.

    ``pieces`` needs a column ``length`` from 1 to the given one; other columns stay,
    but for two with those names, which are replaced. Repeated rows are packed each.
    """
    known = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = write_shared(pieces.select(F.struct(*known, F.monotonically_increasing_id().alias("_item")).alias("row")))
    full = F.col("row.length") == length
    offset = F.lit(0).cast("long")
    finished = [rows.where(full).select("row", F.col("row._item").alias("sequence_id"), offset.alias("offset"))]

    open_rows = rows.where(~full)
    groups = math.ceil(open_rows.count() / ITEMS)
    items = open_rows.select(
        F.pmod(F.xxhash64("row._item"), F.lit(max(1, groups))).alias("group"),
        F.col("row.length").alias("size"),
        F.array(F.struct("row", offset.alias("offset"))).alias("members"),
    )
    member = StructType([StructField("row", rows.schema["row"].dataType), StructField("offset", LongType())])
    schema = StructType(
        [StructField("group", LongType()), StructField("size", LongType()), StructField("members", ArrayType(member)), StructField("done", BooleanType())]
    )
    while groups:
        last = groups == 1
        packed = write_shared(items.groupBy("group").applyInArrow(_merge(length, last), schema))
        done = packed.where("done").select(F.col("members")[0]["row"]["_item"].alias("sequence_id"), F.explode("members").alias("_member"))
        finished.append(done.select("_member.row", "sequence_id", "_member.offset"))
        items = packed.where("not done").drop("done")
        groups = 0 if last else math.ceil(groups / FAN_IN)
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    return every.select(*(F.col("row")[name].alias(name) for name in known), "sequence_id", "offset")
