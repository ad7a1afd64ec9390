"""Trie of conversations: which openings they share, and what a shared cache of them would save.

A node stands for a sequence of turns that conversations begin with. Nodes are
named by a hash of their sequence, so that they are found by grouping, without
walking any tree. Totals over subtrees come from parallel tree contraction: rounds
of joins that take away leaves (rake) and cut every other node out of unary
chains (compress), until only the root is left. Nodes cut out get their totals
when the rounds are replayed backwards. A tree of any shape takes a number of
rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import write_shared

#: The empty sequence.
ROOT = "0:0"

#: Turns of a long conversation are numbered in blocks of so many turn numbers, so that no task needs all of them.
BLOCK = 1000

#: Ids that are joined to one text before a group's digest goes on with them.
IDS_AT_ONCE = 1000

WORDS = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes``: a row for each node. ``endings``: ``node`` and ``conv_id`` of each conversation's last turn, or the root."""

    nodes: DataFrame
    endings: DataFrame


def _openings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent``, ``n_words`` and ``last`` of each turn."""
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("block"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = said.select(
        "conv_id",
        "block",
        F.row_number().over(inside).alias("place"),
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.regexp_count("text", F.lit(WORDS)).cast("long").alias("n_words"),
    )
    numbered = write_shared(numbered)
    blocks = Window.partitionBy("conv_id").orderBy("block")
    sizes = numbered.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    starts = sizes.select(
        "conv_id",
        "block",
        (F.sum("size").over(blocks) - F.col("size")).alias("start"),
        F.sum("size").over(Window.partitionBy("conv_id")).alias("length"),
    )
    # A sequence's hash joins hashes of turns with their places, so a block only needs the sum of those before it.
    placed = numbered.join(starts, ["conv_id", "block"]).withColumn("depth", F.col("place") + F.col("start"))
    placed = placed.withColumn("a", F.xxhash64("depth", "a")).withColumn("b", F.xxhash64("depth", "b"))
    sums = placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(name).over(before), F.lit(0)).alias(f"{name}0") for name in "ab")
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    a, b = (F.bit_xor(name).over(so_far) for name in "ab")
    running = placed.select("*", a.alias("ra"), b.alias("rb")).join(earlier, ["conv_id", "block"])
    a, b = F.col("ra").bitwiseXOR(F.col("a0")), F.col("rb").bitwiseXOR(F.col("b0"))
    return running.select(
        "conv_id",
        "depth",
        F.concat_ws(":", a, b).alias("node"),
        F.concat_ws(":", a.bitwiseXOR(F.col("a")), b.bitwiseXOR(F.col("b"))).alias("parent"),
        "n_words",
        (F.col("depth") == F.col("length")).alias("last"),
    )


def _coin(node: Column, turn: int) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 1


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree below each node, itself included: ``node`` and the values, all long.

    ``tree`` has unique ``node``, ``parent`` (null for a root), ``n_children`` and the
    values. A node with very many children is summed up in each task before it moves.
    """
    passed = [f"{v}_passed" for v in values]  # what else goes to the parent when a node's total does
    live = tree.select("node", "parent", F.col("n_children").alias("n"), *values, *(F.lit(0).cast("long").alias(p) for p in passed))
    raked, cut = [], []
    while True:
        raked.append(live.where("n = 0").select("node", *values))
        if live.where("n > 0").isEmpty():
            break
        # Rake: leaves hand their totals to their parents. What remains below a node is counted, and named if it is one node.
        below = live.where("parent is not null").groupBy(F.col("parent").alias("_above")).agg(
            F.count_if(F.col("n") > 0).alias("_n"),
            F.min(F.when(F.col("n") > 0, F.col("node"))).alias("heir"),
            *(F.sum(F.when(F.col("n") == 0, F.col(v) + F.col(p)).otherwise(0)).alias(f"_{v}") for v, p in zip(values, passed, strict=True)),
        )
        rest = live.where("n > 0").join(below, F.col("node") == F.col("_above")).select(
            "node", "parent", F.col("_n").alias("n"), "heir", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values), *passed
        )
        # Compress: of a chain, nodes go whose coin shows heads when their parent's shows tails, so never two neighbours.
        heads = (F.col("n") == 1) & F.col("parent").isNotNull() & _coin(F.col("node"), len(cut)) & ~_coin(F.col("parent"), len(cut))
        rest = write_shared(rest.withColumn("goes", F.coalesce(heads, F.lit(False))))
        gone = rest.where("goes").select(
            F.col("heir").alias("_heir"), F.col("node").alias("_cut"), F.col("parent").alias("_parent"),
            *(F.col(v).alias(f"_{v}") for v in values), *(F.col(p).alias(f"_{p}") for p in passed),
        )
        joined = rest.where("not goes").join(gone, F.col("node") == F.col("_heir"), "left")
        more = [F.coalesce(F.col(f"_{v}") + F.col(f"_{p}"), F.lit(0)) for v, p in zip(values, passed, strict=True)]
        joined = write_shared(
            joined.select(
                "node",
                F.when(F.col("_cut").isNull(), F.col("parent")).otherwise(F.col("_parent")).alias("parent"),
                "n",
                *values,
                *((F.col(p) + m).alias(p) for p, m in zip(passed, more, strict=True)),
                "_cut",
                *((F.col(f"_{v}") + F.col(p)).alias(f"_{v}") for v, p in zip(values, passed, strict=True)),
            )
        )
        cut.append(joined.where("_cut is not null").select(F.col("node").alias("_heir"), F.col("_cut").alias("node"), *(f"_{v}" for v in values)))
        live = joined.select("node", "parent", "n", *values, *passed)
    totals = reduce(DataFrame.unionByName, raked)
    for chain in reversed(cut):
        heirs = totals.withColumnRenamed("node", "_node")
        totals = totals.unionByName(
            write_shared(
                chain.join(heirs, F.col("_heir") == F.col("_node")).select("node", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))
            )
        )
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by number, null first, then by role and text; null roles and texts
    count as empty, and repeated rows as turns of their own. ``conversations`` may
    add ids (``conv_id``) that have no turns. Columns of ``nodes``: ``node``, ``parent`` (null
    for the root), ``depth``, ``conv_id`` (the smallest member), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree) and
    ``saved_tokens``: the words that members after the first would not read again,
    summed over the subtree. No conversations give no rows.
    """
    openings = write_shared(_openings(turns))
    ids = openings.where("last").select("conv_id", "node")
    if conversations is not None:
        turnless = conversations.select("conv_id").distinct().join(ids.select("conv_id"), "conv_id", "left_anti")
        ids = ids.unionByName(turnless.select("conv_id", F.lit(ROOT).alias("node")))
    endings = write_shared(ids)
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = endings.agg(*members).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("n_words"),
    )
    others = openings.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").cast("long").alias("depth"), *members, F.first("n_words").alias("n_words")
    )
    nodes = write_shared(root.unionByName(others))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("_above")).agg(F.count("*").alias("n_children"))
    nodes = write_shared(nodes.join(below, F.col("node") == F.col("_above"), "left").drop("_above").fillna(0, "n_children"))
    totals = subtree_totals(
        nodes.select(
            "node",
            "parent",
            "n_children",
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    parents = nodes.select(F.col("node").alias("_node"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(parents, F.col("parent") == F.col("_node"), "left")
    columns = ("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return Trie(found.select(*columns), endings)


def endings_digest(endings: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: digest of the ids that end there, ascending and joined by commas.

    Ids are joined in ranges, and one task passes over a node's ranges in order
    without holding them, so a node may have any number of endings.
    """
    ranges = endings.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "ends_sha256": [d for _, d in done]}, _DIGESTS)
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]}, _DIGESTS)

    ordered = ranges.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return ordered.mapInArrow(digests, "node string, ends_sha256 string")


_DIGESTS = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
