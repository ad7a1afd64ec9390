"""Packing into sequences: pieces against the tokenizer library, and no gaps or lost pieces. Texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staywise.llm import bpe, packing


def test_pieces_equal_the_tokenizer_library(spark):
    known = Tokenizer.from_file(bpe.default_tokenizer_file())
    texts = [None, "", "  two  blanks ", "x<|endoftext|>y", "it's été 12\n\n", "word " * 5000, "a" * 300, "word " * 4095]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("own"))
    found = defaultdict(list)
    pieces = packing.token_pieces(docs)
    for row in pieces.select("*", packing.ids_crc32(F.col("ids")).alias("crc")).collect():
        assert row["length"] == len(row["ids"]) <= 2048
        assert row["crc"] == crc32(np.array(row["ids"], "<u4").tobytes())
        found[row["doc_id"]].append((row["piece"], row["start"], row["ids"]))
    for k, text in enumerate(texts):
        ids, parts = [], sorted(found[k])
        for n, (piece, start, own) in enumerate(parts):
            assert piece == n and start == len(ids) and (n == 0 or len(own) == 2048)
            ids += own
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("sizes", ["mixed", "over half", "none"])
def test_every_piece_has_a_place_of_its_own(spark, monkeypatch, sizes):
    monkeypatch.setattr(packing, "ITEMS", 100)
    monkeypatch.setattr(packing, "FAN_IN", 3)
    draw = random.Random(2)
    lengths = {"mixed": [draw.choice([1, 5, 100, 99, draw.randint(1, 100)]) for _ in range(1500)], "over half": [51] * 900, "none": []}[sizes]
    pieces = spark.createDataFrame([(7, n, "own") for n in lengths], "doc_id long, length long, offset string")
    sequences = defaultdict(list)
    for row in packing.pack(pieces, 100).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert sorted(n for places in sequences.values() for _, n in places) == sorted(lengths)
    least = len(lengths) if sizes == "over half" else -(-sum(lengths) // 100)
    assert len(sequences) <= least * 1.01 + 1
