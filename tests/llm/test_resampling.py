"""Importance resampling against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from staywise.llm import resampling

DOCS = "doc_id long, text string, score string, rank string, _segment string"


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def plain_ranks(docs, target, percent, min_words):
    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    size, goal = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((own[b] + 1) * (goal + 10000)))) for b in own}
    rows = []
    for key, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    candidates = sorted((row for row in rows if row[4] >= min_words), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(candidates[: percent * len(candidates) // 100])}
    return {tuple(row[:4]) + (ranks.get(row[0]),) for row in rows}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["River", "bank", "école", "7", "x-y", "the", "Der", "hügel", "of"]
    docs = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(600)]
    return [None, "", "--", "the " * 20_000, *docs, *docs[:50]], ["the river bank", None, "école of the hügel"]


@pytest.mark.parametrize("segment_rows", [500_000, 37])
def test_ranks_equal_a_plain_sort(spark, monkeypatch, texts, segment_rows):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    docs, target = list(enumerate(texts[0])), texts[1]
    table = spark.createDataFrame([(k, text, "s", "r", "g") for k, text in docs], DOCS).repartition(7)
    found = resampling.rank_documents(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert len(rows) == len(docs) and set(map(tuple, rows)) == plain_ranks(docs, target, 40, 20)


def test_ties_with_splitters_go_by_key(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 10)
    scores = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("score")).repartition(5)
    scores = scores.unionByName(spark.createDataFrame([(None, 2), (None, 2)], "doc_id long, score long"))
    rows = resampling.rank_highest(scores, 200).collect()
    expected = sorted(((-r.score, r.doc_id is None, r.doc_id or 0) for r in rows))[:200]
    ranked = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 201)) and len(rows) == 502
    assert [(-r.score, r.doc_id is None, r.doc_id or 0) for r in ranked] == expected


def test_drawn_documents_keep_their_columns(spark, texts):
    docs = spark.createDataFrame([(k, text, "s", "r", "g") for k, text in enumerate(texts[0])], DOCS)
    drawn = resampling.resample(docs, docs.limit(20))
    assert drawn.columns == docs.columns and drawn.count() == 5 * sum(features(t)[0] >= 20 for t in texts[0]) // 100
    assert resampling.resample(docs.limit(0), docs).count() == 0
