"""Scores kept by the stream equal the batch job, whatever the order of dumps."""

from __future__ import annotations

import os
import random

import pytest

from staywise.plans import rentals
from staywise.sources import tables as T
from staywise.streaming import scores

from .compare import assert_same_rows
from .conftest import sample_dir


def land(spark, landing, folder, dumps):
    for kind in scores.DUMPS:
        rows = T.read_table(spark, folder, kind)
        rows.where(rows["source_file"].isin(dumps)).coalesce(1).write.mode("append").parquet(os.path.join(landing, kind))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_repeats_and_restarts_give_the_batch_scores(spark, scratch, seed):
    folder = sample_dir("odd")
    dumps = sorted({r[0] for kind in scores.DUMPS for r in T.read_table(spark, folder, kind).select("source_file").distinct().collect()})
    random.Random(seed).shuffle(dumps)
    paths = scores.ScoreStreamPaths(*(os.path.join(scratch, name) for name in ("landing", "state", "checkpoint", "scores")))
    half = len(dumps) // 2
    for part in (dumps[:half], dumps[half:], dumps[half - 50 : half + 50]):  # the last ones are delivered twice
        land(spark, paths.landing, folder, part)
        scores.run_score_stream(spark, paths)
    expected = rentals.scored_listings(spark, folder)
    found = scores.read_scores(spark, paths.scores)
    assert found.columns == expected.columns
    assert_same_rows(found.collect(), expected.collect(), expected.columns)


def test_a_batch_that_was_cut_off_runs_again(spark, scratch):
    folder = sample_dir("sf0.001")
    paths = scores.ScoreStreamPaths(*(os.path.join(scratch, name) for name in ("landing", "state", "checkpoint", "scores")))
    dumps = [r[0] for kind in scores.DUMPS for r in T.read_table(spark, folder, kind).select("source_file").distinct().collect()]
    land(spark, paths.landing, folder, dumps)
    scores.run_score_stream(spark, paths)
    before = sorted(map(repr, scores.read_scores(spark, paths.scores).collect()))
    again = scores.ScoreStreamPaths(paths.landing, paths.state, os.path.join(scratch, "lost"), paths.scores)
    scores.run_score_stream(spark, again)  # a lost checkpoint starts from the first batch
    assert before and sorted(map(repr, scores.read_scores(spark, paths.scores).collect())) == before


def test_a_city_that_loses_its_scores_is_emptied(spark, scratch):
    paths = scores.ScoreStreamPaths(*(os.path.join(scratch, name) for name in ("landing", "state", "checkpoint", "scores")))

    def deliver(snapshots, details=(), reviews=()):
        for (kind, columns), rows in zip(scores.DUMPS.items(), (snapshots, details, reviews), strict=True):
            table = spark.createDataFrame(list(rows), ", ".join(f"{name} string" for name in columns))
            table.coalesce(1).write.mode("append").parquet(os.path.join(paths.landing, kind))
        scores.run_score_stream(spark, paths)
        return [(r["city"], r["number_of_reviews"]) for r in scores.read_scores(spark, paths.scores).collect()]

    row = ("007", "1", "n", "h", "here", "1", "2", "r", "80", "2")
    assert deliver([(*row, "5")], [("007", "1", "u", "90")], [("007", "1", "8", "2020-01-01", "fine")]) == [("007", 5)]
    assert deliver([(*row[:4], None, *row[5:], "6")]) == []
    assert deliver([(*row, "7")]) == [("007", 7)]
