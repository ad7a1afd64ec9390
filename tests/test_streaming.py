"""Incremental ingest, streaming heatmap and streaming review tone: exactly-once behaviour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from staywise.operators import manifest as M
from staywise.streaming import reviews as SR

# Made-up publisher files and manifest for the tests.
FILES = {
    "f1.csv": ["id,when,what,lat,lon", "1,2024-01-11,a,1.0,2.0", "1,2024-01-11,a,1.0,2.0", "2,2024-01-12,b,1.0,2.0"],
    "f2.csv": ["x;y;d;la;lo", "7;2019-01-15;old but in window;1.00001;2.0", "8;2024-01-30;late;1.0;2.0"],
    "f3.csv": ["id,when,what,lat,lon", "1,2024-01-11,a,1.0,2.0", "9,2024-01-13,c,5.0,6.0"],
}
ENTRIES = [
    ("f1.csv", "ca", "1", "true", ",", "id", "when", "what", "lat", "lon", "2024-01-10", "2024-01-20", None),
    ("f2.csv", "cb", "2", "true", ";", "x", "y", "d", "la", "lo", "2019-01-01", "2024-01-20", None),
    ("f3.csv", "ca", "1", "true", ",", "id", "when", "what", "lat", "lon", "2024-01-10", "2024-01-20", None),
]


def _manifest(spark):
    return spark.createDataFrame(ENTRIES, ", ".join(f"{c} string" for c in M.ENTRY_COLUMNS))


def test_review_tone_stream_counts_repeats_once(spark, scratch):
    lexicon = spark.createDataFrame([("good", 2.0), ("dirty", -2.0)], "token string, valence double")
    cols = [f.name for f in SR.REVIEW_DUMP_SCHEMA.fields]
    # Made-up review dumps; the second repeats one review of the first.
    dumps = {
        "d1": [("1", "r1", "2020-01-01", "u", "n", "good place", None, "c", "d1"),
               ("1", "r2", "2020-01-02", "u", "n", "dirty", None, "c", "d1")],
        "d2": [("1", "r1", "2020-01-01", "u", "n", "good place", None, "c", "d2"),
               ("2", None, "2020-01-03", "u", "n", "good", None, "c", "d2"),
               ("2", "r4", "2020-01-03", "u", "n", "good", None, "c", "d2")],
    }
    paths = SR.ReviewStreamPaths(landing=os.path.join(scratch, "landing"), state=os.path.join(scratch, "state"),
                                 checkpoint=os.path.join(scratch, "ckpt"), tones=os.path.join(scratch, "tones"))
    for k, (name, rows) in enumerate(dumps.items()):
        folder = os.path.join(paths.landing, name)
        spark.createDataFrame(rows, SR.REVIEW_DUMP_SCHEMA).select(*cols).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (1_700_000_000 + k, 1_700_000_000 + k))
        SR.run_review_tone_stream(spark, lexicon, paths)
    got = {r.listing_id: (round(r.mean_tone, 4), r.reviews) for r in SR.read_mean_tones(spark, paths.tones).collect()}
    assert got == {1: (0.0, 2), 2: (0.4588, 1)}
