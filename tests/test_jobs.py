"""End-to-end jobs: outputs, reruns, city filters, manifest checks and CSV sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staywise.operators import manifest as M
from staywise.plans import jobs, rentals, safety
from staywise.sources import csv_dumps, feeds

from .compare import assert_same_rows
from .conftest import sample_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scoring_job_rerun_and_city_filter(spark, scratch):
    src = sample_dir("sf0.001")
    scored = jobs.score_rentals(spark, src, scratch)
    expected = rentals.scored_listings(spark, src)
    assert_same_rows(scored.select(*expected.columns).collect(), expected.collect(), expected.columns)
    first = _rows(spark.read.parquet(os.path.join(scratch, "scored_listings")))
    jobs.score_rentals(spark, src, scratch)
    assert _rows(spark.read.parquet(os.path.join(scratch, "scored_listings"))) == first
    # A run for one city replaces only that city.
    jobs.score_rentals(spark, src, scratch, cities=["sf"])
    assert _rows(spark.read.parquet(os.path.join(scratch, "scored_listings"))) == first


def test_full_load_then_manifest_update(spark, scratch):
    src = sample_dir("sf0.001")
    jobs.safety_full_load(spark, src, scratch)
    heat_before = spark.read.parquet(os.path.join(scratch, "heatmap"))
    assert heat_before.agg(F.sum("weight")).first()[0] == safety.geohash_cells(spark, src).count()
    jobs.manifest_update(spark, src, scratch)
    jobs.manifest_update(spark, src, scratch)
    loaded = spark.read.parquet(os.path.join(scratch, "manifest_events"))
    assert loaded.count() == safety.manifest_events(spark, src).count()
    heat = spark.read.parquet(os.path.join(scratch, "heatmap")).select("city", "cell", "latitude", "longitude",
                                                                     "weight")
    expected = safety.refreshed_heatmap(spark, src)
    assert_same_rows(heat.collect(), expected.collect(), expected.columns)
    # A later full load keeps the manifest's events on the map.
    jobs.safety_full_load(spark, src, scratch)
    heat = spark.read.parquet(os.path.join(scratch, "heatmap"))
    assert_same_rows(heat.select(*expected.columns).collect(), expected.collect(), expected.columns)


def test_corrected_entries_and_similar_file_names(spark, scratch):
    # Made-up publisher files; the second run moves one to another city.
    lines = spark.createDataFrame(
        [(name, k + 1, line) for name in ("a-b.csv", "a_b.csv") for k, line in enumerate(["i,d,t,x,y", "1,2024-01-11,a,1.0,2.0"])],
        "file_name string, line_no int, line string",
    )
    for run, city in enumerate(("001", "002")):
        source = os.path.join(scratch, f"source{run}")
        entries = [(name, place, "1", "true", ",", "i", "d", "t", "x", "y", "2024-01-01", "2024-02-01", None)
                   for name, place in (("a-b.csv", city), ("a_b.csv", "001"))]
        spark.createDataFrame(entries, ", ".join(f"{c} string" for c in M.ENTRY_COLUMNS)).write.parquet(
            os.path.join(source, "feed_manifest.parquet"))
        lines.write.parquet(os.path.join(source, "feed_files.parquet"))
        loaded = jobs.manifest_update(spark, source, os.path.join(scratch, "out"))
        assert sorted((r.file_name, r.city) for r in loaded.collect()) == [("a-b.csv", city), ("a_b.csv", "001")]


def test_manifest_with_missing_file_is_refused(spark, scratch):
    src = sample_dir("sf0.001")
    manifest = spark.read.parquet(os.path.join(src, "feed_manifest.parquet"))
    broken = manifest.withColumn("file_name", F.concat(F.col("file_name"), F.lit(".gone")))
    files = spark.read.parquet(os.path.join(src, "feed_files.parquet"))
    with pytest.raises(jobs.ManifestError):
        jobs.check_manifest(broken, files)
    jobs.check_manifest(manifest, files)


def test_rental_dumps_aligned_by_header(spark, scratch):
    # Made-up dumps whose columns come in different orders, one with a multi-line quoted name.
    folder = os.path.join(scratch, "rentals", "cityx")
    os.makedirs(folder)
    with open(os.path.join(folder, "listings_2020-01.csv"), "w") as f:
        f.write('id,name,number_of_reviews\n1,"two\nlines ""quoted""",5\n')
    with open(os.path.join(folder, "listings_2020-02.csv"), "w") as f:
        f.write("number_of_reviews,id,name\n7,2,plain\n")
    df = csv_dumps.read_rental_dumps(spark, os.path.join(scratch, "rentals", "*", "listing*.csv"),
                                     city_pattern=r"/rentals/([^/]+)/")
    got = sorted((r.id, r.name, r.number_of_reviews, r.city) for r in df.collect())
    assert got == [("1", 'two\nlines "quoted"', "5", "cityx"), ("2", "plain", "7", "cityx")]


def test_fixed_feed_layout_is_checked(spark, scratch):
    path = os.path.join(scratch, "hist.csv")
    with open(path, "w") as f:
        f.write(",".join(feeds.HISTORICAL_INCIDENT_COLUMNS) + "\n")
        f.write('1,c,"Theft, x",Monday,01/05/2015,10:00,d,r,a,-122.4,37.7,p,9\n')
    df = csv_dumps.read_fixed_feed(spark, path, feeds.HISTORICAL_INCIDENTS)
    assert df.count() == 1
    with pytest.raises(feeds.LayoutError):
        csv_dumps.read_fixed_feed(spark, path, feeds.CURRENT_INCIDENTS)


def test_publisher_lines_numbered_in_file_order(spark, scratch):
    root = os.path.join(scratch, "feeds")
    os.makedirs(os.path.join(root, "c1"))
    lines = [f"{i},x" for i in range(1, 2001)]
    with open(os.path.join(root, "c1", "a.csv"), "w") as f:
        f.write("\n".join(["id,v"] + lines) + "\n")
    df = csv_dumps.read_publisher_lines(spark, os.path.join(root, "*", "*.csv"), root)
    got = sorted((r.line_no, r.line) for r in df.collect())
    assert got[0] == (1, "id,v") and got[-1] == (2001, "2000,x") and len(got) == 2001
    assert {r.file_name for r in df.collect()} == {"c1/a.csv"}


def test_quarantine_and_json_exports(spark, scratch):
    import glob
    import json

    from staywise.plans import reports

    src = sample_dir("sf0.001")
    jobs.quarantine(spark, src, scratch)
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    counts = {(r.source, r.reason): r.rows for r in reports.data_quality_report(spark, src).collect()}
    got = {(r.source, r.reason): r["count"] for r in quarantined.groupBy("source", "reason").count().collect()}
    assert got == counts
    jobs.export_map_json(spark, src, scratch)
    records = [json.loads(line) for f in glob.glob(os.path.join(scratch, "listings_json", "*", "*.json"))
               for line in open(f)]
    assert len(records) == rentals.scored_listings(spark, src).count()
    assert all(set(r) == {"id", "latitude", "longitude", "score", "name", "city"} for r in records)
