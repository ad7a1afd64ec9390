"""From raw CSV and JSON files to scored listings and a heatmap. All rows are made up for the tests."""

from __future__ import annotations

import csv
import json
import os
from pathlib import Path

import pytest

from staywise.plans import imports, jobs
from staywise.sources import csv_dumps, feeds


def write_csv(path, header, *rows, delimiter=","):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        csv.writer(f, delimiter=delimiter, lineterminator="\n").writerows([header, *rows])


def test_rental_dumps_to_scored_listings(spark, scratch):
    dumps, raw = os.path.join(scratch, "dumps"), os.path.join(scratch, "raw")
    header = ["id", "name", "host_name", "neighbourhood", "latitude", "longitude", "room_type", "price", "minimum_nights", "number_of_reviews"]
    row = ["1", 'two\nlines, "quoted"', "h", "n", "1.5", "2.5", "r", "80", "2", "10"]
    write_csv(f"{dumps}/new york #1 50%25+/listings_01.csv", header, row)
    write_csv(f"{dumps}/new york #1 50%25+/listings_02.csv", header[::-1], [*row[:-1], "20"][::-1])
    write_csv(f"{dumps}/new york #1 50%25+/detaillistings_01.csv", ["id", "listing_url", "review_scores_rating"], ["1", "u", "90"])
    write_csv(f"{dumps}/new york #1 50%25+/reviews_01.csv", ["listing_id", "id", "date", "comments"], ["1", "5", "2020-01-01", "good"])
    imports.import_rentals(spark, dumps, raw)
    scored = jobs.score_rentals(spark, raw, os.path.join(scratch, "out")).collect()
    assert [(r.city, r.id, r.name, r.number_of_reviews) for r in scored] == [("new york #1 50%25+", 1, 'two\nlines, "quoted"', 20)]


def test_feeds_and_json_manifest_to_heatmap(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    values = {
        "incident_number": "7", "incident_description": "d", "caseid": "8", "Request_type": "t", "opened": "01/02/2019 01:00:00 AM",
        "latitude": "37.7", "longitude": "-122.4",
    }
    for spec, date in ((feeds.CURRENT_INCIDENTS, "2019/01/02"), (feeds.HISTORICAL_INCIDENTS, "01/02/2015"), (feeds.COMPLAINTS, "")):
        path = os.path.join(scratch, "exports", f"{spec.name}.csv")
        write_csv(path, [name.upper() + " *" for name in spec.columns], [{**values, "incident_date": date}.get(name, "") for name in spec.columns])
        other = feeds.COMPLAINTS if spec is not feeds.COMPLAINTS else feeds.CURRENT_INCIDENTS
        with pytest.raises(feeds.LayoutError):
            csv_dumps.read_fixed_feed(spark, path, other)
        imports.import_feed(spark, path, spec, raw)
    write_csv(os.path.join(scratch, "feeds", "x y", "a b#1%20+.csv"), ["i", "d", "t", "y", "x"], ["1", "2020-01-05", "a;b", "40.0", "-70.0"], delimiter=";")
    entry = {
        "file_name": "x y/a b#1%20+.csv", "city_name": "x", "info_type": 1, "header": True, "delimiter": ";", "id_column_name": "i",
        "occur_date_column_name": "d", "description_column_name": "t", "latitude_column_name": "y", "longitude_column_name": "x",
        "from_date": "2020-01-01", "to_date": "2020-01-31",
    }
    manifest = os.path.join(scratch, "manifest.json")
    with open(manifest, "w") as f:
        json.dump({"file": [entry]}, f, indent=2)
    imports.import_publisher_files(spark, os.path.join(scratch, "feeds"), "*/*.csv", manifest, raw)
    jobs.safety_full_load(spark, raw, out)
    loaded = jobs.manifest_update(spark, raw, out).collect()
    assert [(r.file_name, r.id, r.description, r.type) for r in loaded] == [("x y/a b#1%20+.csv", "1", "a;b", 1)]
    assert sorted((r.city, r.weight) for r in spark.read.parquet(os.path.join(out, "heatmap")).collect()) == [("sf", 3), ("x", 1)]


class RecordedWriter:
    """Stands in for a DataFrame and its writer, and records what it is told."""

    def __init__(self):
        self.calls = []
        self.write = self

    def mode(self, name):
        self.calls.append(("mode", name))
        return self

    def option(self, name, value):
        self.calls.append((name, value))
        return self

    def jdbc(self, url, table, mode, properties):
        self.calls.append((url, table, mode, properties))


def test_a_fixed_feed_with_known_names_may_be_reordered(spark, scratch):
    spec, path = feeds.HISTORICAL_INCIDENTS, os.path.join(scratch, "feed.csv")
    write_csv(path, spec.columns[::-1], spec.columns[::-1])
    assert csv_dumps.read_fixed_feed(spark, path, spec).select(*spec.columns).first() == tuple(spec.columns)


def test_safety_import_stops_before_writing(spark, scratch):
    """A missing manifest, a missing publisher file and a feed of another width; the rows are made up for the test."""
    exports = {}
    for spec in feeds.FIXED_FEEDS:
        exports[spec.name] = f"{scratch}/{spec.name}.csv"
        Path(exports[spec.name]).write_text(",".join(f"h{k}" for k in range(len(spec.columns))) + "\n")
    lines = spark.createDataFrame([("a.csv", 1, "x", None)], "file_name string, line_no int, line string, arrived_at timestamp")
    manifest, target = f"{scratch}/manifest.json", f"{scratch}/out"
    with pytest.raises(jobs.ManifestError, match="no manifest"):
        imports.import_safety_events(spark, exports, lines, manifest, target)
    Path(manifest).write_text('{"file": [{"file_name": "gone.csv", "delimiter": ",", "header": "true"}]}')
    with pytest.raises(jobs.ManifestError, match="gone.csv"):
        imports.import_safety_events(spark, exports, lines, manifest, target)
    Path(exports["incident_history"]).write_text("one,two\n")
    with pytest.raises(feeds.LayoutError):
        imports.import_safety_events(spark, exports, lines, manifest, target)
    assert not Path(target).exists()


def test_safety_import_reads_publisher_lines_once(spark, scratch):
    """Feeds without rows and one publisher file with a repeated record and an empty line, made up for the test."""
    exports, read = {}, spark.sparkContext.accumulator(0)
    for spec in feeds.FIXED_FEEDS:
        exports[spec.name] = f"{scratch}/{spec.name}.csv"
        Path(exports[spec.name]).write_text(",".join(spec.columns) + "\n")
    entry = {
        "file_name": "a.csv", "city_name": "x", "info_type": "1", "header": "true", "delimiter": ",", "id_column_name": "i",
        "occur_date_column_name": "d", "description_column_name": "t", "latitude_column_name": "y", "longitude_column_name": "x",
        "from_date": "2020-01-01", "to_date": "2020-01-31",
    }
    Path(f"{scratch}/manifest.json").write_text(json.dumps({"file": [entry]}))

    def counted(row):
        read.add(1)
        return row

    texts = ["i,d,t,y,x", "1,2020-01-05,a,40.0,-70.0", "1,2020-01-05,a,40.0,-70.0", ""]
    rows = [("a.csv", k, text, None) for k, text in enumerate(texts, 1)] + [("unlisted.csv", 1, "z", None)]
    schema = "file_name string, line_no int, line string, arrived_at timestamp"
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)
    found = imports.import_safety_events(spark, exports, lines, f"{scratch}/manifest.json", f"{scratch}/out")
    assert [(r.source, r.id, r.city) for r in found.collect()] == [("a.csv", "1", "x")]
    assert spark.read.parquet(f"{scratch}/out/landing").count() == len(rows) == read.value
    assert not lines.is_cached
