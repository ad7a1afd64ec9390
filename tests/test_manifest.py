"""Manifest-described publisher files: parsing, validation and audit."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staywise.operators import manifest as M
from staywise.plans import safety
from staywise.sources import tables as T

from .brute import manifest_events
from .compare import assert_same_rows
from .conftest import sample_dir


def _brute(spark, src):
    manifest = [r.asDict() for r in T.read_table(spark, src, T.FEED_MANIFEST).collect()]
    lines = {}
    for r in T.read_table(spark, src, T.FEED_FILES).collect():
        lines.setdefault(r.file_name, []).append((r.line_no, r.line))
    return manifest_events(manifest, lines)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_manifest_update_matches_csv_module(spark, folder):
    src = sample_dir(folder)
    df = safety.manifest_events(spark, src)
    assert df.columns == M.MANIFEST_EVENT_COLUMNS
    expected = _brute(spark, src)
    assert len(expected) > 0
    assert_same_rows(df.collect(), expected, df.columns)


def test_split_record_quotes_and_truncation(spark):
    rows = [
        ('a,"b, c",,"say ""hi"""', ","),
        ("1|2", "|"),
        (",x", ","),
        ("x;", ";"),
        ("", ","),
        ("a\tb", "\t"),
    ]
    df = spark.createDataFrame(rows, "line string, d string")
    got = [r.f for r in df.select(M.split_record(df.line, df.d).alias("f")).collect()]
    assert got == [
        ["a", "b, c", None, 'say "hi"'],
        ["1", "2"],
        [None, "x"],
        ["x", None],
        [None],
        ["a", "b"],
    ]


def _manifest(spark, rows):
    base = dict(file_name="f1", city_name="c1", info_type="1", header="true", delimiter=",",
                id_column_name="id", occur_date_column_name="when", description_column_name="what",
                latitude_column_name="lat", longitude_column_name="lon", from_date="2024-01-10",
                to_date="2024-01-20", date_format=None)
    full = [{**base, **r} for r in rows]
    schema = ", ".join(f"{c} string" for c in M.ENTRY_COLUMNS)
    return spark.createDataFrame([Row(**{c: r[c] for c in M.ENTRY_COLUMNS}) for r in full], schema)


def _files(spark, files):
    import datetime as dt
    rows = [(name, i + 1, line, dt.datetime(2024, 2, 1)) for name, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp")


def test_window_bounds_inclusive_and_dedup_per_file(spark):
    # Made-up publisher file for the test.
    files = {"f1": ["id,when,what,lat,lon",
                    "1,2024-01-10,a,1.0,2.0",
                    "1,2024-01-10,a,1.0,2.0",
                    "2,2024-01-20,b,1.0,2.0",
                    "3,2024-01-21,c,1.0,2.0",
                    "4,2024-01-15,d,,2.0",
                    "5,2024-01-15,e,n/a,2.0",
                    "6,2024-02-30,f,1.0,2.0"]}
    m, f = _manifest(spark, [{}]), _files(spark, files)
    got = sorted(r.id for r in M.manifest_events(m, f).collect())
    assert got == ["1", "2"]
    audit = M.load_audit(m, f).collect()[0]
    assert (audit.records, audit.distinct_records, audit.missing_coordinates, audit.out_of_window,
            audit.loaded) == (7, 6, 2, 2, 2)
    rejected = {(r.line_no, r.reason) for r in M.rejected_records(m, f).collect()}
    # Line 1 is the header, so the records above are lines 2 to 8.
    assert rejected == {(5, "out_of_window"), (6, "missing_coordinates"), (7, "missing_coordinates"),
                        (8, "out_of_window")}


def test_lines_of_one_file_are_loaded_by_many_tasks(spark):
    lines = ["id,when,what,lat,lon", *(f"{i},2024-01-15,x,1.5,2.5" for i in range(200))]
    records = M.entry_records(_manifest(spark, [{}]), _files(spark, {"f1": lines}).coalesce(1))
    for rows in (records, M.distinct_records(records)):
        assert rows.count() == 200
        assert rows.select(F.spark_partition_id()).distinct().count() > 1


def test_headerless_positions_and_date_format(spark):
    files = {"f2": ["x;01/12/2024;z;1.5;2.5", "y;1/12/2024;z;1.5;2.5"]}
    m = _manifest(spark, [dict(file_name="f2", header="false", delimiter=";", id_column_name="_c0",
                               occur_date_column_name="_c1", description_column_name="_c2",
                               latitude_column_name="_c3", longitude_column_name="_c4",
                               date_format="MM/dd/yyyy")])
    got = [(r.id, str(r.occur_date)) for r in M.manifest_events(m, _files(spark, files)).collect()]
    assert got == [("x", "2024-01-12")]


def test_validation_problems(spark):
    files = {"ok": ["id,when,what,lat,lon", "1,2024-01-12,a,1,2"],
             "nohead": ["1;2024-01-12;a;1;2"]}
    m = _manifest(spark, [
        dict(file_name="ok"),
        dict(file_name="missing"),
        dict(file_name="ok", header="maybe", delimiter="||", info_type="3", from_date="2024-02-01"),
        dict(file_name="nohead", header="FALSE", delimiter=";", id_column_name="_c0",
             occur_date_column_name="_c1", description_column_name="_c2",
             latitude_column_name="_c3", longitude_column_name="_c9"),
    ])
    got = {(r.file_name, r.problem) for r in M.validate(m, _files(spark, files)).collect()}
    assert got == {
        ("missing", "missing_file"),
        ("ok", "bad_header"), ("ok", "bad_delimiter"), ("ok", "bad_type"), ("ok", "bad_window"),
        ("ok", "duplicate_entry"),
        ("nohead", "unknown_column"),
    }
