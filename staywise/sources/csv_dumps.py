"""Reading raw CSV exports.

Two kinds of exports reach the jobs as CSV:

* **Rental dumps** (``listing*.csv``, ``detaillisting*.csv``, ``review*.csv``):
  a header line, ``"`` quoting with ``""`` escapes and records that span
  lines. Monthly dumps do not always list their columns in the same order,
  and Spark's CSV reader takes the names from one file and binds the others
  by position. Files are therefore grouped by header line, each group is read
  with its own header, and the groups are combined by column name.
* **Fixed feeds**: one export per feed with a known layout. Publishers change
  header texts, so columns are bound by position unless the header has the
  layout's own names. The width must be the layout's, so a feed given the wrong
  layout fails instead of silently yielding nothing.

Every column is read as text; typing is the cleaning jobs' business.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.manifest import ENTRY_COLUMNS
from .feeds import FeedSpec, check_layout

#: Header lines that are read at the same time.
HEADERS_AT_ONCE = 32

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def decoded_path() -> Column:
    """Path of the file a row comes from, as it is on disk: Spark gives it with ``%20`` for a blank and the like."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, listed through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    return sorted(s.getPath().toString() for s in statuses if s.isFile())


def _first_line(spark: SparkSession, file_path: str) -> str:
    """The header line of one file, read with the file system's own stream."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file_path)
    stream = path.getFileSystem(conf).open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def read_rental_dumps(spark: SparkSession, pattern: str, city_pattern: str | None = None,
                      multiline: bool = True) -> DataFrame:
    """All dumps matching ``pattern``, aligned by column name.

    ``city_pattern`` is a regular expression with one group that extracts the
    city code from a file's path (for example ``r"/rentals/([^/]+)/"``); the
    path itself is kept as ``source_file``. Only the header line of each file
    is read on the driver; the records are read by the executors.
    """
    files = _list_files(spark, pattern)
    if not files:
        raise FileNotFoundError(pattern)
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as readers:  # mostly waits for the file system
        for f, header in zip(files, readers.map(partial(_first_line, spark), files), strict=True):
            groups.setdefault(header, []).append(f)
    parts = []
    for members in groups.values():
        df = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).csv(members)
        parts.append(df.withColumn("source_file", decoded_path()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    if city_pattern:
        out = out.withColumn("city", F.regexp_extract("source_file", city_pattern, 1))
    return out


def read_fixed_feed(spark: SparkSession, path: str, spec: FeedSpec, names: Mapping[str, str] | None = None) -> DataFrame:
    """One fixed-layout feed export with the layout's column names; another number of columns is an error.

    Columns whose header has the layout's names are bound by these, in any order, otherwise
    by position. ``names`` maps header names of the export to those of the layout.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path).withColumnsRenamed(dict(names or {}))
    if len(df.columns) == len(spec.columns) and set(df.columns) != set(spec.columns):
        df = df.toDF(*spec.columns)
    return check_layout(df, spec)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a JSON manifest ``{"file": [{"file_name": ..., ...}, ...]}``, one row each, all texts.

    Fields an entry leaves out are NULL; ``date_format`` may be left out for ISO dates.
    """
    entry = ", ".join(f"{name}: string" for name in ENTRY_COLUMNS)
    read = spark.read.schema(f"file array<struct<{entry}>>").option("multiLine", "true").option("mode", "FAILFAST")
    return read.json(path).select(F.inline("file"))


def read_publisher_lines(spark: SparkSession, pattern: str, root: str) -> DataFrame:
    """Lines of publisher files as ``(file_name, line_no, line, arrived_at)``.

    ``file_name`` is the path relative to ``root``; ``arrived_at`` is the
    file's modification time. A line's number is the count of lines in the
    file's earlier splits plus its position in its own split (a split's lines
    are read in order and get consecutive row ids), so no file is ever
    gathered into one task: only the small per-split summary is ordered.
    """
    raw = spark.read.text(pattern).select(
        F.col("value").alias("line"),
        decoded_path().alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    prefix = re.escape(root.rstrip("/") + "/")
    return raw.join(splits, ["_path", "_block"]).select(
        F.regexp_replace(F.col("_path"), r"^(file:)?" + prefix, "").alias("file_name"),
        (F.col("_before") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
        "arrived_at",
    )
