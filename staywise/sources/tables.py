"""Raw input tables as they land in a source folder.

Each raw feed is stored as one Parquet table per name under a folder; every
column is text, exactly as the CSV exports carried it. Readers take the folder
as an argument and never name a location of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTING_SNAPSHOTS = "listing_snapshots"
LISTING_DETAILS = "listing_details"
LISTING_REVIEWS = "listing_reviews"
INCIDENT_HISTORY = "incident_history"
INCIDENT_REPORTS = "incident_reports"
SERVICE_REQUESTS = "service_requests"
FEED_FILES = "feed_files"
FEED_MANIFEST = "feed_manifest"
SENTIMENT_LEXICON = "sentiment_lexicon"
TONE_RULES = "tone_rules"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; Parquet column pruning and filter pushdown apply downstream."""
    return spark.read.parquet(table_path(folder, name))
