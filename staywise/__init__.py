"""Rental-listing and city-safety analytics on Spark DataFrames.

Subpackages:

- ``sources``: raw table readers, fixed feed layouts and CSV dump readers.
- ``functions``: column expressions (lenient casts, geohash, distances, scores).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, scoring,
  feeds, manifest loading, heatmaps, proximity joins, sentiment, data quality).
- ``plans``: named queries over a folder of raw tables.
- ``sinks``: Parquet, JSON and JDBC publishing with replace semantics.
- ``streaming``: incremental ingest of publisher files and streaming heatmaps.
"""
