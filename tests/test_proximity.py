"""Spatial searches against brute force, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import random
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from staywise.operators import nearby_counts as N

EVENT_SCHEMA = ("id string, occur_date date, description string, city string, type int, latitude double, "
                "longitude double")
PROBE_SCHEMA = "city string, latitude double, longitude double"
KNN_COLUMNS = ["city", "latitude", "longitude", "rank", "event_id", "occur_date", "description", "type",
               "event_latitude", "event_longitude", "distance"]


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _probes(spark, rows):
    return spark.createDataFrame(rows, PROBE_SCHEMA)


def _nulls(df):
    return df.astype(object).where(df.notna(), None)


def brute_knn(probes, events, k):
    probes, events = _nulls(probes), _nulls(events)
    con = duckdb.connect()
    con.register("p", probes)
    con.register("e", events)
    return con.execute(f"""
        SELECT city, latitude, longitude, rank, event_id, occur_date, description, type, event_latitude,
               event_longitude, distance FROM (
          SELECT p.city, p.latitude, p.longitude, e.id AS event_id, e.occur_date, e.description, e.type,
                 e.latitude AS event_latitude, e.longitude AS event_longitude,
                 sqrt((e.latitude - p.latitude) ** 2 + (e.longitude - p.longitude) ** 2) AS distance,
                 CAST(row_number() OVER (PARTITION BY p.city, p.latitude, p.longitude ORDER BY
                     sqrt((e.latitude - p.latitude) ** 2 + (e.longitude - p.longitude) ** 2),
                     e.type NULLS LAST, e.id NULLS LAST, e.occur_date NULLS LAST, e.description NULLS LAST,
                     e.latitude NULLS LAST, e.longitude NULLS LAST) AS INTEGER) AS rank
          FROM (SELECT DISTINCT city, latitude, longitude FROM p
                WHERE latitude IS NOT NULL AND longitude IS NOT NULL) p
          JOIN e ON e.city = p.city AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL
        ) t WHERE rank <= {k}
    """).fetchall()


def test_sparse_tiles_do_not_make_a_crowded_one_slower(monkeypatch):
    size, random_numbers = 0.0045, np.random.default_rng(5)

    def tile(number: int, rows: int) -> pd.DataFrame:
        lat, lon = ((cell + random_numbers.random(rows)) * size - edge for cell, edge in ((28400, 90.0), (12800 + 3 * number, 180.0)))
        return pd.DataFrame({"_tile": number, "_cx": 12800 + 3 * number, "_cy": 28400, "_lat": lat, "_lon": lon, "latitude": lat, "longitude": lon, "events": 1})

    measured, distances = [], N.distances_m
    monkeypatch.setattr(N, "distances_m", lambda *places: measured.append(len(places[0])) or distances(*places))
    places, crowded = tile(0, 200), tile(0, 20_000)
    alone = N.count_within(places, crowded, 500.0, size, ["events"])
    few = sum(measured)
    among = N.count_within(places, pd.concat([crowded, *(tile(k, 10) for k in range(1, 50))]), 500.0, size, ["events"])
    assert (among == alone).all()
    assert sum(measured) - few < 1.5 * few
