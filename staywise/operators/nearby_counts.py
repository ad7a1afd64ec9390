"""Counting the points around each place without comparing every pair.

Points are filed in tiles one radius wide. In a tile they are sorted by thin strips
of latitude and by longitude in these. What a strip has surely inside the circle
is the difference of two running sums; only points near its rim are measured. So
twice the points cost about 1.4 times the work for each place, not twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from ..functions.geo import EARTH_RADIUS_M

#: Distances that are measured at a time.
MEASURED = 2_000_000

#: What rounding can shift a rim by, as a share of the circle's width, many times over.
_SLACK = 1e-6


def distances_m(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres by the haversine formula."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2.0 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))


def _across(tiles: pd.DataFrame, size: float) -> np.ndarray:
    """Degrees east of the middle of the tile. Tiles around a pole have column -1 and hold all longitudes."""
    column = tiles["_cx"].to_numpy(float)
    east = (tiles["_lon"].to_numpy(float) - ((column + 0.5) * size - 180.0) + 180.0) % 360.0 - 180.0
    return np.where(column < 0, 0.0, east)


def count_within(places: pd.DataFrame, points: pd.DataFrame, radius_m: float, size: float, values: list[str]) -> np.ndarray:
    """Sums of the ``values`` of the points within ``radius_m`` of each place, a row for each place.

    Both have ``latitude`` and ``longitude``, the same folded onto the sphere as ``_lat`` and ``_lon``, and the
    ``_tile`` with its column ``_cx`` and row ``_cy``, ``size`` degrees wide. Only points of the same tile count.
    """
    sums = np.zeros((len(places), len(values)))
    tiles, filed = np.unique(points["_tile"], return_counts=True)
    found = np.searchsorted(tiles, places["_tile"])
    known = found < len(tiles)
    known[known] = tiles[found[known]] == places["_tile"].to_numpy()[known]
    if not known.any():
        return sums
    # Strips suit the tile of the average point, not the average tile, so a crowded one among sparse ones gets enough.
    strips = int(np.clip(np.sqrt((filed.astype(float) ** 2).sum() / max(len(points), 1)) / 4, 1, 512))
    height = size / strips

    # A strip's points have keys around four times its number, by their longitude in units of the tile.
    bottom = points["_cy"].to_numpy(float) * size - 90.0
    strip = np.clip((points["_lat"].to_numpy(float) - bottom) // height, 0, strips - 1)
    keys = 4.0 * (np.searchsorted(tiles, points["_tile"]) * strips + strip) + np.clip(_across(points, size) / size, -1, 1)
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], points[values].to_numpy(float)[order]
    running = np.vstack([np.zeros(len(values)), weights.cumsum(0)])
    lat, lon = (points[name].to_numpy(float)[order] for name in ("latitude", "longitude"))

    own = np.flatnonzero(known)
    places = places.iloc[own]
    first, polar = found[own] * strips, places["_cx"].to_numpy() < 0
    bottom, middle = places["_cy"].to_numpy(float) * size - 90.0, places["_lat"].to_numpy(float)
    east, p_lat, p_lon = _across(places, size), places["latitude"].to_numpy(float), places["longitude"].to_numpy(float)
    reach = np.sin(radius_m / EARTH_RADIUS_M / 2) ** 2 if radius_m < np.pi * EARTH_RADIUS_M else 1.0

    start, step = 0, max(1, 400_000 // strips)
    while start < len(own):
        some = np.arange(start, min(start + step, len(own)))
        low = bottom[some, None] + height * np.arange(strips)
        high = low + height
        near = np.maximum(np.maximum(low - middle[some, None], middle[some, None] - high), 0.0)
        far = np.maximum(np.abs(low - middle[some, None]), np.abs(high - middle[some, None]))
        who, row = np.nonzero(np.sin(np.radians(near) / 2) ** 2 <= reach * (1 + _SLACK) + 1e-18)
        at = some[who]
        cosines = np.cos(np.radians(np.stack([low[who, row], high[who, row], middle[at]])))

        def width(apart: np.ndarray, cosine: np.ndarray) -> np.ndarray:
            """Half of the circle's width in degrees at a latitude so far from its middle; 0 beyond it."""
            share = (reach - np.sin(np.radians(apart) / 2) ** 2) / np.maximum(cosines[2] * cosine, 1e-12)
            return np.degrees(2 * np.arcsin(np.sqrt(np.clip(share, 0.0, 1.0))))

        outer = width(near[who, row], np.minimum(cosines[0], cosines[1])) * (1 + _SLACK) + _SLACK * size
        inner = width(far[who, row], np.maximum(cosines[0], cosines[1])) * (1 - _SLACK) - _SLACK * size
        # Around a pole, or where the circle may reach round the earth, a strip is taken as a whole. Its farthest
        # point can be across the pole. Only if that may be outside the circle, all points of the strip are measured.
        whole = polar[at] | (np.abs(east[at]) + outer > 170.0)
        across = np.minimum(180.0 - middle[at] - low[who, row], 180.0 + middle[at] + high[who, row])
        full = np.sin(np.radians(np.minimum(across, 180.0)) / 2) ** 2 <= reach * (1 - _SLACK)
        outer, inner = np.where(whole, 1e6, outer), np.where(whole, np.where(full, 1e6, -1.0), inner)
        base = 4.0 * (first[at] + row)

        def edge(x: np.ndarray, side: str) -> np.ndarray:
            return np.searchsorted(keys, base + np.clip(x / size, -1.5, 1.5), side)

        begin, end = edge(east[at] - outer, "left"), edge(east[at] + outer, "right")
        inside = np.where(inner > 0, edge(east[at] - inner, "left"), end)
        outside = np.where(inner > 0, edge(east[at] + inner, "right"), end)
        lengths = np.concatenate([inside - begin, end - outside])
        if lengths.sum() > MEASURED and len(some) > 1:
            step = max(1, len(some) // 2)
            continue
        rim = np.repeat(np.concatenate([begin, outside]) - (lengths.cumsum() - lengths), lengths) + np.arange(lengths.sum())
        whose = np.repeat(np.concatenate([at, at]), lengths)
        hit = distances_m(p_lat[whose], p_lon[whose], lat[rim], lon[rim]) <= radius_m
        for k in range(len(values)):
            within = np.bincount(who, running[outside, k] - running[inside, k], len(some))
            sums[own[some], k] = within + np.bincount(whose[hit] - start, weights[rim[hit], k], len(some))
        start += len(some)
    return sums
