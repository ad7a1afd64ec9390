"""Column functions: lenient casts, geohash cells and centres, tiers."""

from __future__ import annotations

import math

import pytest
from staywise.functions import casts, geohash as gh, scores


def _one(spark, expr_builder, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr_builder("v")).collect()]


def test_lenient_integers(spark):
    got = _one(spark, lambda c: casts.lenient_int(c), ["95.0", "12.7", "$85", " 12 ", "1,000", "many", "", None,
                                                       "-0.5", ".5", "99999999999", "007", "1e3"])
    assert got == [95, 12, None, 12, None, None, None, None, 0, 0, None, 7, None]
    assert _one(spark, lambda c: casts.lenient_int(c, "bigint"), ["99999999999"]) == [99999999999]


def test_lenient_doubles_and_float_rounding(spark):
    got = _one(spark, lambda c: casts.lenient_double(c), ["37.5", " -1e2 ", "NaN", "abc", "", "Infinity", "1e999"])
    assert got == [37.5, -100.0, None, None, None, None, None]
    f = _one(spark, lambda c: casts.float32_double(c), ["37.809448", "3.5e39"])
    assert f[0] == pytest.approx(37.80944824, abs=1e-8) and f[0] != 37.809448 and f[1] is None


# Reference vectors: (latitude, longitude, precision-7 geohash, centre latitude, centre longitude).
VECTORS = [
    (57.64911, 10.40744, "u4pruyd", 57.64869689941406, 10.407485961914062),
    (37.775, -122.434, "9q8yvuw", 37.77442932128906, -122.43370056152344),
    (-33.8688, 151.2093, "r3gx2f7", -33.86878967285156, 151.2096405029297),
    (0.0, 0.0, "s000000", 0.0006866455078125, 0.0006866455078125),
    (-90.0, -180.0, "0000000", -89.99931335449219, -179.9993133544922),
]


def _bisect(lat, lon, precision):
    """Textbook bisection encoder, for comparison."""
    alphabet = gh.GEOHASH_ALPHABET
    lat_rng, lon_rng = [-90.0, 90.0], [-180.0, 180.0]
    bits, even, out, ch, n = [], True, "", 0, 0
    while len(out) < precision:
        rng, v = (lon_rng, lon) if even else (lat_rng, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            ch = ch * 2 + 1
            rng[0] = mid
        else:
            ch = ch * 2
            rng[1] = mid
        even = not even
        n += 1
        if n == 5:
            out += alphabet[ch]
            ch, n = 0, 0
    return out


def _cells(spark, points, precision=7):
    df = spark.createDataFrame(points, "latitude double, longitude double")
    located = df.select(
        "latitude", "longitude", gh.is_encodable("latitude", "longitude").alias("ok"),
        gh.cell_x("longitude", precision).alias("_x"), gh.cell_y("latitude", precision).alias("_y"),
    )
    return located.select(
        "latitude", "longitude", "ok", gh.spell("_x", "_y", precision).alias("cell"),
        gh.centre_latitude("_y", precision).alias("clat"), gh.centre_longitude("_x", precision).alias("clon"),
    ).collect()


def test_geohash_vectors(spark):
    rows = _cells(spark, [(v[0], v[1]) for v in VECTORS])
    for r, v in zip(rows, VECTORS):
        assert r.ok and r.cell == v[2]
        assert r.clat == pytest.approx(v[3], abs=1e-12) and r.clon == pytest.approx(v[4], abs=1e-12)


def test_geohash_matches_bisection_and_prefixes(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 179.999)) for _ in range(300)]
    # Points exactly on cell edges.
    pts += [(-90 + k * 180 / 2 ** 17, -180 + k * 360 / 2 ** 18) for k in range(1, 50)]
    for p in (5, 6, 7, 9):
        for r in _cells(spark, pts, p):
            assert r.cell == _bisect(r.latitude, r.longitude, p)
    c7 = {(r.latitude, r.longitude): r.cell for r in _cells(spark, pts, 7)}
    c5 = {(r.latitude, r.longitude): r.cell for r in _cells(spark, pts, 5)}
    assert all(c7[k][:5] == c5[k] for k in c7)


def test_unencodable_points(spark):
    df = spark.createDataFrame([(90.0, 1.0), (None, 1.0), (float("nan"), 1.0), (10.0, None), (-90.0, 540.0)],
                               "latitude double, longitude double")
    got = [r[0] for r in df.select(gh.is_encodable("latitude", "longitude")).collect()]
    assert got == [False, False, False, False, True]


def test_longitude_wraps(spark):
    rows = _cells(spark, [(10.0, 190.0), (10.0, -170.0)])
    assert rows[0].cell == rows[1].cell


def test_tiers(spark):
    vals = [None, -1.0, 0.0, 1.99, 2.0, 5.0, 7.15, 9.95, 10.0, 14.9]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    plain = [r[0] for r in df.select(scores.score_tier("s")).collect()]
    clamped = [r[0] for r in df.select(scores.score_tier("s", clamp=True)).collect()]
    assert plain == [1, 1, 1, 1, 2, 3, 4, 5, 1, 1]
    assert clamped == [1, 1, 1, 1, 2, 3, 4, 5, 5, 5]
