"""Properties checked on generated inputs."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from staywise.functions import geohash as gh
from staywise.operators import heatmap as H

from .test_functions import _bisect

coords = st.tuples(st.floats(-90, 89.999999, allow_nan=False), st.floats(-180, 179.999999, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(coords, min_size=1, max_size=60))
def test_cells_match_bisection_and_weights_sum(spark, points):
    df = spark.createDataFrame(points, "latitude double, longitude double")
    located = H.locate(df).select("latitude", "longitude", gh.spell("_x", "_y").alias("cell")).collect()
    assert all(r.cell == _bisect(r.latitude, r.longitude, 7) for r in located)
    events = df.selectExpr("'c' AS city", "latitude", "longitude")
    heat = H.heatmap(events).collect()
    assert sum(r.weight for r in heat) == len(points)
    assert all(r.weight > 0 for r in heat)
    levels = H.heatmap_levels(events, (5, 6, 7)).collect()
    for p in (5, 6):
        parents = {r.cell: r.weight for r in levels if r.precision == p}
        children = {}
        for r in levels:
            if r.precision == p + 1:
                children[r.cell[:p]] = children.get(r.cell[:p], 0) + r.weight
        assert parents == children


@settings(max_examples=3, deadline=None)
@given(st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, n):
    from staywise.plans import rentals

    from .conftest import sample_dir

    src = sample_dir("sf0.001")
    base = sorted(map(tuple, rentals.scored_listings(spark, src).collect()))
    raw = spark.read.parquet(f"{src}/listing_snapshots.parquet").repartition(n)
    from staywise.operators import listings as L
    from staywise.operators import scoring as S

    details = L.clean_listing_details(spark.read.parquet(f"{src}/listing_details.parquet").repartition(n + 1))
    reviews = L.clean_reviews(spark.read.parquet(f"{src}/listing_reviews.parquet").repartition(n + 2))
    again = sorted(map(tuple, S.score_listings(L.clean_listings(raw), details, reviews).collect()))
    assert base == again
