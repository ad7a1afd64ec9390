"""Hot zones against a flood fill, and unbeaten rows against comparing all pairs. Rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staywise.operators import choices, zones
from staywise.operators.heatmap import cell_counts
from staywise.plans import safety

from .conftest import sample_dir

WIDE = 1 << 18  # cells around the earth at precision 7


def flood_fill(cells):
    """Zone, its cells and its weight for each hot (city, x, y); ``cells`` gives (code, weight)."""
    by_city = {}
    for city, _, _ in cells:
        by_city[city] = by_city.get(city, 0) + 1
    hot = {
        place for place, (_, weight) in cells.items()
        if 10 * sum(w >= weight for (city, _, _), (_, w) in cells.items() if city == place[0]) <= by_city[place[0]]
    }
    found, left = {}, set(hot)
    while left:
        zone, reached = set(), [left.pop()]
        while reached:
            city, x, y = place = reached.pop()
            zone.add(place)
            around = {(city, (x + dx) % WIDE, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
            left -= around
            reached += around
        name = min(cells[place][0] for place in zone)
        found |= {(place[0], cells[place][0]): (name, len(zone), sum(cells[p][1] for p in zone)) for place in zone}
    return found


def by_cell(rows):
    return {(row["city"], row["cell"]): (row["zone"], row["zone_cells"], row["zone_weight"]) for row in rows}


def test_zones_equal_a_flood_fill_also_across_the_meridian(spark):
    draw = random.Random(1)
    hot = {(x % WIDE, 70_000 + y) for x in range(-12, 12) for y in range(12) if draw.random() < 0.45}
    cold = {(1000 + k, 5) for k in range(12 * len(hot))}
    rows = [(city, x, y, 1 if (x, y) in cold else draw.randint(5, 9)) for city in ("a", "b/c") for x, y in hot | cold]
    rows += [("even", k, 0, 3) for k in range(40)] + [("lone", 0, 0, 9)]
    counts = spark.createDataFrame(rows, "city string, _x long, _y long, weight long")
    codes = {(r["city"], r["_x"], r["_y"]): (r["cell"], r["weight"]) for r in counts.withColumn("cell", zones.gh.spell("_x", "_y")).collect()}
    found = zones.hot_zones(counts).collect()
    assert by_cell(found) == flood_fill(codes) and len(found) == 2 * len(hot)
    assert zones.hot_zones(counts.limit(0)).count() == 0


def test_zones_of_the_sample(spark):
    folder = sample_dir("sf0.001")
    cells = cell_counts(safety.all_events(spark, folder)).withColumn("cell", zones.gh.spell("_x", "_y")).collect()
    expected = flood_fill({(r["city"], r["_x"], r["_y"]): (r["cell"], r["weight"]) for r in cells})
    assert by_cell(safety.hot_zones(spark, folder).collect()) == expected and expected


@pytest.mark.parametrize("block_rows", [4000, 20])
def test_unbeaten_rows_of_groups_of_any_size(spark, monkeypatch, block_rows):
    monkeypatch.setattr(choices, "BLOCK_ROWS", block_rows)
    draw = random.Random(6)
    rows = [(draw.choice(["a", "a", "a", None]), k % 140, draw.randint(0, 9), draw.random() // 0.1) for k in range(150)]
    rows += [("front", k, k, 300.0 - k) for k in range(100)] * 2  # none of these beats another, and all stand twice
    beats = lambda o, r: o[0] == r[0] and o[2] <= r[2] and o[3] <= r[3] and o[2:] != r[2:]
    expected = sorted(repr(r) for r in rows if not any(beats(o, r) for o in rows))
    table = spark.createDataFrame(rows, "kind string, id long, cost long, other double")
    found = choices.unbeaten(table, ["kind"], ["cost", "other"])
    assert found.columns == table.columns and sorted(repr(tuple(r)) for r in found.collect()) == expected
    assert choices.unbeaten(table.where(F.lit(False)), ["kind"], ["cost"]).count() == 0


def test_rows_to_compare_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    rows = [("a", k, 9 - k) for k in range(10)] + [(None, 1, 1), (None, 1, 1), (None, 2, 1)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "kind string, cost long, other long")
    found = choices.unbeaten(table, ["kind"], ["cost", "other"]).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, rows[:-1])) and computed.value == len(rows)
