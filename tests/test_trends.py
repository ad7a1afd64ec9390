"""Changes of offers, trends of heat cells and hours of events. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from staywise.functions.casts import hour_of_day
from staywise.operators.offers import ATTRIBUTES, offer_changes
from staywise.plans import safety

from .conftest import sample_dir

SNAPSHOTS = "city string, id long, month string, name string, host_name string, neighbourhood string, room_type string, price int, minimum_nights int"


def test_a_listing_that_changes_leaves_and_returns(spark):
    prices = {"2017-01": 9, "2017-02": 9, "2017-03": 10, "2017-05": 10, "2017-06": None, "2017-07": None}
    rows = [("a", 1, month, "Den", None, "Dock", "Loft", price, 2) for month, price in prices.items()]
    rows += [("a", 1, "2017-01", "Den", None, "Dock", "Loft", 80, 2), ("a", 1, None, "Other", None, None, None, 1, 1), ("a", None, "2016-01", *[None] * 6)]
    rows += [("a", 2, month, *[None] * 6) for month in ("2017-04", "2017-08")]
    runs = offer_changes(spark.createDataFrame(rows, SNAPSHOTS)).where("id = 1").select("attribute", "from_month", "to_month", "value", "ended").collect()
    assert sorted(r[1:] for r in runs if r.attribute == "price") == [
        ("2017-01", "2017-02", "9", "changed"), ("2017-03", "2017-03", "10", "removed"), ("2017-05", "2017-05", "10", "changed"), ("2017-06", "2017-07", None, "removed"),
    ]
    assert sorted(r[1:] for r in runs if r.attribute == "host_name") == [("2017-01", "2017-03", None, "removed"), ("2017-05", "2017-07", None, "removed")]
    assert {r.attribute for r in runs} == set(ATTRIBUTES)
    assert offer_changes(spark.createDataFrame([], SNAPSHOTS)).count() == 0


def test_usual_events_add_up_to_the_events_of_the_city(spark):
    sums = defaultdict(lambda: [0, 0.0])
    for row in safety.heat_trend(spark, sample_dir("sf0.01")).collect():
        assert row["weight"] > 0 or row["usual"] > 0
        assert isinstance(row["month"], dt.date) and row["month"].day == 1
        total = sums[row["city"], row["type"], row["month"]]
        total[0] += row["weight"]
        total[1] += row["usual"]
    assert sums and all(weight == pytest.approx(usual) for weight, usual in sums.values())


@pytest.mark.parametrize("half_days,hours", [
    (False, {" 00:19 ": 0, "23:59:59": 23, "24:00": None, "7:30": None, "07:60": None, "07:30 AM": None, "07:30\n": None, "": None, None: None}),
    (True, {"12:00:00 AM": 0, " 12:30:00 PM": 12, "11:59:59 PM": 23, "01:00:00 AM": 1, "00:10:00 AM": None, "13:00:00 PM": None, "01:00:00": None, None: None}),
])
def test_hours(spark, half_days, hours):
    rows = spark.createDataFrame([(text,) for text in hours], "t string")
    assert [r[0] for r in rows.select(hour_of_day("t", half_days)).collect()] == list(hours.values())
