"""Review tone rules on hand-worked comments."""

from __future__ import annotations

import pytest

from staywise.operators import sentiment as ST

# Made-up lexicon and comments for the test.
LEXICON = [("good", 2.0), ("dirty", -2.0), (":)", 2.0)]
CASES = [
    ("good place", 0.4588),
    ("very good place", 0.5095),
    ("not good", -0.3570),
    ("GOOD place!", 0.6155),
    ("good but dirty", -0.4588),
    ("we arrived on monday", 0.0),
    (" ", 0.0),
    ("GOOD", 0.4588),
    ("good?? place", None),
    ("it don\u2019t look good", -0.3570),
    ("arrived :)", 0.4588),
]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def test_rules(spark, lexicon):
    rows = [("c", i, "2020-01-01", text) for i, (text, _) in enumerate(CASES)]
    reviews = spark.createDataFrame(rows, "city string, listing_id bigint, date string, comments string")
    got = {r.listing_id: r.tone for r in ST.review_tones(reviews, lexicon).collect()}
    assert len(got) == len(CASES)
    for i, (text, want) in enumerate(CASES):
        if want is not None:
            assert got[i] == pytest.approx(want, abs=1e-4), text
    # Two question marks add emphasis in the direction of the sum.
    s = 2 + 2 * 0.18
    assert got[8] == pytest.approx(round(s / (s * s + 15) ** 0.5, 4), abs=1e-4)


def test_mean_tone_per_listing(spark, lexicon):
    rows = [("c", 1, "d1", "good place"), ("c", 1, "d2", "not good"), ("c", 2, "d1", "dirty")]
    reviews = spark.createDataFrame(rows, "city string, listing_id bigint, date string, comments string")
    got = {r.listing_id: (r.mean_tone, r.reviews) for r in ST.mean_tones(reviews, lexicon).collect()}
    assert got[1][1] == 2 and got[1][0] == pytest.approx((0.4588 - 0.3570) / 2, abs=1e-4)
    assert got[2][0] == pytest.approx(-0.4588, abs=1e-4)


def test_terms_of_a_rule_table_have_their_own_amounts(spark, lexicon):
    rules = spark.createDataFrame(
        [("quite", "degree", 0.5), ("a bit", "degree", -0.4), ("not", "negation", -0.5)], "term string, role string, amount double"
    )
    # Made-up comments, with the sum of word valences each should have.
    cases = [("quite good", 2.5), ("a bit dirty", -1.6), ("bit dirty", -2.0), ("not good", -1.0), ("very good", 2.293), ("never good", -1.48)]
    reviews = spark.createDataFrame([("c", i, "d", text) for i, (text, _) in enumerate(cases)], "city string, listing_id bigint, date string, comments string")
    got = {r.comments: r.tone for r in ST.review_tones(reviews, lexicon, ST.tone_terms(rules)).collect()}
    assert got == {text: pytest.approx(s / (s * s + 15) ** 0.5, abs=1e-4) for text, s in cases}
