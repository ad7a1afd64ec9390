"""Tone of reviews: hand-worked comments, and a plain version that works on text instead of word lists."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from staywise.operators.tone import ToneRules
from staywise.plans import reports

from .conftest import sample_dir

# Made-up lexicon and comments.
RULES = ToneRules({"good": 2.0, "dirty": -2.0, ":)": 1.0, "bad!": -1.0}, {"very": 0.3, "a bit": -0.4, "bit": 0.1}, {"not": -0.5, "not at all": -0.9})


@pytest.mark.parametrize("comment, total", [
    ("good place", 2), ("very good", 2.3), ("a bit dirty", -1.6), ("GOOD place", 2.733), ("GOOD PLACE", 2), ("(good)", 2), ("all :)", 1),
    ("not so very good", -1.15), ("not one two three good", 2), ("not at all good", -1.8), ("not at all very good", 2.3 * 1),
    ("good but dirty", 1 - 3), ("good, dirty", 0), ("good, dirty!!", 0), ("good!!!!!!", 2 + 4 * 0.292), ("bad!", -1 - 0.292), ("", 0), (" \n ", 0),
    ("don’t", 0),
])
def test_rules_by_hand(comment, total):
    assert RULES.tone(comment) == round(total / (total * total + 15) ** 0.5, 4)


def plain(comment, valences, terms):
    """The same rules, with terms found by patterns in the text before a word."""
    words = re.split(r"[ \t\r\n]+", comment.replace("’", "'").strip(" \t\r\n"))
    forms = []
    for word in words:
        low = word.lower()
        while low and low not in valences and not low[0].isalnum():
            low = low[1:]
        while low and low not in valences and not low[-1].isalnum():
            low = low[:-1]
        forms.append(low if word.lower() not in valences else word.lower())
    total = 0
    for k, form in enumerate(forms):
        if not valences.get(form):
            continue
        before, near = " " + " ".join(forms[:k]), " " + " ".join(forms[max(0, k - 3) : k]) + " "
        degree = max((t for t in terms["degree"] if before.endswith(" " + t)), key=len, default=None)
        more = terms["degree"].get(degree, 0)
        if words[k].isupper() and any(not word.isupper() for word in words):
            more += 0.733
        v = valences[form] + (more if valences[form] > 0 else -more)
        found = [(near.rindex(f" {t} ") + len(t), len(t), t) for t in terms["negation"] if f" {t} " in near]
        if found:
            v *= terms["negation"][max(found)[2]]
        if "but" in forms and forms.index("but") != k:
            v *= 0.5 if k < forms.index("but") else 1.5
        total += v
    if abs(total) <= 1e-9:
        return 0.0
    total += min(4, comment.count("!")) * (0.292 if total > 0 else -0.292)
    return total / (total * total + 15) ** 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_review_of_the_sample(spark, folder):
    path = sample_dir(folder)
    valences = {r["token"]: r["valence"] for r in pq.read_table(f"{path}/sentiment_lexicon.parquet").to_pylist()}
    terms = {"degree": {}, "negation": {}}
    for row in pq.read_table(f"{path}/tone_rules.parquet").to_pylist():
        terms[row["role"]][row["term"]] = row["amount"]
    rows = reports.review_sentiment_scored(spark, path).collect()
    assert len({row["tone"] for row in rows}) > 100
    for row in rows:
        assert row["tone"] == pytest.approx(plain(row["comments"], valences, terms), abs=5.1e-5), row["comments"]
