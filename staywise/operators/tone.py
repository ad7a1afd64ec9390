"""Tone of reviews by fixed rules, in one pass over the comments.

The lexicon and the table of degree terms and negations are short, fixed tables.
They are sent to every task, which looks words up while it reads a comment, so
that words are never shuffled. Each rule is stated with its constant below, so any
tone can be checked by hand.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Added to a word in capitals among others that aren't.
CAPITALS = 0.733

#: Added for each exclamation mark, up to MOST_EXCLAMATIONS.
EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4

#: Weights of what stands before and after the first "but".
BEFORE_BUT, AFTER_BUT = 0.5, 1.5

#: A negation counts when it stands within so many words before a word.
NEGATION_REACH = 3

#: Words of the longest degree term or negation that is looked for.
LONGEST_TERM = 5

_words = re.compile(r"[^ \t\r\n]+").findall
_edges = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass(frozen=True)
class ToneRules:
    """Valences by word, and amounts of degree terms and negations by term (words with single blanks between)."""

    valences: dict[str, float]
    degrees: dict[str, float]
    negations: dict[str, float]

    @classmethod
    def from_tables(cls, lexicon: DataFrame, terms: DataFrame) -> ToneRules:
        """Rules from ``token``, ``valence`` and from ``term``, ``role``, ``amount``. Both tables are fixed and short."""
        amounts = terms.collect()
        too_long = [row["term"] for row in amounts if row["term"].count(" ") >= LONGEST_TERM]
        if too_long:
            raise ValueError(f"terms of more than {LONGEST_TERM} words: {too_long}")
        by_role = ({row["term"]: row["amount"] for row in amounts if row["role"] == role} for role in ("degree", "negation"))
        return cls({row["token"]: row["valence"] for row in lexicon.collect()}, *by_role)

    def form(self, word: str) -> str:
        """How a word is looked up: in lower case, and without outer punctuation unless the lexicon has it so."""
        low = word.lower()
        return low if low in self.valences else _edges.sub("", low)

    def tone(self, comment: str) -> float:
        """Tone from -1 to 1, in four decimals."""
        words = _words(comment.replace("’", "'"))
        forms = list(map(self.form, words))
        mixed = not all(map(str.isupper, words))
        but = forms.index("but") if "but" in forms else None
        total = 0.0
        for k, form in enumerate(forms):
            valence = self.valences.get(form)
            if not valence:
                continue
            more = _term_before(self.degrees, forms, k, 0) or 0.0
            if mixed and words[k].isupper():
                more += CAPITALS
            valence += math.copysign(1, valence) * more
            nearest = (_term_before(self.negations, forms, end, k - NEGATION_REACH) for end in range(k, k - NEGATION_REACH, -1))
            valence *= next((amount for amount in nearest if amount is not None), 1.0)
            if but is not None and k != but:
                valence *= BEFORE_BUT if k < but else AFTER_BUT
            total += valence
        if abs(total) <= 1e-9:
            return 0.0
        total += math.copysign(EXCLAMATION * min(MOST_EXCLAMATIONS, comment.count("!")), total)
        return round(total / math.sqrt(total * total + 15), 4)


def _term_before(amounts: dict[str, float], forms: list[str], end: int, start: int) -> float | None:
    """Amount of the longest term that ends directly before ``end`` and begins at ``start`` or later."""
    for begin in range(max(0, start, end - LONGEST_TERM), end):
        amount = amounts.get(" ".join(forms[begin:end]))
        if amount is not None:
            return amount
    return None


def tone(comments: Column, rules: ToneRules, spark) -> Column:
    """Tone of each comment; null for a null one."""
    shared = spark.sparkContext.broadcast(rules)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else shared.value.tone(text) for text in texts.to_pylist()], pa.float64())

    return scored(comments)
