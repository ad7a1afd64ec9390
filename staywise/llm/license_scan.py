"""Find licence notices in documents with a positional index of rare words.

Two ways add labels. Short phrases name a licence wherever their words stand in a
row. Notices that quote or vary a licence's own wording are found by position:
the words of a document are looked up in an index of each template's rarest
words, so many that no good match lacks them all; where the template would begin,
it is compared; and its key phrases must stand there too. How rare a word is
comes from counts over all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are ASCII letters and digits and all other characters beyond ASCII, lower-cased in ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Phrases that name a licence by themselves, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices: label -> (text, phrases that must stand in it).
TEMPLATES = {
    "apache": ("licensed under the apache license version 2 0", ("apache license",)),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        ("free software", "general public license"),
    ),
    "gpl-3": ("this work is licensed under the gnu general public license version 3", ("license version 3",)),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ("hereby granted free of charge",),
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        ("source and binary forms",),
    ),
    "cc-by-nc": ("licensed under cc by nc 4 0", ("cc by nc",)),
    "cc-by-sa": ("licensed under cc by sa 4 0", ("cc by sa",)),
}

#: Share of a template's words, weighted by rarity, that must stand in their places.
MIN_SCORE = 0.6


def text_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every place where the words of a phrase stand in a row."""
    places, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return places
        if words[at : at + len(phrase)] == phrase:
            places.append(at)


class LicenseIndex:
    """Phrases, templates and the places of their words; small whatever the corpus."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, tuple[str, tuple[str, ...]]], n_docs: int, docs_with: Mapping[str, int]):
        self.phrases = [(text_words(phrase.encode()), label) for phrase, label in phrases.items()]
        self.templates = [
            (label, text_words(text.encode()), [text_words(key.encode()) for key in keys])
            for label, (text, keys) in templates.items()
        ]
        terms = {word for _, words, _ in self.templates for word in words}
        self.rarity = {word: math.log((n_docs + 1) / (docs_with.get(word.decode(), 0) + 1)) + 0.1 for word in terms}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words, _) in enumerate(self.templates):
            # A match may lack words of this weight; of any that weigh more together, one is there.
            spare = (1 - MIN_SCORE) * sum(self.rarity[word] for word in words) + 1e-9
            for place in sorted(range(len(words)), key=lambda place: -self.rarity[words[place]]):
                if spare < 0:
                    break
                self.postings[words[place]].append((k, place))
                spare -= self.rarity[words[place]]

    def scan(self, text: bytes) -> tuple:
        words = text_words(text)
        present = set(words)
        labels, places = set(), []
        for phrase, label in self.phrases:
            if present.issuperset(phrase) and (found := phrase_places(words, phrase)):
                labels.add(label)
                places += found
        base, score = ",".join(sorted(labels)), 0.0
        if not present.isdisjoint(self.postings):
            for label, found in self._by_position(words):
                labels.add(label)
                score = max(score, found)
        if places:
            score = 1.0
        first, last = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), first, last, base, ",".join(sorted(labels)), score

    def _by_position(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and score of each template that stands somewhere in the document."""
        begins = {
            (template, at - place)
            for at, word in enumerate(words)
            if word in self.postings
            for template, place in self.postings[word]
        }
        for k, begin in begins:
            label, template, keys = self.templates[k]
            there = words[max(0, begin) : begin + len(template)]
            weights = [self.rarity[word] for word in template]
            matched = sum(
                weight
                for place, (word, weight) in enumerate(zip(template, weights, strict=True))
                if 0 <= begin + place < len(words) and words[begin + place] == word
            )
            score = matched / sum(weights)
            if score >= MIN_SCORE and all(phrase_places(there, key) for key in keys):
                yield label, min(1.0, score)


def _license_words(words: frozenset[bytes]):
    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[word.decode() for word in words.intersection(text_words(text.as_py() or b""))] for text in texts.cast(pa.binary())], pa.list_(pa.string()))

    return found


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, tuple[str, tuple[str, ...]]] = TEMPLATES) -> DataFrame:
    """Licence labels of every document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_base`` (places
    of phrases), ``first_word`` and ``last_word`` (their first and last start, else
    null), ``base_labels``, ``labels`` (with those of templates; both sorted and
    joined by commas) and ``score`` (1 with a phrase, else the best template's).
    Null and empty texts have no words and no labels. Repeated rows stay.

    One pass counts the documents with each licence word, a second one scans;
    neither shuffles texts.
    """
    terms = frozenset(word for text, _ in templates.values() for word in text_words(text.encode()))
    counts = (
        docs.select(F.explode(F.concat(_license_words(terms)(F.col("text")), F.array(F.lit("")))).alias("word"))
        .groupBy("word")
        .count()
    )
    docs_with = {row["word"]: row["count"] for row in counts.collect()}  # a row for each template word at most
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(phrases, templates, docs_with.get("", 0), docs_with))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [index.value.scan(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
