"""Corpus queries over the sample and odd tables against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from staywise.llm import grams, language_id, queries

from ..conftest import sample_dir
from .test_corpus_operators import sentence

FOLDERS = pytest.mark.parametrize("folder", [sample_dir("sf0.001"), sample_dir("odd")], ids=["sample", "odd"])
BLANK = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def table(folder, columns):
    """Rows of one table of a folder, such as ``doc_id, text FROM documents``."""
    names, name = columns.split(" FROM ")
    return duckdb.sql(f"SELECT {names} FROM '{folder}/{name}.parquet'").fetchall()


def results(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def measured(text):
    words = BLANK.findall(text)
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = Counter(line for line in text.split("\n") if BLANK.search(line))
    base_failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, sum(n - 1 for n in lines.values()), len(repeated), base_failed


@FOLDERS
def test_quality_measures(spark, folder):
    found = queries.quality_verdicts(spark, folder).cache()
    expected = Counter((doc_id, *measured(text or "")) for doc_id, text in table(folder, "doc_id, text FROM documents"))
    assert results(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert found.where("base_failed and kept or kept is null").count() == 0 and found.where("kept").count() > 0


@FOLDERS
def test_kept_words(spark, folder):
    texts = [(doc_id, BLANK.findall(text or "")) for doc_id, text in table(folder, "doc_id, text FROM documents")]
    windows = Counter(tuple(words[k : k + 35]) for _, words in texts for k in range(len(words) - 34))
    expected = Counter()
    for doc_id, words in texts:
        gone = {k + j for k in range(len(words) - 34) if windows[tuple(words[k : k + 35])] > 1 for j in range(35)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        expected[doc_id, len(words), len(gone), sha256(kept)] += 1
    assert results(queries.unrepeated_documents(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def phrases(text):
    words = LETTERS.findall(text.translate(LOWER))
    places = [
        (k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
    ]
    starts = [k for k, _ in places] or [None]
    return len(words), len(places), min(starts, key=lambda k: k or 0), max(starts, key=lambda k: k or 0), ",".join(sorted({label for _, label in places}))


@FOLDERS
def test_license_phrases(spark, folder):
    found = queries.document_licenses(spark, folder).cache()
    expected = Counter((doc_id, *phrases(text or "")) for doc_id, text in table(folder, "doc_id, text FROM documents"))
    assert results(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for row in found.collect():
        labels = row["labels"].split(",") if row["labels"] else []
        assert labels == sorted(set(labels)) and set(filter(None, row["base_labels"].split(","))) <= set(labels) and 0 <= row["score"] <= 1


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def fixed_rule(url):
    _, found, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest, maxsplit=1)[0] if found else ""
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0] if found else ""
    host = host.translate(LOWER)
    fits = [rule for rule in RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
    return host, path, max(fits, key=len, default=None)


@FOLDERS
def test_url_rules(spark, folder):
    found = queries.url_verdicts(spark, folder).cache()
    assert results(found, "page_id", "host", "path", "rule") == Counter((page_id, *fixed_rule(url)) for page_id, url in table(folder, "page_id, url FROM pages"))
    assert all(row["verdict"] == RULES.get(row["rule"], row["verdict"]) and row["verdict"] in ("allow", "block") for row in found.collect())


def test_scores_of_held_out_documents(spark):
    folder = sample_dir("sf0.01")
    quality = dict(table(folder, "doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == len(table(folder, "doc_id FROM documents"))
    assert all(row["held_out"] == (fold(row["doc_id"], 5) == 0) and row["predicted"] == int(row["score"] >= 0.3) and 0 <= row["score"] <= 1 for row in rows)
    right = [row["predicted"] == quality[row["doc_id"]] for row in rows if row["held_out"] and quality.get(row["doc_id"]) is not None]
    assert len(right) > 50 and sum(right) > 0.95 * len(right)


def test_languages_of_held_out_documents(spark):
    folder = sample_dir("sf0.01")
    texts = {doc_id: (text, lang) for doc_id, text, lang in table(folder, "doc_id, text, lang FROM documents")}
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == len(texts) and all(row["held_out"] == (fold(row["doc_id"], 4) == 2) and 0 <= row["score"] <= 1 for row in rows)
    assert all((row["lang_pred"] == "und") == (not any(map(str.isalpha, texts[row["doc_id"]][0] or ""))) for row in rows)
    right = [row["lang_pred"] == texts[row["doc_id"]][1] for row in rows if row["held_out"] and row["lang_pred"] != "und" and texts[row["doc_id"]][1]]
    assert len(right) > 100 and sum(right) > 0.95 * len(right)


def test_many_languages_have_codewords_far_apart_and_a_bounded_sample(spark):
    code = language_id.codewords(180)
    apart = (code[:, None] != code[None]).sum(-1)
    assert sorted(set(apart[apart > 0]))[0] >= 7 and (apart == 0).sum() == 180
    # Made-up languages: each has twelve words of its own.
    draw, words = random.Random(4), [sentence(k, 12) for k in range(180)]
    texts = [(20 * k + j, " ".join(draw.choices(words[k], k=15 + j)), f"l{k}") for k in range(180) for j in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = docs.where("doc_id % 4 <> 0").select("doc_id", "lang")
    sizes = [row["count"] for row in grams.labelled_sample(docs, labels, "doc_id", "lang", 1000, total=1800).groupBy("label").count().collect()]
    assert sizes == [10] * 180
    held = language_id.identify(docs.where("doc_id % 4 = 0"), language_id.train(docs, labels))
    assert held.where("language.lang = lang").count() > 0.95 * 900


def test_a_common_label_is_sampled_by_hash(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "'t' as text", "if(id % 100 = 0, 'rare', 'common') as lang")
    sample = grams.labelled_sample(docs, docs.select("doc_id", "lang"), "doc_id", "lang", 200)
    assert {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()} == {"rare": 90, "common": 200}
