"""Corpus operators against brute force, exact round trips and hand-made cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywise.llm import (
    bpe,
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
    url_filters,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, failed_rules string, task long"


def sentence(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    """Documents with columns that operators also use as names."""
    return spark.createDataFrame([(k, text, "en", "web", 0, "own", 7) for k, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = " ".join(sentence(1, 30_000))
    return documents(spark, [None, "", " \n\t ", "word", "word", long_text, long_text]).unionByName(
        spark.createDataFrame([(None, None, None, None, None, None, None), (3, "word", None, None, None, None, None)], DOCS)
    )


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer_file()
    known, automaton = Tokenizer.from_file(path), bpe.TokenAutomaton.from_file(path)
    draw = random.Random(3)
    letters = [chr(c) for c in range(0x250)] + list("aeit  \n\t'.,") * 9 + ["\U0001f600", "日", " ", "　"]
    texts = ["", "a" * 5000, "x<|endoftext|>  y", "it's  two\n\n lines "]
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(3000)]
    expected = [known.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = automaton.encode_texts(pa.array([*texts, None]))
    assert encoded.to_pylist() == [*expected, []] == [automaton.encode(text) for text in [*texts, None]]
    assert automaton.decode_all(encoded).to_pylist() == [*texts, ""]
    cut_letters = pa.array([[known.token_to_id("Ã"), 10**6, -1], None], pa.list_(pa.int32()))
    assert automaton.decode_all(cut_letters).to_pylist() == ["\ufffd", ""]


def test_round_trip_digests(spark, odd_docs):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(bpe.default_tokenizer_file())
    digests = bpe.Tokenizer(spark).round_trip(F.col("text"))
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in odd_docs.select("text", digests.alias("d")).collect():
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.d == (len(ids), sha256(",".join(map(str, ids))), sha256(row.text or ""))


def test_encoded_documents_keep_rows_and_columns(spark, odd_docs):
    encoded = bpe.encode_documents(odd_docs.withColumn("n_tokens", F.lit("old")))
    rows = encoded.select("text", "n_tokens", F.size("token_ids")).collect()
    assert len(rows) == 9 and all(n == size and (n > 0) == bool(text) for text, n, size in rows)
    assert bpe.encode_documents(empty(spark)).count() == 0


def test_token_totals_equal_direct_sums(spark, odd_docs):
    automaton = bpe.TokenAutomaton.from_file(bpe.default_tokenizer_file())
    lengths = [len(automaton.encode(row.text)) for row in odd_docs.select("text").collect()]
    rows = token_counts.context_limits(token_counts.length_histogram(odd_docs)).collect()
    assert {row.context_limit for row in rows} == set(lengths)
    for row in rows:
        assert row.docs_within == sum(n <= row.context_limit for n in lengths)
        assert row.total_tokens == sum(lengths)
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)
    assert token_counts.context_limits(token_counts.length_histogram(empty(spark))).count() == 0


def test_quality_rules_follow_the_group(spark, odd_docs):
    plain = [" ".join(sentence(k, 60)) for k in range(150)]
    noisy = " ".join(word + "###" for word in sentence(500, 60))
    stutter = " ".join(word for word in sentence(501, 20) for _ in range(4))
    repeated = " ".join(sentence(502, 10) * 6)
    verdicts = {r.doc_id: r.quality for r in quality_rules.judge(documents(spark, [*plain, noisy, stutter, repeated])).collect()}
    assert all(verdicts[k].kept for k in range(150))
    assert "symbol_share" in verdicts[150].failed_rules and not verdicts[150].kept
    assert "stutter_share" in verdicts[151].failed_rules
    assert verdicts[152].base_failed and verdicts[152].n_repeat_words == 60
    judged = quality_rules.judge(odd_docs)
    assert judged.count() == 9 and judged.where("text is null and quality.kept").count() == 0
    assert quality_rules.kept_documents(odd_docs).columns == odd_docs.columns
    assert quality_rules.judge(empty(spark)).count() == 0


def test_junk_of_a_large_part_of_a_group_does_not_widen_its_limits(spark):
    plain = [" ".join(sentence(k, 60)) for k in range(90)]
    noisy = [" ".join(word + "###" for word in sentence(500 + k, 60)) for k in range(60)]  # junk made up for the test
    verdicts = {r.doc_id: r.quality.kept for r in quality_rules.judge(documents(spark, [*plain, *noisy])).collect()}
    assert verdicts == {k: k < 90 for k in range(150)}


def brute_components(texts):
    sets, label = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set())
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    draw, texts = random.Random(5), [None, "", "one two", "ONE two", "one two three"]
    for k in range(12):
        words = sentence(k, draw.randint(5, 120))
        for _ in range(draw.randint(1, 9)):
            copy = [f"new{draw.random()}" if draw.random() < 0.02 else word for word in words]
            texts.append(" ".join(copy[: len(copy) - draw.randint(0, 9)]))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == brute_components(texts)
    kept = near_duplicates.first_documents(odd_docs)
    assert sorted(row.doc_id for row in kept.where("doc_id is not null").collect()) == [0, 1, 2, 3, 5]
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_each_text_of_a_repeated_id_keeps_its_links(spark):
    one, other = sentence(70, 80), sentence(71, 80)
    texts = [(1, one), (1, other), (2, [*one, "end"]), (3, [*other, "end"]), (4, sentence(72, 80))]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4}


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    words = sentence(9, 80)
    texts = [" ".join([*words[:k], f"w{k}", *words[k + 1 :]]) for k in range(0, 80, 3)]
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {row.component_id for row in found} == {0}


def test_repeated_passages_equal_brute_force(spark, odd_docs):
    draw, texts = random.Random(6), [None, "", "short"]
    shared = [sentence(100 + k, draw.randint(30, 60)) for k in range(6)]
    for k in range(40):
        parts = [sentence(1000 + k, draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            parts += [draw.choice(shared)[draw.randint(0, 5) :], sentence(draw.randint(2000, 9999), draw.randint(0, 9))]
        texts.append(" ".join(word for part in parts for word in part))
    texts += [texts[5], "ab " * 60]
    words = [(text or "").split() for text in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    rows = {r.doc_id: r.cut for r in repeated_passages.remove_repeated(documents(spark, texts)).collect()}
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for j in range(35)}
        assert rows[k].text.split() == [word for i, word in enumerate(w) if i not in gone]
        assert (rows[k].n_words, rows[k].n_removed) == (len(w), len(gone))
    assert repeated_passages.remove_repeated(odd_docs).where("cut.n_removed > 0").count() == 2
    assert repeated_passages.remove_repeated(empty(spark)).count() == 0


def test_a_passage_common_to_most_texts_is_found_in_every_one(spark):
    shared = " ".join(sentence(70, 40))
    texts = [f"{shared} own{k}" if k % 7 else " ".join(sentence(500 + k, 50)) for k in range(60)]
    texts.append(f"late {shared}")
    for parts in (1, 61):
        cut = repeated_passages.remove_repeated(documents(spark, texts).repartition(parts, "doc_id")).collect()
        assert {r.doc_id for r in cut if r.cut.n_removed == 40} == {k for k in range(60) if k % 7} | {60}
        assert {r.cut.n_removed for r in cut} == {0, 40}


def test_benchmark_passages_are_found_with_changed_words(spark, odd_docs):
    item, short = sentence(50, 40), sentence(51, 9)
    changed = [f"other{k}" if k % 9 == 4 else word for k, word in enumerate(item)]
    around = sentence(52, 30)
    texts = [None, " ".join(around), " ".join([*around, *changed, *around]), "x. " + ", ".join(item).upper(), " ".join([*around, *short])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (0, None), (2, " ".join(short)), (3, "too short"), (9, " ".join(item))], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark, block_words=20).collect()}
    assert found == {(2, 1), (3, 1), (4, 2)}
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, benchmark).collect()) == [0, 1]
    assert decontamination.clean_documents(odd_docs, benchmark).count() == 9
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_with_every_fourth_word_changed(spark):
    items = [sentence(60 + n, n) for n in (2, 5, 8, 12, 16, 20, 40)]
    changed = [[f"other{k}" if k % 4 == 3 and len(item) >= 8 else word for k, word in enumerate(item)] for item in items]
    around = sentence(59, 30)
    docs = documents(spark, [" ".join([*around, *words, *around]) for words in [*changed, items[1][:4], items[2][:5]]])
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_matches) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 0, 2), (1, 1, 5), (2, 2, 6), (3, 3, 9), (4, 4, 12), (5, 5, 15), (6, 6, 30)}
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, benchmark).collect()) == [0, 7, 8]


def test_fixed_url_rules_and_mined_ones(spark):
    urls = [None, "", "no url", "HTTPS://Www.Example.COM/en/1?x", "http://a.example.com/en/", "http://example.com", "ftp://b.net/es/1", "http://c.org/es/7"]
    urls += [f"http://s{k}.net/fr/{k}" for k in range(20)] + [None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filters.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert (rows[4].rule, rows[4].verdict) == ("example.com/en/", "block")
    assert (rows[5].host, rows[5].path, rows[5].rule) == ("example.com", "", None)
    assert (rows[0].host, rows[2].host, rows[0].verdict) == ("", "", "allow")
    assert rows[7].verdict == "block" and "path:es" in rows[7].mined_tokens
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_license_labels(spark, odd_docs):
    texts = [
        "See the Apache  License. CC BY, and cc-by again",
        "Permission is hereby granted, free of charge, to any person getting a copy of this software",
        "free of charge software, granted to persons",
    ]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (3, 2, 7, "apache,cc-by")
    assert (rows[1].base_labels, rows[1].labels) == ("", "mit") and 0.6 <= rows[1].score < 1
    assert (rows[2].labels, rows[2].score) == ("", 0.0)
    assert license_scan.scan_licenses(odd_docs).where("labels = ''").count() == 9
    assert license_scan.scan_licenses(empty(spark)).count() == 0


def test_every_notice_of_a_text_with_several_is_found(spark):
    notices = [license_scan.TEMPLATES[label][0] for label in ("mit", "bsd", "gpl", "apache", "cc-by-nc", "cc-by-sa")]
    row = license_scan.scan_licenses(documents(spark, [". ".join(notices), *(" ".join(sentence(k, 9)) for k in range(30))])).where("doc_id = 0").first()
    assert row.labels == "apache,bsd,cc-by,cc-by-nc,cc-by-sa,gpl,mit"


def test_classifiers_on_held_out_texts(spark, odd_docs):
    from tests.conftest import sample_dir

    docs = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    languages = language_id.train(docs, docs.where(part != 0).select("doc_id", "lang"))
    held = language_id.identify(docs.where(part == 0), languages)
    assert held.where("language.lang = lang").count() >= 0.97 * held.count()
    quality = quality_classifier.train(docs, labels.where(part != 0))
    scored = quality_classifier.score(docs.where(part == 0), quality).join(labels, "doc_id")
    assert scored.where("(quality_score >= 0.3) = (quality = 1)").count() >= 0.95 * scored.count()

    assert language_id.identify(odd_docs, languages).where("language.lang = 'und'").count() == 4
    assert quality_classifier.score(odd_docs, quality).where("quality_score between 0 and 1").count() == 9
    nothing = language_id.train(empty(spark).select("doc_id", "text"), empty(spark).select("doc_id", "lang"))
    assert language_id.identify(odd_docs, nothing).where("language.lang = 'und'").count() == 9


def test_pipeline_stages_take_odd_and_empty_documents(spark, odd_docs):
    import corpus_pipeline
    from tests.conftest import sample_dir

    folder = sample_dir("sf0.001")
    for docs in (odd_docs, empty(spark)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            assert stage(spark, docs, folder).count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 100


@pytest.mark.parametrize("n_deviating", [0, 30])
def test_a_deep_path_that_many_urls_share_is_mined_in_time(spark, n_deviating):
    parts = [f"p{k}" for k in range(30)]
    urls = []
    for k in range(120):
        own = [f"q{k}" if k < n_deviating and j == k else part for j, part in enumerate(parts)]
        host = "a.com" if k % 3 else "www.b.net"
        urls.append(f"https://{host}/{'es/' if k % 3 == 0 else ''}{'/'.join(own)}/{'spam' if k % 3 == 0 else 'news'}")
    urls += ["https://c.org/x/spam", "https://c.org/x/news", None, "http://h/" + "long/" * 20_000]
    pages = spark.createDataFrame([(k, url, "own", "own") for k, url in enumerate(urls)], "page_id long, url string, verdict string, tokens string")
    found = {row["page_id"]: row["verdict"] for row in url_filters.judge_urls(pages).collect()}
    assert len(found) == len(urls) and (found[120], found[121]) == ("block", "allow")


def test_mined_rules_equal_plain_counting(spark):
    draw = random.Random(4)
    decided = [(sorted(draw.sample("abcde", draw.randint(1, 4))), draw.choice(["allow", "block", "block"])) for _ in range(60)]
    rules = {}
    for size in range(1, 6):
        for tokens in combinations("abcde", size):
            verdicts = [verdict for own, verdict in decided if set(tokens) <= set(own)]
            for verdict in set(verdicts):
                n = verdicts.count(verdict)
                if n >= 0.05 * 60 and n >= 0.7 * len(verdicts):
                    rules[tokens, verdict] = n / len(verdicts)
    beaten = {(t, v) for t, v in rules for p, w in rules if v == w and set(p) < set(t) and rules[p, w] >= rules[t, v]}
    found = url_filters.mine_rules(spark.createDataFrame(decided, "tokens array<string>, verdict string"), 0.05, 0.7).collect()
    assert {(tuple(r["tokens"]), r["verdict"]): round(r["confidence"], 9) for r in found} == {
        key: round(c, 9) for key, c in rules.items() if key not in beaten
    }


def test_rules_of_more_tokens_than_eight_are_mined(spark):
    """Each token is missing in one wrong URL, so that only all ten together are always right."""
    tokens = [f"path:t{k}" for k in range(10)]
    decided = [(tokens, "block")] * 40 + [([own for own in tokens if own != token], "allow") for token in tokens]
    found = url_filters.mine_rules(spark.createDataFrame(decided, "tokens array<string>, verdict string"), 0.01, 0.97).collect()
    assert {(tuple(r["tokens"]), r["verdict"]): round(r["confidence"], 9) for r in found} == {
        **{(tuple(part), "block"): round(40 / 41, 9) for part in combinations(tokens, 9)}, (tuple(tokens), "block"): 1.0
    }


def test_limits_hardly_change_with_one_more_document(spark):
    def limits(n):
        rows = [("en", "big", 0.001 * (k % 50)) for k in range(500)] + [("en", "own", 0.2 + 0.001 * (k % 7)) for k in range(n)]
        table = spark.createDataFrame(rows, "lang string, source string, symbol_share double")
        known = table.select("*", *(F.col("symbol_share").alias(name) for name in quality_rules.STEPS if name != "symbol_share"))
        return quality_rules.group_limits(known).where("source = 'own'").first()["symbol_share_limits"]["high"]

    assert abs(limits(100) - limits(99)) < 0.01
