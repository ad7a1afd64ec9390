"""Named queries over a folder of corpus tables; each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.sources.tables import read_table

from . import (
    bpe,
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    resampling,
    token_counts,
    url_filters,
)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the limits of its language and source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs).select(
        "doc_id",
        *(f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "quality.base_failed",
        "quality.kept",
        "quality.failed_rules",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and give both results as digests."""
    digests = bpe.Tokenizer(spark).round_trip(F.col("text"))
    return read_table(spark, folder, "documents").select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def tokens_by_context_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Document and token totals for every context limit."""
    return token_counts.context_limits(token_counts.length_histogram(read_table(spark, folder, "documents")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat benchmark items, word for word or with some words changed."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_filters.judge_urls(read_table(spark, folder, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "mined_tokens", "confidence"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def _fold(n: int) -> Column:
    """Which of ``n`` parts a document belongs to; one part is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    return quality_classifier.score(docs, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.select("doc_id", "text"), docs.where(_fold(4) != 2).select("doc_id", "lang"))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest of the kept words."""
    cut = repeated_passages.remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("cut.text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark, and the rank of those drawn for it."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.rank_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", packing.ids_crc32(F.col("ids")).alias("ids_crc32"))
    return packing.pack(digests)
