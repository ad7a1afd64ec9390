"""Token totals for every context limit from one exact length histogram.

Documents are encoded once and only their lengths are kept: the histogram has a
row per distinct length, however many documents there are. Sums over its tail
then answer, for any context limit, how many documents fit, how many tokens
there are, and how many remain when longer documents are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .blocks import write_shared
from .bpe import Tokenizer

#: Lengths are summed in stretches of this many, then over the stretches.
STRETCH = 4096


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Number of documents of each encoded length: ``n_tokens``, ``n_docs``.

    Null and empty texts have length 0. Repeated rows count as often as they
    occur. Counts are summed in each task before the shuffle, and the histogram is
    written once, so that no later step encodes the documents again.
    """
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file)
    lengths = docs.select(tokenizer.count(F.col("text")).alias("n_tokens"))
    return write_shared(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit means, for each length that occurs, as ``context_limit``.

    ``docs_within`` and ``share_within`` (the quantile of the limit) count the
    documents that fit, ``docs_longer`` the others; ``tokens_within`` and
    ``total_tokens`` sum whole documents; ``truncated_tokens`` is the total when
    every document is cut at the limit. An empty histogram gives no rows.
    """
    stretch = F.floor(F.col("n_tokens") / STRETCH)
    rows = histogram.select(
        "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), stretch.alias("stretch")
    )
    inside = Window.partitionBy("stretch").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("stretch").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum_tokens"))
    everything = Window.partitionBy()
    later = stretches.select(
        "stretch",
        F.coalesce(F.sum("docs").over(beyond), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("sum_tokens").over(beyond), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(everything).alias("total_docs"),
        F.sum("sum_tokens").over(everything).alias("total_tokens"),
    )
    longer = rows.join(later, "stretch").select(
        "*",
        (F.coalesce(F.sum("n_docs").over(inside), F.lit(0)) + F.col("later_docs")).alias("docs_longer"),
        (F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("later_tokens")).alias("tokens_longer"),
    )
    within = F.col("total_docs") - F.col("docs_longer")
    tokens_within = F.col("total_tokens") - F.col("tokens_longer")
    return longer.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        within.alias("docs_within"),
        "docs_longer",
        (within / F.col("total_docs")).alias("share_within"),
        tokens_within.alias("tokens_within"),
        "total_tokens",
        (tokens_within + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_tokens"),
    )
