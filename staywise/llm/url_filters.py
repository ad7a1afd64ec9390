"""URL filtering with fixed host rules and rules mined from the URLs those decide.

Fixed rules allow or block parts of hosts. The URLs they decide are labelled
examples: frequent-pattern mining finds combinations of URL tokens that go with
one verdict, and those with enough support and confidence judge the URLs that no
fixed rule fits. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import write_shared

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class HostRule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)

#: A mined rule holds for this share of the decided URLs at least, and is right this often among them.
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for a null one or one without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """Struct ``name``, ``verdict`` of the longest rule that fits; null if none does."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host), rule))
    cases = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in longest_first
    ]
    return F.coalesce(*cases)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path, marked by where they stand; numbers count as one token."""
    hosts = F.filter(F.split(host, r"[^a-z0-9]+"), lambda part: part != "")
    paths = F.filter(F.split(F.translate(path, UPPER, LOWER), r"[^a-z0-9]+"), lambda part: part != "")
    paths = F.transform(paths, lambda part: F.when(part.rlike(r"^[0-9]+$"), "0").otherwise(part))
    return F.array_distinct(
        F.concat(F.transform(hosts, lambda part: F.concat(F.lit("host:"), part)), F.transform(paths, lambda part: F.concat(F.lit("path:"), part)))
    )


def _single_rules(decided: DataFrame, total: int, verdicts: Iterable[str]) -> DataFrame:
    """How often each token goes with each verdict: ``token``, its count ``n``, ``verdict``, ``confidence`` and ``support``."""
    verdicts = list(verdicts)
    counts = decided.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}") for verdict in verdicts)
    )
    share = {verdict: F.col(f"n_{verdict}") / F.col("n") for verdict in verdicts}
    each = [F.struct(F.lit(v).alias("verdict"), share[v].alias("confidence"), (F.col(f"n_{v}") / total).alias("support")) for v in verdicts]
    return counts.select("token", "n", F.inline(F.array(*each)))


def _combinations(examples: DataFrame, total: int, min_support: float, min_confidence: float) -> list[DataFrame]:
    """Combinations of two tokens or more, a table for each length: ``verdict``, ``tokens``, ``right`` and ``wrong``.

    ``examples`` has a ``verdict``, the tokens to combine as ``rest``, in the same order everywhere, and how many URLs
    with these have that verdict (``right``) or another (``wrong``). One token is added at a time, if that takes wrong
    URLs away and leaves enough right ones: otherwise the combination is as sure without it. A combination is given
    up when too many wrong URLs hold all tokens that could still be added. So every rule that no part of it beats
    is found, without counting all subsets of a path that many URLs share.
    """
    group, found = ["verdict", "part"], []
    rows = examples.withColumn("part", F.array().cast("array<string>"))
    while True:
        whole = rows.groupBy(*group).agg(F.sum("right").alias("_right"), F.sum("wrong").alias("_wrong"))
        added = write_shared(
            rows.select(*group, F.explode("rest").alias("token"), "right", "wrong")
            .groupBy(*group, "token")
            .agg(F.sum("right").alias("right"), F.sum("wrong").alias("wrong"))
            .join(whole, group)
            .where((F.col("right") / total >= min_support) & (F.col("wrong") < F.col("_wrong")))
            .groupBy(*group, (F.col("_right") / (F.col("_right") + F.col("_wrong"))).alias("_sure"))
            .agg(F.collect_list(F.struct("token", "right", "wrong")).alias("added"), F.max("right").alias("_most"))
        )
        useful = rows.join(added, group).withColumn("rest", F.array_intersect("rest", F.col("added.token")))
        staying = F.sum(F.when(F.size("rest") == F.size("added"), F.col("wrong")).otherwise(0)).alias("_staying")
        best = F.col("_most") / (F.col("_most") + F.col("_staying"))
        hopeful = write_shared(
            added.join(useful.groupBy(*group).agg(staying), group)
            .where((best >= min_confidence) & ((F.size("part") == 0) | (best > F.col("_sure"))))
            .select(*group, "added")
        )
        if hopeful.isEmpty():
            return found[1:]
        found.append(hopeful.select(*group, F.inline("added")).select("verdict", F.array_sort(F.concat("part", F.array("token"))).alias("tokens"), "right", "wrong"))
        rows = write_shared(
            useful.join(hopeful.select(*group), group)
            .select(*group, "rest", "right", "wrong", F.posexplode("rest").alias("_at", "token"))
            .select("verdict", F.concat("part", F.array("token")).alias("part"), F.expr("slice(rest, _at + 2, size(rest))").alias("rest"), "right", "wrong")
            .groupBy(*group, "rest")
            .agg(F.sum("right").alias("right"), F.sum("wrong").alias("wrong"))
        )


def mine_rules(decided: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with one verdict: ``rule_id``, ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``decided`` has ``tokens`` and ``verdict``. Of two rules with the same verdict, the longer one goes when a part of it is as sure.
    So a token that is always right needs no company, and only the others are combined.
    """
    decided = write_shared(decided.select("tokens", "verdict", F.monotonically_increasing_id().alias("_url")))
    sizes = {row["verdict"]: row["count"] for row in decided.groupBy("verdict").count().collect()}
    total = sum(sizes.values())
    if not total:
        return decided.select(F.xxhash64("tokens").alias("rule_id"), "tokens", "verdict", F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    singles = write_shared(_single_rules(decided, total, sizes).where(F.col("n") >= min_support * total))
    rules = singles.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)).select(
        F.array("token").alias("tokens"), "verdict", "confidence", "support"
    )
    unsure = singles.groupBy("token", "n").agg(F.max("confidence").alias("most")).where("most < 1")
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "token")))["token"]
    counts = [F.struct(F.lit(v).alias("verdict"), F.col(f"n_{v}").alias("right"), (F.col("n") - F.col(f"n_{v}")).alias("wrong")) for v in sizes]
    examples = write_shared(
        decided.select("_url", "verdict", F.explode("tokens").alias("token"))
        .join(F.broadcast(unsure), "token")
        .groupBy("_url", "verdict")
        .agg(rarest_first.alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("n"), *(F.count_if(F.col("verdict") == v).alias(f"n_{v}") for v in sizes))
        .select("rest", F.inline(F.array(*counts)))
    )
    confidence = F.col("right") / (F.col("right") + F.col("wrong"))
    for longer in _combinations(examples, total, min_support, min_confidence):
        longer = longer.select("tokens", "verdict", confidence.alias("confidence"), (F.col("right") / total).alias("support"))
        rules = rules.unionByName(longer.where(F.col("confidence") >= min_confidence))
    rules = write_shared(rules)
    shorter = rules.select(
        F.explode("tokens").alias("_token"),
        F.col("tokens").alias("_part"),
        F.col("verdict").alias("_verdict"),
        F.col("confidence").alias("_confidence"),
    )
    beaten = (
        rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("_token"))
        .join(shorter, "_token")
        .where(
            (F.col("verdict") == F.col("_verdict"))
            & (F.size("_part") < F.size("tokens"))
            & (F.col("_confidence") >= F.col("confidence"))
            & (F.size(F.array_except("_part", "tokens")) == 0)
        )
        .select("tokens", "verdict")
        .distinct()
    )
    return rules.join(beaten, ["tokens", "verdict"], "left_anti").select(
        F.xxhash64("tokens", "verdict").alias("rule_id"), "tokens", "verdict", "confidence", "support"
    )


def judge_urls(pages: DataFrame, rules: Sequence[HostRule] = HOST_RULES, default: str = "allow") -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_tokens`` and ``confidence`` of every page.

    A fixed rule decides first. Else the surest mined rule whose tokens all stand
    in the URL does (ties: the more common, then the longer, then the smaller id),
    and ``default`` without any. Pages with the same host and path are judged
    once, so popular URLs cost nothing extra; each input row gives one row. Null
    URLs have no tokens and get the default.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("_fixed", fitting_rule(F.col("host"), F.col("path"), rules))
    tokens = ruled.select(url_tokens(F.col("host"), F.col("path")).alias("tokens"), F.col("_fixed.verdict").alias("verdict"))
    mined = mine_rules(tokens.where("verdict is not null"))

    open_sets = tokens.where("verdict is null").select("tokens").distinct()
    by_token = mined.select(
        "rule_id", F.size("tokens").alias("_size"), F.explode("tokens").alias("_token"), F.struct(
            "confidence", "support", F.size("tokens").alias("length"), "rule_id", "verdict", "tokens"
        ).alias("_rule"),
    )
    best = (
        open_sets.select("tokens", F.explode("tokens").alias("_token"))
        .join(by_token, "_token")
        .groupBy("tokens", "rule_id")
        .agg(F.count("*").alias("_found"), F.first("_size").alias("_size"), F.first("_rule").alias("_rule"))
        .where("_found = _size")
        .groupBy("tokens")
        .agg(F.max("_rule").alias("_mined"))
    )
    # Only URLs without a fixed rule are looked up.
    undecided = ruled.where("_fixed is null").withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    ready = ruled.where("_fixed is not null").withColumn("_mined", F.lit(None).cast(best.schema["_mined"].dataType))
    judged = ready.unionByName(undecided.join(best, "tokens", "left").drop("tokens"))
    return judged.select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("_fixed.name").alias("rule"),
        F.coalesce("_fixed.verdict", "_mined.verdict", F.lit(default)).alias("verdict"),
        F.col("_mined.tokens").alias("mined_tokens"),
        F.col("_mined.confidence").alias("confidence"),
    )
