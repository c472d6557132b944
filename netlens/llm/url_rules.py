"""Allow and block verdicts for URLs from listed rules and from mined token associations.

Listed rules fit a host with its subdomains and the start of a path; the
longest that fits decides.  For the other URLs, labelled URLs are taken apart
into tokens, the combinations that are frequent among blocked URLs are mined by
FP-growth, and those that imply the label with enough confidence over all URLs
become rules of their own.  Rules are looked up through an inverted index on one
token each.  Everything is built from DataFrame functions and Spark's own
FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.lines import stored

BLOCK, ALLOW = "block", "allow"


class ListedRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}/{self.path.removeprefix('/')}"


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``: both empty for a null url and one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(coalesce(`{url_col}`, ''), instr(`{url_col}`, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns(
        {"host": F.coalesce(F.translate(host, upper, lower), F.lit("")), "path": F.coalesce(path, F.lit(""))}
    )


def listed_rule(rules: Sequence[ListedRule]) -> Column:
    """Struct of ``name`` and ``verdict`` of the longest listed rule that fits ``host`` and ``path``, else null."""
    host, path = F.col("host"), F.col("path")
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path or "")
        value = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def url_tokens() -> Column:
    """Distinct words of ``host`` and ``path``; parts with digits only are left out."""
    words = F.split(F.lower(F.concat_ws("/", "host", "path")), "[^\\p{L}\\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: ~w.rlike("^[0-9]*$")))


def mine_rules(
    labelled: DataFrame, label: str = BLOCK, min_support: float = 0.002, min_confidence: float = 0.95, max_tokens: int = 3
) -> DataFrame:
    """Token combinations that imply ``label``: ``tokens``, ``label``, ``confidence``, ``support``, ``key``.

    ``labelled`` has ``tokens`` and ``label``.  FP-growth finds the combinations
    that are frequent among the URLs with the label, and ``min_support`` is
    relative to those; confidence is taken over all URLs.  Tokens that always
    occur together are mined as one, since their combinations would double with
    each, and tokens that are rarer with the label than without it are left out.

    A rule is pruned if a part of it has no less confidence.  ``key`` is the
    rule's rarest token, under which the inverted index files it.
    """
    known = labelled.where(F.col("label").isNotNull())
    numbers = F.sum("own").alias("own"), F.sum("all").alias("all")
    sets = known.groupBy("tokens").agg(F.count_if(F.col("label") == label).alias("own"), F.count("*").alias("all"))
    sets = stored(sets, "token-sets")
    n_own, n_all = sets.agg(F.coalesce(F.sum("own"), F.lit(0)), F.coalesce(F.sum("all"), F.lit(0))).first()
    tokens = sets.select(F.explode("tokens").alias("token"), "own", "all", F.xxhash64("tokens").alias("set"))
    tokens = tokens.groupBy("token").agg(*numbers, F.bit_xor("set").alias("sets")).where(
        (F.col("own") >= max(1, min_support * n_own)) & (F.col("own") * n_all >= F.col("all") * n_own)
    )
    items = stored(tokens.groupBy("own", "all", "sets").agg(F.min("token").alias("token")), "url-items")
    # Each of the items has the least support, so there are at most a URL's number of tokens / min_support of them.
    mined = items.agg(F.collect_list("token").alias("mined"))
    baskets = known.where(F.col("label") == label).crossJoin(F.broadcast(mined)).select(F.array_intersect("tokens", "mined").alias("items"))
    if n_own:
        frequent = FPGrowth(minSupport=max(min_support, 1 / n_own)).fit(baskets).freqItemsets
    else:
        frequent = baskets
    combinations = frequent.where(F.size("items").between(1, max_tokens)).select(F.array_sort("items").alias("tokens"))
    rarest = (
        combinations.select("tokens", F.explode("tokens").alias("token"))
        .join(items.select("token", "all"), "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("all", "token")).alias("key"))
    )
    counted = (
        sets.select(F.col("tokens").alias("of"), "own", "all", F.explode("tokens").alias("key"))
        .join(stored(rarest, "url-combinations"), "key")
        .where(F.size(F.array_except("tokens", "of")) == 0)
        .groupBy("tokens", "key")
        .agg(*numbers)
    )
    confidence = F.col("own") / F.col("all")
    rules = counted.where(confidence >= min_confidence).select(
        "tokens", F.lit(label).alias("label"), confidence.alias("confidence"), (F.col("own") / n_all).alias("support"), "key"
    )
    rules = stored(rules, "url-rules")
    part, whole = rules.alias("part"), rules.select("*", F.explode("tokens").alias("token")).alias("whole")
    heads = part.select("*", F.col("tokens")[0].alias("token")).alias("part")
    implied = whole.join(
        heads,
        (F.col("part.token") == F.col("whole.token"))
        & (F.size("part.tokens") < F.size("whole.tokens"))
        & (F.col("part.confidence") >= F.col("whole.confidence"))
        & (F.size(F.array_except("part.tokens", "whole.tokens")) == 0),
    ).select(F.col("whole.tokens").alias("tokens"))
    return rules.join(implied.distinct(), "tokens", "left_anti")


def judge_urls(
    urls: DataFrame,
    listed: Sequence[ListedRule],
    suspect_words: Sequence[str] = (),
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
    **mining,
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    The labels to learn from are the listed rules' verdicts where one fits;
    else a host with one of ``suspect_words`` is labelled block and any other
    allow.  Rules are mined for the verdict that is not the ``default``; a URL
    without a listed rule gets it if it fits one, else the default.  A null URL has no tokens and gets the default.  Rows that repeat are
    judged each.  URLs are judged once per distinct host and token set, so a
    host with many pages costs one row.
    """
    parts = with_host_and_path(urls, url_col).select(
        id_col, "host", "path", listed_rule(listed).alias("_rule"), F.array_sort(url_tokens()).alias("_tokens")
    )
    suspect = F.arrays_overlap("_tokens", F.array(*[F.lit(w) for w in suspect_words]).cast("array<string>"))
    label = F.coalesce(F.col("_rule.verdict"), F.when(suspect, BLOCK).otherwise(ALLOW))
    labelled = parts.select(F.col("_tokens").alias("tokens"), label.alias("label"))
    rules = mine_rules(labelled, ALLOW if default == BLOCK else BLOCK, **mining)
    open_sets = parts.where(F.col("_rule").isNull()).select("_tokens").distinct()
    matched = (
        open_sets.select("_tokens", F.explode("_tokens").alias("key"))
        .join(rules, "key")
        .where(F.size(F.array_except("tokens", "_tokens")) == 0)
        .groupBy("_tokens")
        .agg(F.max_by("label", F.struct("confidence", "support", "label")).alias("_mined"))
    )
    return parts.join(matched, "_tokens", "left").select(
        id_col,
        "host",
        "path",
        F.col("_rule.name").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), "_mined", F.lit(default)).alias("verdict"),
    )
