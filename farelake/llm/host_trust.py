"""URL filtering by rules and by trust that spreads over links between hosts.

A page's URL is judged by the longest rule that fits it.  Where none fits, its
host decides: trust starts at hosts with allowed pages and follows links, and
distrust starts at hosts with blocked pages and follows links backwards, both as
personalised PageRank.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.checkpoints import materialize

DAMPING = 0.85
TOLERANCE = 1e-4
BLOCK_SHARE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Allow or block all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    choices = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*choices, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from the absolute links in ``pages`` (host, html)."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url"))
    target = host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    links = links.select("source", target.alias("target")).where("source <> '' and target <> '' and source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that either reaches.

    ``seeds`` has (host, trust, distrust) starting weights.  They share one scale, so a host's two ranks can be
    compared.  Each turn joins the ranks to the links and adds them up by host, until all changes together are
    less than TOLERANCE of the starting weights.  Damping shrinks the changes with every turn, so this ends.
    """
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("weight")) for k in ("trust", "distrust"))))
    start = seeds.select("host", kinds.alias("s")).select("host", "s.kind", "s.weight").where("weight > 0")
    start = materialize(start.withColumnRenamed("weight", "rank"))
    total = start.agg(F.sum("rank")).first()[0] or 0
    both = links.select("source", "target", "links", F.lit("trust").alias("kind")).union(
        links.select("target", "source", "links", F.lit("distrust"))
    )
    leaving = both.groupBy("source", "kind").agg(F.sum("links").alias("total"))
    edges = materialize(both.join(leaving, ["source", "kind"]).select("source", "target", "kind", (F.col("links") / F.col("total")).alias("share")))
    ranks, change = start, total if edges.head(1) else 0
    while change > TOLERANCE * total:
        moved = ranks.withColumnRenamed("host", "source").join(edges, ["source", "kind"])
        moved = moved.select(F.col("target").alias("host"), "kind", (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        stay = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
        new = materialize(stay.unionByName(moved).groupBy("host", "kind").agg(F.sum("rank").alias("rank")))
        change = new.join(ranks.withColumnRenamed("rank", "old"), ["host", "kind"], "full")
        change = change.agg(F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))).first()[0] or 0
        ranks = new
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(rank("trust"), rank("distrust"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], block_share: float = BLOCK_SHARE) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict and the host's ranks.

    Without a fitting rule, a page is blocked if distrust makes up at least
    ``block_share`` of its host's rank, and allowed otherwise.  Hosts that no
    rank reaches are allowed, and so are pages without a URL or host.
    """
    located = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = located.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    counted = lambda verdict: F.count(F.when(F.col("fit.verdict") == verdict, 1))
    # A host starts with the share of its pages that rules allow or block.
    seeds = judged.where("host <> ''").groupBy("host").agg(
        (counted("allow") / F.count("*")).alias("trust"), (counted("block") / F.count("*")).alias("distrust")
    )
    ranks = materialize(spread_trust(seeds, host_links(located)))
    blocked = F.col("distrust") >= block_share * (F.col("trust") + F.col("distrust"))
    by_host = F.when((F.col("distrust") > 0) & blocked, "block").otherwise("allow")
    return judged.drop("html").join(ranks, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
