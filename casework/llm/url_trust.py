"""Allow or block web pages by rules on their address, and by the company that their host keeps.

Rules name hosts and path prefixes. Most hosts have no rule, so trust and distrust
spread over the links between hosts: trust flows from hosts with allowed pages to the hosts that they
link to, distrust flows backwards, from hosts with blocked pages to the hosts
that link to them. Both are personalised PageRank: each step passes on a share of what arrived.
Links are first summed per pair of hosts, so the work of a step depends on hosts and not on pages.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.common import salted_left_join, saved

ALLOW, BLOCK = "allow", "block"
_ADDRESS = r"://([^/?#]*)([^?#]*)"
#: Links with a host of their own; links within a site pass no trust. No part can match in more than one way.
_LINK = r"""(?i)\bhref\s*+=\s*+["']?+\s*+(?:[a-z][a-z0-9+.-]*+:)?+//([^/?#"'\s<>]++)"""


class UrlRule(NamedTuple):
    """``verdict`` for pages on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_rule(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, host, path, rule, verdict``: the longest rule that fits each url; both null without one."""
    split = pages.select("page_id", *[F.coalesce(F.regexp_extract("url", _ADDRESS, k), F.lit("")).alias(c) for k, c in ((1, "host"), (2, "path"))])
    split = split.withColumn("host", _lower(F.col("host")))
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    longest_first = sorted(set(rules), key=lambda r: (-len(r.name), r))
    pick = lambda value: F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in longest_first], F.lit(None).cast("string"))
    return split.select("*", pick(lambda r: r.name).alias("rule"), pick(lambda r: r.verdict).alias("verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: how often the pages of one host link to another host."""
    source = _lower(F.regexp_extract("url", _ADDRESS, 1)).alias("source")
    targets = F.regexp_extract_all("html", F.lit(_LINK), 1)
    found = pages.select(source, F.explode(targets).alias("target")).select("source", _lower(F.col("target")).alias("target"))
    return found.where("source != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(spark: SparkSession, links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """``host, trust, distrust`` after trust has followed the links, and distrust the reversed ones, for up to ``steps`` steps.

    ``seeds`` has the same columns: what each host starts with. A host passes on ``damping`` of what arrives, divided by
    its links; what reaches a host without links stays there.
    """
    ways = {"trust": ("source", "target"), "distrust": ("target", "source")}
    ways_of = [links.select(F.lit(kind).alias("kind"), F.col(a).alias("giver"), F.col(b).alias("taker"), "links") for kind, (a, b) in ways.items()]
    flows = saved(spark, reduce(DataFrame.union, ways_of), "host-links")
    totals = flows.groupBy("kind", "giver").agg(F.sum("links").alias("all_links"))
    arriving = seeds.select(F.col("host").alias("giver"), F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("mass")) for k in ways])))
    arriving = saved(spark, arriving.where("mass > 0").select("kind", "giver", "mass"), "trust")
    everything = [arriving]
    for _ in range(steps):
        giving = arriving.join(totals, ["kind", "giver"]).select("kind", "giver", (damping * F.col("mass") / F.col("all_links")).alias("per_link"))
        # Hosts with very many links are givers of many rows, so the join is salted by the taker.
        given = salted_left_join(flows, giving, ["kind", "giver"], "taker").where("per_link IS NOT NULL")
        arriving = given.groupBy("kind", F.col("taker").alias("giver")).agg(F.sum(F.col("per_link") * F.col("links")).alias("mass"))
        arriving = saved(spark, arriving, "trust")
        if arriving.isEmpty():
            break
        everything.append(arriving)
    kinds = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k) for k in ways]
    return reduce(DataFrame.union, everything).groupBy(F.col("giver").alias("host")).agg(*kinds)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[UrlRule], margin: float = 0.5) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The longest rule that fits a page decides. Pages without a rule are blocked if their host's distrust exceeds its trust
    by ``margin``. A host starts with the share of its pages that rules allow, and that which they block, so a
    host of which most pages are blocked loses the others too; hosts that nothing is known about are allowed.
    Host and path are empty for a null url or one without ``://``; such pages are allowed. Null html has no links.
    Repeated rows count again. No pages give no rows.
    """
    ruled = with_rule(pages, rules)
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    hosts = spread(spark, host_links(pages), seeds)
    bad = hosts.where(F.round(F.col("distrust") - F.col("trust"), 9) >= margin).select("host", F.lit(BLOCK).alias("by_links"))
    judged = salted_left_join(ruled, bad, ["host"], "page_id")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit(ALLOW)).alias("verdict"))
