"""URL filter: explicit rules first, and trust that spreads over links for all other hosts.

Rules name a host and the beginning of a path, and the longest that fits a URL decides. Where
none fits, the host's standing decides: trust starts at hosts with allowed pages and follows
links (who is linked from trusted hosts is trusted), distrust starts at hosts with blocked pages
and follows links backwards (who links to blocked hosts is suspect). Both are personalised
PageRanks, repeated until they have settled and no further host is reached. A host is blocked if
its distrust outweighs its trust.

A URL that is null or has no ``://`` has an empty host and path, which no rule fits. Rows are
judged one by one, so repeated rows and null ids are treated like any other. Links to hosts that
have no page count too, since they may lead on to ones that have.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.llm.storage import stored
from jobcost.sources.tables import read_table

DAMPING = 0.85
TOLERANCE = 1e-9   # summed change of all ranks in a round; either kind of rank sums up to 1 at most
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    verdict: str    # allow or block
    prefix: str     # host, and from its first slash on the beginning of the path

    def fits(self) -> Column:
        host, slash, path = self.prefix.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        return own & F.col("path").startswith(slash + path)


RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/"))


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, ruling) of each page; the last two are null where none fits."""
    ordered = sorted(rules, key=lambda r: -len(r.prefix))
    first = F.coalesce(*[F.when(r.fits(), F.struct(F.lit(r.prefix).alias("rule"),
                                                   F.lit(r.verdict).alias("ruling"))) for r in ordered])
    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .select("*", first.alias("first")).select("page_id", "host", "path", "first.*"))


def page_links(pages: DataFrame) -> DataFrame:
    """(src, dst) hosts of the links in ``pages`` (url, html) that name a host, with or without a
    scheme; others stay on their host and say nothing."""
    found = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""))
    targets = F.array_distinct(F.transform(found, lambda link: F.regexp_replace(link, "^//", "http://")))
    return (pages.select(url_host(F.col("url")).alias("src"), F.explode(targets).alias("link"))
            .select("src", url_host(F.col("link")).alias("dst")))


def host_standing(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``links`` (src, dst) and ``seeds`` (host, n_allowed, n_blocked)."""
    counted = links.where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n"))
    both = (counted.select(F.lit("trust").alias("kind"), "src", "dst", "n")
            .union(counted.select(F.lit("distrust"), "dst", "src", "n")))
    out = both.groupBy("kind", "src").agg(F.sum("n").alias("of"))
    edges = both.join(out, ["kind", "src"]).select(
        "kind", F.col("src").alias("host"), "dst", (F.col("n") / F.col("of")).alias("share")).checkpoint()
    start = seeds.selectExpr("host", "stack(2, 'trust', n_allowed, 'distrust', n_blocked) as (kind, n)")
    total = start.groupBy("kind").agg(F.sum("n").alias("of"))
    start = (start.where("n > 0").join(F.broadcast(total), "kind")   # two rows
             .select("kind", "host", (F.col("n") / F.col("of")).alias("mass")).checkpoint())
    unknown = F.lit(None).cast("double").alias("before")
    ranks, settled = start, False
    while not settled:
        passed = edges.join(ranks, ["kind", "host"]).select(
            "kind", F.col("dst").alias("host"), (DAMPING * F.col("mass") * F.col("share")).alias("mass"), unknown)
        ranks = (start.select("kind", "host", ((1 - DAMPING) * F.col("mass")).alias("mass"), unknown).union(passed)
                 .union(ranks.select("kind", "host", F.lit(0.0), F.col("mass")))
                 .groupBy("kind", "host").agg(F.sum("mass").alias("mass"), F.sum("before").alias("before"))
                 .checkpoint())
        change = ranks.agg(F.sum(F.abs(F.col("mass") - F.coalesce("before", F.lit(0.0)))).alias("mass"),
                           F.count_if(F.col("before").isNull()).alias("new_hosts")).first()
        settled = not change.new_hosts and (change.mass or 0.0) < TOLERANCE
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0))
    return ranks.groupBy("host").agg(score("trust").alias("trust"), score("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Verdict on every page: (page_id, host, path, rule, verdict, trust, distrust)."""
    ruled = apply_rules(pages, rules)
    seeds = ruled.groupBy("host").agg(F.count_if(F.col("ruling") == "allow").alias("n_allowed"),
                                      F.count_if(F.col("ruling") == "block").alias("n_blocked"))
    standing = stored(host_standing(links, seeds), "host-standing")
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return ruled.join(standing, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every stored page, from the rules and the links that the pages hold."""
    pages = read_table(spark, tables, "pages")
    return judge_urls(pages, page_links(pages))
