"""Verdicts on web addresses: rules first, then the company that a host keeps.

Rules allow or block hosts and paths.  For the rest, trust spreads over the
links between hosts from those that the rules allow, and distrust spreads
against the links from hosts that are blocked, by a rule, a list or their name:
whoever links to a blocked host is suspect.  Both are personalised PageRanks: trust is the rank that a
host gets from trusted ones, distrust the rank that it gives to bad ones.  So
distrust depends on the share of a host's links that lead to bad hosts, and
not on how many others link to them too.  A host without links in either
direction keeps what it has.

Only links that pages hold count, so hosts of one domain do not answer for each
other.  A host with and without a leading ``www.`` is one host here.  A rule that
blocks some pages of a host is held against those who link to it, not against
its other pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import materialize, read_corpus


class Rule(NamedTuple):
    """Decides on pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Parts of a host name that mark it as bad from the start.
BAD_NAMES = ("adult", "ads", "bets", "casino", "gambling", "malware", "phishing", "pills", "porn", "spam", "torrent", "warez", "xxx")

DAMPING = 0.85
ROUNDS = 12
#: Ranks are written out after so many rounds, which keeps plans short.
ROUNDS_PER_STEP = 4
#: A host is blocked if its distrust exceeds its trust by this much.  A known bad host starts at 1 - DAMPING, and one
#: that links to nothing else has DAMPING times that.
MARGIN = 0.05

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*(https?://[^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with ASCII letters in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (name, verdict), or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, name).otherwise(found)
    return found


def site_of(host: Column) -> Column:
    return F.regexp_replace(host, r"^www\.", "")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (a, b) from one host to another, as ``pages`` (host, html) hold them, without leading ``www.``."""
    linked = pages.select(F.col("host").alias("a"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("url"))
    links = linked.select(site_of(F.col("a")).alias("a"), site_of(host_of(F.col("url"))).alias("b"))
    return links.where("a != b and a != '' and b != ''").distinct()


def host_reputation(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust per host.

    ``seeds`` has host and kind ('trust' or 'distrust').  Trust follows the
    links, distrust goes against them.  Both run in the same rounds, and each
    link counts as its part of all links of the host that it starts from.
    Distrust is at most 1.
    """
    a, b = F.col("a"), F.col("b")
    shared = links.join(links.groupBy("a").agg((DAMPING / F.count(F.lit(1))).alias("share")), "a")
    ways = shared.select(F.lit("trust").alias("kind"), "a", "b", "share").union(shared.select(F.lit("distrust"), b, a, "share"))
    ways = materialize(ways, "host-links")
    start = materialize(seeds.select("kind", F.col("host").alias("a"), F.lit(1 - DAMPING).alias("rank")).distinct(), "host-seeds")
    ranks = start
    for number in range(1, ROUNDS + 1):
        passed = ranks.join(ways, ["kind", "a"]).select("kind", b.alias("a"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = start.union(passed).groupBy("kind", "a").agg(F.sum("rank").alias("rank"))
        if number % ROUNDS_PER_STEP == 0:
            ranks = materialize(ranks, "host-ranks")
    by_kind = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")}
    return ranks.groupBy(a.alias("host")).agg(*by_kind.values())


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule] = RULES, bad_names: Sequence[str] = BAD_NAMES, bad_hosts: DataFrame | None = None
) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url, html).

    ``bad_hosts`` (host) lists hosts that are known to be bad, and
    ``bad_names`` words that mark a host as such.  Returns page_id, host, path,
    rule (host and path of the longest rule that fits, else null), verdict, and
    the host's trust and distrust.  An address that is null or has no ``://``
    has an empty host and path; nothing speaks against it, so it is allowed.
    Null pages have no links.
    """
    judged = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "site": site_of(F.col("host"))})
    links = materialize(host_links(judged), "host-links")

    named = F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, bad_names))) if bad_names else F.lit(False)
    known = judged.where("site != ''").select("site", F.when(named, "bad").otherwise(F.col("rule.verdict")).alias("why")).where("why is not null").distinct()
    if bad_hosts is not None:
        known = known.union(bad_hosts.select(site_of(F.lower("host")), F.lit("bad"))).distinct()
    known = known.groupBy("site").agg(F.collect_set("why").alias("why"))
    known = materialize(known, "known-hosts")
    bad, blocked = F.array_contains("why", "bad"), F.array_contains("why", "block")
    kinds = F.array_compact(F.array(F.when(bad | blocked, "distrust"), F.when(~bad & F.array_contains("why", "allow"), "trust")))
    reputation = host_reputation(links, known.select(F.col("site").alias("host"), F.explode(kinds).alias("kind")))

    # What a host starts with for its pages that a rule blocks does not count against the others.
    own_part = known.where(blocked & ~bad).select("site", F.lit(1 - DAMPING).alias("own"))
    reputation = reputation.withColumnRenamed("host", "site").join(own_part, "site", "left")
    reputation = reputation.select("site", "trust", (F.col("distrust") - F.coalesce("own", F.lit(0.0))).alias("distrust"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    own = F.when(distrust > trust + MARGIN, "block").otherwise("allow")
    return judged.drop("html").join(reputation, "site", "left").select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", own).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table."""
    return judge_pages(read_corpus(spark, source_dir, "pages"))
