"""URL filter: explicit host and path rules, and link-graph trust for every other host.

A rule such as ``example.com/de/`` names a host and the start of a path. It
fits its host and all subdomains; of the rules that fit a page the longest wins.

Hosts without a fitting rule are judged by where they stand in the link graph.
Two personalised PageRanks run over the host edges: trust starts at the hosts
most of whose pages the rules allow and follows links; distrust starts at the
hosts most of whose pages the rules block and follows links backwards, because
a site that links to bad sites is suspect. Ranks are counted in multiples of the
average host's, so the threshold means the same in a graph of any size: a host
is blocked when its distrust is above ``least`` and above its trust.

Edges are the links found in the pages, counted per pair of hosts, and for each
host one to and from its parent domain, through which subdomains answer for
each other. Only hosts and edges are iterated over, never pages.

Odd rows: a URL that is NULL or has no ``://`` has an empty host and path, fits
no rule and, having no distrust, is allowed. NULL html has no links. Repeated
rows each get their verdict. Two fitting rules of equal length: the one with
the longer host wins, then the blocking one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.columns import lower_ascii

LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host itself and each of its parent domains."""
    parts = F.split(host, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host of ``hosts`` the rules of it and its parent domains, as one array."""
    named = rules.select(F.col("host").alias("suffix"), F.struct("host", "path", "action").alias("rule"))
    return (
        hosts.select("host", F.explode(host_suffixes(F.col("host"))).alias("suffix"))
        .join(named, "suffix")
        .groupBy("host")
        .agg(F.collect_list("rule").alias("rules"))
    )


def winning_rule(rules: Column, path: Column) -> Column:
    """The longest rule whose path starts ``path``: a struct, or NULL."""
    ranked = F.transform(
        F.filter(rules, lambda r: path.startswith(r["path"])),
        lambda r: F.struct(
            (F.length(r["host"]) + F.length(r["path"])).alias("size"),
            F.length(r["host"]).alias("host_size"),
            r["action"].alias("action"),
            F.concat(r["host"], r["path"]).alias("rule"),
        ),
    )
    return F.array_max(ranked)


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts, counted, and one edge each way between a host and its parent domain."""
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("to"))
    links = linked.select("host", lower_ascii(F.col("to")).alias("to")).filter("host != to and host != ''")
    links = links.groupBy("host", "to").agg(F.count("*").cast("double").alias("links"))
    names = pages.select("host").union(links.select("to")).distinct()
    chain = names.select(F.explode(host_suffixes(F.col("host"))).alias("host")).distinct()
    up = chain.filter(F.col("host").contains(".")).select(
        "host", F.regexp_replace("host", r"^[^.]*\.", "").alias("to"), F.lit(1.0).alias("links")
    )
    return links.unionByName(up).unionByName(up.select(F.col("to").alias("host"), F.col("host").alias("to"), "links"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 12, follow: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust along ``edges`` and of distrust against them, 1 being the average.

    ``seeds`` has one row per host with the columns ``trust`` and ``distrust``.
    Both ranks run in one pass over a table of edges for each kind. The small
    rank table is checkpointed each round, so the plan stays short and a lost
    executor costs one round.
    """
    both = edges.select(F.lit("trust").alias("kind"), "host", "to", "links").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "links")
    )
    out = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    steps = both.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share"))
    steps = steps.groupBy("kind", "host", "to").agg(F.sum("share").alias("share")).checkpoint()
    total = seeds.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    start = None
    for kind in ("trust", "distrust"):
        part = seeds.filter(F.col(kind) > 0).select(
            F.lit(kind).alias("kind"), "host", (F.col(kind) / F.lit(float(total[kind] or 1.0))).alias("rank")
        )
        start = part if start is None else start.unionByName(part)
    start = start.checkpoint()
    ranks = start
    for _ in range(rounds):
        moved = ranks.join(steps, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * follow).alias("rank")
        )
        ranks = (
            moved.unionByName(start.withColumn("rank", F.col("rank") * (1 - follow)))
            .groupBy("kind", "host")
            .agg(F.sum("rank").alias("rank"))
            .checkpoint()
        )
    n_hosts = steps.select("host").union(steps.select("to")).distinct().count()
    score = lambda kind: (F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)) * n_hosts).alias(kind)
    return ranks.groupBy("host").agg(score("trust"), score("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], rounds: int = 12, least: float = 0.5) -> DataFrame:
    """Host, path, rule and verdict of every page of ``pages`` (page_id, url, html).

    ``rules`` holds (host, path, ``allow`` or ``block``).
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    listed = spark.createDataFrame(list(rules), "host string, path string, action string")
    hosts = parsed.select("host").distinct()
    ruled = rules_by_host(hosts, listed)
    narrow = parsed.drop("html").join(ruled, "host", "left")
    narrow = narrow.select("page_id", "host", "path", winning_rule(F.col("rules"), F.col("path")).alias("won"))
    share = lambda action: F.count(F.when(F.col("won.action") == action, 1)) / F.count("*")
    seeds = narrow.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    seeds = seeds.select(
        "host", (F.col("allowed") > 0.5).cast("double").alias("trust"), (F.col("blocked") > 0.5).cast("double").alias("distrust")
    )
    ranks = propagate(host_edges(parsed), seeds, rounds)
    found = F.when(F.col("distrust") > F.greatest(F.col("trust"), F.lit(least)), "block")
    return narrow.join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("won.rule").alias("rule"),
        F.coalesce(F.col("won.action"), found, F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
