"""Host-level views of the crawl: host link graph, per-host summary and rank totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.functions.urls import host_of


def _host_links(winners: DataFrame) -> DataFrame:
    """``(url, src_host, dst_host)`` per link element of each winning message; hostless ends dropped."""
    exploded = winners.select("url", F.explode("urls").alias("target"))
    return exploded.select(
        "url", host_of(F.col("url")).alias("src_host"), host_of(F.col("target")).alias("dst_host")
    ).where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())


def host_link_graph(winners: DataFrame) -> DataFrame:
    """Per ``(src_host, dst_host)``: ``links`` (repeats counted) and distinct source ``pages``."""
    per_page = _host_links(winners).groupBy("src_host", "dst_host", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("src_host", "dst_host").agg(
        F.sum("n").alias("links"), F.count(F.lit(1)).alias("pages"))


def host_edges(winners: DataFrame) -> DataFrame:
    """Links between distinct hosts, each host pair once, as ``(father, child)``."""
    links = _host_links(winners).where(F.col("src_host") != F.col("dst_host"))
    return links.select(F.col("src_host").alias("father"), F.col("dst_host").alias("child")).distinct()


def host_summary(winners: DataFrame) -> DataFrame:
    """Per host: crawled ``pages``, valid ``crawls``, and ``internal_links``/``external_links`` of its pages.

    ``winners`` is one row per url (its winning message and ``crawls``, the
    number of valid messages of the url), so all counts come from one pass.
    """
    pages = winners.select(host_of(F.col("url")).alias("host"), "crawls", "urls").where(F.col("host").isNotNull())
    targets = F.transform("urls", lambda u: host_of(u))
    internal = F.size(F.filter(targets, lambda h: h.isNotNull() & (h == F.col("host"))))
    external = F.size(F.filter(targets, lambda h: h.isNotNull() & (h != F.col("host"))))
    return pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("crawls").alias("crawls"),
        F.sum(internal).cast("long").alias("internal_links"),
        F.sum(external).cast("long").alias("external_links"),
    )


def host_rank_totals(ranks: DataFrame, store: DataFrame) -> DataFrame:
    """Per host of ranked crawled pages: count, sum and max of ranks, and the top page's id.

    Ranks that differ only by rounding (1e-12 of the largest) tie, and the
    smallest id wins, so reruns name the same page.  ``ranks`` is read twice.
    """
    pages = store.where(F.col("url").isNotNull()).select("id", host_of(F.col("url")).alias("host"))
    ranked = pages.where(F.col("host").isNotNull()).join(ranks.select("id", "pagerank"), "id")
    totals = ranked.groupBy("host").agg(
        F.count(F.lit(1)).alias("ranked_pages"),
        F.sum("pagerank").alias("rank_sum"),
        F.max("pagerank").alias("max_rank"),
    )
    top = (ranked.join(totals.select("host", "max_rank"), "host")
           .where(F.col("pagerank") >= F.col("max_rank") * (1 - 1e-12))
           .groupBy("host").agg(F.min("id").alias("top_id")))
    return totals.join(top, "host")


def host_crawl_coverage(messages: DataFrame) -> DataFrame:
    """Per host of link targets: distinct targets, how many were crawled, mentions and the crawled share.

    A target is crawled when it is the url of some valid message.  Urls and
    link targets come from one pass over the messages and are counted per
    distinct string first, so a heavily linked page adds one row.
    """
    from crawlrank.operators.crawl import strings_seen

    per = strings_seen(messages).groupBy("s").agg(
        F.max("is_url").alias("is_url"),
        F.count(F.when(F.col("ref").isNotNull(), F.lit(1))).alias("mentions"),
    ).where(F.col("mentions") > 0)
    hosted = per.withColumn("host", host_of(F.col("s"))).where(F.col("host").isNotNull())
    per_host = hosted.groupBy("host").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count(F.when(F.col("is_url") == 1, F.lit(1))).alias("crawled"),
        F.sum("mentions").alias("mentions"),
    )
    return per_host.withColumn("coverage", F.col("crawled") / F.col("targets"))
