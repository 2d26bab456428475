"""Host-level jobs: the host link graph, host PageRank and per-host summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators import hosts as host_ops
from crawlrank.operators import messages as msg_ops
from crawlrank.operators import pagerank as pr
from crawlrank.plans.ranking import documents_ranking
from crawlrank.sources import storage
from crawlrank.sources import tables as T


def _messages(spark: SparkSession, catalog: str) -> DataFrame:
    return msg_ops.decode_messages(T.crawl_records(spark, catalog, ["seq", "value"]), fields=["url", "urls"])


def _winners(messages: DataFrame) -> DataFrame:
    return msg_ops.latest_messages(messages).drop("crawls")


def host_link_graph(spark: SparkSession, catalog: str) -> DataFrame:
    """Host-to-host links of the current pages, with link and source page counts."""
    return host_ops.host_link_graph(_winners(_messages(spark, catalog)))


def host_pagerank(spark: SparkSession, catalog: str) -> DataFrame:
    """Converged PageRank of hosts over links between distinct hosts, each host pair once."""
    edges = host_ops.host_edges(_winners(_messages(spark, catalog)))
    ranks = pr.pagerank_converged(edges, count_copies=False).ranks()
    return ranks.select(F.col("id").alias("host"), "pagerank")


def host_summary(spark: SparkSession, catalog: str) -> DataFrame:
    """Per host: crawled pages, crawls, and links inside and outside the host."""
    return host_ops.host_summary(msg_ops.latest_messages(_messages(spark, catalog)))


def host_rank_totals(spark: SparkSession, catalog: str) -> DataFrame:
    """Sum, maximum and top page of ranks per host after ranking from the store."""
    store = T.document_store(spark, catalog, ["id", "url", "children"])
    ranks = storage.materialize(documents_ranking(store.select("id", "children")), "ranks")
    return host_ops.host_rank_totals(ranks, store)


def host_crawl_coverage(spark: SparkSession, catalog: str) -> DataFrame:
    """Per host of link targets: how much of what the crawl links to has been crawled."""
    return host_ops.host_crawl_coverage(_messages(spark, catalog))
