"""Runs that bring the whole search store up to date: ingest the crawl, then rank.

``work`` names the folder of a run.  A stopped run that is started again with the same folder goes on at the
stage it had reached; by default each call is a new run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators import links as link_ops
from crawlrank.plans import ranking
from crawlrank.sources import storage
from crawlrank.sources import tables as T
from crawlrank.sources.catalog import CatalogLinkTable
from crawlrank.sources.store import DocumentStore
from crawlrank.streaming import ingest
from crawlrank.streaming.source import crawl_stream

STAGE_SCHEMA = "stage string, location string, links_read bigint, pages_ranked bigint"


class StageLog:
    """The finished stages of a run, each with where its result lies.  A stage enters the log after its result is complete."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.folder = spark, f"{work}/stages"

    def read(self) -> DataFrame:
        if not storage.has_data(self.spark, self.folder):
            return self.spark.createDataFrame([], STAGE_SCHEMA)
        return self.spark.read.schema(STAGE_SCHEMA).parquet(self.folder)

    def location(self, stage: str) -> str | None:
        """Where the result of a finished stage lies; a stage that was run twice counts with its first result."""
        return self.read().where(F.col("stage") == stage).agg(F.min("location")).first()[0]

    def add(self, stage: str, location: str, links_read: int | None = None, pages_ranked: int | None = None) -> None:
        row = self.spark.createDataFrame([(stage, location, links_read, pages_ranked)], STAGE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.folder)


def _ingest(spark: SparkSession, catalog: str, work: str, links: CatalogLinkTable | None = None) -> DocumentStore:
    """Work off the crawl stream from where the run's checkpoint stands; returns the store with all its documents."""
    store = DocumentStore(base=T.table_path(catalog, T.DOCUMENT_STORE), updates=f"{work}/document-updates")
    targets = ingest.IngestTargets(store=store, quarantine=f"{work}/quarantine", links=links, batch_log=f"{work}/batches")
    ingest.drain(crawl_stream(spark, T.table_path(catalog, T.CRAWL_RECORDS)), targets, f"{work}/checkpoint")
    return store


def refresh_search_store(spark: SparkSession, catalog: str, work: str | None = None) -> DataFrame:
    """Ingest the crawl stream, rank every stored page over the new links, and return the resulting store.

    The final store is a new table in the run's folder.  The stage log holds the links read and the pages ranked.
    """
    work = work or storage.new_location(spark, "refresh_search_store")
    stages = StageLog(spark, work)
    ranked = stages.location("rank")
    if ranked is None:
        store = _ingest(spark, catalog, work)
        ranked = f"{work}/document-store-{uuid.uuid4().hex}"
        report = ranking.rank_documents_job(spark, store, ranked)
        stages.add("rank", ranked, report.edges_read, report.pages_ranked)
    return DocumentStore(base=ranked).read(spark)


def rank_catalog_links(spark: SparkSession, catalog: str, table: str = "relationship", work: str | None = None) -> DataFrame:
    """Rebuild the link table of that name from the store, append the crawl's links, and rank every linking page from it.

    The crawl's documents go to the store, and the ranks are merged into it.
    Returns each linking page with its rank and its numbers of links and distinct targets.
    """
    work = work or storage.new_location(spark, "rank_catalog_links")
    stages, links = StageLog(spark, work), CatalogLinkTable(table)
    if stages.location("rebuild") is None:
        links.replace(spark, link_ops.current_links(T.document_store(spark, catalog, ["id", "children"])))
        stages.add("rebuild", table)
    store = _ingest(spark, catalog, work, links)
    report = ranking.rank_relationships_job(spark, links.read(spark), store, f"{work}/document-store-{uuid.uuid4().hex}")
    stages.add("rank", report.store.base, report.edges_read, report.pages_ranked)
    counts = link_ops.edge_stats_by_father(links.read(spark))
    return counts.join(report.ranks, counts["father"] == report.ranks["id"]).select(
        "id", "pagerank", "links", F.col("distinct_children").alias("distinct_links"))
