"""Streaming jobs over the crawl record table: ingest, stream reads and monitors.

Each job runs its stream until the table is drained (``availableNow``) with
a checkpoint, then returns what the stream wrote, read back as a batch
DataFrame.  ``work`` names the folder for the checkpoint and the output: a job
that is run again on the same folder goes on where it stopped.  By default
each call starts afresh in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators.documents import compare_stores
from crawlrank.schemas import RAW_RECORD
from crawlrank.sources import storage
from crawlrank.sources import tables as T
from crawlrank.sources.store import DocumentStore, LinkTable
from crawlrank.streaming import backlog, ingest, monitors
from crawlrank.streaming.source import crawl_stream
from crawlrank.streaming.source import read_crawl_streams as union_streams


def _source(catalog: str) -> str:
    return T.table_path(catalog, T.CRAWL_RECORDS)


def _targets(spark: SparkSession, catalog: str, work: str, with_links: bool) -> ingest.IngestTargets:
    store = DocumentStore(base=T.table_path(catalog, T.DOCUMENT_STORE), updates=f"{work}/document-updates")
    links = LinkTable(base=T.table_path(catalog, T.RELATIONSHIPS), appended=f"{work}/relationships") \
        if with_links else None
    return ingest.IngestTargets(store=store, quarantine=f"{work}/quarantine", links=links,
                                batch_log=f"{work}/batches", name="ingest")


def ingest_documents(spark: SparkSession, catalog: str, work: str | None = None) -> DataFrame:
    """Drain the crawl stream into the document store; returns the resulting store."""
    work = work or storage.new_location(spark, "ingest_documents")
    targets = _targets(spark, catalog, work, with_links=False)
    ingest.drain(crawl_stream(spark, _source(catalog)), targets, f"{work}/checkpoint")
    return targets.store.read(spark)


def ingest_with_relationships(spark: SparkSession, catalog: str, work: str | None = None) -> DataFrame:
    """Drain the crawl stream, appending links before replacing documents; returns the link table."""
    work = work or storage.new_location(spark, "ingest_with_relationships")
    targets = _targets(spark, catalog, work, with_links=True)
    ingest.drain(crawl_stream(spark, _source(catalog)), targets, f"{work}/checkpoint")
    return targets.links.read(spark)


def store_compaction(spark: SparkSession, catalog: str) -> DataFrame:
    """Fold the documents that ingest added in two batches into a new base version of the store; returns its rows."""
    work = storage.new_location(spark, "store_compaction")
    targets = _targets(spark, catalog, work, with_links=False)
    records = T.crawl_records(spark, catalog)
    half = F.pmod(F.coalesce("seq", F.lit(0)), F.lit(2))
    for batch in (0, 1):
        ingest.ingest_batch(records.where(half == batch), batch, targets)
    return targets.store.compact(spark, f"{work}/document-store").read(spark)


def ingest_backlog(spark: SparkSession, catalog: str, max_records: int | None = None, work: str | None = None) -> DataFrame:
    """Work off the crawl in batches of at most ``max_records`` records, folding the store meanwhile; returns one row per batch."""
    work = work or storage.new_location(spark, "ingest_backlog")
    store = DocumentStore(base=T.table_path(catalog, T.DOCUMENT_STORE))
    return backlog.work_off(T.crawl_records(spark, catalog), store, work, max_records=max_records)


def ingest_restart_check(spark: SparkSession, catalog: str) -> DataFrame:
    """Does ingest survive a stop?  Per id, the store of a stopped and resumed run against that of an unbroken run."""
    work = storage.new_location(spark, "ingest_restart_check")
    source = _source(catalog)
    files = len(spark.read.parquet(source).inputFiles())
    if files < 2:  # a single file can't be stopped in the middle
        source, files = f"{work}/records", 4
        T.crawl_records(spark, catalog).repartition(files).write.parquet(source)

    def stream() -> DataFrame:
        return crawl_stream(spark, source, max_files_per_trigger=-(-files // 4))

    resumed = _targets(spark, catalog, f"{work}/resumed", with_links=False)
    ingest.drain_until_stopped(stream(), resumed, f"{work}/resumed/checkpoint", batches=1)
    ingest.drain(stream(), resumed, f"{work}/resumed/checkpoint")
    unbroken = _targets(spark, catalog, f"{work}/uninterrupted", with_links=False)
    ingest.drain(stream(), unbroken, f"{work}/uninterrupted/checkpoint")
    return compare_stores(resumed.store.read(spark), unbroken.store.read(spark)).select(
        "id", F.col("first_md5").alias("resumed_md5"), F.col("second_md5").alias("uninterrupted_md5"), "differs")


def stream_batches(spark: SparkSession, catalog: str, interval: str = ingest.BATCH_INTERVAL,
                   batch_bytes: int = ingest.BATCH_BYTES) -> DataFrame:
    """Run ingest as a two-second micro-batch loop until the table is consumed, then stop.

    A micro-batch takes the files that have arrived, up to ``batch_bytes`` of them.
    Returns the batch log: one row per micro-batch with its record, valid,
    quarantined, link and document counts.
    """
    work = storage.new_location(spark, "stream_batches")
    targets = _targets(spark, catalog, work, with_links=True)
    query = ingest.start_ingest(crawl_stream(spark, _source(catalog), max_bytes_per_trigger=batch_bytes), targets,
                                f"{work}/checkpoint", interval=interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return ingest.batch_log(spark, targets.batch_log)


def read_crawl_streams(spark: SparkSession, catalog: str, start_seq: int | None = None) -> DataFrame:
    """The union of every crawl stream from a start position, drained to a table and read back."""
    work = storage.new_location(spark, "crawl_streams")
    stream = union_streams(spark, _source(catalog), start_seq=start_seq)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint") \
        .trigger(availableNow=True).start(f"{work}/records")
    query.awaitTermination()
    return spark.read.schema(RAW_RECORD).parquet(f"{work}/records")


def stream_source(spark: SparkSession, catalog: str) -> DataFrame:
    """The raw crawl records as the stream source delivers them, drained to a table and read back."""
    work = storage.new_location(spark, "crawl_source")
    query = crawl_stream(spark, _source(catalog)).writeStream.format("parquet") \
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start(f"{work}/records")
    query.awaitTermination()
    return spark.read.schema(RAW_RECORD).parquet(f"{work}/records")


def crawl_rate_by_hour(spark: SparkSession, catalog: str, work: str | None = None) -> DataFrame:
    """Per hour of crawl time: records, valid records and distinct valid urls, from a stream."""
    work = work or storage.new_location(spark, "crawl_rate_by_hour")
    updates = monitors.crawl_rate_updates(crawl_stream(spark, _source(catalog)))
    monitors.run_monitor(updates, f"{work}/updates", f"{work}/checkpoint").awaitTermination()
    return monitors.crawl_rate_report(spark, f"{work}/updates")


def hourly_link_activity(spark: SparkSession, catalog: str, work: str | None = None) -> DataFrame:
    """Per hour of crawl time: valid messages, links and distinct page-to-page links, from a stream."""
    work = work or storage.new_location(spark, "hourly_link_activity")
    updates = monitors.link_activity_updates(crawl_stream(spark, _source(catalog)))
    monitors.run_monitor(updates, f"{work}/updates", f"{work}/checkpoint").awaitTermination()
    return monitors.link_activity_report(spark, f"{work}/updates")


def stream_new_pages(spark: SparkSession, catalog: str, work: str | None = None) -> DataFrame:
    """The first valid crawl of every url, each emitted once by a stream."""
    work = work or storage.new_location(spark, "stream_new_pages")
    monitors.run_new_pages(crawl_stream(spark, _source(catalog)), f"{work}/pages", f"{work}/checkpoint") \
        .awaitTermination()
    return spark.read.schema(monitors.NEW_PAGES).parquet(f"{work}/pages").select("url", "id", "first_seq", "first_crawl")
