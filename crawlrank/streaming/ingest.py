"""Streaming ingest: crawl records → quarantine, link table and document store.

Each micro-batch is classified once (and persisted while it is written),
then:

1. invalid records are written to the quarantine folder with their reason;
2. with a link table, the links of every valid record (replays and
   superseded crawls included) are appended;
3. the newest valid message per url of the batch becomes a document that
   replaces its row in the store;
4. a one-row summary of the batch is written to the batch log.

Every write is keyed by the batch id: a batch that is run again after a
restart rewrites the same folders (or, for the link table, is skipped), so
nothing is lost or counted twice.  The stream's checkpoint records which
input was consumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlrank.operators.messages import MESSAGE_COLUMNS, classify_records, latest_documents, message_edges
from crawlrank.sources import storage
from crawlrank.sources.store import DocumentStore, LinkTable

# How often a micro-batch starts.
BATCH_INTERVAL = "2 seconds"

# How much of the waiting files a micro-batch takes: enough to occupy every core, as each batch has fixed costs.
BATCH_BYTES = 256 << 20


@dataclass(frozen=True)
class IngestTargets:
    """Where one ingest stream writes."""

    store: DocumentStore
    quarantine: str
    links: LinkTable | None = None
    batch_log: str | None = None
    name: str = "ingest"


def ingest_batch(batch: DataFrame, batch_id: int, targets: IngestTargets) -> None:
    """Write one micro-batch of raw records to every target."""
    spark = batch.sparkSession
    key = f"{targets.name}-{batch_id}"
    classified = classify_records(batch, keep=["seq", "value"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = classified.where(F.col("reason").isNotNull()).select("seq", "value", "reason", "field")
        bad.write.mode("overwrite").parquet(f"{targets.quarantine}/batch={key}")
        valid = classified.where(F.col("reason").isNull()).select("seq", *MESSAGE_COLUMNS)
        appended = None
        if targets.links is not None:
            appended = targets.links.append(spark, message_edges(valid).select("father", "child"), key)
        targets.store.append_batch(spark, latest_documents(valid), key)
        if targets.batch_log is not None:
            summary = classified.agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid"),
                F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("quarantined"),
                F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.size("urls"))), F.lit(0)).cast("long").alias("links"),
                F.count_distinct(F.when(F.col("reason").isNull(), F.col("url"))).alias("documents"),
            ).select(
                F.lit(batch_id).cast("long").alias("batch_id"), "*",
                F.lit(appended).cast("boolean").alias("links_appended"),
                F.current_timestamp().alias("written_at"),
            )
            summary.write.mode("overwrite").parquet(f"{targets.batch_log}/batch={key}")
    finally:
        classified.unpersist()


def start_ingest(
    source: DataFrame,
    targets: IngestTargets,
    checkpoint: str,
    *,
    interval: str | None = BATCH_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Start ingesting a stream of raw records; returns the running query.

    By default a micro-batch starts every two seconds until the query is
    stopped.  ``available_now=True`` drains what is there and stops.
    """
    writer = source.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, targets))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def drain(source: DataFrame, targets: IngestTargets, checkpoint: str) -> None:
    """Ingest everything the source holds now, then stop."""
    query = start_ingest(source, targets, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drain_until_stopped(source: DataFrame, targets: IngestTargets, checkpoint: str, batches: int) -> bool:
    """Ingest the first ``batches`` batches, then fail as a lost job would: the next one has begun and isn't written.

    Returns False when the source held no further batch, so nothing was stopped.
    """
    stopped = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= batches:
            stopped.append(batch_id)
            raise InterruptedError(f"stopped before batch {batch_id}")
        ingest_batch(batch, batch_id, targets)

    query = (source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not stopped:
            raise
    return bool(stopped)


BATCH_LOG_SCHEMA = ("batch_id bigint, records bigint, valid bigint, quarantined bigint, links bigint, "
                    "documents bigint, links_appended boolean, written_at timestamp")


def batch_log(spark: SparkSession, location: str) -> DataFrame:
    """The per-batch summaries an ingest stream wrote (none if it ran no batch)."""
    if not storage.has_data(spark, location):
        return spark.createDataFrame([], BATCH_LOG_SCHEMA)
    return spark.read.parquet(location).drop("batch")
