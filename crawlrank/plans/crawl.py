"""Jobs over the raw crawl record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlrank.functions.ids import page_id
from crawlrank.operators import crawl as crawl_ops
from crawlrank.operators import history
from crawlrank.operators import messages as msg_ops
from crawlrank.sources import storage
from crawlrank.sources import tables as T


def _records(spark: SparkSession, catalog: str, columns: list[str] | None = None) -> DataFrame:
    return T.crawl_records(spark, catalog, columns)


def _messages(spark: SparkSession, catalog: str, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["seq"]
    return msg_ops.decode_messages(_records(spark, catalog, [*keep, "value"]), keep=keep)


def _winners(spark: SparkSession, catalog: str) -> DataFrame:
    return msg_ops.latest_messages(_messages(spark, catalog)).drop("crawls")


def decode_messages(spark: SparkSession, catalog: str) -> DataFrame:
    """Typed five-field crawl messages of every valid record, keyed by ``seq``."""
    return _messages(spark, catalog)


def summaries(spark: SparkSession, catalog: str) -> DataFrame:
    """The search-result snippet of every valid message."""
    return msg_ops.summaries(_messages(spark, catalog))


def build_documents(spark: SparkSession, catalog: str) -> DataFrame:
    """The unranked eight-field document of every valid message (no deduplication)."""
    return msg_ops.build_documents(_messages(spark, catalog))


def message_edges(spark: SparkSession, catalog: str) -> DataFrame:
    """One link row per element of every valid message's link list."""
    return msg_ops.message_edges(_messages(spark, catalog))


def document_ids(spark: SparkSession, catalog: str) -> DataFrame:
    """``seq, url, id`` of every valid message."""
    return msg_ops.document_ids(_messages(spark, catalog))


def child_ids(spark: SparkSession, catalog: str) -> DataFrame:
    """``seq, id, children`` of every valid message."""
    return msg_ops.message_child_ids(_messages(spark, catalog))


def quarantine_crawl_records(spark: SparkSession, catalog: str) -> DataFrame:
    """Every invalid record with its fault, written to a quarantine table and read back."""
    bad = msg_ops.quarantine_records(_records(spark, catalog, ["seq", "value"]))
    location = storage.new_location(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def current_crawl_messages(spark: SparkSession, catalog: str) -> DataFrame:
    """The winning (highest-seq) valid message of every url, with its number of crawls."""
    latest = msg_ops.latest_messages(_messages(spark, catalog))
    return latest.select("url", page_id("url").alias("id"), "seq", "title", "document", "documentType", "urls",
                         "crawls")


def replayed_records(spark: SparkSession, catalog: str) -> DataFrame:
    """Records whose payload bytes repeat an earlier record's."""
    return crawl_ops.replayed_records(_records(spark, catalog, ["seq", "value"]))


def crawl_quality_report(spark: SparkSession, catalog: str) -> DataFrame:
    """Records per stream and shard by validity outcome, and valid replays."""
    records = _records(spark, catalog, ["seq", "stream_name", "shard", "value"])
    classified = msg_ops.classify_records(records, keep=["seq", "stream_name", "shard"])
    replays = crawl_ops.replayed_records(_records(spark, catalog, ["seq", "value"]))
    return crawl_ops.crawl_quality_report(classified, replays)


def url_index(spark: SparkSession, catalog: str) -> DataFrame:
    """Every url seen in the crawl, crawled or only linked, with its id."""
    return crawl_ops.url_index(_messages(spark, catalog))


def crawl_frontier(spark: SparkSession, catalog: str) -> DataFrame:
    """Linked urls never crawled nor stored, with how widely they are linked."""
    store = T.document_store(spark, catalog, ["id", "url"])
    return crawl_ops.crawl_frontier(_messages(spark, catalog), store)


def recrawl_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Per url: fetches, distinct versions and content changes in crawl order."""
    return crawl_ops.recrawl_counts(_messages(spark, catalog, keep=["seq", "crawl_ts"]))


def duplicate_content(spark: SparkSession, catalog: str) -> DataFrame:
    """Groups of urls whose current documents are byte-identical."""
    return crawl_ops.duplicate_content(_winners(spark, catalog))


def url_variants(spark: SparkSession, catalog: str) -> DataFrame:
    """Urls that differ only by fragment, trailing slash or scheme/host case."""
    return crawl_ops.url_variants(_messages(spark, catalog))


def link_churn(spark: SparkSession, catalog: str) -> DataFrame:
    """Links added and removed between the two latest crawls of each re-crawled url."""
    return crawl_ops.link_churn(_messages(spark, catalog))


def page_history(spark: SparkSession, catalog: str) -> DataFrame:
    """Every version of every page with the stretch of the crawl it was current in, written as an archive."""
    return storage.materialize(history.page_history(_messages(spark, catalog)), "page-history")


def crawl_lag_by_shard(spark: SparkSession, catalog: str) -> DataFrame:
    """Per shard and hour: records, records that arrived late in seq order, and the largest lag."""
    return crawl_ops.crawl_lag_by_shard(_records(spark, catalog, ["shard", "seq", "crawl_ts"]))


CRAWL_LAG_BY_SHARD_SQL = """
WITH r AS (SELECT shard, seq, crawl_ts,
                  max(crawl_ts) OVER (PARTITION BY shard ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM crawl_records)
SELECT shard, date_trunc('hour', crawl_ts) AS hour, count(*) AS records,
       count(*) FILTER (WHERE crawl_ts < seen) AS late,
       coalesce(max(epoch_us(seen) - epoch_us(crawl_ts)) FILTER (WHERE crawl_ts < seen) / 1000000.0, 0.0)
         AS max_lag_seconds
FROM r GROUP BY shard, date_trunc('hour', crawl_ts)
"""
