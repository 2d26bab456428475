"""Streaming crawl monitors: hourly record and link counts, and newly found pages.

The hourly monitors keep a streaming aggregate per ``(hour, url)`` in the
state store (no watermark by default, so late records still count in their
own hour) and emit, every micro-batch, only the keys that changed.  Each
batch of changes is written to its own folder; the current value of a key is
its row from the latest batch, and the hourly report rolls those up.  The
state, the emitted batches and the source offsets all live under the
checkpoint, so a restart neither loses nor double counts a record.

New pages come from a streaming aggregate per url as well, which remembers the
batch that first held the url, so each url is emitted once across restarts and
no batch reads what earlier ones wrote.  For a crawl of very many urls, keep the state on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlrank.functions.ids import page_id
from crawlrank.operators.messages import classify_records, decode_messages
from crawlrank.sources import storage

HOUR = "1 hour"


def _versioned_sink(updates: DataFrame, location: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write each micro-batch of changed aggregate rows to ``location/batch=N``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{location}/batch={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _current(spark: SparkSession, location: str, keys: list[str], schema: str) -> DataFrame:
    """Latest emitted row of every key (none when the stream emitted nothing)."""
    if not storage.has_data(spark, location):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    rows = spark.read.parquet(location)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, "_v.*")


def _hour(ts: str) -> F.Column:
    return F.window(ts, HOUR).start


def crawl_rate_updates(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming aggregate per ``(window_start, url)``: records and valid records (url null when invalid)."""
    classified = classify_records(records, keep=["seq", "crawl_ts"])
    if watermark:
        classified = classified.withWatermark("crawl_ts", watermark)
    keyed = classified.select(
        _hour("crawl_ts").alias("window_start"),
        F.when(F.col("reason").isNull(), F.col("url")).alias("url"),
        F.col("reason").isNull().alias("ok"),
    )
    return keyed.groupBy("window_start", "url").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("ok"), F.lit(1))).alias("valid"))


def crawl_rate_report(spark: SparkSession, location: str) -> DataFrame:
    """Per hour: records, valid records and distinct valid urls, from the emitted aggregates."""
    cur = _current(spark, location, ["window_start", "url"],
                   "window_start timestamp_ntz, url string, records bigint, valid bigint")
    return cur.groupBy("window_start").agg(
        F.sum("records").alias("records"), F.sum("valid").alias("valid"),
        F.count("url").alias("distinct_urls"))


def link_activity_updates(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming aggregate per ``(window_start, url, target)`` of valid records.

    Each record adds one row with a null target (carrying one message and its
    number of link elements) and one row per link element.  The distinct
    targets of a url in an hour are then the non-null keys, so no key's state
    grows with the number of times a url was crawled.
    """
    classified = decode_messages(records, keep=["seq", "crawl_ts"])
    if watermark:
        classified = classified.withWatermark("crawl_ts", watermark)
    head = F.array(F.struct(F.lit(None).cast("string").alias("target"), F.lit(1).alias("m"),
                            F.size("urls").alias("l")))
    tail = F.transform("urls", lambda u: F.struct(u.alias("target"), F.lit(0).alias("m"), F.lit(0).alias("l")))
    keyed = classified.select(_hour("crawl_ts").alias("window_start"), "url",
                          F.explode(F.concat(head, tail)).alias("e")).select("window_start", "url", "e.*")
    return keyed.groupBy("window_start", "url", "target").agg(
        F.sum("m").alias("messages"), F.sum("l").alias("links"))


def link_activity_report(spark: SparkSession, location: str) -> DataFrame:
    """Per hour: valid messages, their link elements, and distinct (url, target) pairs."""
    cur = _current(spark, location, ["window_start", "url", "target"],
                   "window_start timestamp_ntz, url string, target string, messages bigint, links bigint")
    return cur.groupBy("window_start").agg(
        F.sum("messages").cast("long").alias("messages"), F.sum("links").cast("long").alias("links"),
        F.count("target").alias("distinct_links"))


def run_monitor(updates: DataFrame, location: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start (or, with ``available_now``, drain) a monitor's stream of changed aggregates."""
    return _versioned_sink(updates, location, checkpoint, available_now)


NEW_PAGES = "url string, id string, first_seq bigint, first_crawl timestamp_ntz"


def new_pages(records: DataFrame) -> DataFrame:
    """Streaming rows ``url, id, first_seq, first_crawl``: the first valid crawl of each url, in the batch that first holds it.

    Of the crawls in that batch the one with the lowest ``seq`` counts.  All rows of
    a batch share one ``current_timestamp``, also when it is run again, so a url is new while its first and last are equal.
    """
    valid = decode_messages(records, keep=["seq", "crawl_ts"], fields=["url"]).withColumn("batch_time", F.current_timestamp())
    seen = valid.groupBy("url").agg(
        F.min("seq").alias("first_seq"), F.min_by("crawl_ts", "seq").alias("first_crawl"),
        F.min("batch_time").alias("first_time"), F.max("batch_time").alias("last_time"))
    return seen.where("first_time = last_time").select("url", page_id("url").alias("id"), "first_seq", "first_crawl")


def run_new_pages(records: DataFrame, location: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Write the first valid crawl of each url to ``location/batch=N``, each url once.

    A batch that is run again after a stop replaces its own folder.
    """
    return _versioned_sink(new_pages(records), location, checkpoint, available_now)
