"""The history of every page: its versions, and the stretch of the crawl in which each was current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlrank.operators.crawl import SEQ_SPAN

CONTENT = ["title", "document", "documentType", "urls"]


def numbered_versions(crawls: DataFrame) -> DataFrame:
    """``crawls(url, seq, digest)`` with the ``version`` each belongs to: a run of equal digests in ``seq`` order, from 1.

    A much-crawled url is cut into ranges of ``seq``.  Versions are numbered within each range, and the
    ranges are then put together by their first and last digests, so no window holds more than one range of a url.
    """
    order = Window.partitionBy("url", "span").orderBy("seq", "digest")
    before = F.lag("digest").over(order)
    cut = crawls.withColumn("span", F.floor(F.col("seq") / F.lit(SEQ_SPAN)))
    marked = cut.withColumn("changed", (before.isNotNull() & (before != F.col("digest"))).cast("long"))
    inside = marked.withColumn("changes", F.sum("changed").over(order))
    place = F.struct("seq", "digest")
    spans = marked.groupBy("url", "span").agg(
        F.sum("changed").alias("changes"), F.min_by("digest", place).alias("first"), F.max_by("digest", place).alias("last"))
    by_span = Window.partitionBy("url").orderBy("span")
    starts = spans.withColumn("new", (~F.col("first").eqNullSafe(F.lag("last").over(by_span))).cast("long"))
    total = F.sum(F.col("new") + F.col("changes")).over(by_span)
    starts = starts.select("url", "span", (total - F.col("changes")).alias("start"))
    return inside.join(starts, ["url", "span"]).select("url", "seq", "digest", (F.col("start") + F.col("changes")).alias("version"))


def page_history(messages: DataFrame) -> DataFrame:
    """One row per version of each url: its content, first, last and next ``seq``, and number of crawls.

    ``messages`` has ``seq`` (unique), ``url``, title, document, documentType and urls, and is read twice.  Versions are found on
    digests; the contents are then joined by the first ``seq`` of each version, which spreads a url with many versions over all tasks.
    """
    # JSON keeps the borders between fields and between links.
    digest = F.sha2(F.to_json(F.struct(*CONTENT)), 256).alias("digest")
    versions = numbered_versions(messages.select("url", "seq", digest)).groupBy("url", "version").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("crawls"))
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("first_seq").alias("next_seq"))
    dated = versions.join(following, ["url", "version"], "left").drop("url")
    return messages.join(dated, messages["seq"] == dated["first_seq"]).select(
        "url", "version", *CONTENT, "first_seq", "last_seq", "next_seq", "crawls")


def pages_at(history: DataFrame, seq: int) -> DataFrame:
    """The versions that were current once the record ``seq`` had been crawled, one per url seen by then."""
    return history.where((F.col("first_seq") <= seq) & (F.col("next_seq").isNull() | (F.col("next_seq") > seq)))
