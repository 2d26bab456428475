"""Analytics over the crawl record table: replays, re-crawls, duplicates, frontier.

The crawl holds one very hot URL (a home page re-crawled in a large share
of all records).  Nothing here gathers all records of one URL into a single
task: per-URL totals are grouped aggregates that combine on the map side,
per-URL "latest two" picks use a window with a row limit that Spark applies
before the shuffle, and the ordered change count splits each URL's history
into ranges of ``seq`` and stitches the ranges together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlrank.functions.ids import page_id
from crawlrank.functions.urls import normal_url
from crawlrank.sources.storage import materialize

# Width of the seq ranges an ordered per-URL scan is split into.
SEQ_SPAN = 1 << 20


def payload_digest(value: F.Column) -> F.Column:
    """A 256-bit digest of a payload's bytes, used as its grouping key."""
    return F.sha2(value, 256)


def replayed_records(records: DataFrame) -> DataFrame:
    """Records whose payload bytes equal an earlier record's: ``seq, first_seq, copies``.

    Payloads are grouped by digest (with the byte length), so the shuffle
    carries 40 bytes per record instead of the payload.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        "seq", payload_digest(F.col("value")).alias("digest"), F.length("value").alias("bytes"))
    groups = keyed.groupBy("digest", "bytes").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
    repeated = groups.where(F.col("copies") > 1)
    joined = keyed.join(repeated, ["digest", "bytes"])
    return joined.where(F.col("seq") > F.col("first_seq")).select("seq", "first_seq", "copies")


def crawl_quality_report(classified: DataFrame, replays: DataFrame) -> DataFrame:
    """Records per ``(stream_name, shard)`` by outcome, and valid records that are replays.

    ``classified`` is the output of ``classify_records`` keeping ``seq``,
    ``stream_name`` and ``shard``; ``replays`` is ``replayed_records``.
    """
    flagged = classified.join(replays.select("seq", F.lit(True).alias("_replay")), "seq", "left")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    reason = F.col("reason")
    return flagged.groupBy("stream_name", "shard").agg(
        F.count(F.lit(1)).alias("records"),
        n(reason.isNull()).alias("valid"),
        n(reason == "null_value").alias("null_value"),
        n(reason == "unreadable").alias("unreadable"),
        n(reason == "not_object").alias("not_object"),
        n(reason == "bad_field").alias("bad_field"),
        n(reason.isNull() & F.col("_replay").isNotNull()).alias("replayed"),
    )


def recrawl_counts(messages: DataFrame) -> DataFrame:
    """Per url: crawls, distinct document versions, content changes in seq order, first/last seq and time.

    ``messages`` needs ``url, seq, crawl_ts, document``.  Documents are
    compared by a 256-bit digest with their length.
    """
    # The slim rows feed two aggregations; writing them once keeps the payload
    # parse to one per record.
    slim = materialize(messages.select(
        "url", "seq", "crawl_ts",
        F.concat(F.sha2(F.encode("document", "UTF-8"), 256), F.lit(":"), F.length("document")).alias("h"),
    ), "recrawl-counts")
    totals = slim.groupBy("url").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.count_distinct("h").alias("versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("crawl_ts").alias("first_crawl"),
        F.max("crawl_ts").alias("last_crawl"),
    )
    changes = ordered_changes(slim)
    joined = totals.join(changes, "url", "left")
    return joined.select(
        "url", "crawls", "versions", F.coalesce("changes", F.lit(0).cast("long")).alias("changes"),
        "first_seq", "last_seq", "first_crawl", "last_crawl",
    )


def ordered_changes(slim: DataFrame) -> DataFrame:
    """Per url, the number of neighbours in seq order whose ``h`` differs.

    Each url's rows are cut into seq ranges of ``SEQ_SPAN``; within a range a
    window compares each row with the previous one, and the ranges' first and
    last values are then compared across range borders.  A window never holds
    more than one range of one url.
    """
    ranged = slim.withColumn("span", F.floor(F.col("seq") / F.lit(SEQ_SPAN)))
    w = Window.partitionBy("url", "span").orderBy("seq")
    inner = ranged.select(
        "url", "span", "seq", "h",
        (F.lag("h").over(w).isNotNull() & (F.lag("h").over(w) != F.col("h"))).cast("long").alias("c"),
    )
    spans = inner.groupBy("url", "span").agg(
        F.sum("c").alias("inner"),
        F.min_by("h", "seq").alias("first_h"),
        F.max_by("h", "seq").alias("last_h"),
    )
    ws = Window.partitionBy("url").orderBy("span")
    prev_last = F.lag("last_h").over(ws)
    border = (prev_last.isNotNull() & (prev_last != F.col("first_h"))).cast("long")
    return spans.select("url", (F.col("inner") + border).alias("c")).groupBy("url").agg(
        F.sum("c").alias("changes"))


def link_churn(messages: DataFrame) -> DataFrame:
    """For urls crawled at least twice: links added and removed between the two latest crawls.

    The two latest records per url come from a ``row_number() <= 2`` window,
    which Spark evaluates per task before the shuffle (a window group limit),
    so a hot url ships two rows per task.
    """
    w = Window.partitionBy("url").orderBy(F.desc("seq"))
    top2 = messages.select("url", "seq", "urls").withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    # The window output is already partitioned by url, so this pivot of at most
    # two rows per url needs no further shuffle.
    links = F.array_distinct("urls")
    both = top2.groupBy("url").agg(
        F.max(F.when(F.col("rn") == 1, F.col("seq"))).alias("latest_seq"),
        F.max(F.when(F.col("rn") == 2, F.col("seq"))).alias("previous_seq"),
        F.first(F.when(F.col("rn") == 1, links), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("rn") == 2, links), ignorenulls=True).alias("b"),
    ).where(F.col("previous_seq").isNotNull())
    return both.select(
        "url", "latest_seq", "previous_seq",
        F.sort_array(F.array_except("a", "b")).alias("added"),
        F.sort_array(F.array_except("b", "a")).alias("removed"),
        F.size(F.array_intersect("a", "b")).cast("long").alias("unchanged"),
    )


def duplicate_content(winners: DataFrame) -> DataFrame:
    """Groups of two or more urls whose current documents are byte-identical (empty ones ignored)."""
    docs = winners.where(F.length("document") > 0).select(
        "url",
        F.md5(F.encode("document", "UTF-8")).alias("content_id"),
        F.sha2(F.encode("document", "UTF-8"), 256).alias("_sha"),
        F.length("document").cast("int").alias("chars"),
    )
    groups = docs.groupBy("content_id", "_sha", "chars").agg(
        F.count(F.lit(1)).alias("pages"), F.sort_array(F.collect_list("url")).alias("urls"))
    return groups.where(F.col("pages") >= 2).select("content_id", "pages", "urls", "chars")


def strings_seen(messages: DataFrame) -> DataFrame:
    """One row per url and per link element of each message, in a single pass over the messages.

    Columns: ``s`` (the string), ``ref`` (the listing url, null on the url's
    own row) and ``is_url`` (1 on the url's own row, else 0).  Deriving all
    strings from one explode keeps the payload parse to one per record.
    """
    own = F.array(F.struct(F.col("url").alias("s"), F.lit(None).cast("string").alias("ref"),
                           F.lit(1).alias("is_url")))
    listed = F.transform("urls", lambda u: F.struct(u.alias("s"), F.col("url").alias("ref"),
                                                     F.lit(0).alias("is_url")))
    return messages.select(F.explode(F.concat(own, listed)).alias("e")).select("e.*")


def _per_string(messages: DataFrame) -> DataFrame:
    """Per string: crawled flag (url of some message), distinct referrers and mentions as a link."""
    per_ref = strings_seen(messages).groupBy("s", "ref").agg(
        F.max("is_url").alias("is_url"), F.count(F.lit(1)).alias("n"))
    return per_ref.groupBy("s").agg(
        (F.max("is_url") == F.lit(1)).alias("crawled"),
        F.count("ref").alias("referrers"),
        F.coalesce(F.sum(F.when(F.col("ref").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("mentions"),
    )


def url_index(messages: DataFrame) -> DataFrame:
    """Every url or link target seen: its id, whether it was crawled, and its distinct referrers."""
    per = _per_string(messages)
    return per.select(F.col("s").alias("url"), page_id("s").alias("id"), "crawled", "referrers")


def crawl_frontier(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Link targets never crawled and not stored as a crawled page, with referrers and mentions."""
    uncrawled = _per_string(messages).where(~F.col("crawled")).withColumn("id", page_id("s"))
    stored = store.where(F.col("url").isNotNull()).select("id")
    return uncrawled.join(stored, "id", "left_anti").select(
        F.col("s").alias("url"), "id", "referrers", "mentions")


def url_variants(messages: DataFrame) -> DataFrame:
    """Normal forms reached by two or more distinct urls or link targets."""
    distinct = strings_seen(messages).groupBy("s").agg(F.max("is_url").alias("is_url"))
    normed = distinct.select("s", "is_url", normal_url(F.col("s")).alias("normal_url"))
    groups = normed.groupBy("normal_url").agg(
        F.sort_array(F.collect_list(F.struct("s", page_id("s").alias("id")))).alias("_v"),
        F.sum("is_url").cast("long").alias("crawled"),
    )
    return groups.where(F.size("_v") >= 2).select(
        "normal_url",
        F.transform("_v", lambda x: x["s"]).alias("variants"),
        F.transform("_v", lambda x: x["id"]).alias("ids"),
        "crawled",
    )


def crawl_lag_by_shard(records: DataFrame) -> DataFrame:
    """Per shard and hour of crawl time: records, late records and the largest lag in seconds.

    A record is late when its ``crawl_ts`` is earlier than that of some record
    of the same shard with a lower ``seq``.  The running maximum of
    ``crawl_ts`` in seq order is found without putting a shard in one task:
    each shard's records are cut into seq ranges, the maximum of all earlier
    ranges comes from a window over one row per range, and the maximum inside
    a range from a window over that range alone.
    """
    rows = records.select("shard", "seq", "crawl_ts").withColumn(
        "span", F.floor(F.col("seq") / F.lit(SEQ_SPAN)))
    spans = rows.groupBy("shard", "span").agg(F.max("crawl_ts").alias("span_max"))
    earlier = Window.partitionBy("shard").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("shard", "span", F.max("span_max").over(earlier).alias("before_span"))
    inside = Window.partitionBy("shard", "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.join(before, ["shard", "span"]).select(
        "shard", "crawl_ts",
        F.greatest(F.col("before_span"), F.max("crawl_ts").over(inside)).alias("seen"),
    )
    lag = F.when(F.col("crawl_ts") < F.col("seen"), F.timestamp_diff("MICROSECOND", "crawl_ts", "seen"))
    return running.groupBy("shard", F.window("crawl_ts", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(lag).alias("late"),
        F.coalesce(F.max(lag) / F.lit(1_000_000.0), F.lit(0.0)).alias("max_lag_seconds"),
    )
