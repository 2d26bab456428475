"""Search jobs over the document store: the full-text index and answers to queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.functions.ids import page_id
from crawlrank.operators import messages as msg_ops
from crawlrank.operators import related, search, spelling
from crawlrank.sources import storage
from crawlrank.sources import tables as T
from crawlrank.sources.index import SearchIndex


def write_index(index: DataFrame, location: str) -> DataFrame:
    """Write an index so that a word's rows lie together, and read it back.

    Rows are dealt to files by ranges of word and page, which are equal in size even if one word is on every page.
    A search for a word then skips all other files by their smallest and largest word.
    """
    index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.mode("errorifexists").parquet(location)
    return index.sparkSession.read.schema(index.schema).parquet(location)


def search_index(spark: SparkSession, catalog: str) -> DataFrame:
    """Which words does each crawled page hold, and how often in its title and document?  Written as the store's full-text index."""
    pages = T.document_store(spark, catalog, ["id", "url", "title", "document"]).where(F.col("url").isNotNull())
    return write_index(search.search_index(pages), storage.new_location(spark, "search-index"))


def update_index(spark: SparkSession, catalog: str, index: SearchIndex, batch: int) -> DataFrame:
    """Bring an index up to date with the crawl records; returns the entries that changed.

    A repeated run of the same ``batch`` changes nothing and returns the same rows.
    """
    done = index.applied(spark, batch)
    if done is not None:
        return done
    messages = msg_ops.decode_messages(T.crawl_records(spark, catalog, ["seq", "value"]), fields=["url", "title", "document"])
    pages = storage.materialize(msg_ops.latest_messages(messages).select(page_id("url").alias("id"), "title", "document"), "crawled-pages")
    return index.apply(spark, search.index_changes(index.read(spark), pages), batch)


def search_index_update(spark: SparkSession, catalog: str) -> DataFrame:
    """Which entries of the store's full-text index does the crawl change?  Applied to the index, which isn't built anew."""
    base = storage.new_location(spark, "search-index")
    pages = T.document_store(spark, catalog, ["id", "url", "title", "document"]).where(F.col("url").isNotNull())
    write_index(search.search_index(pages), base)
    return update_index(spark, catalog, SearchIndex(base=base, updates=f"{base}-updates"), 1)


def spelling_suggestions(spark: SparkSession, catalog: str, words: list[str] | None = None) -> DataFrame:
    """What may a searcher have meant?  For each word of the texts (default: of the store), a more common word one slip away."""
    known = storage.materialize(search_index(spark, catalog).groupBy("word").agg(F.count(F.lit(1)).alias("pages")), "word-pages")
    checked = known
    if words is not None:
        texts = spark.createDataFrame([(w,) for w in words], "text string")
        asked = texts.select(F.explode(search.text_words("text")).alias("word")).select(F.lower("word").alias("word")).distinct()
        checked = asked.join(known, "word", "left").select("word", F.coalesce("pages", F.lit(0)).alias("pages"))
    return spelling.suggestions(checked, known)


def search_pages(spark: SparkSession, catalog: str, queries: list[str] | None = None, index: str | None = None) -> DataFrame:
    """The ten best-ranked pages that hold all words of each query; by default every word of the index is a query.

    ``index`` names an index written earlier; without it one is built first.
    Texts without words, and those that no page matches, give no rows.
    """
    words = spark.read.parquet(index) if index else search_index(spark, catalog)
    pages = T.document_store(spark, catalog, ["id", "url", "title", "summary", "pagerank"]).where(F.col("url").isNotNull())
    if queries is None:
        return search.best_pages(words.select(F.col("word").alias("query"), "id"), pages)
    asked = spark.createDataFrame([(q,) for q in queries], "text string").distinct()
    asked = asked.select("text", F.array_sort(F.array_distinct(F.transform(search.text_words("text"), F.lower))).alias("words"))
    asked = asked.where(F.size("words") > 0).withColumn("query", F.array_join("words", " "))
    # Texts with the same words are answered once.
    matches = storage.materialize(search.matching_pages(words, asked.select("query", "words").distinct()), "search-matches")
    return search.best_pages(matches, pages).join(F.broadcast(asked.select("query", "text")), "query").select(
        F.col("text").alias("query"), "position", "id", "url", "title", "summary", "pagerank", "matches")


def related_pages(spark: SparkSession, catalog: str) -> DataFrame:
    """The ten pages most often linked together with each crawled page, to show beside a search result."""
    pages = T.document_store(spark, catalog, ["id", "url", "title", "children"]).where(F.col("url").isNotNull())
    shown = pages.select(F.col("id").alias("related_id"), "url", "title")
    return related.related_pages(pages.select("id", "children")).join(shown, "related_id").select(
        "id", "position", "related_id", "url", "title", "shared", "similarity")
