"""Full-text search: which pages hold a word, and the best pages that hold all words of a query.

A word is a longest run of letters, combining marks and digits, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_WORD = r"[\p{L}\p{M}\p{N}]+"


def text_words(text: Column | str) -> Column:
    """The words of a text in order, as written; a null text has none."""
    found = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def without_tags(document: Column | str) -> Column:
    """The document with a blank for each tag, from a '<' to the next '>'; a '<' that no '>' follows stays.

    What follows the last '>' is set apart first: there every '<' would be searched to the end for nothing.
    """
    document = F.col(document) if isinstance(document, str) else document
    rest = F.substring_index(document, ">", -1)
    tagged = F.substr(document, F.lit(1), F.length(document) - F.length(rest))
    return F.concat(F.regexp_replace(tagged, "<[^>]*+>", " "), rest)


def search_index(pages: DataFrame) -> DataFrame:
    """``word, id, title_hits, document_hits``: one row per word and page that holds it.

    ``pages`` has ``id``, ``title`` and ``document``.  Hits are added up within tasks
    before the shuffle, and its key is word and page together, so a word on every page fills no single task.
    """
    title = text_words("title")
    words = pages.select("id", F.size(title).alias("titled"), F.concat(title, text_words(without_tags("document"))).alias("words"))
    each = words.select("id", "titled", F.posexplode("words").alias("place", "word"))
    in_title = F.col("place") < F.col("titled")
    return each.groupBy(F.lower("word").alias("word"), "id").agg(
        F.count_if(in_title).alias("title_hits"), F.count_if(~in_title).alias("document_hits"))


def index_changes(index: DataFrame, pages: DataFrame) -> DataFrame:
    """``word, id, change, title_hits, document_hits``: what differs in ``index`` once ``pages`` are as given.

    ``pages`` has ``id`` (unique), ``title`` and ``document`` and is read twice.  Only their own
    entries are compared.  ``change`` is added, removed (with no hits) or changed.
    """
    old = index.join(pages.select("id"), "id", "left_semi").select("word", "id", F.struct("title_hits", "document_hits").alias("old"))
    new = search_index(pages).select("word", "id", F.struct("title_hits", "document_hits").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, ["word", "id"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "word", "id", change.alias("change"), *[F.coalesce(f"new.{c}", F.lit(0)).alias(c) for c in ("title_hits", "document_hits")])


def matching_pages(index: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, id`` for every page that holds all words of a query.

    ``queries`` has ``query`` and ``words`` (distinct, at least one) and is broadcast, so it must be small.
    The posting list of a query's rarest word gives the candidates, and
    only these are looked up under the other words: a common word's list is read, but not sent along with each query.
    """
    each = F.broadcast(queries.select(F.explode("words").alias("word")).distinct())
    lists = index.select("word", "id").join(each, "word")
    sizes = lists.groupBy("word").agg(F.count(F.lit(1)).alias("pages"))
    sized = queries.select("query", F.explode("words").alias("word")).join(sizes, "word", "left")
    rarest = sized.groupBy("query").agg(F.min(F.struct(F.coalesce("pages", F.lit(0)).alias("pages"), "word"))["word"].alias("word"))
    starts = queries.join(rarest, "query").select("query", "word", F.array_remove("words", F.col("word")).alias("others"))
    candidates = lists.join(F.broadcast(starts), "word").select("query", "id", "others")
    looked_up = candidates.where(F.size("others") > 0).select("query", "id", F.size("others").alias("needed"), F.explode("others").alias("word"))
    held = looked_up.join(lists, ["word", "id"]).groupBy("query", "id", "needed").agg(F.count(F.lit(1)).alias("held"))
    return candidates.where(F.size("others") == 0).select("query", "id").unionByName(
        held.where("held = needed").select("query", "id"))


def best_pages(matches: DataFrame, pages: DataFrame, limit: int = 10) -> DataFrame:
    """``query, position, id, url, title, summary, pagerank, matches``: the highest-ranked matching pages of each query.

    ``matches`` has ``query`` and ``id``.  Pages come by ``pagerank`` (null and NaN count as 0), then by id;
    ``matches`` counts all pages of the query.  Each task keeps its own first pages of a query before the shuffle.
    """
    rank = F.coalesce(F.nanvl("pagerank", F.lit(0.0)), F.lit(0.0))
    ranked = matches.join(pages.select("id", rank.alias("rank")), "id")
    order = Window.partitionBy("query").orderBy(F.desc("rank"), "id")
    first = ranked.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit).select("query", "position", "id")
    counts = matches.groupBy("query").agg(F.count(F.lit(1)).alias("matches"))
    return first.join(counts, "query").join(pages.select("id", "url", "title", "summary", "pagerank"), "id").select(
        "query", F.col("position").cast("int").alias("position"), "id", "url", "title", "summary", "pagerank", "matches")
