"""Spelling suggestions: the most common word that is one typing slip away.

A slip inserts, deletes or replaces one character, or swaps two neighbours.  Words are never compared in
pairs.  Each known word is filed under what can lead to it, only the most common word of a key is kept, and a
checked word looks up its own keys:

* ``=word``: reached by deleting a character or by swapping two;
* ``-rest``, the word without one character: reached by inserting it;
* ``place rest``: reached by replacing the character at that place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer keys are shuffled as digests, so that a very long word doesn't send the square of its length.
LONGEST_KEY = 40


def _key(kind: str | Column, text: Column | str) -> Column:
    short = F.when(F.length(text) <= LONGEST_KEY, F.col(text) if isinstance(text, str) else text)
    return F.concat(F.lit(kind) if isinstance(kind, str) else kind, F.coalesce(short, F.concat(F.lit("#"), F.sha2(text, 256))))


def _per_character(words: DataFrame) -> DataFrame:
    """``word``, ``pages``, ``place``, the ``rest`` without the character there, and the word with it and the next ``swapped``."""
    places = words.select("word", "pages", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place"))
    place, one = F.col("place"), F.lit(1)
    before = F.substr("word", one, place - 1)
    swapped = F.concat(before, F.substr("word", place + 1, one), F.substr("word", place, one), F.substr("word", place + 2))
    return places.select("word", "pages", "place", F.concat(before, F.substr("word", place + 1)).alias("rest"),
                         F.when(place < F.length("word"), swapped).alias("swapped"))


def _replaced() -> Column:
    return _key(F.concat(F.col("place").cast("string"), F.lit(" ")), "rest")


def suggestions(checked: DataFrame, known: DataFrame) -> DataFrame:
    """``word, pages, suggestion, suggestion_pages`` for each checked word one slip from a word on more pages.

    Both inputs have distinct, non-empty ``word`` and ``pages``, the number of pages that hold it.  Of several known words
    the one on most pages is suggested, then the lowest by code point.
    """
    whole = known.select("word", "pages", _key("=", "word").alias("key"))
    parts = _per_character(known).select("word", "pages", F.explode(F.array(_key("-", "rest"), _replaced())).alias("key"))
    best = whole.unionByName(parts).groupBy("key").agg(F.min(F.struct((-F.col("pages")).alias("less"), F.col("word").alias("suggestion"))).alias("best"))
    asked = checked.select("word", "pages", _key("-", "word").alias("key")).unionByName(_per_character(checked).select(
        "word", "pages", F.explode(F.array(_key("=", "rest"), _replaced(), _key("=", "swapped"))).alias("key")))
    # A key that leads back to the word itself is dropped here too: no other word of that key is on more pages.
    found = asked.join(best, "key").where(-F.col("best.less") > F.col("pages"))
    return found.groupBy("word", "pages").agg(F.min("best").alias("best")).select(
        "word", "pages", "best.suggestion", (-F.col("best.less")).alias("suggestion_pages"))
