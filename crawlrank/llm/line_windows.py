"""Removing line passages that already stand elsewhere in the corpus.

Every three consecutive lines form a window, so windows overlap.  A window
whose lines occur again later, in the same or another document, is a copy:
the earliest occurrence stays, and the lines of later ones go.  Overlapping
copied windows merge into one removed run, so a long passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.llm.text import free_name, hashed, let
from crawlrank.sources.storage import materialize

#: Lines per window.
LINES = 3

#: A run of copied lines with fewer characters (closing brackets, short headings) is no passage.
LEAST_CHARS = 30


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _bare(line: Column) -> Column:
    """The line without the white space around it (blank, tab, vertical tab, form feed, carriage return)."""
    return F.trim(line, F.lit(" \t\x0B\x0C\r"))


def _windows(text: Column, size: int) -> Column:
    """Start and 128-bit digest of each window of ``size`` lines; white space around lines doesn't count."""
    def of(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= size, F.sequence(F.lit(0), F.size(lines) - size)).otherwise(F.array())
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.unhex(F.md5(F.array_join(F.slice(lines, i + 1, size), "\n"))).alias("digest")))
    return let(F.transform(_lines(text), _bare), of)


def copied_windows(docs: DataFrame, size: int = LINES) -> DataFrame:
    """Starts of the windows that repeat an earlier one, as a sorted array per document.

    Returns ``doc_id``, ``text_key`` (a digest of the text, which tells apart
    rows with the same id) and ``starts``.  "Earlier" means a lower ``doc_id``
    (null first), then the lower digest, then the lower line.
    """
    windows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                          F.inline(_windows(F.col("text"), size)))
    windows = materialize(windows, "line-windows")
    place = F.struct("doc_id", "text_key", "start")
    repeated = (windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                .where("n > 1").select("digest", "first"))
    return (windows.join(repeated, "digest").where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("start")).alias("starts")))


def drop_copied_lines(docs: DataFrame, size: int = LINES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without runs of copied lines of ``least_chars`` characters or more, plus ``removed``: these runs.

    ``removed`` holds structs of ``first_line`` and ``end_line`` (exclusive,
    lines counted from 0 in the original text); it is empty where nothing was
    removed.  All rows stay, also those left without text, and a null text
    stays null.  Each distinct line survives at least once in the corpus.
    Rows that repeat both id and text are one document and keep the same
    lines.  Texts of fewer lines than a window are left alone.
    """
    copies = materialize(copied_windows(docs.select("doc_id", "text"), size), "copied-windows")
    doc_id, key, starts, removed = (free_name(docs, x) for x in ("copy_of", "text_key", "starts", "removed"))
    copies = copies.toDF(doc_id, key, starts)
    on = docs["doc_id"].eqNullSafe(copies[doc_id]) & (F.xxhash64(docs["text"]) == copies[key])

    def passages(lines: Column) -> Column:
        def chars(run: Column) -> Column:
            return F.length(F.array_join(F.transform(
                F.slice(lines, run["first_line"] + 1, run["end_line"] - run["first_line"]), _bare), ""))
        return F.filter(_runs(copies[starts], size), lambda run: chars(run) >= least_chars)

    def kept(lines: Column, runs: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), runs["end_line"])
        ends = F.concat(runs["first_line"], F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(begins, ends, lambda b, e: F.slice(lines, b + 1, e - b))), "\n")

    text = F.when(copies[starts].isNull(), docs["text"]).otherwise(
        let(_lines(docs["text"]), lambda lines: let(passages(lines), lambda runs: kept(lines, runs))))
    runs = F.when(copies[starts].isNull(), _runs(copies[starts], size)).otherwise(let(_lines(docs["text"]), passages))
    return docs.join(hashed(copies), on, "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns], runs.alias(removed))


def _runs(starts: Column, size: int) -> Column:
    """Sorted window starts merged into runs of covered lines."""
    empty = F.array().cast("array<struct<first_line:int,end_line:int>>")

    def edge(step: int) -> Column:
        """Starts whose neighbour on one side is too far away to touch."""
        def far(s: Column, i: Column, all_starts: Column) -> Column:
            other = F.get(all_starts, i + step)
            return other.isNull() | (F.abs(other - s) > size)
        return let(starts, lambda a: F.filter(a, lambda s, i: far(s, i, a)))

    return F.when(starts.isNull(), empty).otherwise(F.zip_with(
        edge(-1), edge(1), lambda b, e: F.struct(b.alias("first_line"), (e + size).alias("end_line"))))
