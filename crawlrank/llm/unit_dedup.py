"""Removing sentences, lines or paragraphs that stand earlier in the corpus.

Texts are cut into units, each unit is normalised (case and white space) and
hashed, and the digests are grouped over the whole corpus.  The earliest
occurrence stays; later ones are reported with their place in the original
text, so they can be removed or looked up.  The default unit is the sentence
within a line: a passage copied into the middle of another line still has
whole sentences, while the line around it is new.

A short sentence is repeated by chance, so it counts together with its
neighbours: it is a copy where it and what follows, or it and what precedes,
stand earlier in the same order.  Passages of short sentences, and short
sentences between copied long ones, are found that way.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from crawlrank.llm.text import free_name, hashed, with_text_columns
from crawlrank.sources.storage import materialize

SENTENCES = r"[^.!?\n]+[.!?]*"
LINES = r"[^\n]+"
PARAGRAPHS = r"[^\n]+(?:\n[^\n]+)*"

#: Shorter units are repeated by chance: they count with as many neighbours as it takes to have this many words.
LEAST_WORDS = 6

#: Units that stand this often, and more often than a millionth of all, are looked up where they are instead of being shuffled.
COMMON = 10_000

#: Bytes of a unit's digest: too many for two units of even the largest corpus to share one by chance.
DIGEST_BYTES = 12

UNITS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                              StructField("n_words", IntegerType()), StructField("digest", BinaryType())]))


def _with_neighbours(sizes: list[int], digests: list[bytes], i: int, step: int, least_words: int) -> bytes | None:
    """A digest of unit ``i`` and those after it (``step`` 1) or before it (-1), up to ``least_words`` words; None if the text ends first."""
    held, n = [], 0
    while 0 <= i < len(sizes):
        held.append(digests[i])
        n += sizes[i]
        if n >= least_words:
            return xxhash.xxh3_128_digest((b">" if step > 0 else b"<") + b"".join(held))
        i += step
    return None


def units(docs: DataFrame, unit: str = SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` and each unit's span of characters, number of words and digest.

    A unit of fewer than ``least_words`` words has up to two rows: a digest with what follows, and one with what precedes.
    """
    pattern = re.compile(unit)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32()), ("digest", pa.binary())]))

    def make(texts: list[bytes]) -> list[pa.Array]:
        start, end, n_words, digest, offsets = [], [], [], [], [0]
        for text in texts:
            spans, sizes, digests = [], [], []
            for m in pattern.finditer(text.decode()):
                found = m.group().lower().split()
                if found:
                    spans.append(m.span())
                    sizes.append(len(found))
                    digests.append(xxhash.xxh3_128_digest(" ".join(found)))
            for i, size in enumerate(sizes):
                keys = [digests[i]] if size >= least_words else [
                    _with_neighbours(sizes, digests, i, step, least_words) for step in (1, -1)]
                for key in keys:
                    if key is not None:
                        key = key[:DIGEST_BYTES]
                        start.append(spans[i][0])
                        end.append(spans[i][1])
                        n_words.append(size)
                        digest.append(key)
            offsets.append(len(start))
        values = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(n_words, pa.int32()),
                                             pa.array(digest, pa.binary())], fields=list(kind.value_type))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, type=kind)]

    keyed = docs.select("doc_id", F.hash("text").alias("text_key"), "text")
    found = with_text_columns(keyed, make, [StructField("units", UNITS)], keep=["doc_id", "text_key"])
    return found.select("doc_id", "text_key", F.inline("units"))


def copied_units(docs: DataFrame, unit: str = SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row for each unit that stands earlier in the corpus, a short one together with its neighbours.

    ``doc_id``, ``text_key``, ``start``, ``end`` (characters, exclusive) and
    ``n_words`` tell what is a copy; ``first_doc_id`` and ``first_start`` tell
    where its earliest occurrence begins.  Earlier means a lower ``doc_id``
    (null first), then a lower digest of the text, then a lower place.  Null,
    empty and very short texts have no units.  Rows that repeat both id and
    text are one document: they are no copies of each other.
    """
    found = materialize(units(docs, unit, least_words), "text-units")
    place = F.struct("doc_id", "text_key", "start")
    repeated = materialize(found.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1"), "repeated-units")
    # No more than a million units can be common, so they fit in every task.  Their copies, maybe a third of all rows, needn't meet in one.
    often = max(COMMON, (repeated.agg(F.sum("n")).first()[0] or 0) // 1_000_000)
    common = F.broadcast(repeated.where(F.col("n") >= often).select("digest", "first"))
    rest = found.join(common, "digest", "left_anti").join(repeated.where(F.col("n") < often).select("digest", "first"), "digest")
    return (found.join(common, "digest").unionByName(rest).where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_key", "start", "end", "n_words").agg(F.min("first").alias("first"))
            .select("doc_id", "text_key", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.start").alias("first_start")))


def drop_copied_units(docs: DataFrame, unit: str = SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the copied units, plus ``removed``: their spans in the original text, in order."""
    copies = (copied_units(docs, unit, least_words).groupBy("doc_id", "text_key")
              .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    doc_id, key, spans, removed = (free_name(docs, x) for x in ("copy_of", "text_key", "spans", "removed"))
    copies = materialize(copies, "copied-units").toDF(doc_id, key, spans)
    on = docs["doc_id"].eqNullSafe(copies[doc_id]) & (F.hash(docs["text"]) == copies[key])
    begins = F.concat(F.array(F.lit(0)), copies[spans]["end"])
    ends = F.concat(copies[spans]["start"], F.array(F.length(docs["text"])))
    kept = F.array_join(F.zip_with(begins, ends, lambda b, e: F.substring(docs["text"], b + 1, e - b)), "")
    text = F.when(copies[spans].isNull(), docs["text"]).otherwise(kept)
    return docs.join(hashed(copies), on, "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(copies[spans], F.array().cast("array<struct<start:int,end:int>>")).alias(removed))
