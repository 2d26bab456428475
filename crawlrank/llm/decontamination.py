"""Finding benchmark passages in training documents with a positional index.

The index is split by document: each task indexes the texts it reads as
posting lists (for every term of the benchmark, the positions where it
stands) and answers all benchmark phrases on them, so no text is shuffled.
A phrase is looked up from its rarest term: that list, shifted by the term's
place in the phrase, gives the possible starts, and the lists of the other
terms, rarest first, narrow them down until only exact matches are left.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from crawlrank.llm.text import free_name, with_text_columns
from crawlrank.sources.storage import materialize

#: Consecutive words of an item that count as a leak; a shorter item counts as a whole.
PHRASE_WORDS = 10

#: Words by which a term may be off its place in a proximity match, and how many of the rarest terms must be near.
SLOP, NEAR_TERMS = 3, 5

#: Benchmark text searched for at once.  A larger benchmark takes more passes over the documents.
BLOCK_BYTES = 16 << 20

#: Text indexed at once: all phrases are looked up in each such segment.
SEGMENT_BYTES = 8 << 20

#: Possible phrase starts checked at once inside a task.
STARTS_AT_ONCE = 1 << 20

# Everything in ASCII but letters and digits separates words; letters become lower case.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

SPANS = ArrayType(StructType([StructField("item_id", StringType()), StructField("first_word", IntegerType()),
                              StructField("end_word", IntegerType())]))


def terms(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


class Phrases:
    """The distinct phrases of some benchmark items, as rows of term numbers."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.terms.setdefault(t, len(self.terms)) for t in terms(text)]
            for i in range(max(1, len(ids) - width + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + width]), set()).add(item_id)
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.ids = np.full((len(owners), width), -1, dtype=np.int64)
        for row, phrase in zip(self.ids, owners):
            row[:len(phrase)] = phrase


class Segment:
    """Positional postings of the benchmark's terms over some texts, laid end to end with a gap between them."""

    def __init__(self, texts: list[bytes], phrases: Phrases):
        found = [terms(t) for t in texts]
        self.lengths = np.array([len(x) for x in found], dtype=np.int64)
        gap = phrases.ids.shape[1] + SLOP
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + gap)]) + gap
        self.at = np.full(self.starts[-1] + gap, -1, dtype=np.int32)
        for start, x in zip(self.starts, found):
            self.at[start:start + len(x)] = np.fromiter(map(phrases.terms.get, x, repeat(-1)), np.int32, len(x))
        known = np.flatnonzero(self.at >= 0)
        self.postings = known[np.argsort(self.at[known], kind="stable")]
        self.counts = np.bincount(self.at[known], minlength=len(phrases.terms))
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase and start of every exact match, then the phrases with a proximity match and their places."""
        width = phrases.ids.shape[1]
        frequency = np.where(phrases.ids >= 0, self.counts[phrases.ids], np.iinfo(np.int64).max)
        rarest = np.argsort(frequency, axis=1, kind="stable")
        rows = np.arange(len(phrases.ids))
        n = frequency[rows, rarest[:, 0]]
        exact, near = [], []
        todo = np.flatnonzero(n)
        ends = np.cumsum(n[todo])
        first = 0
        while first < len(todo):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STARTS_AT_ONCE)))
            some = todo[first:last]
            row = np.repeat(some, n[some])
            place = np.arange(len(row)) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
            anchor = rarest[row, 0]
            start = self.postings[self.offsets[phrases.ids[row, anchor]] + place] - anchor
            inside = start >= 0
            row, start = row[inside], start[inside]
            exact.append(self._narrow(phrases, row, start, rarest, width, 0))
            near.append(self._narrow(phrases, row, start, rarest, min(NEAR_TERMS, width), SLOP))
            first = last
        empty = np.zeros((2, 0), dtype=np.int64)
        return np.concatenate([empty, *exact], axis=1), np.concatenate([empty, *near], axis=1)

    def _narrow(self, phrases: Phrases, row: np.ndarray, start: np.ndarray, rarest: np.ndarray, n_terms: int, slop: int) -> np.ndarray:
        for k in range(1, n_terms):
            place = rarest[row, k]
            term = phrases.ids[row, place]
            ok = term < 0
            for off in range(-slop, slop + 1):
                ok |= self.at[np.clip(start + place + off, 0, len(self.at) - 1)] == term
            row, start = row[ok], start[ok]
        return np.stack([row, start])


def _merged(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of one document with touching or overlapping ones of the same item joined."""
    out: list[tuple[str, int, int]] = []
    for item, start, end in sorted(spans):
        if out and out[-1][0] == item and start <= out[-1][2]:
            out[-1] = (item, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((item, start, end))
    return out


def _finder(block) -> Callable[[list[bytes]], list[pa.Array]]:
    def find(texts: list[bytes]) -> list[pa.Array]:
        phrases: Phrases = block.value
        segment = Segment(texts, phrases)
        exact, near = segment.search(phrases)
        found: list[list] = [[] for _ in texts]
        for row, start, doc in zip(*exact.tolist(), (np.searchsorted(segment.starts, exact[1], "right") - 1).tolist()):
            begin = start - int(segment.starts[doc])
            found[doc] += [(item, begin, begin + int(phrases.lengths[row])) for item in phrases.owners[row]]
        close: list[set] = [set() for _ in texts]
        for row, doc in zip(near[0].tolist(), (np.searchsorted(segment.starts, near[1] + SLOP, "right") - 1).tolist()):
            if 0 <= doc < len(close):
                close[doc].update(phrases.owners[row])
        spans = [[dict(zip(("item_id", "first_word", "end_word"), s)) for s in _merged(x)] for x in found]
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32())]))
        return [pa.array(segment.lengths, pa.int64()), pa.array(spans, kind),
                pa.array([sorted(x) for x in close], pa.list_(pa.string()))]
    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = PHRASE_WORDS, keep: list[str] | None = None,
                  names: tuple[str, str, str] = ("n_words", "matches", "near_items")) -> DataFrame:
    """``docs`` with the number of words, the exact matches of benchmark phrases and the items with a proximity match.

    ``benchmark`` has ``item_id`` and ``text``.  Matches are spans of words (end
    exclusive), merged per item.  An item is near where the rarest terms of
    one of its phrases stand within ``SLOP`` words of their places.  ``keep``
    names the columns of ``docs`` to return.  Null and empty texts have no
    words and no match, and neither have such items.  Repeated rows are
    searched one by one.  An empty benchmark matches nothing.
    """
    spark = docs.sparkSession
    n_words, matches, near = names
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    fields = [StructField(n_words, LongType()), StructField(matches, SPANS), StructField(near, ArrayType(StringType()))]
    found = docs
    columns = docs.columns if keep is None else keep
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) if blocks > 1 else items
        phrases = spark.sparkContext.broadcast(Phrases([(r[0], r[1].encode()) for r in block.collect()], width))
        last = i == blocks - 1
        if i == 0:
            found = with_text_columns(found, _finder(phrases), fields, keep=keep if last else None, piece_bytes=SEGMENT_BYTES)
        else:
            extra = [f"{c}_{i}" for c in names]
            more = with_text_columns(found, _finder(phrases), [StructField(c, f.dataType) for c, f in zip(extra, fields)],
                                     keep=[*columns, *names] if last else None, piece_bytes=SEGMENT_BYTES)
            found = (more.withColumn(matches, F.concat(matches, extra[1]))
                     .withColumn(near, F.array_distinct(F.concat(near, extra[2]))).drop(*extra))
        if not last:
            found = materialize(found, "benchmark-matches")
    return found


def words_hit(matches: Column) -> Column:
    """Words inside at least one matched span."""
    ordered = F.sort_array(F.transform(matches, lambda s: F.struct(s["first_word"], s["end_word"])))
    return F.aggregate(
        ordered, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end_word"] - F.greatest(s["first_word"], a["end"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["end_word"]).alias("end")),
        lambda a: a["n"]).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how much of it are benchmark passages, and of which items."""
    items = F.sort_array(F.array_distinct(F.transform("matches", lambda s: s["item_id"])))
    return (find_passages(docs, benchmark, keep=["doc_id"])
            .withColumn("items", items).withColumn("n_hit", words_hit(F.col("matches")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                    "matches", F.array_except("near_items", "items").alias("near_items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any exact benchmark passage, columns unchanged."""
    names = tuple(free_name(docs, x) for x in ("n_words", "matches", "near_items"))
    return find_passages(docs, benchmark, names=names).where(F.size(names[1]) == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
