"""Periodic runs: passages in which the same few words repeat over and over, and texts without the repeats.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal), at least four periods and six words long, that can't be extended on either side.

Runs are found with a dictionary of basic factors.  All stretches of 1, 2, 4,
... words get numbers, equal ones the same, each number made from those of the
two halves.  Where a stretch occurs again before it ends, the distance proposes
a period.  Inside a run the same distance follows from word to word: those
successors form an arithmetic progression, whose first and last
members give the ends of the run.  A run shows at several lengths and is kept once.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from crawlrank.llm.text import split_words, with_text_columns

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))


def _repeated(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (ascending) whose key occurs more than once, a number for that key, and the distance to its next place (0: none)."""
    if not len(keys):
        return places, keys, keys
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    again = keys[1:] == keys[:-1]
    number = np.concatenate([[0], np.cumsum(~again)])
    distance = np.append(np.where(again, places[1:] - places[:-1], 0), 0)
    several = np.append(again, False) | np.append(False, again)
    number, places, distance = number[several], places[several], distance[several]
    order = np.argsort(places)
    return places[order], number[order], distance[order]


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of word numbers, by start, then period."""
    n, size = len(words), 1
    found = [np.zeros((0, 3), np.int64)]
    places, number, distance = _repeated(words, np.arange(n))
    while len(places):
        near = (distance > 0) & (distance <= size)
        at, period = places[near], distance[near]
        if len(at):
            first = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])])
            last = np.append(first[1:], True)
            start, step = at[first], period[first]
            length = at[last] - start + size + step
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * step)
            found.append(np.stack([start, length, step], axis=1)[long])
        # A stretch twice as long can only repeat where both of its halves do.
        name = np.full(n, -1, np.int64)
        name[places] = number
        places = places[places + size < n]
        second = name[places + size]
        places, second = places[second >= 0], second[second >= 0]
        places, number, distance = _repeated(name[places] * n + second, places)
        size *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all texts in a row, and where each text starts.

    A word has different numbers in different texts, so no run goes from one into the next.
    """
    parts, starts, used = [np.zeros(0, np.int64)], [0], 0
    for text in texts:
        seen: dict[bytes, int] = {}
        length = 0
        for words in split_words(text):
            parts.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words)) + used)
            length += len(words)
        used += len(seen)
        starts.append(starts[-1] + length)
    return np.concatenate(parts), np.array(starts)


def _kept_words(text: bytes, kept: np.ndarray) -> bytes:
    parts, at = [], 0
    for words in split_words(text):
        parts.append(b" ".join(compress(words, kept[at:at + len(words)])))
        at += len(words)
    return b" ".join(filter(None, parts))


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``: the text's words joined by blanks, each run cut to its first period.

    ``start`` counts words from 0; runs come by start, then period.  A word
    goes if any run holds it after that run's first period.  Texts are searched whole,
    one row at a time, so repeated rows get equal results; a null, empty or blank
    text has no runs and an empty ``collapsed``.  ``keep`` names the columns to return besides (default: all);
    columns named like the new ones are replaced.
    """
    new = [StructField("runs", RUNS), StructField("collapsed", StringType())]
    keep = [c for c in keep or docs.columns if c.lower() not in ("runs", "collapsed")]

    def make(texts: list[bytes]) -> list[pa.Array]:
        words, starts = _numbered(texts)
        runs = find_runs(words)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        of = np.searchsorted(starts, runs[:, 0], "right") - 1
        fields = [pa.array(runs[:, 0] - starts[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
        ends = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        left = [_kept_words(t, kept[a:b]) for t, a, b in zip(texts, starts, starts[1:])]
        return [lists, pa.array(left, pa.binary()).cast(pa.string())]

    return with_text_columns(docs, make, new, text=text, keep=keep)
