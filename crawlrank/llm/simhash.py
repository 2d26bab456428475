"""Near-duplicate documents by SimHash fingerprints.

Documents link where their 64-bit fingerprints differ in few bits.  The bits
are dealt into parts, correlated bits together, and each part gets its own
threshold.  If the thresholds plus one add up to the allowed distance plus
one, two linked fingerprints are within the threshold in at least one part
(the generalised pigeonhole principle).  Dynamic programming picks the
thresholds with the fewest expected candidates; probes then fetch them, and
the full distance is checked.  Nothing is lost: the thresholds change the
work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from crawlrank.llm.components import connected_components
from crawlrank.llm.text import free_name, hashed, with_text_columns
from crawlrank.sources.storage import materialize

BITS, SEED = 64, 42
SHINGLE_WORDS, DISTANCE = 4, 4

#: Fingerprints of one group compared in one go; larger groups are split into blocks of this size.
BLOCK = 2048

#: Cost of one probe, which is shuffled and sorted (about 2 microseconds), against that of checking one candidate (about 20 ns).
PROBE_COST = 100.0


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles with A-Z in lower case, repeats counted; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(found) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())),
                         np.uint64, n)
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, n, 1 << 16):
        block = hashes[part:part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed long."""
    def make(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))]
    return with_text_columns(docs, make, [StructField(name, LongType())], keep=keep)


# --- how to search ---------------------------------------------------------------------------------

def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have each pair of bits set (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, pairs = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, pairs = n + len(bits), pairs + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()), pa.array([float(n), *pairs.ravel()])],
                                         names=["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[0]), flat[1:].reshape(BITS, BITS)


def _grouped_bits(n: int, pairs: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into parts of even size so that correlated bits share a part."""
    p = pairs.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs((pairs / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    left, out = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left, key=lambda b: (-correlation[b, list(left)].sum(), b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(min(left, key=lambda b: (-correlation[b, group].sum(), b)))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def plan_search(n: int, pairs: np.ndarray, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Parts of the bits with the threshold of each, chosen for the least expected work.

    The work of a part with threshold t is one probe per way to change up to t
    of its bits, plus the expected candidates: pairs of fingerprints that
    differ in at most t of its bits, from how often each bit is set.
    """
    n = max(n, 1)  # without fingerprints every plan would cost nothing, and the first one has the most probes
    p = pairs.diagonal() / n
    differs = np.clip(2 * p * (1 - p), 1e-6, 0.5)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _grouped_bits(n, pairs, parts)
        cost = np.zeros((parts, distance + 2))  # by threshold + 1; 0: the part isn't searched
        for i, group in enumerate(groups):
            chance = np.array([1.0])
            for b in group:
                chance = np.convolve(chance, [1 - differs[b], differs[b]])
            for t in range(distance + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                cost[i, t + 1] = PROBE_COST * n * probes + n * n * chance[:t + 1].sum()
        # Thresholds plus one add up to distance + 1.
        table = {0: (0.0, [])}
        for i in range(parts):
            table = {total: min(((c + cost[i, use], chosen + [use - 1]) for had, (c, chosen) in table.items()
                                 for use in [total - had] if 0 <= use <= distance + 1), key=lambda x: x[0])
                     for total in range(distance + 2) if any(0 <= total - had for had in table)}
        total_cost, chosen = table[distance + 1]
        if total_cost < best[0]:
            best = total_cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]
    return best[1]


# --- search ----------------------------------------------------------------------------------------

def _entries(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Per part, each fingerprint under its own bits, and as a probe under every change of up to t of them."""
    made = []
    for i, (bits, threshold) in enumerate(plan):
        mask = np.uint64(sum(1 << b for b in bits)).astype(np.int64).item()
        own = F.col("fp").bitwiseAND(F.lit(mask))
        changes = [np.uint64(sum(1 << b for b in flips)).astype(np.int64).item()
                   for k in range(1, threshold + 1) for flips in combinations(bits, k)]
        made.append(prints.select(F.lit(i).alias("part"), own.alias("key"), "fp", F.lit(False).alias("probe")))
        if changes:
            made.append(prints.select(F.lit(i).alias("part"), own.alias("own"), "fp", F.explode(F.lit(changes)).alias("change"))
                        .select("part", F.col("own").bitwiseXOR(F.col("change")).alias("key"), "fp", F.lit(True).alias("probe")))
    out = made[0]
    for x in made[1:]:
        out = out.unionByName(x)
    return out


def _blocks(entries: DataFrame) -> DataFrame:
    """Candidates by group, with large groups split into pairs of blocks that are compared apart."""
    sizes = (entries.groupBy("part", "key").agg(F.count_if(~F.col("probe")).alias("stored"), F.count("*").alias("n"))
             .where("n > 1 and stored > 0")
             .select("part", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    return (entries.join(sizes, ["part", "key"]).withColumn("mine", mine)
            .select("part", "key", "fp", "probe", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "mine")
            .select("part", "key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "fp", "probe"))


def _forest(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is within ``distance`` of each other, one per newly joined fingerprint."""
    left = np.unique(values)
    a, b = [], []
    queue: list[np.uint64] = []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        centre = queue.pop()
        near = np.bitwise_count(left ^ centre) <= distance
        if near.any():
            found, left = left[near], left[~near]
            a.append(np.full(len(found), centre))
            b.append(found)
            queue.extend(found)
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _links_in_groups(group: np.ndarray, fp: np.ndarray, probe: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within runs of equal ``group``."""
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(group)]]))
    a, b = [], []
    for s, n in zip(starts[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
        x, y = _forest(fp[s:s + n], distance)
        a.append(x)
        b.append(y)
    # Small groups all at once: entry k of each group against the later ones.
    small = np.repeat(sizes <= 64, sizes)
    end = np.repeat(starts + sizes, sizes)
    here = np.flatnonzero(small)
    step = 1
    while len(here := here[here + step < end[here]]):
        there = here + step
        use = ~(probe[here] & probe[there])
        x, y = fp[here[use]], fp[there[use]]
        near = np.bitwise_count(x ^ y) <= distance
        a.append(x[near])
        b.append(y[near])
        step += 1
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``), enough to join all that are within ``distance``."""
    n, pairs = _bit_statistics(prints)
    candidates = _blocks(_entries(prints, plan_search(n, pairs, distance)))
    group = ["part", "key", "i", "j"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        group_of = None
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(6)]
            columns = [np.concatenate(x) for x in zip(held, columns)] if held else columns
            same = np.ones(len(columns[0]), dtype=bool)
            for c in columns[:4]:
                same &= c == c[-1]
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0  # the last group may go on
            held = [c[cut:] for c in columns]
            yield from found([c[:cut] for c in columns])
        if held:
            yield from found(held)

    def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(columns[0]):
            changed = np.zeros(len(columns[0]), dtype=bool)
            for c in columns[:4]:
                changed[1:] |= c[1:] != c[:-1]
            a, b = _links_in_groups(np.cumsum(changed), columns[4].astype(np.int64).view(np.uint64), columns[5].astype(bool), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (candidates.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(search, "a long, b long").where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id that a chain of links
    reaches.  Documents without words (null, empty, blank) have fingerprint
    zero and link like any other.  Rows that repeat an id get a row each; a
    null id is ignored when the smallest is taken.
    """
    prints = materialize(fingerprints(docs.select("doc_id", "text"), shingle, keep=["doc_id"]), "fingerprints")
    named = _groups(prints, distance)
    return prints.join(named, prints["fingerprint"] == named["fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``fp``, its ``component`` and ``component_id``, the smallest ``doc_id`` in it, for every different fingerprint."""
    distinct = materialize(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least_id")), "fingerprints")
    groups = connected_components(links(distinct, distance))
    members = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    ids = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return materialize(members.join(ids, "component").select("fp", "component", "component_id"), "fingerprint-groups")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged.

    It is the one with the smallest id (a null id only if there is no other), then the lowest digest of the text.
    Rows are told apart by id and text: of rows that repeat an id only those whose text has a near-duplicate
    go, and of rows equal in both one stays.  Null, empty and blank texts are near-duplicates of each other.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    prints = materialize(fingerprints(keyed, shingle, keep=["doc_id", "text_key"]), "fingerprints")
    named = _groups(prints, distance)
    rows = prints.join(named, prints["fingerprint"] == named["fp"]).groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = materialize(rows, "near-duplicate-rows")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    # Only groups of several rows are looked at again.
    groups = rows.groupBy("component").agg(F.min(order).alias("kept"), F.sum("n").alias("n_rows")).where("n_rows > 1").drop("n_rows")
    several = materialize(rows.join(groups, "component").select("doc_id", "text_key", "n", order.eqNullSafe(F.col("kept")).alias("stays")), "near-duplicate-rows")
    doc_id, key = free_name(docs, "duplicate_id"), free_name(docs, "text_key")

    def listed(which: DataFrame, how: str) -> DataFrame:
        """``left`` joined with rows of that id and text."""
        which = hashed(which.select("doc_id", "text_key").toDF(doc_id, key))
        return left.join(which, left["doc_id"].eqNullSafe(which[doc_id]) & (F.xxhash64(left["text"]) == which[key]), how)

    left = docs
    left = listed(several.where("not stays"), "left_anti")
    repeated = several.where("stays and n > 1")
    if repeated.isEmpty():
        return left
    one = listed(repeated, "left_semi").groupBy("doc_id", "text").agg(F.first(F.struct(*docs.columns)).alias("row")).select("row.*")
    return listed(repeated, "left_anti").unionByName(one)
