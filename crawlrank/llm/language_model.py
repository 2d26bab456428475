"""A maximum-entropy language model with hashed features, and the score it gives every document.

The softmax is factored by word class: P(word | history) = P(class | history)
* P(word | class).  Features of the history (the word before, the two words
before, and single words two and three back, skipping those between) are hashed to
rows of a weight matrix, and their sum gives the class.  Within its class a
word has its share of the class's counts.  Frequent words are dealt to
classes by group (such as language) and frequency; all rarer words form the
last class, which also holds unseen words, so probabilities add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.llm.text import hashed, pieces
from crawlrank.sources.storage import materialize

#: The token that ends every text; no word can contain a line feed.
END = b"\n"

#: A word with at least this share of all tokens is frequent: there can be no more than 1 / share of them.
FREQUENT_SHARE = 2e-6

#: Longer words count as rare, which bounds the memory that frequent ones take.
FREQUENT_BYTES = 64

CLASSES, FEATURE_ROWS = 48, 1 << 14

#: Passes of the training texts between two updates of the shared weights: each round reads its own part of them.
ROUNDS = 2

BATCH_TOKENS, RATE = 1 << 14, 0.15

#: Tokens whose class probabilities are computed at once, so that they stay in a core's cache.
BLOCK_TOKENS = 1 << 10


#: Texts counted at once: the more, the fewer rows leave a task.
COUNTED_BYTES = 8 << 20


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-cased words of all texts with the end token after them, which of these each token is, and the tokens of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # blanks around a text leave empty words
    ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))[split.offsets.to_numpy()[1:]]
    words = pa.concat_arrays([words.filter(filled).cast(pa.binary()), pa.array([END], pa.binary())])
    return words, np.insert(np.arange(len(words) - 1), ends, len(words) - 1), np.diff(ends, prepend=0) + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8), ``topic`` and ``n``: tokens of all texts, counted within tasks before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in pieces(batch, "text", COUNTED_BYTES):
                words, at, lengths = tokens(part.column(0))
                topic = part.column(1).cast(pa.string()).dictionary_encode()
                of = topic.indices.fill_null(len(topic.dictionary)).to_numpy().astype(np.int64)
                coded = words.dictionary_encode()
                found, n = np.unique(np.repeat(of, lengths) * len(words) + coded.indices.to_numpy()[at], return_counts=True)
                topics = pa.concat_arrays([topic.dictionary, pa.nulls(1, pa.string())])
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(found % len(words))),
                                                  topics.take(pa.array(found // len(words))), pa.array(n, pa.int64())], names=["word", "topic", "n"])

    counted = docs.select("text", "topic").mapInArrow(count, "word binary, topic string, n long")
    return counted.groupBy("word", "topic").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words with their class and their share of it; the last class holds all other words."""

    def __init__(self, rows: list[tuple[bytes, str | None, int]], total: int, distinct: int):
        """``rows``: frequent words with the topic they mostly occur in and their count."""
        self.total, self.distinct = total, distinct
        rows = sorted(rows, key=lambda r: (r[0] != END, r[1] or "", -r[2], r[0]))
        self.words = pa.array([r[0] for r in rows], pa.binary())
        n = np.array([r[2] for r in rows], dtype=np.float64) + 0.5
        topics = np.array([repr(r[1]) for r in rows])
        # Neighbours in this order share a class until it holds its part of all tokens.  The end has its own.
        of = np.zeros(len(rows), dtype=np.int64)
        limit, held, k = n.sum() / (CLASSES - 2), 0.0, 0
        for i in range(1, len(rows)):
            if i == 1 or held + n[i] / 2 > limit or topics[i] != topics[i - 1] and held > limit / 4:
                k, held = min(k + 1, CLASSES - 2), 0.0
            of[i] = k
            held += n[i]
        self.rare_class = CLASSES - 1
        self.mass = np.bincount(of, n, CLASSES)
        self.mass[self.rare_class] = total + 0.5 * (distinct + 1) - n.sum()
        self.word_class = np.append(of, self.rare_class).astype(np.int64)
        self.log_count = np.append(np.log10(n), 0.0)
        self.base_total = np.log10(total + 0.5 * (distinct + 1))

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Numbers of the words; rare ones all get the last."""
        return pc.index_in(words, value_set=self.words).fill_null(len(self.words)).to_numpy().astype(np.int64)


def _features(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the weight matrix for each token: words before it count only within its own text."""
    place = np.arange(len(ids)) - first
    before = [np.where(place >= k, np.concatenate([np.zeros(k, np.int64), ids[:-k]])[:len(ids)] + 1, 0) for k in (1, 2, 3)]
    mixed = np.stack([before[0] * 4 + 1, before[1] * 4 + 2, before[2] * 4 + 3, (before[0] * 1_000_003 + before[1]) * 4])
    spread = mixed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(64 - 14)).astype(np.int64).T


def _class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all classes; the last row of the weights is the bias."""
    z = np.take(weights, rows[:, 0], axis=0)
    z += weights[-1]
    for k in range(1, rows.shape[1]):
        z += np.take(weights, rows[:, k], axis=0)
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


class ClassScorer:
    """Log-probabilities of given classes under fixed weights.

    The exponential of a sum is the product of exponentials, so these are taken
    once per weight and not per token, unless weights are so large that a product could leave the range of its type.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        largest = np.abs(weights[:-1]).max() * 4 + np.abs(weights[-1]).max()
        self.factors = np.exp(weights) if largest < 80 else None

    def log_shares(self, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        chosen = self.weights[-1][classes].astype(np.float64)
        for k in range(rows.shape[1]):
            chosen += self.weights[rows[:, k], classes]
        if self.factors is not None:
            product = np.take(self.factors, rows[:, 0], axis=0)
            for k in range(1, rows.shape[1]):
                product *= np.take(self.factors, rows[:, k], axis=0)
            return chosen - np.log(np.einsum("ij,j->i", product, self.factors[-1]))
        z = self.weights[rows].sum(axis=1, dtype=np.float64) + self.weights[-1]
        top = z.max(axis=1)
        return chosen - top - np.log(np.exp(z - top[:, None]).sum(axis=1))


def _learn(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step; each weight's step shrinks with the gradients it has had."""
    by_class = np.empty((CLASSES, len(classes)))
    for i in range(0, len(classes), BLOCK_TOKENS):
        slope = _class_shares(weights, rows[i:i + BLOCK_TOKENS])
        slope[np.arange(len(slope)), classes[i:i + BLOCK_TOKENS]] -= 1
        by_class[:, i:i + BLOCK_TOKENS] = slope.T
    for k in range(rows.shape[1]):
        present = np.bincount(rows[:, k], minlength=FEATURE_ROWS) > 0
        at, place = np.flatnonzero(present), (np.cumsum(present) - 1)[rows[:, k]]
        gradient = np.empty((CLASSES, len(at)), dtype=np.float32)
        for c in range(CLASSES):
            gradient[c] = np.bincount(place, by_class[c], len(at))
        gradient = np.ascontiguousarray(gradient.T)
        squares = np.take(seen, at, axis=0)
        squares += gradient * gradient
        seen[at] = squares
        squares += 1
        gradient *= RATE
        gradient /= np.sqrt(squares, out=squares)
        weights[at] -= gradient


def _laid_out(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``tokens`` of the texts, and for each token the number of its word and where its text starts."""
    words, at, lengths = tokens(texts)
    return words, at, lengths, vocabulary.numbers(words)[at], np.repeat(np.cumsum(lengths) - lengths, lengths)


def train(docs: DataFrame, vocabulary) -> np.ndarray:
    """Class weights from all ``docs``, each read once.

    In every round the tasks start from the shared weights, follow the
    gradient over their texts, and the results are averaged by their tokens.
    What reaches the driver has the size of the weights, however large the corpus.
    """
    start = np.zeros((FEATURE_ROWS + 1, CLASSES), dtype=np.float32)
    start[-1] = np.log(np.maximum(vocabulary.value.mass, 0.5) / max(vocabulary.value.mass.sum(), 0.5))
    for k in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(start)

        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = shared.value.copy()
            seen, n = np.zeros_like(weights), 0
            for batch in batches:
                for part, _ in pieces(batch, "text"):
                    _, _, _, ids, first = _laid_out(part.column(0), vocabulary.value)
                    rows, classes = _features(ids, first), vocabulary.value.word_class[ids]
                    for i in range(0, len(ids), BATCH_TOKENS):
                        _learn(weights, seen, rows[i:i + BATCH_TOKENS], classes[i:i + BATCH_TOKENS])
                    n += len(ids)
            if n:
                change = (weights - shared.value).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(change)), pa.int32()), pa.array([n] * len(change), pa.int64()),
                                                  pa.array([r.tobytes() for r in change], pa.binary())], names=["row", "n", "change"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros((FEATURE_ROWS + 1, CLASSES)), np.zeros(FEATURE_ROWS + 1)
            for batch in batches:
                at, count = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                change = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float16).reshape(-1, CLASSES)
                np.add.at(total, at, change * count[:, None].astype(np.float64))
                np.add.at(n, at, count)
            at = np.flatnonzero(n)
            mean = (total[at] / n[at, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array([r.tobytes() for r in mean], pa.binary())], names=["row", "change"])

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k).select("text")
        changes = part.mapInArrow(follow, "row int, n long, change binary").repartition("row").mapInArrow(average, "row int, change binary")
        start = start.copy()
        for row, change in changes.collect():
            start[row] += np.frombuffer(change, np.float32)
    return start


def scored_documents(docs: DataFrame, topic: str | None = "lang") -> DataFrame:
    """The log10 probability of every text, under the model and under plain word frequencies.

    ``docs`` has ``doc_id`` and ``text``; ``topic`` names a column whose values
    group words that occur together.  The model learns from documents whose
    ``crc32`` of the id doesn't leave 1 when divided by 5; the others are held
    out.  A null or empty text is just the end token.  Each row is scored by itself.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", (F.col(topic).cast("string") if topic else F.lit(None).cast("string")).alias("topic"))
    learning = docs.where(~held_out)
    counts = materialize(word_counts(learning).groupBy("word").agg(
        F.sum("n").alias("n"), F.max_by("topic", F.struct("n", "topic")).alias("topic")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("n") >= max(total * FREQUENT_SHARE, 1)) & (F.octet_length("word") <= FREQUENT_BYTES)
    rows = [(bytes(r[0]), r[1], r[2]) for r in counts.where(frequent).select("word", "topic", "n").collect()]
    vocabulary = spark.sparkContext.broadcast(Vocabulary(rows, total, distinct))
    weights = spark.sparkContext.broadcast(train(learning, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text its sums over frequent words, and a row for each different rare word in it."""
        v, scorer = vocabulary.value, ClassScorer(weights.value)
        for batch in batches:
            for part, _ in pieces(batch, "text"):
                words, at, lengths, ids, first = _laid_out(part.column(0), v)
                classes = v.word_class[ids]
                model = np.empty(len(ids))
                features = _features(ids, first)
                for i in range(0, len(ids), BLOCK_TOKENS):
                    model[i:i + BLOCK_TOKENS] = scorer.log_shares(features[i:i + BLOCK_TOKENS], classes[i:i + BLOCK_TOKENS])
                model = model / np.log(10) - np.log10(np.maximum(v.mass, 0.5))[classes]
                starts = np.cumsum(lengths) - lengths
                rare = np.flatnonzero(ids == len(v.words))
                doc = np.searchsorted(starts, rare, "right") - 1
                n_rare = np.bincount(doc, minlength=len(lengths))
                coded = words.take(pa.array(at[rare])).dictionary_encode()
                found, n = np.unique(doc * len(words) + coded.indices.to_numpy(), return_counts=True)
                of, none = pa.array(found // len(words)), np.zeros(len(found), np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([part.column(1), part.column(1).take(of)]),
                    pa.concat_arrays([part.column(2), part.column(2).take(of)]),
                    pa.concat_arrays([pa.nulls(len(lengths), pa.binary()), coded.dictionary.take(pa.array(found % len(words)))]),
                    pa.array(np.append(np.ones(len(lengths), np.int64), n)),
                    pa.array(np.append(lengths, none)),
                    pa.array(np.append(lengths - n_rare, none)),
                    pa.array(np.append(np.add.reduceat(v.log_count[ids], starts), none)),
                    pa.array(np.append(np.add.reduceat(model, starts), none)),
                ], names=["doc_id", "row_key", "word", "n", "n_tokens", "n_known", "counts", "model"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(
        docs.select("text", "doc_id", F.xxhash64("text").alias("row_key")).mapInArrow(
            score, f"doc_id {id_type}, row_key long, word binary, n long, n_tokens long, n_known long, counts double, model double"),
        "text-scores")
    rare = counts.where(~frequent).select("word", F.col("n").alias("c"))
    found = (scored.where("word is not null").select("doc_id", "row_key", "word", "n").join(hashed(rare), "word", "left")
             .select("doc_id", "row_key", F.lit(0).cast("long").alias("copies"), F.lit(0).cast("long").alias("n_tokens"),
                     F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0).alias("n_known"),
                     (F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("counts"), F.lit(0.0).alias("model")))
    whole = scored.where("word is null").select("doc_id", "row_key", F.col("n").alias("copies"), "n_tokens", "n_known", "counts", "model")
    sums = whole.unionByName(found).groupBy("doc_id", "row_key").agg(*[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "counts", "model")])
    # Rows that repeat id and text were summed together: each gets its part.
    return (sums.select("doc_id", "copies", (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
                        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
                        (F.col("counts") / F.col("copies")).alias("counts"), (F.col("model") / F.col("copies")).alias("model"),
                        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("counts") - F.col("n_tokens") * float(vocabulary.value.base_total)).alias("base_score"),
                    (F.col("model") + F.col("counts")).alias("score")))
