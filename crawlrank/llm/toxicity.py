"""Toxicity of documents, learnt from document labels alone, and the sentences to blame.

A label says only that a document is toxic, not where (multiple-instance
learning).  Each sentence gets a probability from its words, and a document
is toxic if at least one sentence is: the probabilities are combined by a
noisy-or.  Training through the noisy-or teaches the sentence model which
sentences must have caused the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from crawlrank.llm.text import with_text_columns
from crawlrank.sources.storage import materialize

#: Labelled documents of each class to learn from, at most, and the bytes of text they may have together (one document always counts).
TRAINING_DOCUMENTS, TRAINING_BYTES = 6000, 12 << 20

#: Word features are hashed to this many numbers; the ones that tell most are weighed.
HASHES, WEIGHED = 1 << 20, 20_000

#: Lengths of the word beginnings that are features besides the whole word, in bytes.
BEGINNINGS = (4, 5, 6, 7)

STEPS, RATE, PENALTY = 300, 0.1, 2e-5

#: A document, or a sentence in it, counts as toxic from this probability on.
THRESHOLD = 0.3

# A-Z in lower case; sentence ends become line feeds and other ASCII marks blanks, so all offsets stay as they are.
_SENTENCES = bytes(0x0A if c in b".!?\n" else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    return [crc32(word) % HASHES] + [crc32(word[:n], n) % HASHES for n in BEGINNINGS if len(word) > n]


def sentences(text: bytes) -> list[bytes]:
    """The text's sentences in lower case; joined by one byte they are as long as the text."""
    return text.translate(_SENTENCES).split(b"\n")


def fit(texts: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers, their weights, and the bias of a sentence."""
    memo: dict[bytes, list[int]] = {}
    docs = []
    seen = np.zeros((2, HASHES))
    for text, label in zip(texts, labels):
        found = []
        for s in sentences(text):
            own: set[int] = set()
            for w in s.split():
                if w not in memo:
                    memo[w] = features(w)
                own.update(memo[w])
            if own:
                found.append(np.fromiter(own, np.int32, len(own)))
        docs.append(found)
        if found:
            seen[int(label), np.unique(np.concatenate(found))] += 1
    n = np.bincount(labels.astype(int), minlength=2)
    share = (seen + 0.5) / (n[:, None] + 1.0)
    telling = np.where(seen.sum(axis=0) >= 4, np.abs(share[1] - share[0]) * np.abs(np.log(share[1] / share[0])), 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:WEIGHED])
    number = np.full(HASHES, -1, dtype=np.int32)
    number[chosen] = np.arange(len(chosen))

    bags = [number[s] for d in docs for s in d]
    sentence = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    feature = np.concatenate([np.zeros(0, np.int32), *bags])
    sentence, feature = sentence[feature >= 0], feature[feature >= 0]
    doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = -5.0
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = weights[-1] + np.bincount(sentence, weights[feature], len(bags))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        none = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(docs)))
        slope = np.where(labels > 0, -none / np.maximum(1 - none, 1e-6), 1.0)[doc] * p
        gradient = np.concatenate([np.bincount(feature, slope[sentence], len(chosen)), [slope.sum()]]) / max(len(docs), 1)
        gradient[:-1] += PENALTY * np.sign(weights[:-1])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        weights -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return chosen, weights[:-1], float(weights[-1])


def train(labelled: DataFrame) -> dict[str, np.ndarray | float]:
    """A model from ``text`` and ``toxic`` (0 or 1).

    It learns from up to ``TRAINING_DOCUMENTS`` documents of each class and ``TRAINING_BYTES`` of
    their whole texts, long or short, chosen by a hash of the text, in one task.  Rows without a label or text are ignored.
    """
    usable = labelled.where("toxic is not null and text is not null").select(
        "text", (F.col("toxic") > 0).cast("int").alias("toxic"), F.xxhash64("text").alias("order"))
    sample = None
    for label in (0, 1):
        some = usable.where(F.col("toxic") == label).orderBy("order").limit(TRAINING_DOCUMENTS)
        # At most ``TRAINING_DOCUMENTS`` rows reach this window.
        before = F.sum(F.octet_length("text")).over(Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
        some = some.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < TRAINING_BYTES).drop("before")
        sample = some if sample is None else sample.unionByName(some)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).cast(pa.binary()).to_pylist()
            labels += batch.column(1).to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (texts[i], labels[i]))
        chosen, weights, bias = fit([texts[i] for i in order], np.array([labels[i] for i in order], dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([-1, *chosen.tolist()], pa.int32()), pa.array([bias, *weights.tolist()])],
                                         names=["feature", "weight"])

    rows = sample.select("text", "toxic").repartition(1).mapInArrow(learn, "feature int, weight double").collect()
    table = {r[0]: r[1] for r in rows}
    bias = table.pop(-1, -5.0)
    return {"feature": np.array(list(table), dtype=np.int64), "weight": np.array(list(table.values())), "bias": bias}


class SentenceWeights(dict):
    """Weighted features of each word, worked out when first met; the memory it takes is bounded."""

    def __init__(self, model: dict):
        super().__init__()
        self.weight = dict(zip(model["feature"].tolist(), model["weight"].tolist()))
        self.bias = model["bias"]

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = tuple(f for f in features(word) if f in self.weight)
        return value

    def score(self, sentence: bytes) -> float:
        """Bias and weights of a sentence; as in training, a feature counts once however many words have it."""
        found = set().union(*map(self.__getitem__, sentence.split()))
        return self.bias + sum(map(self.weight.__getitem__, sorted(found)))


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                              StructField("score", DoubleType())]))


def score(docs: DataFrame, model: dict, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` and ``sentences``, the toxic ones as spans of characters (end exclusive).

    Whole texts are scored.  A null, empty or wordless text has one empty
    sentence's score, the lowest there is for clean text.  Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    words: list[SentenceWeights] = []

    def make(texts: list[bytes]) -> list[pa.Array]:
        if not words:
            words.append(SentenceWeights(shared.value))
        of = words[0].score
        scores, spans = [], []
        for text in texts:
            found = sentences(text)
            z = np.array([of(s) for s in found if s and not s.isspace()] or [of(b"")])
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            scores.append(float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())))
            blamed = []
            if p.max() >= THRESHOLD:
                at, k = 0, 0
                for s in found:
                    if s and not s.isspace():
                        if p[k] >= THRESHOLD:
                            start = len(text[:at].decode())
                            blamed.append({"start": start, "end": start + len(text[at:at + len(s)].decode()), "score": float(p[k])})
                        k += 1
                    at += len(s) + 1
            spans.append(blamed)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return [pa.array(scores), pa.array(spans, kind)]

    return with_text_columns(docs, make, [StructField("score", DoubleType()), StructField("sentences", SPANS)], keep=keep)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones.

    Documents whose ``crc32`` of the id leaves 2 when divided by 4 are held
    out: their labels are never seen, so they measure the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    # Picked before the texts are read: at most this many ids a class, so they fit in every task and no text is shuffled for the join.
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    model = train(materialize(sample, "toxicity-sample"))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
