"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot number t takes the golden-ratio point
frac(t * phi), and the cumulative target weights map that point to a source,
so at every length the mix holds each source close to its share.  A source's
documents are shuffled and laid end to end, then cut into blocks of equal
numbers of words; its slots take these blocks in turn, from the start again
after the last.  The schedule depends only on ids, sizes and weights, so a
rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.llm.text import free_name, hashed, words
from crawlrank.sources.storage import materialize

#: Weights dealt to the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)

#: Words of the mix, as a share of all words given, and the most often that a source may be repeated.
SHARE, MOST_EPOCHS = 1.5, 2

BLOCK_WORDS = 1024

#: Parts into which a source's documents, and the slots, are split so that no running sum needs one task: 2 to the power of this.
BUCKET_BITS = 14

GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` in words for each source.

    ``sizes`` has ``source`` and ``size``.  Targets are proportional to the
    weights, but stop at ``most_epochs`` times the source's size; what is cut
    off goes to the other sources by weight.  That is a common level L with
    target = min(weight * L, cap): with sources ordered by cap / weight, L
    follows from running sums, without a loop: it is the highest of those levels
    that the source at its place in the order can still take up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
            .withColumn("cap", F.col("source_size") * float(most_epochs))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", "weight",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target")))


def _running(df: DataFrame, group: str, bucket: Column, order: list[Column | str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over earlier rows of its group, first within buckets and then over them.

    ``bucket`` must rise with ``order``.  The second sum runs over one row per bucket.
    """
    df = df.withColumn("bucket", bucket)
    inner = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(group, "bucket").agg(F.sum(value).alias("held"))
              .select(F.col(group).alias("g"), F.col("bucket").alias("b"),
                      F.coalesce(F.sum("held").over(outer), F.lit(0)).alias("earlier")))
    return (df.withColumn("within", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(totals, (F.col(group) == F.col("g")) & (F.col("bucket") == F.col("b")))
            .withColumn(name, F.col("within") + F.col("earlier")).drop("g", "b", "earlier", "within", "bucket"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: ``slot``, ``source_no``, ``block`` and ``block_words``, how many of the block's words are taken.

    ``targets`` is the result of ``source_targets`` with a ``source_no``.  A
    source's last block in the mix is cut so that it gets its target exactly.
    Where the points gave a source a few slots too few, they follow at the end.
    """
    spark = targets.sparkSession
    whole = F.col("source_size")
    blocks = F.ceil(whole / block_words)
    words_due = F.round("target").cast("long")
    due = F.floor(words_due / whole) * blocks + F.ceil(F.pmod(words_due, whole) / block_words)
    shares = Window.orderBy("source_no")
    plan = (targets.where("source_size > 0 and target >= 0.5")
            .select("source_no", "source_size", words_due.alias("words_due"), blocks.alias("blocks"), due.alias("due"))
            .withColumn("upto", F.sum("due").over(shares) / F.sum("due").over(Window.partitionBy()))
            .withColumn("from", F.lag("upto", 1, 0.0).over(shares)))
    plan = materialize(plan, "mix-plan")
    slots = int(plan.agg(F.sum("due")).first()[0] or 0)
    # A source's interval of points as a sorted array of bounds: each slot finds its source without a join.
    bounds = plan.agg(F.sort_array(F.collect_list(F.struct("upto", "source_no"))).alias("bounds"))
    point = F.pmod(F.col("id") * GOLDEN, F.lit(1.0))
    edges = [(r[0], r[1]) for r in bounds.select(F.inline("bounds")).collect()] if slots else []
    steps = F.array(*[F.lit(x) for x, _ in edges[:-1]]) if len(edges) > 1 else F.array().cast("array<double>")
    numbers = F.array(*[F.lit(n) for _, n in edges]) if edges else F.array(F.lit(0))
    dealt = (spark.range(slots).withColumn("point", point)
             .withColumn("source_no", F.get(numbers, F.size(F.filter(steps, lambda x: x <= F.col("point"))))))
    ranked = _running(dealt.select("id", "source_no"), "source_no", F.floor(F.col("id") * (1 << BUCKET_BITS) / max(slots, 1)), ["id"], F.lit(1), "turn")
    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (plan.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < due").select((F.lit(slots) + F.col("source_no")).alias("id"), "source_no",
                                            F.explode(F.sequence("given", F.col("due") - 1)).alias("turn")))
    start = F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size") + F.col("block") * block_words
    return (ranked.unionByName(missing).join(plan, "source_no").where("turn < due")
            .withColumn("block", F.pmod("turn", "blocks"))
            .select(F.col("id").alias("slot"), "source_no", "block",
                    F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words,
                            F.col("words_due") - start).alias("block_words")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, in words.

    Null sources form a source of their own, last in order.  Null and empty
    texts have size 0 and are taken 0 times.  Rows that repeat an id, or are equal in all,
    are documents of their own.  An empty table gives an empty result.
    """
    return _taken(docs, weights, share, most_epochs, block_words).select("doc_id", "size", "source_size", "target", "taken")


#: What tells documents apart: id, digest of the text, and a number for equal rows of one source.
_ROW = ["doc_id", "text_key", "copy"]


def _taken(docs: DataFrame, weights: Sequence[float], share: float, most_epochs: float, block_words: int) -> DataFrame:
    """The result of ``mix`` with ``source`` and the columns that tell equal ids apart."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string"),
                       F.size(words(F.col("text"))).cast("long").alias("size"))
    sizes = materialize(rows.groupBy("doc_id", "text_key", "source", "size").agg(F.count("*").alias("copies"))
                        .select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copies"), "mix-sizes")
    numbered = Window.orderBy(F.col("source").asc_nulls_last())
    targets = materialize(source_targets(sizes, weights, share, most_epochs)
                          .withColumn("source_no", F.row_number().over(numbered)), "mix-targets")
    named = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    named = named.withColumn("order", F.xxhash64("doc_id"))
    laid = _running(named.select(*_ROW, "source_no", "size", "order"), "source_no",
                    F.shiftrightunsigned(F.col("order").bitwiseXOR(F.lit(-1 << 63)), 64 - BUCKET_BITS), [F.col("order"), *_ROW], F.col("size"), "start")
    parts = (laid.where("size > 0")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                       F.floor((F.col("start") + F.col("size") - 1) / block_words))))
             .select(*_ROW, "source_no", "block",
                     F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)).alias("first"),
                     F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words)).alias("end")))
    taken = (schedule(targets, block_words).join(parts, ["source_no", "block"])
             .select(*_ROW, "source_no", F.greatest(F.least("end", "block_words") - F.col("first"), F.lit(0)).alias("taken")))
    rows = named.select(*_ROW, "source_no", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("source", "string"), ("size", "long"), ("source_size", "long"), ("target", "double"))]
    return (rows.unionByName(taken.select(*_ROW, "source_no", *nothing, "taken")).groupBy(*_ROW, "source_no")
            .agg(*[F.max(c).alias(c) for c in ("source", "size", "source_size", "target")], F.sum("taken").alias("taken")))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS,
             block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents that the mix takes, with ``taken``: how many of their words, repeats counted.

    Rows are told apart by id, source and text.  Rows equal in all three can't be, so each
    gets an equal part of what is taken of them, rounded up.  Null, empty and blank texts are never taken.
    """
    names = [free_name(docs, n) for n in ("mixed_id", "text_key", "mixed_source", "taken")]
    parts = _taken(docs, weights, share, most_epochs, block_words).groupBy("doc_id", "text_key", "source").agg(
        F.ceil(F.sum("taken") / F.count("*")).alias("taken")).where("taken > 0")
    chosen = materialize(parts, "mix").toDF(*names)
    doc_id, key, source, _ = names
    same = (docs["doc_id"].eqNullSafe(chosen[doc_id]) & (F.xxhash64(docs["text"]) == chosen[key])
            & docs["source"].cast("string").eqNullSafe(chosen[source]))
    return docs.join(hashed(chosen), same).drop(doc_id, key, source)
