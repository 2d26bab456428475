"""Quality rules whose cut-offs follow the corpus.

Every document gets a few measures (share of symbols, capitals, repeated
words, ...).  Instead of one fixed cut-off for all, each language and source
has its own fence per measure, taken from quantiles of its documents.  The
quantiles come from a sketch with logarithmic bins: plain counts per bin, so
sketches of parts of a corpus are merged by adding them.  The fence of a source
is blended with that of its language, and this with that of everything: the
more documents a group has, the more its own fence weighs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.llm.text import free_name, let, words
from crawlrank.sources.storage import materialize

#: Words per window when looking for passages that a text repeats; a power of two.
WINDOW_WORDS = 8

#: Per measure, the distance above the upper quartile that is always allowed.
#: It keeps a source of very uniform documents from losing ordinary ones.
ALLOWANCE = {"symbols": 0.02, "marks": 0.08, "capitals": 0.15, "duplicate_lines": 0.4, "repeated_words": 0.3,
             "word_length": 3.0}

#: Quartile distances above the upper quartile at which a document is an outlier.
FENCE = 4.0

#: With so many documents, a group's own fence weighs as much as that of the larger group around it.
EVEN_DOCUMENTS = 200

BIN_BASE, LOWEST = 1.05, 1e-4

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]


def _window_hashes(w: Column) -> Column:
    """A hash of the eight words from each position on, put together from hashes of one, two and four."""
    def pairs(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes = F.transform(w, lambda x: F.xxhash64(x))
    for step in (1, 2, 4):
        hashes = pairs(hashes, step)
    return F.slice(hashes, 1, F.size(w) - WINDOW_WORDS + 1)


def repeated_words(w: Column) -> Column:
    """Words of ``w`` inside windows of eight words that occur at least twice, the first occurrence included.

    ``w`` must be a column or a value bound by ``let``.
    """
    width = WINDOW_WORDS

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, k: (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"])),
            lambda x: x["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + width - F.greatest(a["end"] - i, F.lit(0))).alias("n"),
                                  (i + width).alias("end")),
            lambda a: a["n"])

    return F.when(F.size(w) <= width, 0).otherwise(
        let(_window_hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """A struct of the counts in ``MEASURES``; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    # What is neither a small letter, a digit nor white space is little text, and the rest is counted in it.
    rare = F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\p{N}\s]+", "")

    def counted(value: Column, others: str) -> Column:
        return F.length(F.regexp_replace(value, others, "")).cast("long")

    return let(words(text), lambda w: let(lines, lambda x: let(rare, lambda r: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        counted(r, r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(x).cast("long").alias("n_lines"),
        counted(r, r"\p{L}+").alias("n_marks"),
        counted(r, r"[^\p{Lu}]+").alias("n_capitals")))))


def _ratios(m: Column) -> dict[str, Column]:
    chars, n_words = F.greatest(m["word_chars"], F.lit(1)), F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols": m["n_symbols"] / chars,
        "marks": m["n_marks"] / chars,
        "capitals": m["n_capitals"] / chars,
        "duplicate_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeated_words": m["n_repeat_words"] / n_words,
        "word_length": m["word_chars"] / n_words,
    }


def base_failed(m: Column) -> Column:
    """Too few words for any verdict, or more than 30% of them in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def sketches(measured: DataFrame) -> DataFrame:
    """Mergeable quantile sketches: documents per language, source, measure and logarithmic bin.

    ``measured`` has ``lang``, ``source`` and ``m`` (see ``measures``).  Add the
    counts of two results to get the sketch of both corpora.
    """
    def bin_of(value: Column) -> Column:
        return F.when(value <= LOWEST, 0).otherwise(F.ceil(F.log(value / LOWEST) / math.log(BIN_BASE)).cast("int"))

    bins = F.array(*[F.struct(F.lit(k).alias("measure"), bin_of(v).alias("bin"))
                     for k, v in _ratios(F.col("m")).items()])
    return (measured.where(~base_failed(F.col("m")))
            .select("lang", "source", F.inline(bins))
            .groupBy("lang", "source", "measure", "bin").agg(F.count("*").alias("n")))


def fences(sketch: DataFrame) -> DataFrame:
    """Per language and source, a map from measure to the highest value that is still ordinary."""
    levels = F.array(F.struct(F.lit(0).alias("level"), F.col("lang").alias("l"), F.col("source").alias("s")),
                     F.struct(F.lit(1).alias("level"), F.col("lang").alias("l"), F.lit(None).cast("string").alias("s")),
                     F.struct(F.lit(2).alias("level"), F.lit(None).cast("string").alias("l"),
                              F.lit(None).cast("string").alias("s")))
    merged = (sketch.select("measure", "bin", "n", F.inline(levels))
              .groupBy("level", "l", "s", "measure", "bin").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("level", "l", "s", "measure")
    value = F.when(F.col("bin") == 0, 0.0).otherwise(LOWEST * F.pow(F.lit(BIN_BASE), F.col("bin")))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("below") >= q * F.col("total"), value))

    allowance = F.create_map(*[F.lit(x) for pair in ALLOWANCE.items() for x in pair])
    found = (merged.withColumn("below", F.sum("n").over(group.orderBy("bin")))
             .withColumn("total", F.sum("n").over(group))
             .groupBy("level", "l", "s", "measure")
             .agg(F.max("total").alias("total"), quantile(0.25).alias("low"), quantile(0.75).alias("high"))
             .withColumn("fence", F.col("high") + FENCE * (F.col("high") - F.col("low")) + allowance[F.col("measure")]))
    wanted = sketch.select("lang", "source").distinct().select(
        F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"), F.inline(levels))
    same = F.lit(True)
    for c in ("level", "l", "s"):
        same = same & wanted[c].eqNullSafe(found[c])

    def at(level: int, column: str) -> Column:
        return F.max(F.when(found["level"] == level, found[column]))

    blended = at(2, "fence")
    for level in (1, 0):
        weight = at(level, "total") / (at(level, "total") + EVEN_DOCUMENTS)
        blended = weight * at(level, "fence") + (1 - weight) * blended
    return (wanted.join(found, same).groupBy("fence_lang", "fence_source", "measure").agg(blended.alias("fence"))
            .groupBy("fence_lang", "fence_source")
            .agg(F.map_from_entries(F.collect_list(F.struct("measure", "fence"))).alias("fence")))


def _within(m: Column, fence: Column) -> Column:
    checks = [F.coalesce(v <= fence[k], F.lit(True)) for k, v in _ratios(m).items()]
    passed = checks[0]
    for check in checks[1:]:
        passed = passed & check
    return passed


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  A null or empty
    text has no words and fails the base rule.  Null languages and sources
    form groups of their own.  Repeated rows are judged one by one, and an
    empty table gives an empty result.
    """
    measured = materialize(docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"),
                                       measures(F.col("text")).alias("m")), "quality-measures")
    limits = materialize(fences(sketches(measured)), "quality-fences")
    on = F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source"))
    failed = base_failed(F.col("m"))
    return measured.join(limits, on, "left").select(
        "doc_id", *[F.col("m")[c].alias(c) for c in MEASURES[:5]], failed.alias("base_failed"),
        (~failed & _within(F.col("m"), F.col("fence"))).alias("kept"), *[F.col("m")[c].alias(c) for c in MEASURES[5:]])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules of ``judge``, with their columns unchanged.

    The measures are computed a second time while filtering: that costs less
    than moving every text through a join with the verdicts.
    """
    measured = materialize(docs.select(F.col("lang").cast("string"), F.col("source").cast("string"),
                                       measures(F.col("text")).alias("m")), "quality-measures")
    limits = materialize(fences(sketches(measured)), "quality-fences")
    lang, source, fence = (free_name(docs, x) for x in ("fence_lang", "fence_source", "fence"))
    limits = limits.toDF(lang, source, fence)
    on = docs["lang"].cast("string").eqNullSafe(limits[lang]) & docs["source"].cast("string").eqNullSafe(limits[source])
    # Bound by let: a filter over a column of measures would compute them again for every comparison.
    good = let(measures(docs["text"]), lambda m: ~base_failed(m) & _within(m, F.col(fence)))
    return docs.join(limits, on, "left").where(good).select(*[docs[c] for c in docs.columns])
