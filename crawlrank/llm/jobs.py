"""Corpus jobs over the tables of a catalog folder: ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.llm import (
    decontamination,
    language_model,
    licences,
    line_windows,
    mixing,
    quality,
    simhash,
    toxicity,
    unit_dedup,
)
from crawlrank.llm.hard_negatives import mine
from crawlrank.llm.personal_data import KINDS, find_personal_data, labelled_examples, train
from crawlrank.llm.repetitions import collapse_runs
from crawlrank.sources.tables import read_table


def quality_rules(spark: SparkSession, catalog: str) -> DataFrame:
    """Measures of every document and whether it passes the limits of its language and source."""
    return quality.judge(read_table(spark, catalog, "documents"))


def contamination(spark: SparkSession, catalog: str) -> DataFrame:
    """How much of every document are passages of the benchmark."""
    return decontamination.contamination(read_table(spark, catalog, "documents"), read_table(spark, catalog, "benchmark"))


def source_mix(spark: SparkSession, catalog: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, catalog, "documents"))


def near_duplicates(spark: SparkSession, catalog: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return simhash.near_duplicates(read_table(spark, catalog, "documents"))


def line_deduplication(spark: SparkSession, catalog: str) -> DataFrame:
    """Every document without the line passages that stand earlier in the corpus."""
    return line_windows.drop_copied_lines(read_table(spark, catalog, "documents", ["doc_id", "text"]))


def copied_passages(spark: SparkSession, catalog: str) -> DataFrame:
    """The sentences of every document that stand earlier in the corpus, with their places."""
    return unit_dedup.copied_units(read_table(spark, catalog, "documents", ["doc_id", "text"])).drop("text_key")


def text_probability(spark: SparkSession, catalog: str) -> DataFrame:
    """How probable every document is under a language model of the corpus."""
    return language_model.scored_documents(read_table(spark, catalog, "documents"))


def toxicity_scores(spark: SparkSession, catalog: str) -> DataFrame:
    """How likely every document is toxic, and its sentences to blame."""
    return toxicity.scored_documents(read_table(spark, catalog, "documents"), read_table(spark, catalog, "labels"))


def licence_notices(spark: SparkSession, catalog: str) -> DataFrame:
    """The licences that every document names."""
    return licences.scan(read_table(spark, catalog, "documents"))


def repetitions(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document (``doc_id``, ``text``): their number, the longest, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs, keep=["doc_id"])
    # The longest run comes first; of equally long ones that with the smallest start, then period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = F.col("longest.start"), -F.col("longest.col1"), F.col("longest.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def personal_data(spark: SparkSession, catalog: str) -> DataFrame:
    """The e-mail and IP addresses, cards and phone numbers in every document."""
    found = find_personal_data(read_table(spark, catalog, "documents", ["doc_id", "text"]), train(labelled_examples(spark)), keep=["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("usual"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def hard_negatives(rows: DataFrame, anchors: Column) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are clearly further away."""
    return mine(rows, anchors).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"))
