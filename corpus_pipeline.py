"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept.  ``run`` writes the result of every stage as a Parquet table
in the shared folder and reads it back, so a failed stage can be repeated from
the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.llm import decontamination, line_windows, mixing, quality, simhash
from crawlrank.llm.text import free_name
from crawlrank.sources.storage import materialize
from crawlrank.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line passages that stand earlier; those that consisted of nothing else go."""
    removed = free_name(docs, "removed")
    left = line_windows.drop_copied_lines(docs)
    return left.where((F.size(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(removed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with the number of words taken."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
