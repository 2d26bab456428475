"""Rank vectors: the output of earlier ranking runs and how ranks are filtered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def positive(ranks: DataFrame) -> DataFrame:
    """Rows with a real rank: non-null and above 0."""
    return ranks.where(F.col("pagerank").isNotNull() & (F.col("pagerank") > 0))


def positive_ranks(rank_runs: DataFrame) -> DataFrame:
    """One ``(run_id, id, pagerank)`` per run and page with a rank above 0; repeat rows collapse."""
    return positive(rank_runs).groupBy("run_id", "id").agg(F.max("pagerank").alias("pagerank"))


def _latest(rank_runs: DataFrame) -> DataFrame:
    """``id, pagerank, run_id, runs``: the positive rank of each page's latest run."""
    per_run = positive(rank_runs).groupBy("id", "run_id").agg(F.max("pagerank").alias("pagerank"))
    return per_run.groupBy("id").agg(
        F.max_by("pagerank", "run_id").alias("pagerank"),
        F.max("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("runs"),
    )


def latest_ranks(rank_runs: DataFrame) -> DataFrame:
    """Per page: the positive rank of its latest run, that run and job, and the number of runs.

    The aggregates keep only fixed-width buffers (``max_by`` of a double by a
    long), so Spark runs them as hash aggregates that combine on the map side;
    the job name is attached afterwards from the table of runs, which has one
    row per ranking run ever made and is broadcast.
    """
    jobs = positive(rank_runs).select("run_id", "job").distinct()
    return _latest(rank_runs).join(F.broadcast(jobs), "run_id").select("id", "pagerank", "run_id", "job", "runs")


def current_ranks(rank_runs: DataFrame) -> DataFrame:
    """``(id, pagerank)``: the latest positive rank of each page."""
    return _latest(rank_runs).select("id", "pagerank")


def ranks_for_documents(ranks: DataFrame, store: DataFrame) -> DataFrame:
    """Ranks of pages that have a row in the store (stubs count)."""
    return ranks.join(store.select("id"), "id", "left_semi").select("id", "pagerank")


def ranks_for_sources(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Ranks of pages that link somewhere (appear as a father)."""
    return ranks.join(links.select(F.col("father").alias("id")).distinct(), "id", "left_semi").select("id", "pagerank")


def rank_drift(rank_runs: DataFrame) -> DataFrame:
    """Per ranking job and page: the rank in the job's previous and latest runs, and the change.

    Only positive ranks count; a page missing from one of the two runs has a
    null there and a null change.  The two latest runs of each job come from
    the distinct ``(job, run_id)`` pairs, a table with one row per run.
    """
    runs = rank_runs.select("job", "run_id").distinct()
    order = F.row_number().over(Window.partitionBy("job").orderBy(F.desc("run_id")))
    latest_two = runs.withColumn("age", order).where(F.col("age") <= 2)
    per_run = positive(rank_runs).groupBy("job", "run_id", "id").agg(F.max("pagerank").alias("pagerank"))
    # At most two runs per job: a table bounded by twice the number of jobs.
    picked = per_run.join(F.broadcast(latest_two), ["job", "run_id"])
    pivot = picked.groupBy("job", "id").agg(
        F.max(F.when(F.col("age") == 2, F.col("pagerank"))).alias("previous_rank"),
        F.max(F.when(F.col("age") == 1, F.col("pagerank"))).alias("latest_rank"),
    )
    return pivot.select("job", "id", "previous_rank", "latest_rank",
                        (F.col("latest_rank") - F.col("previous_rank")).alias("change"))
