"""Approximate answers for very large tables, with their error bounds.

Each uses a mergeable sketch that Spark builds per task and combines, so
the cost is one pass with a small, fixed-size partial state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ counters.  At 0.5% a
# reported count is within 2% of the truth with overwhelming probability.
DISTINCT_RSD = 0.005
# Rank accuracy of percentile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99]


def approx_distinct_edges(links: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: exact ``total`` rows and ``distinct_estimate`` of distinct (father, child) pairs."""
    return links.agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct(F.struct("father", "child"), rsd).alias("distinct_estimate"),
    )


def approx_daily_pages(classified: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per calendar day of ``crawl_ts``: exact records and an estimate of distinct valid urls."""
    valid_url = F.when(F.col("reason").isNull(), F.col("url"))
    return classified.groupBy(F.to_date("crawl_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(valid_url, rsd).alias("pages_estimate"),
    )


def approx_rank_quantiles(store: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles 0.1 … 0.9 and 0.99 of stored ranks above 0."""
    ranks = store.where(F.col("pagerank").isNotNull() & (F.col("pagerank") > 0))
    sketch = ranks.agg(F.percentile_approx("pagerank", QUANTILES, accuracy).alias("v"))
    levels = F.array(*[F.lit(q) for q in QUANTILES])
    exploded = sketch.where(F.col("v").isNotNull()).select(F.posexplode("v").alias("i", "value"))
    return exploded.select(F.get(levels, F.col("i")).alias("quantile"), "value")


def frequent_link_targets(links: DataFrame, share: float = 0.01) -> DataFrame:
    """Children holding at least ``share`` of all links, with their link counts.

    A frequent-items sketch (one pass, at most ``2 / share`` counters per task)
    proposes every child above half the share; those few candidates are then
    counted exactly in a second pass that broadcasts them.  The output keeps
    candidates whose exact count reaches the share, so nothing below it can
    appear and nothing above it is missed.
    """
    total = links.count()
    if total == 0:
        return links.sparkSession.createDataFrame([], "child string, links_estimate bigint")
    sketch = links.select("child").freqItems(["child"], support=share / 2)
    candidates = sketch.select(F.explode("child_freqItems").alias("child"))
    counted = links.select("child").join(F.broadcast(candidates), "child").groupBy("child").agg(
        F.count(F.lit(1)).alias("links_estimate"))
    return counted.where(F.col("links_estimate") >= F.lit(share * total))
