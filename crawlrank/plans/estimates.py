"""Approximate reports for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlrank.operators import estimates as est
from crawlrank.operators import messages as msg_ops
from crawlrank.sources import tables as T


def approx_distinct_edges(spark: SparkSession, catalog: str) -> DataFrame:
    """Exact link rows and an estimate of distinct links (within 2%)."""
    return est.approx_distinct_edges(T.relationships(spark, catalog))


def approx_daily_pages(spark: SparkSession, catalog: str) -> DataFrame:
    """Per crawl day: exact records and an estimate of distinct valid urls (within 3%)."""
    records = T.crawl_records(spark, catalog, ["seq", "crawl_ts", "value"])
    classified = msg_ops.classify_records(records, keep=["seq", "crawl_ts"])
    return est.approx_daily_pages(classified)


def approx_rank_quantiles(spark: SparkSession, catalog: str) -> DataFrame:
    """Approximate quantiles of stored ranks above zero."""
    return est.approx_rank_quantiles(T.document_store(spark, catalog, ["pagerank"]))


def frequent_link_targets(spark: SparkSession, catalog: str) -> DataFrame:
    """Pages holding at least one percent of all stored links."""
    return est.frequent_link_targets(T.relationships(spark, catalog))
