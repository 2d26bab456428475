"""Reading the tables of a crawl catalog.

A catalog is a folder holding one Parquet table per name
(``crawl_records``, ``document_store``, ``relationships``, ``edge_list``,
``rank_runs``).  Readers select only the columns a job needs, so Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_RECORDS = "crawl_records"
DOCUMENT_STORE = "document_store"
RELATIONSHIPS = "relationships"
EDGE_LIST = "edge_list"
RANK_RUNS = "rank_runs"


def table_path(catalog: str, name: str) -> str:
    """Location of table ``name`` in the catalog folder."""
    return f"{catalog.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, catalog: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(catalog, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer input splits than the cluster has cores.

    Parsing crawl payloads is CPU-heavy.  A table stored as a few large
    row groups would otherwise be parsed by a few tasks while the other cores
    wait.  It moves every payload once, which only pays for small tables.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def crawl_records(spark: SparkSession, catalog: str, columns: list[str] | None = None, spread_out: bool = False) -> DataFrame:
    """The raw crawl records; with ``spread_out`` they are dealt to all cores first (see ``spread``)."""
    df = read_table(spark, catalog, CRAWL_RECORDS, columns)
    return spread(df) if spread_out else df


def document_store(spark: SparkSession, catalog: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, catalog, DOCUMENT_STORE, columns)


def relationships(spark: SparkSession, catalog: str) -> DataFrame:
    return read_table(spark, catalog, RELATIONSHIPS, ["father", "child"])


def edge_lines(spark: SparkSession, catalog: str) -> DataFrame:
    return read_table(spark, catalog, EDGE_LIST, ["value"])


def rank_runs(spark: SparkSession, catalog: str) -> DataFrame:
    return read_table(spark, catalog, RANK_RUNS, ["run_id", "job", "id", "pagerank"])
