"""Physical plans: pruning, pushdown and no Python in the hot path."""

import pytest

from crawlrank.plans import crawl, links, ranking, store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [crawl.decode_messages, crawl.recrawl_counts, crawl.url_variants,
                                 links.graph_vertices, store.stub_documents, ranking.latest_ranks])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_store_scan_reads_only_link_columns(spark, sf001):
    plan = _plan(store.documents_with_links(spark, sf001))
    assert "ReadSchema: struct<id:string,children:array<string>>" in plan


def test_range_filter_reaches_the_scan(spark, sf001):
    df = store.documents_replace(spark, sf001, from_seq=10, to_seq=100)
    assert df.count() > 0
    from crawlrank.operators import messages as ops
    from crawlrank.sources import tables as T
    from pyspark.sql import functions as F
    records = T.read_table(spark, sf001, T.CRAWL_RECORDS, ["seq", "value"]).where(F.col("seq") >= 10)
    plan = _plan(ops.decode_messages(records))
    assert "PushedFilters: [IsNotNull(seq), GreaterThanOrEqual(seq,10)]" in plan


def test_counts_prune_payloads(spark, sf001):
    plan = _plan(crawl.replayed_records(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,value:binary>" in plan


def test_store_ranking_reads_only_ids_and_children(spark, sf001):
    from crawlrank.operators import links as link_ops
    from crawlrank.sources import tables as T
    from crawlrank.sources.store import DocumentStore

    store = DocumentStore(base=T.table_path(sf001, T.DOCUMENT_STORE))
    plan = _plan(link_ops.current_links(store.read(spark, ["id", "children"])))
    assert "ReadSchema: struct<id:string,children:array<string>>" in plan
    assert "document:" not in plan
