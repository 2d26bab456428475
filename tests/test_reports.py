"""Counts that jobs report about themselves, and the ranking that must not return unfinished ranks."""

import pytest

import helpers
from crawlrank.operators import pagerank as pr
from crawlrank.plans import ranking, streams
from crawlrank.sources import tables as T


def test_rank_run_stats(spark, sf001):
    store = {r.id: r.children or [] for r in T.document_store(spark, sf001, ["id", "children"]).collect()}
    stored = [(i, c) for i, children in store.items() for c in children]
    table = {tuple(r) for r in T.relationships(spark, sf001).collect()}
    lines = [r.value.split() for r in T.edge_lines(spark, sf001).collect()]
    expected = {
        ranking.DOCUMENTS: (len(stored), len({i for link in stored for i in link} & set(store))),
        ranking.RELATIONSHIPS: (len(table), len({f for f, _ in table})),
        ranking.EDGE_LIST: (len(lines), len(helpers.fixed_ranks([tuple(x[:2]) for x in lines if len(x) > 1]))),
    }
    assert {r.job: (r.edges_read, r.pages_ranked) for r in ranking.rank_run_stats(spark, sf001).collect()} == expected


def test_stream_batches(spark, sf001):
    found = [helpers.classify(r.value)[2] for r in T.crawl_records(spark, sf001, ["value"]).collect()]
    valid = [m for m in found if m]
    log = streams.stream_batches(spark, sf001).collect()
    assert sum(r.records for r in log) == len(found) and sum(r.quarantined for r in log) == len(found) - len(valid)
    assert sum(r.valid for r in log) == len(valid) and sum(r.links for r in log) == sum(len(m["urls"]) for m in valid)
    assert all(r.links_appended for r in log)


def test_a_micro_batch_takes_many_small_files(spark, sf001, scratch):
    records = T.crawl_records(spark, sf001)
    records.repartition(6).write.parquet(T.table_path(scratch, T.CRAWL_RECORDS))
    log = streams.stream_batches(spark, scratch).collect()
    assert [r.records for r in log] == [records.count()]
    log = streams.stream_batches(spark, scratch, batch_bytes=1).collect()
    assert len(log) == 6 and sum(r.records for r in log) == records.count()


def test_unfinished_ranks_are_not_returned(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a")], "father string, child string")
    with pytest.raises(pr.NotConvergedError):
        pr.pagerank_converged(links, max_rounds=3)
