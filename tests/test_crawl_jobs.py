"""Crawl-table, host and streaming jobs against brute-force Python versions."""

import pytest

import crawl_model as model
from compare import same_bag
from crawlrank.plans import crawl, hosts, links, store, streams

JOBS = {
    "decode_messages": crawl.decode_messages,
    "summaries": crawl.summaries,
    "build_documents": crawl.build_documents,
    "message_edges": crawl.message_edges,
    "document_ids": crawl.document_ids,
    "child_ids": crawl.child_ids,
    "quarantine_crawl_records": crawl.quarantine_crawl_records,
    "current_crawl_messages": crawl.current_crawl_messages,
    "replayed_records": crawl.replayed_records,
    "crawl_quality_report": crawl.crawl_quality_report,
    "url_index": crawl.url_index,
    "crawl_frontier": crawl.crawl_frontier,
    "recrawl_counts": crawl.recrawl_counts,
    "duplicate_content": crawl.duplicate_content,
    "url_variants": crawl.url_variants,
    "link_churn": crawl.link_churn,
    "host_link_graph": hosts.host_link_graph,
    "host_pagerank": hosts.host_pagerank,
    "host_summary": hosts.host_summary,
    "host_rank_totals": hosts.host_rank_totals,
    "host_crawl_coverage": hosts.host_crawl_coverage,
    "documents_replace": store.documents_replace,
    "relationships_append": links.relationships_append,
    "ingest_documents": streams.ingest_documents,
    "ingest_with_relationships": streams.ingest_with_relationships,
    "read_crawl_streams": streams.read_crawl_streams,
    "stream_source": streams.stream_source,
    "crawl_rate_by_hour": streams.crawl_rate_by_hour,
    "hourly_link_activity": streams.hourly_link_activity,
    "stream_new_pages": streams.stream_new_pages,
}

_models = {}


def _crawl(path):
    if path not in _models:
        _models[path] = model.Crawl(path)
    return _models[path]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_brute_force(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = JOBS[name](spark, path).collect()
    expected = getattr(model, name)(_crawl(path))
    same_bag(got, expected)


@pytest.mark.parametrize("name", ["recrawl_counts"])
def test_ordered_scans_stitch_seq_ranges(spark, sf001, monkeypatch, name):
    """With tiny seq ranges every url's history spans many ranges; results must not change."""
    from crawlrank.operators import crawl as crawl_ops
    monkeypatch.setattr(crawl_ops, "SEQ_SPAN", 7)
    same_bag(JOBS[name](spark, sf001).collect(), getattr(model, name)(_crawl(sf001)))


def test_crawl_lag_stitches_seq_ranges(spark, sf001, monkeypatch):
    from compare import duckdb_over
    from crawlrank.operators import crawl as crawl_ops
    expected = duckdb_over(sf001).execute(crawl.CRAWL_LAG_BY_SHARD_SQL).fetchall()
    monkeypatch.setattr(crawl_ops, "SEQ_SPAN", 5)
    same_bag(crawl.crawl_lag_by_shard(spark, sf001).collect(), expected)


def _range_crawl(path, lo, hi):
    c = model.Crawl(path)
    c.records = [r for r in c.records if lo <= r["seq"] < hi]
    c.classified = [j for j in c.classified if lo <= j[0]["seq"] < hi]
    c.valid = [v for v in c.valid if lo <= v[0]["seq"] < hi]
    return c


def test_documents_replace_range(spark, sf001):
    got = store.documents_replace(spark, sf001, from_seq=40, to_seq=150).collect()
    same_bag(got, model.documents_replace(_range_crawl(sf001, 40, 150)))


def test_relationships_append_range(spark, sf001):
    got = links.relationships_append(spark, sf001, from_seq=40, to_seq=150).collect()
    same_bag(got, model.relationships_append(_range_crawl(sf001, 40, 150)))


def test_read_crawl_streams_start_positions(spark, sf001):
    c = _crawl(sf001)
    got = streams.read_crawl_streams(spark, sf001, start_seq=100).collect()
    same_bag(got, [r for r in model.read_crawl_streams(c) if r[0] >= 100])
    from crawlrank.sources import tables as T
    from crawlrank.streaming.source import read_crawl_streams
    stream = read_crawl_streams(spark, T.table_path(sf001, T.CRAWL_RECORDS), ["crawl-main", "crawl-recrawl"],
                                {"crawl-main": 50, "crawl-recrawl": 200})
    from crawlrank.sources import storage
    out = storage.new_location(spark, "test-streams")
    stream.writeStream.format("parquet").option("checkpointLocation", out + "/ck").trigger(availableNow=True) \
        .start(out + "/rows").awaitTermination()
    expected = [r for r in model.read_crawl_streams(c)
                if r[0] >= {"crawl-main": 50, "crawl-recrawl": 200}.get(r[1], 0) and r[1] in ("crawl-main", "crawl-recrawl")]
    same_bag(spark.read.parquet(out + "/rows").collect(), expected)
