"""Runs over the whole search store: the catalog link table, stops in either stage, and the final rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

import helpers
from crawlrank.plans import ranking, refresh
from crawlrank.sources import tables as T
from crawlrank.sources.catalog import CatalogLinkTable
from crawlrank.streaming import ingest


def valid_messages(spark, folder):
    """Valid messages by seq."""
    found = [(r.seq, helpers.classify(r.value)[2]) for r in T.crawl_records(spark, folder, ["seq", "value"]).collect()]
    return sorted(((seq, m) for seq, m in found if m), key=lambda x: x[0])


def md5(text):
    return hashlib.md5(text.encode("utf-8", "replace")).hexdigest()


def test_table_is_replaced_and_appended_once(spark):
    table = CatalogLinkTable("links_for_a_test")
    first = spark.createDataFrame([("a", "b"), ("a", "b")], "father string, child string")
    with pytest.raises(ValueError):
        table.append(spark, first, "0")
    table.replace(spark, first)
    more = spark.createDataFrame([("c", None)], "father string, child string")
    assert table.append(spark, more, "0") and not table.append(spark, more, "0")
    assert sorted(map(tuple, spark.table("links_for_a_test").collect()), key=str) == [("a", "b"), ("a", "b"), ("c", None)]
    table.replace(spark, more)
    assert [tuple(r) for r in table.read(spark).collect()] == [("c", None)]


def test_another_table_of_the_name_is_kept(spark):
    spark.range(3).write.saveAsTable("numbers_for_a_test")
    CatalogLinkTable("numbers_for_a_test").replace(spark, spark.createDataFrame([("a", "b")], "father string, child string"))
    assert [tuple(r) for r in spark.table("numbers_for_a_test").collect()] == [("a", "b")]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("numbers_for_a_test_before_")]
    assert len(kept) == 1 and spark.table(kept[0]).count() == 3
    for name in [*kept, "numbers_for_a_test"]:
        spark.sql(f"DROP TABLE {name}")


def test_rank_catalog_links(spark, sf001):
    links = [(r.id, c) for r in T.document_store(spark, sf001, ["id", "children"]).collect() for c in r.children or []]
    links += [(md5(m["url"]), md5(u)) for _, m in valid_messages(spark, sf001) for u in m["urls"]]
    ranks = helpers.converged_ranks(sorted(set(links)))
    for _ in range(2):  # running it again gives the same rows
        got = {r.id: r for r in refresh.rank_catalog_links(spark, sf001).collect()}
        assert set(got) == {f for f, _ in links}
        for father in list(got)[::7]:
            children = [c for f, c in links if f == father]
            assert (got[father].links, got[father].distinct_links) == (len(children), len(set(children)))
            assert got[father].pagerank == pytest.approx(ranks[father][0], rel=1e-9)


def rows(store):
    return {r.id: (r.url, r.title, r.documentType, r.document, tuple(r.children or ()), round(r.pagerank, 9) if r.pagerank is not None else None)
            for r in store.collect()}


def test_refresh_survives_a_stop_in_either_stage(spark, sf001, scratch, monkeypatch):
    expected = {r.id: [r.url, r.title, r.documentType, r.document, tuple(r.children or ()), r.pagerank] for r in T.document_store(spark, sf001).collect()}
    for _, m in valid_messages(spark, sf001):
        expected[md5(m["url"])] = [m["url"], m["title"], m["documentType"], m["document"], tuple(map(md5, m["urls"])), 0.0]
    ranks = helpers.converged_ranks([(i, c) for i, r in expected.items() for c in r[4]])
    for i, row in expected.items():
        row[5] = round(ranks[i][0] if i in ranks else row[5], 9) if i in ranks or row[5] is not None else None
    expected = {i: tuple(r) for i, r in expected.items()}

    def stop(*_args, **_options):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:  # ingest stops before its first batch is complete
        patch.setattr(ingest, "latest_documents", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            refresh.refresh_search_store(spark, sf001, scratch)
    with monkeypatch.context() as patch:  # ranking stops when everything is ingested
        patch.setattr(ranking, "write_version", stop)
        with pytest.raises(InterruptedError):
            refresh.refresh_search_store(spark, sf001, scratch)
    assert rows(refresh.refresh_search_store(spark, sf001, scratch)) == expected
    with monkeypatch.context() as patch:  # a finished run is only read
        patch.setattr(ranking, "rank_documents_job", stop)
        assert rows(refresh.refresh_search_store(spark, sf001, scratch)) == expected
    log = refresh.StageLog(spark, scratch).read().where(F.col("stage") == "rank").collect()
    assert [(r.links_read, r.pages_ranked) for r in log] == [(sum(len(r[4]) for r in expected.values()), len(set(ranks) & set(expected)))]
