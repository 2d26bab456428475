"""A crawl backlog worked off in batches, against a plain version of its rules and one unbroken ingest."""

import os

import crawl_model as model
import pytest
from helpers import md5_hex

from crawlrank.operators.documents import compare_stores
from crawlrank.plans import streams
from crawlrank.sources.store import DocumentStore
from crawlrank.streaming import backlog


def expected_report(folder, size):
    crawl = model.Crawl(folder)
    stored = {r["id"] for r in model.table(folder, "document_store")}
    rows = []
    for start in range(0, len(crawl.classified), size):
        part = crawl.classified[start:start + size]
        pages = {md5_hex(m["url"]) for _, reason, _, m in part if reason is None}
        rows.append((len(rows) + 1, part[0][0]["seq"], part[-1][0]["seq"], len(part), sum(r[1] is not None for r in part),
                     len(pages - stored), len(pages & stored)))
        stored |= pages
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stopped_and_resumed(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    records = spark.read.parquet(os.path.join(path, "crawl_records.parquet"))
    store = DocumentStore(base=os.path.join(path, "document_store.parquet"))
    first = backlog.work_off(records, store, scratch, max_records=47, fold_after=2, batches=3)
    assert first.count() == 3
    before = backlog.current_store(spark, store, scratch)
    assert before.base != store.base and spark.read.parquet(before.updates).select("batch").distinct().count() == 1
    report = backlog.work_off(records, store, scratch, max_records=47, fold_after=2)
    assert sorted(map(tuple, report.collect())) == expected_report(path, 47)
    result = backlog.current_store(spark, store, scratch).read(spark)
    assert compare_stores(result, streams.ingest_documents(spark, path)).where("differs").count() == 0


def test_a_tenth_of_the_records_by_default(spark, sf001):
    report = streams.ingest_backlog(spark, sf001).collect()
    assert sorted(map(tuple, report)) == expected_report(sf001, 26)


def test_ranges_across_spans(spark):
    seqs = [5, 7, 7, 7, 9, 1 << 21, (1 << 21) + 1, 1 << 22]
    ranges = backlog.seq_ranges(spark.createDataFrame([(s,) for s in seqs], "seq long"), 3).collect()
    assert sorted(map(tuple, ranges)) == [(1, 5, 7, 4), (2, 9, 1 << 21, 2), (3, (1 << 21) + 1, 1 << 22, 2)]


def test_no_records(spark, sf001, scratch):
    records = spark.read.parquet(os.path.join(sf001, "crawl_records.parquet")).where("false")
    assert backlog.work_off(records, DocumentStore(base=None), scratch).count() == 0
