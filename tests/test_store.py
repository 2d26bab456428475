"""Keyed writes to the document store and the link table, batch and streaming.

Every record and document here is made up for the tests.
"""

import json
import os

import pytest

from pyspark.sql import functions as F

import helpers
from crawlrank.operators import documents as doc_ops
from crawlrank.operators import links as link_ops
from crawlrank.plans import streams
from crawlrank.schemas import DOCUMENT, RAW_RECORD
from crawlrank.sources.store import DocumentStore, LinkTable, write_version
from crawlrank.streaming import ingest
from crawlrank.streaming.source import crawl_stream


def _doc(i, url, rank=0.0, children=()):
    return (i, url, f"t-{i}", "s...", "html", "d", list(children), rank)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _msg(url, urls, doc="body"):
    return json.dumps({"url": url, "title": url, "document": doc, "documentType": "html", "urls": urls}).encode()


def _record(seq, payload):
    import datetime
    return (seq, "crawl-main", "shard-0000", datetime.datetime(2026, 5, 1, 0, seq % 60), payload)


def test_merge_ranks_changes_only_rank_and_adds_stubs(spark):
    store = spark.createDataFrame([_doc("a", "u-a", 0.0, ["b"]), _doc("b", "u-b", 0.3)], DOCUMENT)
    ranks = spark.createDataFrame([("a", 0.5), ("z", 0.2)], "id string, pagerank double")
    once = doc_ops.merge_ranks(store, ranks)
    twice = doc_ops.merge_ranks(once, ranks)
    assert _rows(once) == _rows(twice)
    got = {r["id"]: r for r in once.collect()}
    assert got["a"]["pagerank"] == 0.5 and got["a"]["children"] == ["b"] and got["a"]["url"] == "u-a"
    assert got["b"]["pagerank"] == 0.3
    assert got["z"]["url"] is None and got["z"]["pagerank"] == 0.2


def test_replace_documents_replaces_whole_rows(spark):
    store = spark.createDataFrame([_doc("a", "u-a", 0.7, ["b"]), (("z", None, None, None, None, None, None, 0.2))],
                                  DOCUMENT)
    new = spark.createDataFrame([_doc("z", "u-z", 0.0, ["a"]), _doc("c", "u-c")], DOCUMENT)
    once = doc_ops.replace_documents(store, new)
    assert _rows(once) == _rows(doc_ops.replace_documents(once, new))
    got = {r["id"]: r for r in once.collect()}
    assert got["z"]["url"] == "u-z" and got["z"]["pagerank"] == 0.0
    assert got["a"]["pagerank"] == 0.7 and set(got) == {"a", "c", "z"}


def test_replace_with_stubs(spark):
    store = spark.createDataFrame([_doc("a", "u-a", 0.7, ["b"]), _doc("b", "u-b")], DOCUMENT)
    ranks = spark.createDataFrame([("a", 1.5), ("q", 0.9)], "id string, pagerank double")
    got = {r["id"]: r for r in doc_ops.replace_with_stubs(store, ranks).collect()}
    assert got["a"]["url"] is None and got["a"]["children"] is None and got["a"]["pagerank"] == 1.5
    assert got["b"]["url"] == "u-b" and got["q"]["pagerank"] == 0.9


def test_link_table_append_once_per_batch(spark, scratch):
    table = LinkTable(base=None, appended=os.path.join(scratch, "links"))
    assert table.read(spark).count() == 0
    batch = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "a")], "father string, child string")
    assert table.append(spark, batch, "1") is True
    assert table.append(spark, batch, "1") is False
    assert table.append(spark, batch, "2") is True
    assert sorted(tuple(r) for r in table.read(spark).collect()) == sorted([("a", "b")] * 4 + [("a", "a")] * 2)


def test_newest_update_wins_whatever_the_batch_order(spark, scratch):
    store = DocumentStore(base=None, updates=os.path.join(scratch, "updates"))
    newer = spark.createDataFrame([(9,) + _doc("a", "u-a")], "seq long, " + DOCUMENT.simpleString()[7:-1])
    older = spark.createDataFrame([(3,) + _doc("a", "u-old")], "seq long, " + DOCUMENT.simpleString()[7:-1])
    store.append_batch(spark, newer, "b1")
    store.append_batch(spark, older, "b2")
    assert [r["url"] for r in store.read(spark).collect()] == ["u-a"]


def _write_source(spark, folder, name, records):
    """Land one file of raw records in the source folder, as a crawler would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("seq", pa.int64()), ("stream_name", pa.string()), ("shard", pa.string()),
                        ("crawl_ts", pa.timestamp("us")), ("value", pa.binary())])
    columns = list(zip(*records))
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table([list(c) for c in columns], schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_stream_restart_and_replay_equal_one_batch(spark, scratch):
    source = os.path.join(scratch, "source")
    first = [_record(1, _msg("https://x.test/a", ["https://x.test/b", "https://x.test/b"])),
             _record(2, _msg("https://x.test/b", [])),
             _record(3, b"{not json")]
    second = [_record(4, _msg("https://x.test/a", ["https://x.test/c"], doc="new")),
              _record(5, _msg("https://x.test/a", ["https://x.test/c"], doc="new")),
              _record(6, None)]
    _write_source(spark, source, "part1", first)
    base = os.path.join(scratch, "base")
    write_version(spark.createDataFrame([("z", None, None, None, None, None, None, 0.2)], DOCUMENT), base)
    targets = ingest.IngestTargets(
        store=DocumentStore(base=base, updates=os.path.join(scratch, "updates")),
        quarantine=os.path.join(scratch, "quarantine"),
        links=LinkTable(base=None, appended=os.path.join(scratch, "links")),
        batch_log=os.path.join(scratch, "log"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def drain():
        ingest.drain(crawl_stream(spark, source, max_files_per_trigger=1), targets, checkpoint)

    drain()
    _write_source(spark, source, "part2", second)
    drain()
    drain()
    store = {r["id"]: r for r in targets.store.read(spark).collect()}
    a = helpers.md5_hex("https://x.test/a")
    assert store[a]["document"] == "new"
    assert store[a]["children"] == [helpers.md5_hex("https://x.test/c")]
    assert store["z"]["pagerank"] == 0.2 and len(store) == 3
    got_links = sorted(tuple(r) for r in targets.links.read(spark).collect())
    b, c = helpers.md5_hex("https://x.test/b"), helpers.md5_hex("https://x.test/c")
    assert got_links == sorted([(a, b), (a, b), (a, c), (a, c)])
    quarantined = sorted(r["seq"] for r in spark.read.parquet(targets.quarantine).collect())
    assert quarantined == [3, 6]
    # A micro-batch run again with the same id (a replay after a restart) changes nothing.
    replay = spark.createDataFrame(second, RAW_RECORD)
    ingest.ingest_batch(replay, 1, targets)
    assert sorted(tuple(r) for r in targets.links.read(spark).collect()) == got_links
    assert {r["id"]: tuple(r) for r in targets.store.read(spark).collect()} == {k: tuple(v) for k, v in store.items()}


def test_write_sequence(spark, scratch):
    """Ingest, re-ingest, replay, rank merge, re-crawl with new links, rebuild."""
    a, b, c = (helpers.md5_hex(f"https://x.test/{p}") for p in "abc")
    targets = ingest.IngestTargets(
        store=DocumentStore(base=None, updates=os.path.join(scratch, "u1")),
        quarantine=os.path.join(scratch, "q"),
        links=LinkTable(base=None, appended=os.path.join(scratch, "links")))
    batch = spark.createDataFrame([_record(1, _msg("https://x.test/a", ["https://x.test/b"]))], RAW_RECORD)
    ingest.ingest_batch(batch, 0, targets)
    ingest.ingest_batch(batch, 1, targets)
    ingest.ingest_batch(batch, 1, targets)
    stats = link_ops.edge_stats(targets.links.read(spark)).first()
    assert (stats["total"], stats["distinct"]) == (2, 1)
    merged = os.path.join(scratch, "v2")
    ranks = spark.createDataFrame([(a, 0.5), ("zz", 0.2)], "id string, pagerank double")
    write_version(doc_ops.merge_ranks(targets.store.read(spark), ranks), merged)
    after_merge = {r["id"]: r for r in DocumentStore(base=merged).read(spark).collect()}
    assert after_merge[a]["pagerank"] == 0.5 and after_merge[a]["url"] == "https://x.test/a"
    assert after_merge["zz"]["url"] is None
    targets2 = ingest.IngestTargets(store=DocumentStore(base=merged, updates=os.path.join(scratch, "u2")),
                                    quarantine=targets.quarantine, links=targets.links)
    recrawl = spark.createDataFrame([_record(2, _msg("https://x.test/a", ["https://x.test/c"]))], RAW_RECORD)
    ingest.ingest_batch(recrawl, 2, targets2)
    now = {r["id"]: r for r in targets2.store.read(spark).collect()}
    assert now[a]["pagerank"] == 0.0 and now[a]["children"] == [c] and now["zz"]["pagerank"] == 0.2
    assert sorted(tuple(r) for r in targets.links.read(spark).collect()) == sorted([(a, b), (a, b), (a, c)])
    rebuilt = link_ops.current_links(targets2.store.read(spark, ["id", "children"]))
    assert sorted(tuple(r) for r in rebuilt.collect()) == [(a, c)]


def test_compare_stores_finds_every_difference(spark):
    same, changed, nulls = _doc("a", "u-a", 0.1, ["b"]), _doc("b", "u-b"), ("n", None, "x", None, None, None, None, None)
    first = spark.createDataFrame([same, changed, nulls, _doc("c", "u-c")], DOCUMENT)
    second = spark.createDataFrame([same, _doc("b", "u-b", children=["a"]), ("n", None, None, "x", None, None, None, None),
                                    _doc("d", "u-d")], DOCUMENT)
    d = helpers.md5_hex("d")
    assert _rows(doc_ops.compare_stores(first, second).select("id", "differs", F.coalesce("first_md5", F.lit("")),
                                                               F.coalesce("second_md5", F.lit("")))) == [
        ("a", False, d, d), ("b", True, d, d), ("c", True, d, ""), ("d", True, "", d), ("n", True, "", "")]


def test_compaction_folds_updates_into_a_new_base(spark, scratch):
    base = os.path.join(scratch, "base")
    write_version(spark.createDataFrame([_doc("a", "u-old", 0.4), _doc("b", "u-b", 0.3)], DOCUMENT), base)
    store = DocumentStore(base=base, updates=os.path.join(scratch, "updates"))
    store.append_batch(spark, spark.createDataFrame([(9,) + _doc("a", "u-a")], "seq long, " + DOCUMENT.simpleString()[7:-1]), "1")
    before = store.read(spark).collect()
    compacted = store.compact(spark, os.path.join(scratch, "compacted"))
    assert sorted(compacted.read(spark).collect()) == sorted(spark.read.parquet(compacted.base).collect()) == sorted(before)
    assert {r["id"]: r["url"] for r in before} == {"a": "u-a", "b": "u-b"}


def test_compaction_job_keeps_the_rows_of_ingest(spark, sf001):
    compacted = streams.store_compaction(spark, sf001)
    different = doc_ops.compare_stores(compacted, streams.ingest_documents(spark, sf001)).where("differs")
    assert compacted.count() > 0 and different.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_survives_a_stop(spark, request, folder):
    found = streams.ingest_restart_check(spark, request.getfixturevalue(folder)).collect()
    assert found and not any(r["differs"] for r in found)
    assert len({r["id"] for r in found}) == len(found)


def test_a_stopped_stream_leaves_later_batches_unwritten(spark, scratch):
    source = os.path.join(scratch, "source")
    for i in range(3):
        _write_source(spark, source, f"part{i}", [_record(i, _msg(f"https://x.test/{i}", []))])
    targets = ingest.IngestTargets(store=DocumentStore(base=None, updates=os.path.join(scratch, "updates")),
                                   quarantine=os.path.join(scratch, "quarantine"))
    checkpoint = os.path.join(scratch, "checkpoint")
    assert ingest.drain_until_stopped(crawl_stream(spark, source, max_files_per_trigger=1), targets, checkpoint, batches=1)
    assert targets.store.read(spark).count() == 1
    ingest.drain(crawl_stream(spark, source, max_files_per_trigger=1), targets, checkpoint)
    assert targets.store.read(spark).count() == 3
