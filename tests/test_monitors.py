"""Streaming monitors across a restart, with a late record (all records made up)."""

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from crawlrank.streaming import monitors
from crawlrank.streaming.source import crawl_stream

SCHEMA = pa.schema([("seq", pa.int64()), ("stream_name", pa.string()), ("shard", pa.string()),
                    ("crawl_ts", pa.timestamp("us")), ("value", pa.binary())])


def _msg(url, urls):
    return json.dumps({"url": url, "title": "", "document": "", "documentType": "html", "urls": urls}).encode()


def _land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table([list(c) for c in zip(*rows)], schema=SCHEMA), os.path.join(folder, f"{name}.parquet"))


def _ts(h, m):
    return datetime.datetime(2026, 5, 1, h, m)


PART1 = [(1, "crawl-main", "shard-0000", _ts(10, 5), _msg("https://a.test/", ["https://a.test/x", "https://a.test/x"])),
         (2, "crawl-main", "shard-0000", _ts(10, 50), b"not json"),
         (3, "crawl-main", "shard-0001", _ts(11, 1), _msg("https://b.test/", []))]
PART2 = [(4, "crawl-main", "shard-0000", _ts(10, 20), _msg("https://a.test/", ["https://a.test/y"])),
         (5, "crawl-main", "shard-0001", _ts(11, 30), _msg("https://c.test/", ["https://a.test/"])),
         (6, "crawl-main", "shard-0001", _ts(12, 0), None)]


def _run_twice(spark, scratch, build, report):
    source, out, checkpoint = (os.path.join(scratch, p) for p in ("source", "out", "checkpoint"))
    _land(source, "part1", PART1)
    monitors.run_monitor(build(crawl_stream(spark, source)), out, checkpoint).awaitTermination()
    _land(source, "part2", PART2)
    monitors.run_monitor(build(crawl_stream(spark, source)), out, checkpoint).awaitTermination()
    monitors.run_monitor(build(crawl_stream(spark, source)), out, checkpoint).awaitTermination()
    return {r[0]: tuple(r)[1:] for r in report(spark, out).collect()}


def test_crawl_rate_restart_counts_each_record_once(spark, scratch):
    got = _run_twice(spark, scratch, monitors.crawl_rate_updates, monitors.crawl_rate_report)
    assert got == {_ts(10, 0): (3, 2, 1), _ts(11, 0): (2, 2, 2), _ts(12, 0): (1, 0, 0)}


def test_link_activity_restart(spark, scratch):
    got = _run_twice(spark, scratch, monitors.link_activity_updates, monitors.link_activity_report)
    assert got == {_ts(10, 0): (2, 3, 2), _ts(11, 0): (2, 1, 1)}


def test_new_pages_emitted_once_across_restarts(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, p) for p in ("source", "out", "checkpoint"))
    _land(source, "part1", PART1)
    monitors.run_new_pages(crawl_stream(spark, source), out, checkpoint).awaitTermination()
    _land(source, "part2", PART2)
    monitors.run_new_pages(crawl_stream(spark, source), out, checkpoint).awaitTermination()
    rows = sorted((r["url"], r["first_seq"], r["first_crawl"]) for r in spark.read.parquet(out).collect())
    assert rows == [("https://a.test/", 1, _ts(10, 5)), ("https://b.test/", 3, _ts(11, 1)),
                    ("https://c.test/", 5, _ts(11, 30))]


def test_streams_handle_an_empty_source(spark, scratch):
    """A source folder with an empty file: every stream output reads back as an empty table."""
    source, out, checkpoint = (os.path.join(scratch, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source, exist_ok=True)
    pq.write_table(SCHEMA.empty_table(), os.path.join(source, "empty.parquet"))
    monitors.run_monitor(monitors.crawl_rate_updates(crawl_stream(spark, source)), out, checkpoint).awaitTermination()
    assert monitors.crawl_rate_report(spark, out).count() == 0
