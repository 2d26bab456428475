"""Approximate reports stay within their stated bounds."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import crawl_model as model
from crawlrank.plans import estimates


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_edges_within_two_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(os.path.join(path, "relationships.parquet")).to_pylist()
    exact = len({(r["father"], r["child"]) for r in rows})
    got = estimates.approx_distinct_edges(spark, path).first()
    assert got["total"] == len(rows)
    assert abs(got["distinct_estimate"] - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_pages_within_three_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    crawl = model.Crawl(path)
    records, urls = Counter(), defaultdict(set)
    for r, reason, _, m in crawl.classified:
        records[r["crawl_ts"].date()] += 1
        if reason is None:
            urls[r["crawl_ts"].date()].add(m["url"])
    got = {r["day"]: r for r in estimates.approx_daily_pages(spark, path).collect()}
    assert set(got) == set(records)
    for day, n in records.items():
        exact = len(urls[day])
        assert got[day]["records"] == n
        assert abs(got[day]["pages_estimate"] - exact) <= 0.03 * exact
        assert (got[day]["pages_estimate"] == 0) == (exact == 0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rank_quantiles_within_one_percent_of_rank(spark, request, folder):
    path = request.getfixturevalue(folder)
    values = sorted(r["pagerank"] for r in pq.read_table(os.path.join(path, "document_store.parquet")).to_pylist()
                    if r["pagerank"] is not None and r["pagerank"] > 0)
    n = len(values)
    got = {round(r["quantile"], 2): r["value"] for r in estimates.approx_rank_quantiles(spark, path).collect()}
    assert sorted(got) == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99]
    for q, v in got.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_link_targets(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(os.path.join(path, "relationships.parquet")).to_pylist()
    n = len(rows)
    counts = Counter(r["child"] for r in rows)
    got = {r["child"]: r["links_estimate"] for r in estimates.frequent_link_targets(spark, path).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    for c, est in got.items():
        assert counts[c] >= 0.005 * n
        assert abs(est - counts[c]) <= 0.001 * n
