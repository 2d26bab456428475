"""Related pages against a comparison of all pairs, with and without hubs."""

import random

import pytest

from crawlrank.operators.related import related_pages
from crawlrank.plans import search
from crawlrank.sources import tables as T


def by_all_pairs(pages, limit=10):
    fathers = {i: {f for f, children in pages.items() if f != i and i in (children or [])} for i in pages}
    found = []
    for a in pages:
        near = [(-len(fathers[a] & fathers[b]) / len(fathers[a] | fathers[b]), b) for b in pages if b != a and fathers[a] & fathers[b]]
        found += [(a, k, b, len(fathers[a] & fathers[b]), -s) for k, (s, b) in enumerate(sorted(near)[:limit], 1)]
    return sorted(found)


@pytest.mark.parametrize("hub_children, seed", [(100, 1), (4, 1), (0, 2), (6, 3)])
def test_matches_all_pairs(spark, hub_children, seed):
    pick = random.Random(seed)
    ids = [f"p{i:02}" for i in range(50)]
    pages = {i: pick.choices([*ids, "gone", None], k=pick.randrange(9)) for i in ids}
    # Three hubs, one of which links to every page, and pages that only hubs link to.
    pages |= {"p00": ids, "p01": ids[10:45], "p02": ids[::2] * 2, "p03": None, **{f"q{i}": [] for i in range(15)}}
    pages["p00"] = ids + [f"q{i}" for i in range(15)]
    table = spark.createDataFrame(list(pages.items()), "id string, children array<string>")
    got = sorted(tuple(r) for r in related_pages(table, limit=5, hub_children=hub_children).collect())
    assert got == by_all_pairs(pages, 5)


def test_job(spark, sf001):
    pages = {r.id: r for r in T.document_store(spark, sf001, ["id", "url", "title", "children"]).collect() if r.url is not None}
    expected = [(a, k, b, pages[b].url, pages[b].title, n, s) for a, k, b, n, s in by_all_pairs({i: set(r.children or []) for i, r in pages.items()})]
    assert sorted(tuple(r) for r in search.related_pages(spark, sf001).collect()) == expected
