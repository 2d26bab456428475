"""Link groups and click depths against plain graph searches."""

import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from crawlrank.operators.paths import click_depth, link_groups
from crawlrank.plans import links as plans
from crawlrank.plans import store
from crawlrank.sources import tables as T


@lru_cache
def links_by_page(links):
    out = defaultdict(set)
    for f, c in links:
        out[f].add(c)
    return dict(out)


def reachable(links, start):
    out, seen, todo = links_by_page(tuple(links)), set(start), list(start)
    while todo:
        for c in out.get(todo.pop(), set()) - seen:
            seen.add(c)
            todo.append(c)
    return seen


def plain_groups(links):
    ids = sorted({i for link in links for i in link})
    reach = {i: reachable(links, [i]) for i in ids}
    groups = {i: sorted(j for j in reach[i] if i in reach[j]) for i in ids}
    return sorted((i, g[0], len(g), reach[i] <= set(g)) for i, g in groups.items())


def groups_by_search(links):
    """The same for many pages: a group is what is reachable both ways from one of its pages."""
    back = [(c, f) for f, c in links]
    group = {}
    for i in {i for link in links for i in link}:
        if i not in group:
            members = reachable(links, [i]) & reachable(back, [i])
            group |= dict.fromkeys(members, (min(members), len(members)))
    left = {group[f] for f, c in links if group[f] != group[c]}
    return {(i, *g, g not in left) for i, g in group.items()}


def found_groups(spark, links, **options):
    return sorted(tuple(r) for r in link_groups(spark.createDataFrame(links, "father string, child string"), **options).collect())


CASES = {
    "self-links, repeats and dead ends": [("a", "a"), ("b", "c"), ("b", "c"), ("c", "b"), ("c", "d"), ("B", "b")],
    "a long chain that closes, and one that doesn't": [(f"p{i:02}", f"p{i + 1:02}") for i in range(25)] + [("p25", "p00")]
    + [(f"q{i:02}", f"q{i + 1:02}") for i in range(25)],
    "cycles within cycles, one group behind the other": [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("e", "f"),
                                                          ("f", "g"), ("g", "h"), ("h", "f"), ("x", "d")],
}


@pytest.mark.parametrize("name", CASES)
def test_link_groups(spark, name):
    assert found_groups(spark, CASES[name]) == plain_groups(CASES[name])


def test_link_groups_of_random_links_with_split_hubs(spark):
    pick = random.Random(7)
    links = [(f"{pick.randrange(60):02}", "00" if pick.random() < 0.2 else f"{pick.randrange(60):02}") for _ in range(90)]
    links += [("00", f"{i:02}") for i in range(20)]
    assert found_groups(spark, links, split=5) == plain_groups(links)


def test_no_links(spark):
    assert found_groups(spark, []) == []


def test_click_depth(spark):
    children = {"home": ["a", "b", "b", "home", None, "gone"], "a": ["c"], "b": ["a"], "c": ["d0"], "lost": ["home"], "other": None,
                **{f"d{i}": [f"d{i + 1}"] for i in range(12)}, "d12": []}
    pages = spark.createDataFrame(list(children.items()), "id string, children array<string>")
    start = spark.createDataFrame([("home",), ("home",), ("unknown",)], "id string")
    got = {r["id"]: r["depth"] for r in click_depth(pages, start).collect()}
    assert got == {"home": 0, "a": 1, "b": 1, "c": 2, **{f"d{i}": 3 + i for i in range(13)}}
    assert {r["id"]: r["depth"] for r in click_depth(pages, start, split=1).collect()} == got
    assert click_depth(pages, start.limit(0)).collect() == []


def test_jobs(spark, sf001):
    links = [tuple(r) for r in T.relationships(spark, sf001).collect()]
    assert {(r.id, r.group_id, r.pages, r.closed) for r in plans.link_groups(spark, sf001).collect()} == groups_by_search(links)
    pages = {r.id: r for r in T.document_store(spark, sf001, ["id", "url", "children"]).collect() if r.url is not None}
    depth = {i: 0 for i, r in pages.items() if re.fullmatch(r"[^/?#]+/?", r.url.partition("://")[2])}
    newest = list(depth)
    while newest:
        newest = list({c for i in newest for c in pages[i].children or [] if c in pages and c not in depth})
        depth |= {c: max(depth.values()) + 1 for c in newest}
    assert len(set(depth.values())) > 2
    assert {tuple(r) for r in store.click_depth(spark, sf001).collect()} == {(i, r.url, depth.get(i)) for i, r in pages.items()}
    assert all(r.depth is None for r in store.click_depth(spark, sf001, start_ids=["unknown"]).collect())
