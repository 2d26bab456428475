"""The full-text index and searches against plain versions of their rules."""

import os
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from crawlrank.operators import search
from crawlrank.plans import search as plans


def words(text):
    run, found = "", []
    for c in (text or "") + " ":
        if unicodedata.category(c)[0] in "LMN":
            run += c
        elif run:
            found.append(run.lower())
            run = ""
    return found


def untagged(document):
    out = ""
    while document:
        before, tag, after = document.partition("<")
        inside, end, rest = after.partition(">")
        out += before + (" " if end else tag + after)
        document = rest if end else ""
    return out


def stored_pages(folder):
    return [r for r in pq.read_table(os.path.join(folder, "document_store.parquet")).to_pylist() if r["url"] is not None]


def page_words(page):
    return Counter(words(page["title"])), Counter(words(untagged(page["document"] or "")))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_index(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = Counter()
    for page in stored_pages(path):
        title, document = page_words(page)
        expected.update((w, page["id"], title[w], document[w]) for w in title | document)
    assert Counter(tuple(r) for r in plans.search_index(spark, path).collect()) == expected


def test_words_and_tags(spark):
    # Made-up pages: accents, combining marks, other scripts, letters whose lower case depends on their place, open tags.
    pages = [{"id": str(i), "title": t, "document": d} for i, (t, d) in enumerate([
        ("É é ΟΔΟΣ İ x2", "<p class='a>b'>one<b>two</b> 3 < 4 <five six"), (None, None), ("", "<" * 50_000 + "end"), ("a_b-c'd", "<a\nb>c</a\n>d>e"),
        ("日本 한국 ١٢", "\U0001D400\U0001F600x")])]
    got = search.search_index(spark.createDataFrame(pages, "id string, title string, document string")).collect()
    expected = set()
    for page in pages:
        title, document = page_words(page)
        expected |= {(w, page["id"], title[w], document[w]) for w in title | document}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def answers(pages, queries):
    held = [set().union(*page_words(p)) for p in pages]
    rank = [p["pagerank"] if p["pagerank"] and p["pagerank"] == p["pagerank"] else 0.0 for p in pages]
    order = sorted(range(len(pages)), key=lambda i: (-rank[i], pages[i]["id"]))
    found = []
    for query in set(queries):
        wanted = set(words(query))
        hits = [pages[i] for i in order if wanted and wanted <= held[i]]
        found += [(query, k, p["id"], p["url"], p["title"], p["summary"], p["pagerank"], len(hits)) for k, p in enumerate(hits[:10], 1)]
    return found


def test_searches(spark, sf001):
    pages = stored_pages(sf001)
    common = [w for w, _ in Counter(w for p in pages for w in set().union(*page_words(p))).most_common(6)]
    rare = words(pages[0]["title"])
    queries = [f"{common[0]} {rare[0]}", pages[0]["title"], common[0], common[0].upper() + "!", " ".join(common[:2]), " ".join(reversed(common[:3])), " ".join(common[:4]), f"{common[0]} {common[0]}",
               f"{common[5]} nosuchword", "", "?!", common[0]]
    got = plans.search_pages(spark, sf001, queries).collect()
    expected = answers(pages, queries)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected)) and max(e[7] for e in expected) > 10


def test_every_word_is_a_search(spark, odd):
    pages = stored_pages(odd)
    every = {w for p in pages for w in set().union(*page_words(p))}
    got = plans.search_pages(spark, odd).collect()
    some = set(sorted(every)[::max(1, len(every) // 300)])
    assert {r["query"] for r in got} == every
    assert sorted(repr(tuple(r)) for r in got if r["query"] in some) == sorted(map(repr, answers(pages, some)))
