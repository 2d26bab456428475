"""Spelling suggestions and index updates against plain versions of their rules."""

import random

import pytest

from crawlrank.operators import search, spelling
from crawlrank.plans import search as plans
from crawlrank.plans import streams
from crawlrank.sources.index import SearchIndex


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = 0
    while k < len(a) and a[k] == b[k]:
        k += 1
    if len(a) < len(b):
        return a[k:] == b[k + 1:]
    return a != b and (a[k + 1:] == b[k + 1:] or (a[k:k + 2] == b[k:k + 2][::-1] and a[k + 2:] == b[k + 2:]))


def plain(checked, known):
    rows = set()
    for word, pages in checked.items():
        near = [(-n, other) for other, n in known.items() if n > pages and one_slip(word, other)]
        if near:
            rows.add((word, pages, min(near)[1], -min(near)[0]))
    return rows


def test_random_words(spark):
    rng = random.Random(5)
    letters = "abé\U0001D400"
    known = {"".join(rng.choices(letters, k=rng.randint(1, 5))): rng.randint(1, 9) for _ in range(400)}
    known |= {"ab" * 30: 3, "ab" * 29 + "ba": 4, "ab" * 30 + "a": 5, "ab" * 29 + "a": 6}
    frame = spark.createDataFrame(list(known.items()), "word string, pages long")
    got = spelling.suggestions(frame, frame).collect()
    assert {tuple(r) for r in got} == plain(known, known) and len({r["word"] for r in got}) == len(got)


def test_texts_to_check(spark, odd):
    index = plans.search_index(spark, odd).groupBy("word").count().collect()
    known = {r["word"]: r["count"] for r in index}
    common = max((w for w in known if len(w) > 3), key=lambda w: (known[w], w))
    typed = [common[1:].upper(), common[:-1] + "q", common[1] + common[0] + common[2:] + " " + common, "?", ""]
    words = {w.lower() for t in typed for w in t.split() if w != "?"}
    got = plans.spelling_suggestions(spark, odd, typed).collect()
    assert {tuple(r) for r in got} == plain({w: known.get(w, 0) for w in words}, known) and len(got) >= 3


@pytest.mark.parametrize("folder", ["sf001"])
def test_index_update(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    plans.search_index(spark, path).write.parquet(f"{scratch}/index")
    index = SearchIndex(base=f"{scratch}/index", updates=f"{scratch}/updates")
    old = {(r[0], r[1]): (r[2], r[3]) for r in index.read(spark).collect()}
    store = streams.ingest_documents(spark, path).where("url is not null")
    new = {(r[0], r[1]): (r[2], r[3]) for r in search.search_index(store).collect()}
    expected = {(*k, "added" if k not in old else "removed" if k not in new else "changed", *new.get(k, (0, 0)))
                for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    rows = plans.update_index(spark, path, index, 1).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert {r["change"] for r in rows} == {"added", "removed", "changed"}
    assert {(r[0], r[1]): (r[2], r[3]) for r in index.read(spark).collect()} == new
    assert plans.update_index(spark, path, index, 1).count() == len(expected)
    assert plans.update_index(spark, path, index, 2).count() == 0
