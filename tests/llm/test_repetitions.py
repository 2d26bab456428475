"""Periodic runs against a search of all periods, and the odd cases."""

import random

import numpy as np

from crawlrank.llm.repetitions import collapse_runs, find_runs


def plain_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if end > start and length >= max(6, 4 * q) and not smaller:
                found.add((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_plain_search():
    pick = random.Random(5)
    for _ in range(800):
        words = [pick.randrange(pick.choice([1, 2, 3, 4])) for _ in range(pick.randrange(50))]
        if pick.random() < 0.5:
            words = words[:pick.randrange(9)] + words[:pick.randrange(1, 9)] * pick.randrange(9)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_texts(spark):
    rows = [(1, "x a b a b a b a b y", 0), (2, None, 0), (3, "", 0), (4, " \t\n", 0), (5, "é " * 7 + "end", 0), (5, "é " * 7 + "end", 0),
            (6, "one two two two", 0), (7, "w " * 300_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == [(1, [(1, 8, 2)], "x a b y"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [(0, 7, 1)], "é end"), (5, [(0, 7, 1)], "é end"),
                   (6, [], "one two two two"), (7, [(0, 300_000, 1)], "w")]
    assert collapse_runs(docs.limit(0)).collect() == []
