"""Hard negatives against a search of all pairs, in small trees and several passes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlrank.llm import hard_negatives
from crawlrank.llm.hard_negatives import mine, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<double>, id string"


def plain_search(rows, is_anchor, positives, negatives):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows])
    found = []
    for a in np.flatnonzero(is_anchor(ids)):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:negatives]
            found += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fits, 1)]
    return sorted(tuple(map(int, r)) for r in found)


@pytest.mark.parametrize("tree, passes", [(512, 32 << 20), (7, 400)])
def test_matches_plain_search(spark, monkeypatch, tree, passes):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", passes)
    random = np.random.default_rng(3)
    # Clusters, many ties, and one vector that a third of all rows share.
    centres = random.integers(-9, 10, (4, 6))
    rows = [(i, int(random.integers(3)), (centres[i % 4] + (random.integers(-2, 3, 6) if i % 3 else 0)).astype(float).tolist(), "x") for i in range(240)]
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(map(int, r)) for r in got.collect()) == plain_search(rows, lambda i: i % 10 == 0, 3, 4)


def test_tree_has_the_least_total_length():
    points = np.array([[0.0], [10.0], [1.0], [12.0], [3.0]])
    tree = spanning_tree(np.arange(5), np.zeros(5), points)
    assert tree.edge.sum() == 12 and all(p < i or i == 0 for i, p in enumerate(tree.parent))


def test_odd_rows(spark):
    rows = [(0, 1, [2.0, 0.0], ""), (1, 1, [2.0], ""), (2, 2, [1.0, 5.0, 7.0], ""), (3, 2, None, ""), (4, 2, [1.0, None], ""), (5, None, [1.0, 0.0], ""),
            (6, 2, [float("nan"), 0.0], ""), (7, 2, [float("inf"), 0.0], ""), (None, 2, [1.0, 0.0], ""), (8, 2, [], ""), (2, 2, [1.0, 5.0, 7.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in mine(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 2, 4.0, 2.0), (0, 1, 2, 2, 4.0, 2.0)]
    assert mine(table, F.col("vec_id") == 99).collect() == []
    assert mine(table.limit(0), F.col("vec_id") == 0).collect() == []
