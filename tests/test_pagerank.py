import os

import pytest
from pyspark.sql import functions as F

import helpers
from crawlrank.operators import pagerank as pr
from crawlrank.operators import links as link_ops
from crawlrank.plans import ranking

# A small crawl that separates the three rankings: A repeats a link to B,
# B links to an uncrawled-looking leaf X, E links only to itself, F is isolated.
GRAPH = {"A": ["B", "B", "C"], "B": ["C", "X"], "C": ["A"], "D": ["C"], "E": ["E"], "X": [], "F": []}


def _store(spark):
    rows = [(k, f"https://example.test/{k}", v) for k, v in GRAPH.items()]
    return spark.createDataFrame(rows, "id string, url string, children array<string>")


def _edges(spark):
    return spark.createDataFrame([(k, c) for k, v in GRAPH.items() for c in v], "father string, child string")


def _as_dict(df):
    return {r["id"]: r["pagerank"] for r in df.collect()}


def test_documents_ranking_weights_repeats(spark):
    got = _as_dict(ranking.documents_ranking(_store(spark).select("id", "children")))
    expected = {"A": 0.793401, "B": 0.599594, "C": 0.757063, "D": 0.15, "E": 0.999433, "X": 0.404766}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_relationships_ranking_counts_links_once_and_keeps_sources(spark):
    got = _as_dict(ranking.relationships_ranking(_edges(spark)))
    expected = {"A": 0.906582, "B": 0.535298, "C": 0.890213, "D": 0.15, "E": 0.999433}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_edge_list_ranking_fixed_rounds(spark):
    lines = spark.createDataFrame([(f"{f} {c}",) for f, c in _edges(spark).collect()], "value string")
    got = _as_dict(ranking.edge_list_ranking(lines))
    expected = {"A": 0.741043, "B": 0.474249, "C": 0.679150, "E": 1.0, "X": 0.354901}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_chain(spark):
    chain = spark.createDataFrame([("A", "B"), ("B", "C")], "father string, child string")
    got = {r["id"]: r["pagerank"] for r in pr.pagerank_converged(chain).ranks().collect()}
    assert got == pytest.approx({"A": 0.15, "B": 0.2775, "C": 0.385875})
    assert pr.pagerank_fixed(chain).ranks().count() == 0


@pytest.mark.parametrize("split", [pr.HUB_SPLIT, 2])
def test_converged_matches_recurrence(spark, sf001, split):
    links = spark.read.parquet(os.path.join(sf001, "relationships.parquet"))
    edges = [(r.father, r.child) for r in links.collect()]
    expected = helpers.converged_ranks(edges)
    run = pr.pagerank_converged(links, split=split)
    got = {r["id"]: (r["pagerank"], r["rounds"]) for r in run.ranks().collect()}
    assert set(got) == set(expected)
    for k, (rank, last) in expected.items():
        assert got[k][0] == pytest.approx(rank, rel=1e-12)
        assert got[k][1] == last


@pytest.mark.parametrize("split", [pr.HUB_SPLIT, 3])
def test_fixed_matches_recurrence(spark, sf001, split):
    links = spark.read.parquet(os.path.join(sf001, "relationships.parquet"))
    expected = helpers.fixed_ranks([(r.father, r.child) for r in links.collect()])
    got = _as_dict(pr.pagerank_fixed(links, split=split).ranks())
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_hub_split_spreads_links(spark):
    links = spark.createDataFrame([("H", f"c{i}") for i in range(40)] + [("c1", "H")], "father string, child string")
    matrix = pr.LinkMatrix(links, count_copies=True, split=8)
    try:
        per_bucket = matrix.links.groupBy("father", "bucket").count().collect()
        hub = [r for r in per_bucket if r["father"] == "H"]
        assert len(hub) == 5
        assert sum(r["count"] for r in hub) == 40
    finally:
        matrix.release()


def test_trace_rows(spark):
    chain = spark.createDataFrame([("A", "B"), ("B", "C")], "father string, child string")
    rows = sorted(pr.pagerank_converged(chain).trace().collect())
    assert [(r["round"], r["receivers"], r["senders"]) for r in rows] == [(0, 3, 3), (1, 2, 2), (2, 1, 1)]
    fixed = sorted(pr.pagerank_fixed(chain).trace().collect())
    assert [(r["round"], r["ranked"]) for r in fixed] == [(0, 2), (1, 2), (2, 1)] + [(t, 0) for t in range(3, 11)]


def test_normalized_sums_to_vertex_count(spark):
    ranks = pr.pagerank_converged(_edges(spark)).ranks().select("id", "pagerank")
    scaled = pr.normalize_ranks(ranks)
    assert scaled.agg(F.sum("pagerank")).first()[0] == pytest.approx(ranks.count())


@pytest.mark.parametrize("split", [pr.HUB_SPLIT, 2])
def test_round_plan_does_not_shuffle_links(spark, sf001, split):
    """A round shuffles the senders only: the cached links feed the join directly."""
    links = spark.read.parquet(os.path.join(sf001, "relationships.parquet"))
    matrix = pr.LinkMatrix(links, count_copies=True, split=split)
    try:
        senders = links.select(F.col("father"), F.lit(1.0).alias("x")).distinct()
        received = matrix.propagate(senders)
        received.collect()
        plan = received._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        between = plan[plan.index("ShuffledHashJoin"):plan.index("TableCacheQueryStage")]
        assert "Exchange" not in between and "ShuffleQueryStage" not in between, plan
    finally:
        matrix.release()


def test_current_links_keep_repeats(spark):
    got = link_ops.current_links(_store(spark).select("id", "children")).count()
    assert got == sum(len(v) for v in GRAPH.values())
