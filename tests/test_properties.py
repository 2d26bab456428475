"""Properties of the rankings on small random graphs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import helpers
from crawlrank.operators import pagerank as pr
from crawlrank.plans import ranking

pages = st.sampled_from([f"p{i}" for i in range(8)])
graphs = st.lists(st.tuples(pages, pages), min_size=1, max_size=25)
SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


def _links(spark, edges, partitions=1):
    return spark.createDataFrame(edges, "father string, child string").repartition(partitions)


def _ranks(df):
    return {r["id"]: r["pagerank"] for r in df.collect()}


@SETTINGS
@given(edges=graphs, repeat=st.integers(min_value=0, max_value=24))
def test_repeated_links_do_not_change_distinct_rankings(spark, edges, repeat):
    doubled = edges + [edges[repeat % len(edges)]]
    once = _ranks(ranking.relationships_ranking(_links(spark, edges)))
    twice = _ranks(ranking.relationships_ranking(_links(spark, doubled, partitions=3)))
    assert once.keys() == twice.keys()
    for k in once:
        assert once[k] == pytest.approx(twice[k], rel=1e-12)
    lines = spark.createDataFrame([(f"{f} {c}",) for f, c in doubled], "value string")
    assert _ranks(ranking.edge_list_ranking(lines)) == pytest.approx(helpers.fixed_ranks(edges), rel=1e-12)


@SETTINGS
@given(edges=graphs)
def test_converged_ranks_at_least_reset_and_independent_of_partitioning(spark, edges):
    a = {r["id"]: r["pagerank"] for r in pr.pagerank_converged(_links(spark, edges)).ranks().collect()}
    b = {r["id"]: r["pagerank"] for r in pr.pagerank_converged(_links(spark, list(reversed(edges)), 4)).ranks().collect()}
    assert a == pytest.approx(b, rel=1e-12)
    assert all(v >= pr.RESET - 1e-15 for v in a.values())
    expected = {k: v for k, (v, _) in helpers.converged_ranks(edges).items()}
    assert a == pytest.approx(expected, rel=1e-12)
