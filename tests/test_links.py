"""Link operators on small hand-made tables (made-up ids)."""

from crawlrank.operators import links as L


def _links(spark, rows):
    return spark.createDataFrame(rows, "father string, child string")


def _store(spark, rows):
    return spark.createDataFrame(rows, "id string, url string, children array<string>, pagerank double")


def test_top_linked_lists_children_linked_only_by_themselves(spark):
    links = _links(spark, [("a", "a"), ("b", "a"), ("c", "c"), ("d", "e"), ("e", "e")])
    store = _store(spark, [("a", "u-a", [], 0.0), ("c", "u-c", None, 0.0)])
    got = [tuple(r) for r in L.top_linked_pages(links, store.select("id", "url")).collect()]
    assert got == [(1, "a", 1, "u-a"), (2, "e", 1, None), (3, "c", 0, "u-c")]


def test_graph_vertices_counts_self_links_both_ways(spark):
    links = _links(spark, [("a", "a"), ("a", "a"), ("a", "b")])
    got = {r["id"]: tuple(r)[1:] for r in L.graph_vertices(links).collect()}
    assert got == {"a": (3, 2, 2, 1), "b": (0, 1, 0, 1)}


def test_mutual_links_need_both_directions(spark):
    links = _links(spark, [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "c")])
    assert [tuple(r) for r in L.mutual_links(links).collect()] == [("a", "b", 2, 1)]


def test_stale_and_missing(spark):
    links = _links(spark, [("a", "b"), ("a", "b"), ("a", "x"), ("z", "a")])
    store = _store(spark, [("a", "u", ["b", "c", "c", None], 0.0), ("s", None, None, 0.3)])
    stale = sorted(tuple(r) for r in L.stale_relationships(links, store).collect())
    assert stale == [("a", "x", 1), ("z", "a", 1)]
    missing = {(r["father"], r["child"]): r["occurrences"] for r in L.missing_relationships(links, store).collect()}
    assert missing == {("a", "c"): 2, ("a", None): 1}


def test_store_link_reports(spark):
    store = _store(spark, [("a", "u-a", ["b", "b", "q", "a"], 0.0), ("b", "u-b", [], 0.4),
                           ("s", None, None, 0.2), ("c", "u-c", ["s", "s"], 0.0)])
    stubs = [tuple(r) for r in L.stub_documents(store).collect()]
    assert stubs == [("s", 0.2, 1)]
    dangling = sorted(tuple(r) for r in L.dangling_pages(store).collect())
    assert dangling == [("b", "u-b", 1)]
    unstored = [tuple(r) for r in L.unstored_targets(store).collect()]
    assert unstored == [("q", 1, 1)]
    with_links = sorted((r["id"], r["out_links"]) for r in L.documents_with_links(store).collect())
    assert with_links == [("a", 4), ("c", 2)]


def test_edge_stats_count_null_pairs(spark):
    links = _links(spark, [("a", None), ("a", None), (None, None), ("a", "b")])
    row = L.edge_stats(links).first()
    assert (row["total"], row["distinct"]) == (4, 3)
