"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from compare import duckdb_over, same_bag
from crawlrank.plans import crawl, links, ranking, store

CASES = {
    "audit_relationships": (links.audit_relationships, links.AUDIT_RELATIONSHIPS_SQL),
    "scan_relationships": (links.scan_relationships, links.SCAN_RELATIONSHIPS_SQL),
    "extract_edges": (store.extract_edges, store.REBUILD_RELATIONSHIPS_SQL),
    "distinct_edges": (links.distinct_edges, links.DISTINCT_EDGES_SQL),
    "edge_stats_by_father": (links.edge_stats_by_father, links.EDGE_STATS_BY_FATHER_SQL),
    "adjacency": (links.adjacency, links.ADJACENCY_SQL),
    "graph_vertices": (links.graph_vertices, links.GRAPH_VERTICES_SQL),
    "top_linked_pages": (links.top_linked_pages, links.TOP_LINKED_PAGES_SQL),
    "degree_histogram": (links.degree_histogram, links.DEGREE_HISTOGRAM_SQL),
    "stale_relationships": (links.stale_relationships, links.STALE_RELATIONSHIPS_SQL),
    "missing_relationships": (links.missing_relationships, links.MISSING_RELATIONSHIPS_SQL),
    "mutual_links": (links.mutual_links, links.MUTUAL_LINKS_SQL),
    "scan_edge_list": (links.scan_edge_list, links.SCAN_EDGE_LIST_SQL),
    "edge_list_rejects": (links.edge_list_rejects, links.EDGE_LIST_REJECTS_SQL),
    "export_edge_list": (links.export_edge_list, links.EXPORT_EDGE_LIST_SQL),
    "scan_documents": (store.scan_documents, store.SCAN_DOCUMENTS_SQL),
    "documents_with_links": (store.documents_with_links, store.DOCUMENTS_WITH_LINKS_SQL),
    "stub_documents": (store.stub_documents, store.STUB_DOCUMENTS_SQL),
    "dangling_pages": (store.dangling_pages, store.DANGLING_PAGES_SQL),
    "document_type_counts": (store.document_type_counts, store.DOCUMENT_TYPE_COUNTS_SQL),
    "unstored_targets": (store.unstored_targets, store.UNSTORED_TARGETS_SQL),
    "documents_merge_ranks": (store.documents_merge_ranks, store.DOCUMENTS_MERGE_RANKS_SQL),
    "rebuild_relationships": (store.rebuild_relationships, store.REBUILD_RELATIONSHIPS_SQL),
    "latest_ranks": (ranking.latest_ranks, ranking.LATEST_RANKS_SQL),
    "positive_ranks": (ranking.positive_ranks, ranking.POSITIVE_RANKS_SQL),
    "ranks_for_documents": (ranking.ranks_for_documents, ranking.RANKS_FOR_DOCUMENTS_SQL),
    "ranks_for_sources": (ranking.ranks_for_sources, ranking.RANKS_FOR_SOURCES_SQL),
    "rank_contributions": (ranking.rank_contributions, ranking.RANK_CONTRIBUTIONS_SQL),
    "rank_step": (ranking.rank_step, ranking.RANK_STEP_SQL),
    "rank_documents": (ranking.rank_documents, ranking.RANK_DOCUMENTS_SQL),
    "rank_relationships": (ranking.rank_relationships, ranking.RANK_RELATIONSHIPS_SQL),
    "rank_edge_list": (ranking.rank_edge_list, ranking.RANK_EDGE_LIST_SQL),
    "pagerank_converged": (ranking.pagerank_converged, ranking.PAGERANK_CONVERGED_SQL),
    "pagerank_fixed": (ranking.pagerank_fixed, ranking.PAGERANK_FIXED_SQL),
    "pagerank_normalized": (ranking.pagerank_normalized, ranking.PAGERANK_NORMALIZED_SQL),
    "converged_rank_trace": (ranking.converged_rank_trace, ranking.CONVERGED_RANK_TRACE_SQL),
    "fixed_rank_trace": (ranking.fixed_rank_trace, ranking.FIXED_RANK_TRACE_SQL),
    "page_ranks": (ranking.page_ranks, ranking.PAGE_RANKS_SQL),
    "top_ranked_pages": (ranking.top_ranked_pages, ranking.TOP_RANKED_PAGES_SQL),
    "rank_changes": (ranking.rank_changes, ranking.RANK_CHANGES_SQL),
    "compare_rankings": (ranking.compare_rankings, ranking.COMPARE_RANKINGS_SQL),
    "rank_drift": (ranking.rank_drift, ranking.RANK_DRIFT_SQL),
    "crawl_lag_by_shard": (crawl.crawl_lag_by_shard, crawl.CRAWL_LAG_BY_SHARD_SQL),
}

SLOW = {"compare_rankings", "page_ranks", "top_ranked_pages", "rank_changes", "pagerank_normalized",
        "converged_rank_trace", "rank_relationships"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered at sf0.01; the odd tables exercise the same code paths")
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, path).collect()
    expected = duckdb_over(path).execute(sql).fetchall()
    same_bag(got, expected)
