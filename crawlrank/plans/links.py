"""Jobs over the relationship table and text edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators import links as link_ops
from crawlrank.operators import messages as msg_ops
from crawlrank.operators import paths
from crawlrank.sources import edge_list as el
from crawlrank.sources import storage
from crawlrank.sources import tables as T
from crawlrank.sources.store import LinkTable


def _links(spark: SparkSession, catalog: str) -> DataFrame:
    return T.relationships(spark, catalog)


def scan_relationships(spark: SparkSession, catalog: str) -> DataFrame:
    """The relationship table as ``(father, child)`` rows, a bag; no other column is read."""
    return _links(spark, catalog)


def audit_relationships(spark: SparkSession, catalog: str) -> DataFrame:
    """Total and distinct link counts of the relationship table."""
    return link_ops.edge_stats(_links(spark, catalog))


def distinct_edges(spark: SparkSession, catalog: str) -> DataFrame:
    """The simple link graph: each distinct link once, with its number of copies."""
    return link_ops.distinct_edges(_links(spark, catalog))


def edge_stats_by_father(spark: SparkSession, catalog: str) -> DataFrame:
    """Per linking page: links, distinct targets, self-links and redundant rows."""
    return link_ops.edge_stats_by_father(_links(spark, catalog))


def adjacency(spark: SparkSession, catalog: str) -> DataFrame:
    """Sorted distinct targets and out-degree of every linking page."""
    return link_ops.adjacency(_links(spark, catalog))


def graph_vertices(spark: SparkSession, catalog: str) -> DataFrame:
    """Every vertex of the link graph with in- and out-degrees, parallel links counted and not."""
    return link_ops.graph_vertices(_links(spark, catalog))


def top_linked_pages(spark: SparkSession, catalog: str) -> DataFrame:
    """The 100 pages most distinct pages link to, with their stored url."""
    return link_ops.top_linked_pages(_links(spark, catalog), T.document_store(spark, catalog, ["id", "url"]))


def degree_histogram(spark: SparkSession, catalog: str) -> DataFrame:
    """How many pages have each distinct in- and out-degree."""
    return link_ops.degree_histogram(_links(spark, catalog))


def stale_relationships(spark: SparkSession, catalog: str) -> DataFrame:
    """Stored links that no current document holds any more."""
    return link_ops.stale_relationships(_links(spark, catalog), T.document_store(spark, catalog, ["id", "children"]))


def missing_relationships(spark: SparkSession, catalog: str) -> DataFrame:
    """Links of current documents that the relationship table lacks."""
    return link_ops.missing_relationships(_links(spark, catalog), T.document_store(spark, catalog, ["id", "children"]))


def mutual_links(spark: SparkSession, catalog: str) -> DataFrame:
    """Pairs of different pages linking to each other."""
    return link_ops.mutual_links(_links(spark, catalog))


def link_groups(spark: SparkSession, catalog: str) -> DataFrame:
    """Groups of pages that can all reach each other by links; no link leaves a closed group, so rank is trapped there."""
    return paths.link_groups(_links(spark, catalog))


def relationships_append(
    spark: SparkSession, catalog: str, from_seq: int | None = None, to_seq: int | None = None, appended: str | None = None
) -> DataFrame:
    """Append the links of a range of crawl records to the relationship table, once per batch.

    The range ``from_seq <= seq < to_seq`` (default: all) is the batch.  The
    table is the stored relationships plus a folder of appended batches,
    created on first use; appending a batch that is already there is skipped.
    ``appended`` names that folder; without it the call starts a new one.
    """
    records = T.crawl_records(spark, catalog, ["seq", "value"])
    if from_seq is not None:
        records = records.where(F.col("seq") >= F.lit(from_seq))
    if to_seq is not None:
        records = records.where(F.col("seq") < F.lit(to_seq))
    edges = msg_ops.message_edges(msg_ops.decode_messages(records)).select("father", "child")
    table = LinkTable(base=T.table_path(catalog, T.RELATIONSHIPS),
                      appended=appended or storage.new_location(spark, "relationships-appended"))
    table.append(spark, edges, f"{from_seq}-{to_seq}")
    return table.read(spark)


def scan_edge_list(spark: SparkSession, catalog: str) -> DataFrame:
    """Link rows of the text edge list; lines without two tokens are left out."""
    return el.scan_edge_list(T.edge_lines(spark, catalog))


def edge_list_rejects(spark: SparkSession, catalog: str) -> DataFrame:
    """Edge-list lines that do not name both a source and a target."""
    return el.edge_list_rejects(T.edge_lines(spark, catalog))


def export_edge_list(spark: SparkSession, catalog: str) -> DataFrame:
    """Write the relationship table as a text edge list and return its lines."""
    location = storage.new_location(spark, "edge_list")
    el.write_edge_list(_links(spark, catalog), location)
    return spark.read.text(location)


# Reference SQL (DuckDB, over the catalog tables registered as views under
# their names) stating what each job above returns.

SCAN_RELATIONSHIPS_SQL = "SELECT father, child FROM relationships"

AUDIT_RELATIONSHIPS_SQL = """
SELECT count(*) AS total, count(DISTINCT (father, child)) AS "distinct" FROM relationships
"""

DISTINCT_EDGES_SQL = """
SELECT father, child, count(*) AS copies FROM relationships GROUP BY father, child
"""

EDGE_STATS_BY_FATHER_SQL = """
SELECT father, count(*) AS links, count(DISTINCT child) AS distinct_children,
       count(*) FILTER (WHERE child = father) AS self_links,
       count(*) - count(DISTINCT child) AS redundant
FROM relationships GROUP BY father
"""

ADJACENCY_SQL = """
SELECT father, list_sort(list(child)) AS children, count(*) AS out_degree
FROM (SELECT DISTINCT father, child FROM relationships) GROUP BY father
"""

GRAPH_VERTICES_SQL = """
WITH d AS (SELECT father, child, count(*) AS copies FROM relationships GROUP BY father, child),
o AS (SELECT father AS id, sum(copies) AS out_links, count(*) AS distinct_out FROM d GROUP BY father),
i AS (SELECT child AS id, sum(copies) AS in_links, count(*) AS distinct_in FROM d GROUP BY child)
SELECT coalesce(o.id, i.id) AS id, coalesce(out_links, 0)::BIGINT AS out_links, coalesce(in_links, 0)::BIGINT AS in_links,
       coalesce(distinct_out, 0) AS distinct_out, coalesce(distinct_in, 0) AS distinct_in
FROM o FULL OUTER JOIN i ON o.id = i.id
"""

TOP_LINKED_PAGES_SQL = """
WITH r AS (SELECT child AS id, count(DISTINCT father) FILTER (WHERE father <> child) AS referrers
           FROM relationships GROUP BY child),
top AS (SELECT id, referrers, row_number() OVER (ORDER BY referrers DESC, id) AS position FROM r)
SELECT position::INTEGER AS position, top.id, referrers, d.url
FROM top LEFT JOIN document_store d ON d.id = top.id WHERE position <= 100
"""

DEGREE_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT father, child FROM relationships),
deg AS (SELECT 'out' AS direction, count(*) AS degree FROM p GROUP BY father
        UNION ALL SELECT 'in', count(*) FROM p GROUP BY child)
SELECT direction, degree, count(*) AS pages FROM deg GROUP BY direction, degree
"""

STALE_RELATIONSHIPS_SQL = """
WITH cur AS (SELECT DISTINCT id AS father, unnest(children) AS child FROM document_store)
SELECT r.father, r.child, count(*) AS copies FROM relationships r
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.father = r.father AND cur.child = r.child)
GROUP BY r.father, r.child
"""

MISSING_RELATIONSHIPS_SQL = """
WITH cur AS (SELECT id AS father, unnest(children) AS child FROM document_store)
SELECT father, child, count(*) AS occurrences FROM cur
WHERE NOT EXISTS (SELECT 1 FROM relationships r WHERE r.father = cur.father AND r.child = cur.child)
GROUP BY father, child
"""

MUTUAL_LINKS_SQL = """
WITH d AS (SELECT father, child, count(*) AS n FROM relationships WHERE father <> child GROUP BY father, child)
SELECT a.father AS page_a, a.child AS page_b, a.n AS a_to_b, b.n AS b_to_a
FROM d a JOIN d b ON a.father = b.child AND a.child = b.father WHERE a.father < a.child
"""

SCAN_EDGE_LIST_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS tokens
           FROM edge_list)
SELECT tokens[1] AS father, tokens[2] AS child FROM t WHERE len(tokens) >= 2
"""

EDGE_LIST_REJECTS_SQL = """
WITH t AS (SELECT value, list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS tokens
           FROM edge_list)
SELECT value, len(tokens)::INTEGER AS tokens FROM t WHERE len(tokens) < 2
"""

EXPORT_EDGE_LIST_SQL = """
SELECT father || ' ' || child AS value FROM relationships
WHERE regexp_full_match(father, '[^ \\t\\n\\x0B\\f\\r]+') AND regexp_full_match(child, '[^ \\t\\n\\x0B\\f\\r]+')
"""
