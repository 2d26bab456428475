"""Jobs over the document store: scans, keyed writes and consistency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.functions.urls import is_home_page
from crawlrank.operators import documents as doc_ops
from crawlrank.operators import links as link_ops
from crawlrank.operators import messages as msg_ops
from crawlrank.operators import paths
from crawlrank.operators import ranks as rank_ops
from crawlrank.sources import storage
from crawlrank.sources import tables as T
from crawlrank.sources.store import DocumentStore, LinkTable, write_version


def scan_documents(spark: SparkSession, catalog: str) -> DataFrame:
    """``id, children, pagerank`` of every stored row, stubs included; no other column is read."""
    return T.document_store(spark, catalog, ["id", "children", "pagerank"])


def documents_with_links(spark: SparkSession, catalog: str) -> DataFrame:
    """Stored documents with at least one out-link, the ones that feed the link graph."""
    return link_ops.documents_with_links(T.document_store(spark, catalog, ["id", "children"]))


def extract_edges(spark: SparkSession, catalog: str) -> DataFrame:
    """One ``(father, child)`` link per element of each stored document's children, repeats kept."""
    return link_ops.current_links(T.document_store(spark, catalog, ["id", "children"]))


def stub_documents(spark: SparkSession, catalog: str) -> DataFrame:
    """Rows holding only an id and a rank, with how many stored rows link to them."""
    return link_ops.stub_documents(T.document_store(spark, catalog, ["id", "url", "children", "pagerank"]))


def document_type_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Crawled rows per exact declared document type, and how many are ranked."""
    return link_ops.document_type_counts(T.document_store(spark, catalog, ["url", "documentType", "pagerank"]))


def dangling_pages(spark: SparkSession, catalog: str) -> DataFrame:
    """Crawled pages that link nowhere, with how many other rows link to them."""
    return link_ops.dangling_pages(T.document_store(spark, catalog, ["id", "url", "children"]))


def unstored_targets(spark: SparkSession, catalog: str) -> DataFrame:
    """Link targets of stored documents that have no row in the store."""
    return link_ops.unstored_targets(T.document_store(spark, catalog, ["id", "children"]))


def click_depth(spark: SparkSession, catalog: str, start_ids: list[str] | None = None) -> DataFrame:
    """Clicks from the nearest start page to every crawled page, null where no path of links leads.

    Start pages are the home pages of all hosts, or those in ``start_ids``.
    """
    pages = T.document_store(spark, catalog, ["id", "url", "children"]).where(F.col("url").isNotNull())
    if start_ids is None:
        start = pages.where(is_home_page("url"))
    else:
        start = spark.createDataFrame([(i,) for i in start_ids], "id string")
    return pages.select("id", "url").join(paths.click_depth(pages.select("id", "children"), start), "id", "left")


def audit_documents(spark: SparkSession, catalog: str) -> DataFrame:
    """Which stored documents break the rules of ingest and ranking?  Counts per rule.

    The store is read once.  The id and rule of each breach are written to a
    ``broken-documents`` table in the shared folder, for repair.
    """
    breaks = storage.materialize(doc_ops.rule_breaks(T.document_store(spark, catalog)), "document-rules")
    storage.materialize(doc_ops.broken_rules(breaks), "broken-documents")
    return doc_ops.rule_counts(breaks)


def documents_merge_ranks(spark: SparkSession, catalog: str) -> DataFrame:
    """Upsert each page's latest earlier rank into the store (only pagerank changes; stubs for new ids).

    The merged store is written as a new version and returned from there.
    """
    ranks = storage.materialize(rank_ops.current_ranks(T.rank_runs(spark, catalog)), "current-ranks")
    merged = doc_ops.merge_ranks(T.document_store(spark, catalog), ranks, rows=ranks.count())
    location = storage.new_location(spark, "document_store")
    write_version(merged, location)
    return DocumentStore(base=location).read(spark)


def documents_replace(
    spark: SparkSession, catalog: str, from_seq: int | None = None, to_seq: int | None = None
) -> DataFrame:
    """Replace or insert the documents built from a range of crawl records, newest per url winning.

    Records with ``from_seq <= seq < to_seq`` (default: all) are decoded, the
    highest-seq valid message per url is built into a document, and each
    replaces the whole row with its id.  The store is written as a new version.
    """
    records = T.crawl_records(spark, catalog, ["seq", "value"])
    if from_seq is not None:
        records = records.where(F.col("seq") >= F.lit(from_seq))
    if to_seq is not None:
        records = records.where(F.col("seq") < F.lit(to_seq))
    docs = storage.materialize(msg_ops.latest_documents(msg_ops.decode_messages(records)).drop("seq"), "documents")
    base = DocumentStore(base=T.table_path(catalog, T.DOCUMENT_STORE))
    location = storage.new_location(spark, "document_store")
    write_version(doc_ops.replace_documents(base.read(spark), docs, rows=docs.count()), location)
    return DocumentStore(base=location).read(spark)


def rebuild_relationships(spark: SparkSession, catalog: str) -> DataFrame:
    """Recompute the relationship table from the current documents, replacing it as a whole."""
    store = T.document_store(spark, catalog, ["id", "children"])
    links = link_ops.current_links(store)
    location = storage.new_location(spark, "relationships")
    table = LinkTable(base=None).rebuild(spark, links, location)
    return table.read(spark)


# Reference SQL (DuckDB, over the catalog tables registered as views under
# their names) stating what each job above returns.

SCAN_DOCUMENTS_SQL = "SELECT id, children, pagerank FROM document_store"

DOCUMENTS_WITH_LINKS_SQL = """
SELECT id, children, len(children)::INTEGER AS out_links FROM document_store WHERE len(children) > 0
"""

_LINKED_FROM = """
lf AS (SELECT child AS id, count(*) AS linked_from
       FROM (SELECT DISTINCT id AS father, unnest(children) AS child FROM document_store)
       WHERE child IS NOT NULL AND child <> father GROUP BY child)
"""

STUB_DOCUMENTS_SQL = f"""
WITH {_LINKED_FROM}
SELECT d.id, d.pagerank, coalesce(lf.linked_from, 0) AS linked_from
FROM document_store d LEFT JOIN lf ON lf.id = d.id WHERE d.url IS NULL
"""

DANGLING_PAGES_SQL = f"""
WITH {_LINKED_FROM}
SELECT d.id, d.url, coalesce(lf.linked_from, 0) AS linked_from
FROM document_store d LEFT JOIN lf ON lf.id = d.id
WHERE d.url IS NOT NULL AND coalesce(len(d.children), 0) = 0
"""

DOCUMENT_TYPE_COUNTS_SQL = """
SELECT documentType, count(*) AS documents, count(*) FILTER (WHERE pagerank > 0) AS ranked
FROM document_store WHERE url IS NOT NULL GROUP BY documentType
"""

UNSTORED_TARGETS_SQL = """
WITH e AS (SELECT id AS father, unnest(children) AS child FROM document_store)
SELECT child AS id, count(DISTINCT father) AS referrers, count(*) AS mentions FROM e
WHERE child IS NOT NULL AND child NOT IN (SELECT id FROM document_store)
GROUP BY child
"""

DOCUMENTS_MERGE_RANKS_SQL = """
WITH r AS (SELECT id, arg_max(pagerank, run_id) AS pagerank FROM rank_runs
           WHERE pagerank > 0 GROUP BY id)
SELECT coalesce(d.id, r.id) AS id, d.url, d.title, d.summary, d.documentType, d.document, d.children,
       coalesce(r.pagerank, d.pagerank) AS pagerank
FROM document_store d FULL OUTER JOIN r ON d.id = r.id
"""

REBUILD_RELATIONSHIPS_SQL = """
SELECT father, child FROM (SELECT id AS father, unnest(children) AS child FROM document_store)
"""
