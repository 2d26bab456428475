"""Ranking jobs and rank reports.

Three rankings exist and they deliberately give different answers:

* from the store: converged PageRank over the links stored documents hold,
  repeated links adding weight; ranks are kept for stored pages;
* from the relationship table: converged PageRank over its distinct links;
  ranks are kept for pages that link somewhere;
* from a text edge list: ten fixed rounds over its distinct links; every
  page still holding a rank after the last round is kept.

Each ranking job reads only the columns it needs, ranks, merges the ranks
into the store (only ``pagerank`` changes, unknown ids become stubs) as a new
store version, and reports the links it read and the pages it ranked.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlrank.operators import documents as doc_ops
from crawlrank.operators import links as link_ops
from crawlrank.operators import pagerank as pr
from crawlrank.operators import ranks as rank_ops
from crawlrank.sources import edge_list as el
from crawlrank.sources import storage
from crawlrank.sources import tables as T
from crawlrank.sources.store import DocumentStore, write_version

log = logging.getLogger(__name__)

DOCUMENTS = "documents"
RELATIONSHIPS = "relationships"
EDGE_LIST = "edge_list"


# Rankings: DataFrames in, rank vectors out.


def _documents_run(store: DataFrame, tolerance: float) -> tuple[DataFrame, int]:
    run = pr.pagerank_converged(link_ops.current_links(store), count_copies=True, tolerance=tolerance)
    return rank_ops.positive(rank_ops.ranks_for_documents(run.ranks(), store)), run.links


def documents_ranking(store: DataFrame, tolerance: float = pr.TOLERANCE) -> DataFrame:
    """Converged PageRank over the links of stored documents (repeats weighted), for stored pages.

    ``store`` needs only ``id`` and ``children``.
    """
    return _documents_run(store, tolerance)[0]


def _relationships_run(links: DataFrame, tolerance: float) -> tuple[DataFrame, int]:
    run = pr.pagerank_converged(links, count_copies=False, tolerance=tolerance)
    ranks = run.ranks().select("id", "pagerank")
    return rank_ops.positive(ranks.join(run.sources, "id", "left_semi")), run.links


def relationships_ranking(links: DataFrame, tolerance: float = pr.TOLERANCE) -> DataFrame:
    """Converged PageRank over the distinct links of a link table, for pages that link somewhere."""
    return _relationships_run(links, tolerance)[0]


def edge_list_ranking(lines: DataFrame, iterations: int = pr.ITERATIONS) -> DataFrame:
    """Fixed-round PageRank over the distinct valid links of an edge list."""
    links = el.scan_edge_list(lines)
    return pr.pagerank_fixed(links, iterations=iterations).ranks()


# Ranking jobs: rank, write the store, report.


@dataclass
class RankingReport:
    """What a ranking job did: links read, pages ranked, the ranks and the store it wrote."""

    job: str
    edges_read: int
    pages_ranked: int
    ranks: DataFrame
    store: DocumentStore | None = None


def _finish(job: str, edges_read: int, ranks: DataFrame, store: DocumentStore | None,
            location: str | None, write: str) -> RankingReport:
    ranks = storage.materialize(ranks, f"{job}-ranks")
    pages = ranks.count()
    written = None
    if store is not None and location is not None:
        spark = ranks.sparkSession
        current = store.read(spark)
        if write == "merge":
            new = doc_ops.merge_ranks(current, ranks, rows=pages, ids=store.read(spark, ["id"]))
        elif write == "replace":
            new = doc_ops.replace_with_stubs(current, ranks, rows=pages)
        else:
            raise ValueError(f"unknown write mode {write!r}; use 'merge' or 'replace'")
        write_version(new, location)
        written = DocumentStore(base=location)
    log.info("%s ranking: %d links read, %d pages ranked", job, edges_read, pages)
    return RankingReport(job=job, edges_read=edges_read, pages_ranked=pages, ranks=ranks, store=written)


def rank_documents_job(spark: SparkSession, store: DocumentStore, location: str | None = None,
                       tolerance: float = pr.TOLERANCE) -> RankingReport:
    """Rank from the store and merge the ranks into a new store version at ``location``."""
    ranks, links = _documents_run(store.read(spark, ["id", "children"]), tolerance)
    return _finish(DOCUMENTS, links, ranks, store, location, "merge")


def rank_relationships_job(spark: SparkSession, links: DataFrame, store: DocumentStore | None,
                           location: str | None = None, tolerance: float = pr.TOLERANCE) -> RankingReport:
    """Rank from a link table and merge the ranks of linking pages into the store."""
    ranks, edges = _relationships_run(links, tolerance)
    return _finish(RELATIONSHIPS, edges, ranks, store, location, "merge")


def rank_edge_list_job(spark: SparkSession, lines: DataFrame, store: DocumentStore | None,
                       location: str | None = None, write: str = "merge",
                       iterations: int = pr.ITERATIONS) -> RankingReport:
    """Rank from an edge list, set its invalid lines aside, and write ranks into the store.

    ``write="merge"`` changes only ``pagerank``; ``write="replace"`` turns each
    ranked page's row into a bare id-and-rank stub.
    """
    if location is not None:
        el.edge_list_rejects(lines).write.mode("errorifexists").parquet(f"{location}-rejected-lines")
    read = lines.count()
    return _finish(EDGE_LIST, read, edge_list_ranking(lines, iterations), store, location, write)


def _store(catalog: str) -> DocumentStore:
    return DocumentStore(base=T.table_path(catalog, T.DOCUMENT_STORE))


def _run_documents(spark: SparkSession, catalog: str) -> RankingReport:
    return rank_documents_job(spark, _store(catalog), storage.new_location(spark, "document_store"))


def _run_relationships(spark: SparkSession, catalog: str) -> RankingReport:
    return rank_relationships_job(spark, T.relationships(spark, catalog), _store(catalog),
                                  storage.new_location(spark, "document_store"))


def _run_edge_list(spark: SparkSession, catalog: str, write: str = "merge") -> RankingReport:
    return rank_edge_list_job(spark, T.edge_lines(spark, catalog), _store(catalog),
                              storage.new_location(spark, "document_store"), write=write)


# Jobs over a catalog.


def rank_documents(spark: SparkSession, catalog: str) -> DataFrame:
    """Rank stored pages from the links in current documents and merge the ranks into the store."""
    return _run_documents(spark, catalog).ranks


def rank_relationships(spark: SparkSession, catalog: str) -> DataFrame:
    """Rank linking pages from the distinct links of the relationship table and merge into the store."""
    return _run_relationships(spark, catalog).ranks


def rank_edge_list(spark: SparkSession, catalog: str) -> DataFrame:
    """Rank pages from the text edge list (ten fixed rounds) and merge into the store."""
    return _run_edge_list(spark, catalog).ranks


def rank_edge_list_replace(spark: SparkSession, catalog: str) -> DataFrame:
    """The edge-list ranking written the original way: ranked rows become bare stubs. Returns the store."""
    report = _run_edge_list(spark, catalog, write="replace")
    return report.store.read(spark)


def page_ranks(spark: SparkSession, catalog: str) -> DataFrame:
    """Every crawled page with its rank after ranking from the store (old rank if not ranked)."""
    report = _run_documents(spark, catalog)
    merged = report.store.read(spark, ["id", "url", "title", "pagerank"])
    return merged.where(F.col("url").isNotNull())


def top_ranked_pages(spark: SparkSession, catalog: str, limit: int = 100) -> DataFrame:
    """The highest-ranked crawled pages after ranking from the store, with url and title.

    Ranks within 1e-12 of each other, relatively, are ordered by id, so pages
    whose ranks differ only by rounding keep a stable order.
    """
    ranks = _run_documents(spark, catalog).ranks
    pages = T.document_store(spark, catalog, ["id", "url", "title"]).where(F.col("url").isNotNull())
    return highest(storage.materialize(ranks.join(pages, "id"), "ranked-pages"), limit)


def highest(ranked: DataFrame, limit: int, tolerance: float = 1e-12) -> DataFrame:
    """The ``limit`` highest rows by ``pagerank`` with their ``position``, ties within the tolerance by ``id``."""
    last = ranked.orderBy(F.desc("pagerank")).limit(limit).agg(F.min("pagerank")).first()[0] or 0.0
    above = ranked.where(F.col("pagerank") > last * (1 + tolerance))
    level = ranked.where(F.col("pagerank").between(last * (1 - tolerance), last * (1 + tolerance))).orderBy("id").limit(limit)
    # At most twice ``limit`` rows reach these windows.
    order = Window.orderBy(F.desc("pagerank"), "id")
    before = F.lag("pagerank").over(order)
    grouped = above.unionByName(level).withColumn("_before", before).withColumn(
        "_step", F.when(F.col("_before") - F.col("pagerank") > tolerance * F.col("_before"), 1).otherwise(0)).withColumn(
        "_group", F.sum("_step").over(order))
    position = F.row_number().over(Window.orderBy("_group", "id")).cast("int")
    return grouped.select(position.alias("position"), "id", "url", "title", "pagerank").where(F.col("position") <= limit)


def rank_run_stats(spark: SparkSession, catalog: str) -> DataFrame:
    """Links read and pages ranked by each of the three ranking jobs."""
    reports = [
        rank_documents_job(spark, _store(catalog)),
        rank_relationships_job(spark, T.relationships(spark, catalog), None),
        rank_edge_list_job(spark, T.edge_lines(spark, catalog), None),
    ]
    rows = [(r.job, r.edges_read, r.pages_ranked) for r in reports]
    return spark.createDataFrame(rows, "job string, edges_read bigint, pages_ranked bigint")


def compare_rankings(spark: SparkSession, catalog: str) -> DataFrame:
    """The three rankings side by side per page, and whether the page is stored."""
    store = T.document_store(spark, catalog, ["id", "children"])
    docs = documents_ranking(store).select("id", F.col("pagerank").alias("documents_rank"))
    rels = relationships_ranking(T.relationships(spark, catalog)).select(
        "id", F.col("pagerank").alias("relationships_rank"))
    edges = edge_list_ranking(T.edge_lines(spark, catalog)).select("id", F.col("pagerank").alias("edge_list_rank"))
    both = docs.join(rels, "id", "full_outer").join(edges, "id", "full_outer")
    stored = store.select("id", F.lit(True).alias("stored"))
    joined = both.join(stored, "id", "left")
    return joined.select("id", "documents_rank", "relationships_rank", "edge_list_rank",
                         F.coalesce("stored", F.lit(False)).alias("stored"))


def rank_changes(spark: SparkSession, catalog: str) -> DataFrame:
    """How a fresh ranking from the store moves each ranked page against its stored rank."""
    store = T.document_store(spark, catalog, ["id", "children", "pagerank"])
    new = documents_ranking(store.select("id", "children"))
    old = store.select("id", F.col("pagerank").alias("old_rank"))
    joined = new.join(old, "id", "left")
    return joined.select("id", "old_rank", F.col("pagerank").alias("new_rank"),
                         (F.col("pagerank") - F.col("old_rank")).alias("change"))


def pagerank_converged(spark: SparkSession, catalog: str, tolerance: float = pr.TOLERANCE) -> DataFrame:
    """Converged PageRank of every vertex of the link table, parallel links weighted, unfiltered."""
    run = pr.pagerank_converged(T.relationships(spark, catalog), count_copies=True, tolerance=tolerance)
    return run.ranks()


def pagerank_fixed(spark: SparkSession, catalog: str, iterations: int = pr.ITERATIONS) -> DataFrame:
    """Fixed-round PageRank over the distinct links of the link table."""
    return pr.pagerank_fixed(T.relationships(spark, catalog), iterations=iterations).ranks()


def pagerank_normalized(spark: SparkSession, catalog: str) -> DataFrame:
    """Converged PageRank of the link table rescaled to sum to the number of vertices."""
    ranks = pr.pagerank_converged(T.relationships(spark, catalog), count_copies=True).ranks()
    return pr.normalize_ranks(storage.materialize(ranks.select("id", "pagerank"), "pagerank-normalized"))


def converged_rank_trace(spark: SparkSession, catalog: str) -> DataFrame:
    """Per round of converged PageRank on the link table: receivers, senders and moved rank."""
    run = pr.pagerank_converged(T.relationships(spark, catalog), count_copies=True)
    return run.trace().select(F.col("round").cast("int").alias("round"), "receivers", "senders", "delta_sum")


def fixed_rank_trace(spark: SparkSession, catalog: str) -> DataFrame:
    """Per round of fixed PageRank on the link table: pages holding a rank and their total."""
    run = pr.pagerank_fixed(T.relationships(spark, catalog))
    return run.trace().select(F.col("round").cast("int").alias("round"), "ranked", "rank_sum")


def latest_ranks(spark: SparkSession, catalog: str) -> DataFrame:
    """One current rank per page from the rank vectors of earlier runs."""
    return rank_ops.latest_ranks(T.rank_runs(spark, catalog))


def positive_ranks(spark: SparkSession, catalog: str) -> DataFrame:
    """Ranks above zero per run, repeat rows collapsed."""
    return rank_ops.positive_ranks(T.rank_runs(spark, catalog)).select("run_id", "id", "pagerank")


def rank_contributions(spark: SparkSession, catalog: str) -> DataFrame:
    """One PageRank message step from the current ranks along each distinct link."""
    ranks = rank_ops.current_ranks(T.rank_runs(spark, catalog))
    return pr.rank_contributions(T.relationships(spark, catalog), ranks)


def rank_step(spark: SparkSession, catalog: str) -> DataFrame:
    """One round of fixed-iteration PageRank applied to the current ranks."""
    ranks = rank_ops.current_ranks(T.rank_runs(spark, catalog))
    return pr.rank_step(T.relationships(spark, catalog), ranks)


def ranks_for_documents(spark: SparkSession, catalog: str) -> DataFrame:
    """Current ranks of pages that have a row in the store."""
    ranks = rank_ops.current_ranks(T.rank_runs(spark, catalog))
    return rank_ops.ranks_for_documents(ranks, T.document_store(spark, catalog, ["id"]))


def rank_drift(spark: SparkSession, catalog: str) -> DataFrame:
    """How each page's rank moved between the two latest runs of each ranking job."""
    return rank_ops.rank_drift(T.rank_runs(spark, catalog))


def ranks_for_sources(spark: SparkSession, catalog: str) -> DataFrame:
    """Current ranks of pages that link somewhere in the relationship table."""
    ranks = rank_ops.current_ranks(T.rank_runs(spark, catalog))
    return rank_ops.ranks_for_sources(ranks, T.relationships(spark, catalog))



# Reference SQL (DuckDB, over the catalog tables registered as views under
# their names) stating what each job above returns.  The two PageRank
# recurrences are recursive CTEs over an edge CTE ``e(father, child)``.


def _converged_sql(edges: str, tolerance: float = pr.TOLERANCE) -> str:
    """CTEs ``e`` (the edges), ``w`` (weighted rows) and ``d(step, id, delta)``: every delta of a converged run."""
    return f"""e AS ({edges}),
w AS (SELECT father, child, 1.0::DOUBLE / count(*) OVER (PARTITION BY father) AS weight FROM e),
d(step, id, delta) AS (
  SELECT 0, id, {pr.RESET}::DOUBLE FROM (SELECT father AS id FROM e UNION SELECT child FROM e)
  UNION ALL
  SELECT step + 1, child, {pr.DAMPING}::DOUBLE * sum(delta * weight)
  FROM d JOIN w ON id = father WHERE delta > {tolerance} GROUP BY step, child)"""


def _fixed_sql(edges: str, iterations: int = pr.ITERATIONS) -> str:
    """CTEs ``e`` (distinct edges), ``w`` and ``r(step, id, pagerank)``: every round of a fixed run."""
    return f"""e AS (SELECT DISTINCT father, child FROM ({edges})),
w AS (SELECT father, child, count(*) OVER (PARTITION BY father) AS deg FROM e),
r(step, id, pagerank) AS (
  SELECT DISTINCT 0, father, 1.0::DOUBLE FROM e
  UNION ALL
  SELECT step + 1, child, {pr.RESET}::DOUBLE + {pr.DAMPING}::DOUBLE * sum(pagerank / deg)
  FROM r JOIN w ON id = father WHERE step < {iterations} GROUP BY step, child)"""


STORE_EDGES_SQL = "SELECT id AS father, unnest(children) AS child FROM document_store WHERE len(children) > 0"
RELATIONSHIP_EDGES_SQL = "SELECT DISTINCT father, child FROM relationships"
EDGE_LIST_EDGES_SQL = """SELECT tokens[1] AS father, tokens[2] AS child FROM (
  SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS tokens FROM edge_list)
  WHERE len(tokens) >= 2"""
CURRENT_RANKS_SQL = """SELECT id, arg_max(pagerank, run_id) AS pagerank FROM rank_runs
  WHERE pagerank > 0 GROUP BY id"""

RANK_DOCUMENTS_SQL = f"""WITH RECURSIVE {_converged_sql(STORE_EDGES_SQL)}
SELECT id, sum(delta) AS pagerank FROM d WHERE id IN (SELECT id FROM document_store) GROUP BY id"""

RANK_RELATIONSHIPS_SQL = f"""WITH RECURSIVE {_converged_sql(RELATIONSHIP_EDGES_SQL)}
SELECT id, sum(delta) AS pagerank FROM d WHERE id IN (SELECT father FROM relationships) GROUP BY id"""

RANK_EDGE_LIST_SQL = f"""WITH RECURSIVE {_fixed_sql(EDGE_LIST_EDGES_SQL)}
SELECT id, pagerank FROM r WHERE step = {pr.ITERATIONS}"""

PAGERANK_CONVERGED_SQL = f"""WITH RECURSIVE {_converged_sql("SELECT father, child FROM relationships")}
SELECT id, sum(delta) AS pagerank, max(step)::INTEGER AS rounds FROM d GROUP BY id"""

PAGERANK_FIXED_SQL = f"""WITH RECURSIVE {_fixed_sql("SELECT father, child FROM relationships")}
SELECT id, pagerank FROM r WHERE step = {pr.ITERATIONS}"""

PAGERANK_NORMALIZED_SQL = f"""WITH RECURSIVE {_converged_sql("SELECT father, child FROM relationships")},
ranks AS (SELECT id, sum(delta) AS pagerank FROM d GROUP BY id)
SELECT id, pagerank * (SELECT count(*) FROM ranks) / (SELECT sum(pagerank) FROM ranks) AS pagerank FROM ranks"""

CONVERGED_RANK_TRACE_SQL = f"""WITH RECURSIVE {_converged_sql("SELECT father, child FROM relationships")}
SELECT step::INTEGER AS round, count(*) AS receivers, count(*) FILTER (WHERE delta > {pr.TOLERANCE}) AS senders,
       sum(delta) AS delta_sum FROM d GROUP BY step"""

FIXED_RANK_TRACE_SQL = f"""WITH RECURSIVE {_fixed_sql("SELECT father, child FROM relationships")},
t AS (SELECT step, count(*) AS ranked, sum(pagerank) AS rank_sum FROM r GROUP BY step)
SELECT s.round::INTEGER AS round, coalesce(t.ranked, 0) AS ranked, coalesce(t.rank_sum, 0.0) AS rank_sum
FROM (SELECT range AS round FROM range(0, {pr.ITERATIONS + 1})) s LEFT JOIN t ON t.step = s.round"""

PAGE_RANKS_SQL = f"""WITH RECURSIVE {_converged_sql(STORE_EDGES_SQL)},
ranks AS (SELECT id, sum(delta) AS pagerank FROM d GROUP BY id)
SELECT s.id, s.url, s.title, coalesce(ranks.pagerank, s.pagerank) AS pagerank
FROM document_store s LEFT JOIN ranks ON ranks.id = s.id WHERE s.url IS NOT NULL"""

TOP_RANKED_PAGES_SQL = f"""WITH RECURSIVE {_converged_sql(STORE_EDGES_SQL)},
ranks AS (SELECT id, sum(delta) AS pagerank FROM d GROUP BY id),
top AS (SELECT s.id, s.url, s.title, ranks.pagerank,
               row_number() OVER (ORDER BY round(ranks.pagerank, 10) DESC, s.id) AS position
        FROM document_store s JOIN ranks ON ranks.id = s.id WHERE s.url IS NOT NULL)
SELECT position::INTEGER AS position, id, url, title, pagerank FROM top WHERE position <= 100"""

RANK_CHANGES_SQL = f"""WITH RECURSIVE {_converged_sql(STORE_EDGES_SQL)},
ranks AS (SELECT id, sum(delta) AS pagerank FROM d WHERE id IN (SELECT id FROM document_store) GROUP BY id)
SELECT ranks.id, s.pagerank AS old_rank, ranks.pagerank AS new_rank, ranks.pagerank - s.pagerank AS change
FROM ranks JOIN document_store s ON s.id = ranks.id"""

LATEST_RANKS_SQL = """
WITH p AS (SELECT DISTINCT run_id, job, id, pagerank FROM rank_runs WHERE pagerank > 0)
SELECT id, arg_max(pagerank, run_id) AS pagerank, max(run_id) AS run_id, arg_max(job, run_id) AS job,
       count(DISTINCT run_id) AS runs
FROM p GROUP BY id
"""

POSITIVE_RANKS_SQL = "SELECT DISTINCT run_id, id, pagerank FROM rank_runs WHERE pagerank > 0"

RANKS_FOR_DOCUMENTS_SQL = f"""WITH cur AS ({CURRENT_RANKS_SQL})
SELECT id, pagerank FROM cur WHERE id IN (SELECT id FROM document_store)"""

RANKS_FOR_SOURCES_SQL = f"""WITH cur AS ({CURRENT_RANKS_SQL})
SELECT id, pagerank FROM cur WHERE id IN (SELECT father FROM relationships)"""

RANK_CONTRIBUTIONS_SQL = f"""WITH cur AS ({CURRENT_RANKS_SQL}),
l AS (SELECT DISTINCT father, child FROM relationships),
o AS (SELECT father, count(*) AS out_degree FROM l GROUP BY father)
SELECT l.father, l.child, cur.pagerank / o.out_degree AS contribution
FROM l JOIN o ON o.father = l.father JOIN cur ON cur.id = l.father"""

RANK_STEP_SQL = f"""WITH c AS ({RANK_CONTRIBUTIONS_SQL})
SELECT child AS id, {pr.RESET} + {pr.DAMPING} * sum(contribution) AS pagerank FROM c GROUP BY child"""

COMPARE_RANKINGS_SQL = f"""WITH RECURSIVE {_converged_sql(STORE_EDGES_SQL)},
docs AS (SELECT id, sum(delta) AS pagerank FROM d WHERE id IN (SELECT id FROM document_store) GROUP BY id),
re AS ({RELATIONSHIP_EDGES_SQL}),
rw AS (SELECT father, child, 1.0::DOUBLE / count(*) OVER (PARTITION BY father) AS weight FROM re),
rd(step, id, delta) AS (
  SELECT 0, id, {pr.RESET}::DOUBLE FROM (SELECT father AS id FROM re UNION SELECT child FROM re)
  UNION ALL
  SELECT step + 1, child, {pr.DAMPING}::DOUBLE * sum(delta * weight)
  FROM rd JOIN rw ON id = father WHERE delta > {pr.TOLERANCE} GROUP BY step, child),
rels AS (SELECT id, sum(delta) AS pagerank FROM rd WHERE id IN (SELECT father FROM relationships) GROUP BY id),
le AS (SELECT DISTINCT father, child FROM ({EDGE_LIST_EDGES_SQL})),
lw AS (SELECT father, child, count(*) OVER (PARTITION BY father) AS deg FROM le),
lr(step, id, pagerank) AS (
  SELECT DISTINCT 0, father, 1.0::DOUBLE FROM le
  UNION ALL
  SELECT step + 1, child, {pr.RESET}::DOUBLE + {pr.DAMPING}::DOUBLE * sum(pagerank / deg)
  FROM lr JOIN lw ON id = father WHERE step < {pr.ITERATIONS} GROUP BY step, child),
edges AS (SELECT id, pagerank FROM lr WHERE step = {pr.ITERATIONS}),
ids AS (SELECT id FROM docs UNION SELECT id FROM rels UNION SELECT id FROM edges)
SELECT ids.id, docs.pagerank AS documents_rank, rels.pagerank AS relationships_rank, edges.pagerank AS edge_list_rank,
       ids.id IN (SELECT id FROM document_store) AS stored
FROM ids LEFT JOIN docs ON docs.id = ids.id LEFT JOIN rels ON rels.id = ids.id LEFT JOIN edges ON edges.id = ids.id"""

RANK_DRIFT_SQL = """
WITH runs AS (SELECT job, run_id, row_number() OVER (PARTITION BY job ORDER BY run_id DESC) AS age
              FROM (SELECT DISTINCT job, run_id FROM rank_runs)),
p AS (SELECT job, run_id, id, max(pagerank) AS pagerank FROM rank_runs WHERE pagerank > 0 GROUP BY ALL),
picked AS (SELECT p.*, age FROM p JOIN runs USING (job, run_id) WHERE age <= 2)
SELECT job, id, max(pagerank) FILTER (WHERE age = 2) AS previous_rank,
       max(pagerank) FILTER (WHERE age = 1) AS latest_rank,
       max(pagerank) FILTER (WHERE age = 1) - max(pagerank) FILTER (WHERE age = 2) AS change
FROM picked GROUP BY job, id
"""
