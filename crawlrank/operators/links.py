"""Link-table analytics: deduplication, degrees, adjacency and consistency checks.

All take a DataFrame of ``(father, child)`` links (a bag) and aggregate with
grouped aggregates, which combine on the map side before shuffling.  A page
holding a large share of all links therefore costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_edges(links: DataFrame) -> DataFrame:
    """One row per distinct ``(father, child)`` with its number of ``copies``."""
    return links.groupBy("father", "child").agg(F.count(F.lit(1)).alias("copies"))


def edge_stats(links: DataFrame) -> DataFrame:
    """``total`` rows and ``distinct`` pairs (a pair with a null still counts, nulls equal)."""
    return links.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.struct("father", "child")).alias("distinct"),
    )


def edge_stats_by_father(links: DataFrame) -> DataFrame:
    """Per father: ``links``, ``distinct_children``, ``self_links`` and ``redundant`` rows."""
    pairs = distinct_edges(links)
    self_copies = F.when(F.col("father") == F.col("child"), F.col("copies")).otherwise(F.lit(0))
    stats = pairs.groupBy("father").agg(
        F.sum("copies").alias("links"),
        F.count(F.lit(1)).alias("distinct_children"),
        F.sum(self_copies).alias("self_links"),
    )
    return stats.select(
        "father", "links", "distinct_children", "self_links",
        (F.col("links") - F.col("distinct_children")).alias("redundant"),
    )


def adjacency(links: DataFrame) -> DataFrame:
    """Per father: its distinct children sorted by code point and ``out_degree``."""
    pairs = links.select("father", "child").distinct()
    return pairs.groupBy("father").agg(
        F.sort_array(F.collect_list("child")).alias("children"),
        F.count(F.lit(1)).alias("out_degree"),
    )


def graph_vertices(links: DataFrame) -> DataFrame:
    """Every endpoint with ``out_links, in_links`` (rows) and ``distinct_out, distinct_in`` (pairs).

    The two directions are unioned and summed in one aggregate rather than
    joined, so the vertex table costs a single shuffle.
    """
    pairs = distinct_edges(links)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    out_side = pairs.select(F.col("father").alias("id"), F.col("copies").alias("o"), zero.alias("i"),
                            one.alias("do"), zero.alias("di"))
    in_side = pairs.select(F.col("child").alias("id"), zero.alias("o"), F.col("copies").alias("i"),
                           zero.alias("do"), one.alias("di"))
    both = out_side.unionByName(in_side)
    return both.groupBy("id").agg(
        F.sum("o").alias("out_links"), F.sum("i").alias("in_links"),
        F.sum("do").alias("distinct_out"), F.sum("di").alias("distinct_in"),
    )


def degree_histogram(links: DataFrame) -> DataFrame:
    """Number of pages per ``(direction, degree)`` over distinct pairs; degree 0 is not listed."""
    pairs = links.select("father", "child").distinct()
    out_deg = pairs.groupBy("father").agg(F.count(F.lit(1)).alias("degree")).select(
        F.lit("out").alias("direction"), "degree")
    in_deg = pairs.groupBy("child").agg(F.count(F.lit(1)).alias("degree")).select(
        F.lit("in").alias("direction"), "degree")
    return out_deg.unionByName(in_deg).groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("pages"))


def mutual_links(links: DataFrame) -> DataFrame:
    """Pairs ``page_a < page_b`` linked both ways, with the row count of each direction."""
    pairs = distinct_edges(links).where(F.col("father") != F.col("child"))
    forward = pairs.where(F.col("father") < F.col("child")).select(
        F.col("father").alias("page_a"), F.col("child").alias("page_b"), F.col("copies").alias("a_to_b"))
    backward = pairs.where(F.col("father") > F.col("child")).select(
        F.col("child").alias("page_a"), F.col("father").alias("page_b"), F.col("copies").alias("b_to_a"))
    return forward.join(backward, ["page_a", "page_b"])


def referrers(links: DataFrame) -> DataFrame:
    """Per child: ``referrers`` = distinct fathers other than the child itself (0 if only itself)."""
    pairs = links.select("father", "child").distinct()
    other = F.when(F.col("father") != F.col("child"), F.lit(1))
    return pairs.groupBy(F.col("child").alias("id")).agg(F.count(other).alias("referrers"))


def top_linked_pages(links: DataFrame, store: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` pages with the most distinct referrers, with their stored url.

    The top rows are found with a sort-and-limit (each task keeps only its own
    top rows), and the stored urls of those few ids are fetched with a
    broadcast join so the store is not shuffled.
    """
    top = referrers(links).orderBy(F.desc("referrers"), F.asc("id")).limit(limit)
    urls = store.select("id", "url").join(F.broadcast(top.select("id")), "id")
    ranked = top.join(F.broadcast(urls), "id", "left")
    # At most ``limit`` rows reach this window, so its single partition is bounded.
    order = F.row_number().over(Window.orderBy(F.desc("referrers"), F.asc("id")))
    return ranked.select(order.cast("int").alias("position"), "id", "referrers", "url")


def current_links(store: DataFrame) -> DataFrame:
    """The links stored documents hold now: one ``(father, child)`` per element of ``children``."""
    return store.where(F.size("children") > 0).select(
        F.col("id").alias("father"), F.explode("children").alias("child")
    )


def stale_relationships(links: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct stored links (with ``copies``) that no current document contains."""
    current = current_links(store).select("father", "child").distinct()
    return distinct_edges(links).join(current, ["father", "child"], "left_anti")


def missing_relationships(links: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct current links (with ``occurrences`` in the document) absent from the link table."""
    current = current_links(store).groupBy("father", "child").agg(F.count(F.lit(1)).alias("occurrences"))
    stored = links.select("father", "child").distinct()
    return current.join(stored, ["father", "child"], "left_anti")


def unstored_targets(store: DataFrame) -> DataFrame:
    """Link targets named in stored documents that have no row in the store."""
    named = current_links(store).where(F.col("child").isNotNull())
    per_row = named.groupBy("father", "child").agg(F.count(F.lit(1)).alias("n"))
    targets = per_row.groupBy(F.col("child").alias("id")).agg(
        F.count(F.lit(1)).alias("referrers"), F.sum("n").alias("mentions"))
    return targets.join(store.select("id"), "id", "left_anti")


def linked_from(store: DataFrame) -> DataFrame:
    """Per id: the number of other stored rows whose children name it at least once."""
    pairs = current_links(store).where(F.col("father") != F.col("child")).distinct()
    return pairs.groupBy(F.col("child").alias("id")).agg(F.count(F.lit(1)).alias("linked_from"))


def _with_linked_from(rows: DataFrame, store: DataFrame) -> DataFrame:
    joined = rows.join(linked_from(store), "id", "left")
    return joined.withColumn("linked_from", F.coalesce(F.col("linked_from"), F.lit(0).cast("long")))


def stub_documents(store: DataFrame) -> DataFrame:
    """Rows holding only an id and a rank (no url), with how many stored rows link to them."""
    stubs = store.where(F.col("url").isNull()).select("id", "pagerank")
    return _with_linked_from(stubs, store).select("id", "pagerank", "linked_from")


def dangling_pages(store: DataFrame) -> DataFrame:
    """Crawled rows without out-links, with how many other stored rows link to them."""
    rows = store.where(F.col("url").isNotNull() & F.coalesce(F.size("children") <= 0, F.lit(True)))
    return _with_linked_from(rows.select("id", "url"), store).select("id", "url", "linked_from")


def documents_with_links(store: DataFrame) -> DataFrame:
    """Stored documents with at least one element in ``children``, with ``out_links``."""
    return store.where(F.size("children") > 0).select(
        "id", "children", F.size("children").cast("int").alias("out_links"))


def document_type_counts(store: DataFrame) -> DataFrame:
    """Crawled rows per exact ``documentType`` and how many of them hold a rank above 0."""
    crawled = store.where(F.col("url").isNotNull())
    return crawled.groupBy("documentType").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("pagerank") > 0, F.lit(1))).alias("ranked"),
    )
