"""Keyed changes to the document store, as DataFrame transformations.

The store holds one row per ``id``.  Three keyed writes exist:

* replace: a new document replaces the whole row with its id (insert if new);
* merge ranks: a rank changes only ``pagerank``; an unknown id becomes a stub;
* replace with stubs: each ranked id's row becomes a bare id-and-rank row.

Each is an anti join (rows to keep) unioned with the new rows, or a full
outer join on ``id``.  The side holding the new rows is broadcast when its
row count, checked first, is small; otherwise both sides are shuffled on
``id``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.functions.ids import page_id
from crawlrank.functions.text import summary
from crawlrank.schemas import DOCUMENT, DOCUMENT_COLUMNS

# New-row tables up to this many rows are broadcast to the store's tasks.
BROADCAST_ROWS = 1_000_000


def _conform(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Columns and types of a stored document, missing columns null, plus ``extra`` columns."""
    cols = []
    for f in DOCUMENT.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def _maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    return F.broadcast(df) if rows is not None and rows <= BROADCAST_ROWS else df


def replace_documents(store: DataFrame, documents: DataFrame, *, rows: int | None = None) -> DataFrame:
    """Store after writing ``documents`` (one row per id): each replaces the row with its id.

    ``rows`` is the checked row count of ``documents``, if known; small inputs
    are broadcast so the store is not shuffled.
    """
    docs = _conform(documents)
    ids = _maybe_broadcast(docs.select("id"), rows)
    kept = _conform(store).join(ids, "id", "left_anti")
    return kept.unionByName(docs)


def merge_ranks(store: DataFrame, ranks: DataFrame, *, rows: int | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Store after upserting ``ranks(id, pagerank)``: only ``pagerank`` changes; unknown ids become stubs.

    Up to a million ranks (``rows``, if counted) go to the documents, which stay where they are, and
    only ids are compared to find the stubs (``ids``: those of the store, where they can be read without the
    documents).  With more, both are shuffled on ``id``, but documents are never sorted.
    """
    current = _conform(store)
    new = ranks.select("id", F.col("pagerank").alias("_new_rank"))
    few = rows is not None and rows <= BROADCAST_ROWS
    merged = current.join(F.broadcast(new) if few else new.hint("shuffle_hash"), "id", "left" if few else "full_outer")
    cols = [
        F.coalesce("_new_rank", "pagerank").alias("pagerank") if c == "pagerank" else F.col(c)
        for c in DOCUMENT_COLUMNS
    ]
    merged = merged.select(*cols)
    if not few:
        return merged
    known = (store if ids is None else ids).select("id").join(F.broadcast(new.select("id")), "id", "left_semi")
    return merged.unionByName(_conform(ranks.select("id", "pagerank").join(known, "id", "left_anti")))


def compare_stores(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per id in either store: ``first_md5`` and ``second_md5`` of the document, and whether any column ``differs``.

    Only digests are shuffled.  An id that repeats differs unless both stores hold the same rows for it.
    """
    def digests(store: DataFrame, sign: int) -> DataFrame:
        row = F.xxhash64(F.to_json(F.struct(*DOCUMENT_COLUMNS))).cast("decimal(20,0)")
        return _conform(store).select("id", F.lit(sign).alias("sign"), F.md5("document").alias("md5"), (row * sign).alias("row"))

    both = digests(first, 1).unionByName(digests(second, -1))
    return both.groupBy("id").agg(
        F.min(F.when(F.col("sign") == 1, F.col("md5"))).alias("first_md5"),
        F.min(F.when(F.col("sign") == -1, F.col("md5"))).alias("second_md5"),
        (F.sum("row") != 0).alias("differs"))


def replace_with_stubs(store: DataFrame, ranks: DataFrame, *, rows: int | None = None) -> DataFrame:
    """Store after replacing each ranked id's row by a bare ``(id, pagerank)`` stub."""
    stubs = _conform(ranks.select("id", "pagerank"))
    return replace_documents(store, stubs, rows=rows)


def rule_breaks(store: DataFrame) -> DataFrame:
    """``id`` and, for each rule by which ingest and ranking write documents, whether the row breaks it (null: doesn't apply).

    Rows with a url are documents, the others stubs that hold only a rank.
    """
    page, stub = F.col("url").isNotNull(), F.col("url").isNull()
    fields = ["title", "summary", "documentType", "document"]
    not_an_id = F.exists("children", lambda c: ~F.coalesce(c.rlike(r"\A[0-9a-f]{32}\z"), F.lit(False)))
    rank = F.col("pagerank")
    return store.select(
        "id",
        F.when(page, ~F.col("id").eqNullSafe(page_id("url"))).alias("breaks_id"),
        F.when(page, reduce(or_, [F.col(c).isNull() for c in fields])).alias("breaks_fields"),
        F.when(page & F.col("document").isNotNull(), ~F.col("summary").eqNullSafe(summary("document"))).alias("breaks_summary"),
        F.when(page & F.col("children").isNotNull(), not_an_id).alias("breaks_children"),
        (~F.coalesce((rank >= 0) & (rank < float("inf")), F.lit(False))).alias("breaks_pagerank"),
        F.when(stub, reduce(or_, [F.col(c).isNotNull() for c in [*fields, "children"]])).alias("breaks_stub"))


def _by_rule(breaks: DataFrame, value: Callable[[str], Column]) -> Column:
    return F.array(*[value(c) for c in breaks.columns if c != "id"])


def broken_rules(breaks: DataFrame) -> DataFrame:
    """``id`` and ``rule`` of every rule that a row of ``rule_breaks`` breaks."""
    named = _by_rule(breaks, lambda c: F.when(F.col(c), c.removeprefix("breaks_")))
    return breaks.select("id", F.explode(F.array_compact(named)).alias("rule"))


def rule_counts(breaks: DataFrame) -> DataFrame:
    """Per rule, the rows it applies to and those that break it; rules without rows count 0."""
    counts = _by_rule(breaks, lambda c: F.struct(F.lit(c.removeprefix("breaks_")).alias("rule"), F.count(c).alias("checked"),
                                                 F.count_if(F.col(c)).alias("broken")))
    return breaks.agg(counts.alias("counts")).select(F.inline("counts"))
