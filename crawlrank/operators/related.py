"""Pages often linked together: an exact similarity search over the sets of pages that link to each page.

Pairing all pages that one page links to would take the square of its links.
That is only done for pages with few links.  What pages share through hubs follows from sets alone: pages
linked by the same hubs share the same number of them with any other page, so of each
such set only the pages with the fewest linking pages can be among the most similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlrank.sources.storage import materialize

#: A page that links to more pages than this is a hub.
HUB_CHILDREN = 100


def _similarity(shared: str, size: str, other_size: str) -> Column:
    return F.col(shared) / (F.col(size) + F.col(other_size) - F.col(shared))


def _first(found: DataFrame, keys: list[str], order: list[Column | str], count: int) -> DataFrame:
    """The first rows of each group; each task keeps only its own first ones before the shuffle."""
    return found.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("position") <= count)


def _through_hubs(linked: DataFrame, limit: int) -> DataFrame:
    """``id, other, shared``: for each page the pages most similar to it if only hubs counted as shared.

    ``linked`` has ``id``, ``size`` and ``hubs``, the sorted hubs that link to the page.
    One page more than ``limit`` is kept everywhere, since a page isn't related to itself.
    """
    hubbed = linked.where(F.size("hubs") > 0)
    smallest = _first(hubbed, ["hubs"], ["size", "id"], limit + 1).select(
        F.col("hubs").alias("other_hubs"), F.col("id").alias("other"), F.col("size").alias("other_size"))
    sets = hubbed.select("hubs").distinct().select("hubs", F.explode("hubs").alias("hub"))
    common = sets.join(sets.select(F.col("hubs").alias("other_hubs"), "hub"), "hub").groupBy("hubs", "other_hubs").agg(
        F.count(F.lit(1)).alias("shared"))
    # Pages with the same hubs and as many linking pages have the same candidates.
    alike = hubbed.select("hubs", "size").distinct()
    best = _first(alike.join(common, "hubs").join(smallest, "other_hubs"), ["hubs", "size"],
                  [F.desc(_similarity("shared", "size", "other_size")), "other"], limit + 1).select("hubs", "size", "other", "shared")
    return hubbed.join(best, ["hubs", "size"]).select("id", "other", "shared")


def _through_others(links: DataFrame, linked: DataFrame) -> DataFrame:
    """``id, other, shared`` for every two pages that a page with few links links to; hubs they share count too."""
    together = links.groupBy("father").agg(F.collect_list("id").alias("ids")).select(F.explode("ids").alias("id"), "ids")
    pairs = together.select("id", F.explode("ids").alias("other")).where("id <> other").groupBy("id", "other").agg(F.count(F.lit(1)).alias("n"))
    hubs = linked.select("id", "hubs")
    return pairs.join(hubs, "id").join(hubs.select(F.col("id").alias("other"), F.col("hubs").alias("other_hubs")), "other").select(
        "id", "other", (F.col("n") + F.size(F.array_intersect("hubs", "other_hubs"))).alias("shared"))


def related_pages(pages: DataFrame, limit: int = 10, hub_children: int = HUB_CHILDREN) -> DataFrame:
    """``id, position, related_id, shared, similarity``: the pages most often linked together with each page.

    ``pages`` has ``id`` and ``children``.  ``shared`` counts the pages that link to both, ``similarity`` is
    their share of those that link to either; equally similar pages come by id.  A page's links to itself, to
    pages without a row, and repeated ones don't count.  Pages that share no linking page with another get no row.
    """
    ids = pages.select("id").distinct()
    links = pages.select(F.col("id").alias("father"), F.explode("children").alias("id")).where("id <> father").distinct()
    links = links.join(ids, "id", "left_semi")
    links = materialize(links.join(links.groupBy("father").agg((F.count(F.lit(1)) > hub_children).alias("is_hub")), "father"), "co-links")
    linked = materialize(links.groupBy("id").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list(F.when(F.col("is_hub"), F.col("father")))).alias("hubs")), "linked-pages")
    found = _through_others(links.where("not is_hub"), linked).unionByName(_through_hubs(linked, limit))
    # A pair found both ways has its full count from the first.
    found = found.where("id <> other").groupBy("id", "other").agg(F.max("shared").alias("shared"))
    sizes = linked.select("id", "size")
    sized = found.join(sizes, "id").join(sizes.toDF("other", "other_size"), "other").withColumn(
        "similarity", _similarity("shared", "size", "other_size"))
    return _first(sized, ["id"], [F.desc("similarity"), "other"], limit).select(
        "id", F.col("position").cast("int").alias("position"), F.col("other").alias("related_id"), "shared", "similarity")
