"""Following links: how far pages are from a start, and which pages can all reach each other.

Both go round by round over a ``LinkMatrix``: the links stay where they are
and only values of pages are shuffled, hubs spread over several tasks.  Each
round is a table in the shared checkpoint folder and one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.operators.pagerank import HUB_SPLIT, LinkMatrix, Rounds
from crawlrank.sources.storage import materialize


def click_depth(pages: DataFrame, start: DataFrame, split: int = HUB_SPLIT) -> DataFrame:
    """``id`` and ``depth`` of every page that a path of links reaches from a start page.

    ``pages`` has ``id`` and ``children``; links to ids that have no row are
    ignored.  ``start`` holds the ids of depth 0.  Each round follows the links
    of the pages found last and keeps those not met before, so every page is passed on once, however deep.
    """
    spark = pages.sparkSession
    rounds = Rounds(spark, "click-depth")
    count = {"found": F.count(F.lit(1))}
    links = pages.select(F.col("id").alias("father"), F.explode("children").alias("child")).where("child is not null")
    matrix = LinkMatrix(links, count_copies=False, split=split)
    try:
        ids = pages.select("id").distinct()
        newest, seen = rounds.add(ids.join(start.select("id").distinct(), "id", "left_semi").select("id", F.lit(0).alias("depth")), 0, **count)
        step = 0
        while seen["found"]:
            step += 1
            reached = matrix.carry(newest.select(F.col("id").alias("father"), F.lit(True).alias("x"))).select(F.col("child").alias("id")).distinct()
            fresh = reached.join(rounds.all(), "id", "left_anti").join(ids, "id", "left_semi")
            newest, seen = rounds.add(fresh.select("id", F.lit(step).alias("depth")), step, **count)
    finally:
        matrix.release()
    return rounds.all()


def _both_ways(links: DataFrame) -> DataFrame:
    """Each link once forwards and once backwards, between separate copies of the pages (``>id`` and ``<id``)."""
    forwards = links.select(F.concat(F.lit(">"), "father").alias("father"), F.concat(F.lit(">"), "child").alias("child"))
    return forwards.unionByName(links.select(F.concat(F.lit("<"), "child").alias("father"), F.concat(F.lit("<"), "father").alias("child")))


def _at_both_ends(matrix: LinkMatrix, values: DataFrame) -> DataFrame:
    """``father, child, father_x, child_x``: links with the values ``(id, x)`` of both pages, null where a page has none.

    Each end's value arrives over the copy of the link that starts there, so no join has a much-linked page as its key.
    """
    copies = values.select(F.explode(F.array(F.concat(F.lit(">"), "id"), F.concat(F.lit("<"), "id"))).alias("father"), "x")
    forwards = F.col("father").startswith(">")
    first, second = F.substr("father", F.lit(2)), F.substr("child", F.lit(2))
    return matrix.carry(copies).select(
        F.when(forwards, first).otherwise(second).alias("father"), F.when(forwards, second).otherwise(first).alias("child"),
        F.when(forwards, F.col("x")).alias("f"), F.when(~forwards, F.col("x")).alias("c"),
    ).groupBy("father", "child").agg(F.max("f").alias("father_x"), F.max("c").alias("child_x"))


def _least_reaching(matrix: LinkMatrix, links: DataFrame, phase: int) -> DataFrame:
    """Per page the least label (``from``) that reaches it and the least (``to``) that it reaches, itself included.

    Labels are hashes that differ from phase to phase.  A page passes its label on when it has become less.
    """
    rounds = Rounds(matrix.spark, "link-groups")
    ids = links.select(F.explode(F.array("father", "child")).alias("id")).distinct()
    own = F.struct(F.xxhash64("id", F.lit(phase)).alias("hash"), F.col("id").alias("page"))
    pages = ids.select(F.explode(F.array(F.concat(F.lit(">"), "id"), F.concat(F.lit("<"), "id"))).alias("copy"), own.alias("label"), F.lit(True).alias("changed"))
    step, count = 0, {"changed": F.count_if("changed")}
    state, seen = rounds.add(pages, step, **count)
    while seen["changed"]:
        step += 1
        sent = matrix.carry(state.where("changed").select(F.col("copy").alias("father"), F.col("label").alias("x")))
        got = sent.groupBy(F.col("child").alias("copy")).agg(F.min("x").alias("got"))
        less = F.coalesce(F.col("got") < F.col("label"), F.lit(False))
        state, seen = rounds.add(state.join(got, "copy", "left").select(
            "copy", F.when(less, F.col("got")).otherwise(F.col("label")).alias("label"), less.alias("changed")), step, **count)
    forwards = F.col("copy").startswith(">")
    return state.groupBy(F.substr("copy", F.lit(2)).alias("id")).agg(
        F.max(F.when(forwards, F.col("label"))).alias("from"), F.max(F.when(~forwards, F.col("label"))).alias("to"))


def link_groups(links: DataFrame, split: int = HUB_SPLIT) -> DataFrame:
    """``id, group_id, pages, closed`` of every page: the largest groups in which each page reaches each other one.

    ``group_id`` is the group's lowest id; a group is ``closed`` if no link leaves it.

    In each phase every page learns the least label that reaches it and the
    least that it reaches.  Where both are the same page, that page is reached and reaches
    back, so they share a group.  All pages of a group learn the same two labels;
    links between pages that didn't are cut, and the next phase goes on with the links left, under new labels.
    """
    ids = links.select(F.explode(F.array("father", "child")).alias("id")).distinct()
    left, seen = links.where("father <> child").select("father", "child"), {"links": 1}
    whole = matrix = LinkMatrix(_both_ways(left), count_copies=False, split=split)
    edges, found = Rounds(links.sparkSession, "links-left"), Rounds(links.sparkSession, "pages-grouped")
    phase = 0
    try:
        while seen["links"]:
            phase += 1
            labels = materialize(_least_reaching(matrix, left, phase), "link-labels")
            done = F.col("from") == F.col("to")
            found.add(labels.where(done).select("id", F.col("to.page").alias("root")), phase)
            ends = _at_both_ends(matrix, labels.where(~done).select("id", F.struct("from", "to").alias("x")))
            left, seen = edges.add(ends.where("father_x = child_x").select("father", "child"), phase, links=F.count(F.lit(1)))
            if matrix is not whole:
                matrix.release()
            if seen["links"]:
                matrix = LinkMatrix(_both_ways(left), count_copies=False, split=split)
        rooted = ids.join(found.all(), "id", "left").select("id", F.coalesce("root", "id").alias("root"))
        groups = rooted.groupBy("root").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("pages"))
        named = materialize(rooted.join(groups, "root").select("id", "group_id", "pages"), "link-groups")
        crossing = _at_both_ends(whole, named.select("id", F.col("group_id").alias("x"))).where("father_x <> child_x")
        left_by_links = materialize(crossing.select(F.col("father_x").alias("group_id"), F.lit(False).alias("closed")).distinct(), "open-link-groups")
    finally:
        whole.release()
    return named.join(left_by_links, "group_id", "left").select("id", "group_id", "pages", F.coalesce("closed", F.lit(True)).alias("closed"))
