"""Order of the highest-ranked pages where ranks tie or nearly tie."""

from crawlrank.plans.ranking import highest


def test_near_ties_are_ordered_by_id(spark):
    rows = [("d", 2.0), ("c", 2.0 + 1e-13), ("b", 2.0 + 1e-10), ("z", 5.0), ("f", 1.0), ("e", 1.0), ("g", 1.0 + 1e-13)]
    ranked = spark.createDataFrame([(i, i, i, r) for i, r in rows], "id string, url string, title string, pagerank double")
    found = [r["id"] for r in highest(ranked, 5).orderBy("position").collect()]
    assert found == ["z", "b", "c", "d", "e"]


def test_no_ranked_page(spark):
    empty = spark.createDataFrame([], "id string, url string, title string, pagerank double")
    assert highest(empty, 5).count() == 0
