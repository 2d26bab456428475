"""The audit of stored documents, on made-up rows that each break known rules."""

from hashlib import md5

from crawlrank.operators import documents as D

SCHEMA = "id string, url string, title string, summary string, documentType string, document string, children array<string>, pagerank double"
PAGE, OTHER = (md5(u.encode()).hexdigest() for u in ("http://a.test/é", "http://b.test/"))


def test_each_rule_counts_its_rows(spark):
    url = "http://a.test/é"
    rows = [
        (PAGE, url, "", "x...", "html", "<p>x", [OTHER], 0.0),
        (PAGE.upper(), url, "t", "...", "html", "", [], 0.3),
        (PAGE, url, None, None, "html", None, None, None),
        (PAGE, url, "t", None, "html", "x", [OTHER, None], float("nan")),
        (PAGE, url, "t", "x", "html", "x", [OTHER + "\n"], float("inf")),
        (OTHER, None, None, None, None, None, None, 0.2),
        (OTHER, None, None, None, None, None, [], -0.1),
    ]
    breaks = D.rule_breaks(spark.createDataFrame(rows, SCHEMA))
    assert {r["rule"]: (r["checked"], r["broken"]) for r in D.rule_counts(breaks).collect()} == {
        "id": (5, 1), "fields": (5, 2), "summary": (4, 2), "children": (4, 2), "pagerank": (7, 4), "stub": (2, 1)}
    broken = sorted((r["id"], r["rule"]) for r in D.broken_rules(breaks).collect())
    assert len(broken) == 12 and (PAGE.upper(), "id") in broken and (OTHER, "stub") in broken


def test_an_empty_store_has_all_rules(spark):
    found = D.rule_counts(D.rule_breaks(spark.createDataFrame([], SCHEMA))).collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0)] * 6
