"""Hand-made payloads: validity, field decoding, snippets, ids and edge-list lines.

All payloads, URLs and documents here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

import helpers
from crawlrank.operators import messages as ops
from crawlrank.sources import edge_list as el

GOOD = {"url": "https://example.com/a", "title": "A", "document": "<p>Hi</p>", "documentType": "html",
        "urls": ["https://example.com/b", "https://example.com/b"]}


def _variant(**change):
    msg = dict(GOOD)
    for k, v in change.items():
        if v is KeyError:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg).encode()


CASES = [
    (json.dumps(GOOD).encode(), None, None),
    (_variant(urls=[]), None, None),
    (_variant(extra=1), None, None),
    (b'  ' + json.dumps(GOOD).encode() + b'\n', None, None),
    (json.dumps(dict(reversed(list(GOOD.items())))).encode(), None, None),
    (json.dumps(GOOD, indent=2).encode(), None, None),
    (None, "null_value", None),
    (b"", "unreadable", None),
    (b"plain text", "unreadable", None),
    (json.dumps(GOOD).encode()[:-5], "unreadable", None),
    (json.dumps(GOOD).encode() + b" trailing", "unreadable", None),
    (json.dumps(GOOD).encode() + b"}", "unreadable", None),
    (json.dumps(GOOD).encode() + b"]", "unreadable", None),
    (json.dumps(GOOD).encode() + b", {}", "unreadable", None),
    (json.dumps(GOOD).encode().replace(b'"', b"'"), "unreadable", None),
    (json.dumps([GOOD]).encode(), "not_object", None),
    (b'"just a string"', "not_object", None),
    (_variant(url=KeyError), "bad_field", "url"),
    (_variant(title=None), "bad_field", "title"),
    (_variant(title=5), "bad_field", "title"),
    (_variant(document=True), "bad_field", "document"),
    (_variant(documentType={"a": 1}), "bad_field", "documentType"),
    (_variant(urls="a"), "bad_field", "urls"),
    (_variant(urls=[1]), "bad_field", "urls"),
    (_variant(urls=["a", 1]), "bad_field", "urls"),
    (_variant(urls=["a", None]), "bad_field", "urls"),
    (_variant(urls={"a": "b"}), "bad_field", "urls"),
    (_variant(title=5, urls=None), "bad_field", "title"),
    (_variant(title="5", document="{}", documentType="null", urls=["[", "7", ""]), None, None),
    (_variant(extra="x" * 40 + "\\" * 9 + '"}'), None, None),
    (json.dumps(GOOD).encode().replace(b"<p>Hi", b"<p>" + b"long" * 20 + b"\\x"), "unreadable", None),
    (json.dumps(GOOD).encode().replace(b"<p>Hi", b"<p>" + b"long" * 20 + b"\n"), "unreadable", None),
    (json.dumps(GOOD).encode()[:-1] + b', "extra": "' + b"cut off" * 9, "unreadable", None),
    (json.dumps(GOOD).encode() + b', "extra": 1', "unreadable", None),
    (json.dumps(GOOD).encode() + b'], "extra": [1', "unreadable", None),
    (json.dumps(GOOD).encode().replace(b'"url"', b'"\\u0075rl"'), None, None),
    (_variant(document=KeyError, documentation="a field whose name only begins alike"), "bad_field", "document"),
]


def test_validity(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "seq bigint, value binary")
    got = {r["seq"]: (r["reason"], r["field"]) for r in ops.classify_records(df).collect()}
    for i, (value, reason, field) in enumerate(CASES):
        assert got[i] == (reason, field), value
        assert helpers.classify(value)[:2] == (reason, field), value


def test_invalid_utf8_is_replaced(spark):
    payload = json.dumps(dict(GOOD, title="X")).encode().replace(b'"X"', b'"X\xff"')
    df = spark.createDataFrame([(1, payload)], "seq bigint, value binary")
    row = ops.decode_messages(df).first()
    assert row["title"] == "X�"


def test_fields_escapes_and_document(spark):
    msg = dict(GOOD, title=" Té \"q\" ", document="<p>Hi</p>\r\n<b>a</b>\tb<br><>")
    df = spark.createDataFrame([(7, json.dumps(msg).encode())], "seq bigint, value binary")
    doc = ops.build_documents(ops.decode_messages(df)).first()
    assert doc["title"] == ' Té "q" '
    assert doc["summary"] == "Hi</p>a</b> b<br>..."
    assert doc["id"] == "cd69b81ea00cc2798797293cbc92d643"
    assert doc["children"] == ["43cc12e82d91e0c52428768cbef58eb6"] * 2
    assert doc["pagerank"] == 0.0


@pytest.mark.parametrize("document, expected", [
    ("", "..."),
    ("<p>Hi</p>\r\n<b>a</b>\tb<br><>", "Hi</p>a</b> b<br>..."),
    ("<\n>x", "<>x..."),
    ("<\r>x", "<>x..."),
    ("<<p>>", "<>..."),
    ("a" * 148 + "<p>z", "a" * 148 + "<p..."),
    ("\U0001F600" * 100, "\U0001F600" * 100 + "..."),
    ("< >x", "< >x..."),
])
def test_summary(spark, document, expected):
    from crawlrank.functions.text import summary
    df = spark.createDataFrame([(document,)], "d string")
    assert df.select(summary("d").alias("s")).first()["s"] == expected
    assert helpers.summary(document) == expected


@pytest.mark.parametrize("url, expected", [
    ("https://example.com/a", "cd69b81ea00cc2798797293cbc92d643"),
    ("https://example.com/a/", "7b1031971d6446338c687fa98c75cff0"),
    ("https://example.com/a#top", "2c0a9874ab1a8531e591d0047638ea27"),
    ("https://example.com/ação", "8b718f3a8fa8e4c298583376b0d14d36"),
])
def test_page_id(spark, url, expected):
    from crawlrank.functions.ids import page_id
    assert spark.createDataFrame([(url,)], "u string").select(page_id("u")).first()[0] == expected


def test_edge_lines(spark):
    lines = ["a b", "a\tb c", " a b", "\t\r\n a   b\x0b", "a", "a ", "", "# header", "A B"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    edges = sorted(tuple(r) for r in el.scan_edge_list(df).collect())
    assert edges == sorted([("a", "b")] * 4 + [("#", "header"), ("A", "B")])
    rejects = sorted(tuple(r) for r in el.edge_list_rejects(df).collect())
    assert rejects == sorted([("a", 1), ("a ", 1), ("", 0)])


def test_edge_list_round_trip(spark, scratch):
    links = spark.createDataFrame([("a", "b"), ("a", "b"), ("c", "c"), ("", "x"), ("d e", "f"), ("g", "h\n")],
                                  "father string, child string")
    path = scratch + "/edges"
    el.write_edge_list(links, path)
    back = sorted(tuple(r) for r in el.scan_edge_list(el.read_edge_list(spark, path)).collect())
    assert back == [("a", "b"), ("a", "b"), ("c", "c")]


def _message(**changes):
    """A made-up crawl message for the test, with some fields changed or added."""
    return json.dumps({"url": "https://a.test/", "title": "t", "document": "d", "documentType": "html", "urls": []} | changes)


def test_long_values_do_not_invalidate_a_message(spark):
    long_number = _message()[:-1] + ', "extra": ' + "1" * 1200 + "}"
    before, after = _message(document="|").split("|")
    page = F.concat(F.lit(before), F.repeat(F.lit("x"), F.col("letters")), F.lit(after))
    records = spark.createDataFrame([(0, 140_000_000), (1, 1)], "seq long, letters int").select(
        "seq", F.when(F.col("seq") == 0, page).otherwise(F.lit(long_number)).cast("binary").alias("value"))
    found = ops.decode_messages(records).select("seq", F.length("document").alias("n")).collect()
    assert sorted((r["seq"], r["n"]) for r in found) == [(0, 140_000_000), (1, 1)]


@pytest.mark.parametrize("depth", [1100, 200_000])
def test_deep_nesting_stops_no_task(spark, depth):
    nested = "[" * depth + "]" * depth
    payloads = {"extra": (_message()[:-1] + f', "extra": {nested}}}', None),
                "url": (_message().replace('"https://a.test/"', nested), "url"),
                "urls": (_message().replace("[]", nested), "urls"),
                "open": (_message()[:-1] + ', "extra": ' + "[" * depth, None)}
    records = spark.createDataFrame([(k, p.encode()) for k, (p, _) in payloads.items()], "seq string, value binary")
    found = {r["seq"]: (r["reason"], r["field"]) for r in ops.classify_records(records).select("seq", "reason", "field").collect()}
    assert found == {"extra": (None, None), "url": ("bad_field", "url"), "urls": ("bad_field", "urls"), "open": ("unreadable", None)}
