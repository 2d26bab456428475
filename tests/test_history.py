"""Page versions against a plain walk through each page's crawls."""

import crawl_model as model
import pytest

from crawlrank.operators import history
from crawlrank.plans import crawl


def versions(messages):
    """``messages``: (seq, url, content) in seq order."""
    pages = {}
    for seq, url, content in messages:
        runs = pages.setdefault(url, [])
        if not runs or runs[-1][0] != content:
            runs.append((content, []))
        runs[-1][1].append(seq)
    return [(url, n, *content, seqs[0], seqs[-1], runs[n][1][0] if n < len(runs) else None, len(seqs))
            for url, runs in pages.items() for n, (content, seqs) in enumerate(runs, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archive(spark, request, folder):
    path = request.getfixturevalue(folder)
    valid = [(r["seq"], m["url"], (m["title"], m["document"], m["documentType"], m["urls"])) for r, m in model.Crawl(path).valid]
    archive = crawl.page_history(spark, path)
    assert sorted(map(repr, map(tuple, archive.collect()))) == sorted(map(repr, versions(valid)))
    some = valid[len(valid) // 2][0]
    then = {url: content for seq, url, content in valid if seq <= some}
    rows = history.pages_at(archive, some).collect()
    assert {r["url"]: (r["title"], r["document"], r["documentType"], r["urls"]) for r in rows} == then and len(rows) == len(then)


def test_versions_across_ranges_of_seq(spark, monkeypatch):
    monkeypatch.setattr(history, "SEQ_SPAN", 4)
    # Made-up pages whose content changes, returns and stays the same over several ranges.
    texts = {"a": "xxyyyyyyyyxxzx", "b": "qqqqqqqqqqqqqq", "c": "12121212121212"}
    rows = [(3 * i + k, url, ("", text[i], "html", ["u"])) for i in range(14) for k, (url, text) in enumerate(texts.items())]
    frame = spark.createDataFrame([(s, u, *c) for s, u, c in rows], "seq long, url string, title string, document string, documentType string, urls array<string>")
    assert sorted(map(repr, map(tuple, history.page_history(frame).collect()))) == sorted(map(repr, versions(rows)))
