"""Brute-force Python versions of the crawl-table jobs, for comparison with Spark.

Everything here reads the Parquet tables with pyarrow and loops over rows.
"""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

import helpers

_ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


class Crawl:
    def __init__(self, folder):
        self.folder = folder
        self.records = sorted(table(folder, "crawl_records"), key=lambda r: r["seq"])
        self.classified = []
        for r in self.records:
            reason, field, msg = helpers.classify(r["value"])
            self.classified.append((r, reason, field, msg))
        self.valid = [(r, m) for r, reason, _, m in self.classified if reason is None]

    def winners(self):
        best = {}
        for r, m in self.valid:
            best[m["url"]] = (r, m)
        return best

    def crawls(self):
        return Counter(m["url"] for _, m in self.valid)


def ascii_lower(s):
    return s.translate(_ASCII)


def host_of(s):
    i = s.find("://")
    if i < 0:
        return None
    host = re.match(r"[^/?#]*", s[i + 3:]).group(0)
    return ascii_lower(host) or None


def normal_url(s):
    u = s.split("#", 1)[0]
    i = u.find("://")
    if i >= 0:
        after = u[i + 3:]
        host = re.match(r"[^/?]*", after).group(0)
        u = ascii_lower(u[:i]) + "://" + ascii_lower(host) + after[len(host):]
    return u.rstrip("/")


def document(m, seq):
    return (seq, helpers.md5_hex(m["url"]), m["url"], m["title"], helpers.summary(m["document"]),
            m["documentType"], m["document"], [helpers.md5_hex(u) for u in m["urls"]], 0.0)


# One function per job; each returns a list of row tuples in the job's column order.


def decode_messages(c):
    return [(r["seq"], m["url"], m["title"], m["document"], m["documentType"], m["urls"]) for r, m in c.valid]


def summaries(c):
    return [(r["seq"], helpers.md5_hex(m["url"]), helpers.summary(m["document"])) for r, m in c.valid]


def build_documents(c):
    return [document(m, r["seq"]) for r, m in c.valid]


def message_edges(c):
    return [(r["seq"], i, helpers.md5_hex(m["url"]), helpers.md5_hex(u)) for r, m in c.valid
            for i, u in enumerate(m["urls"])]


def document_ids(c):
    return [(r["seq"], m["url"], helpers.md5_hex(m["url"])) for r, m in c.valid]


def child_ids(c):
    return [(r["seq"], helpers.md5_hex(m["url"]), [helpers.md5_hex(u) for u in m["urls"]]) for r, m in c.valid]


def quarantine_crawl_records(c):
    return [(r["seq"], r["value"], reason, field) for r, reason, field, _ in c.classified if reason is not None]


def current_crawl_messages(c):
    counts = c.crawls()
    return [(url, helpers.md5_hex(url), r["seq"], m["title"], m["document"], m["documentType"], m["urls"],
             counts[url]) for url, (r, m) in c.winners().items()]


def _replays(c):
    first, copies = {}, Counter()
    for r in c.records:
        if r["value"] is not None:
            first.setdefault(r["value"], r["seq"])
            copies[r["value"]] += 1
    return {r["seq"]: (first[r["value"]], copies[r["value"]]) for r in c.records
            if r["value"] is not None and first[r["value"]] < r["seq"]}


def replayed_records(c):
    return [(seq, f, n) for seq, (f, n) in _replays(c).items()]


def crawl_quality_report(c):
    replays = _replays(c)
    out = defaultdict(lambda: [0] * 7)
    for r, reason, _, _ in c.classified:
        row = out[(r["stream_name"], r["shard"])]
        row[0] += 1
        if reason is None:
            row[1] += 1
            row[6] += r["seq"] in replays
        else:
            row[2 + ["null_value", "unreadable", "not_object", "bad_field"].index(reason)] += 1
    return [(k[0], k[1], *v) for k, v in out.items()]


def url_index(c):
    crawled = {m["url"] for _, m in c.valid}
    refs = defaultdict(set)
    for _, m in c.valid:
        for u in m["urls"]:
            refs[u].add(m["url"])
    return [(s, helpers.md5_hex(s), s in crawled, len(refs.get(s, ()))) for s in crawled | set(refs)]


def crawl_frontier(c):
    crawled = {m["url"] for _, m in c.valid}
    stored = {d["id"] for d in table(c.folder, "document_store") if d["url"] is not None}
    refs, mentions = defaultdict(set), Counter()
    for _, m in c.valid:
        for u in m["urls"]:
            refs[u].add(m["url"])
            mentions[u] += 1
    return [(t, helpers.md5_hex(t), len(refs[t]), mentions[t]) for t in refs
            if t not in crawled and helpers.md5_hex(t) not in stored]


def recrawl_counts(c):
    per = defaultdict(list)
    for r, m in c.valid:
        per[m["url"]].append((r["seq"], r["crawl_ts"], m["document"]))
    out = []
    for url, rows in per.items():
        rows.sort()
        docs = [d for _, _, d in rows]
        changes = sum(1 for a, b in zip(docs, docs[1:]) if a != b)
        out.append((url, len(rows), len(set(docs)), changes, rows[0][0], rows[-1][0],
                    min(t for _, t, _ in rows), max(t for _, t, _ in rows)))
    return out


def duplicate_content(c):
    groups = defaultdict(list)
    for url, (_, m) in c.winners().items():
        if m["document"]:
            groups[m["document"]].append(url)
    return [(helpers.md5_hex(d), len(u), sorted(u), len(d)) for d, u in groups.items() if len(u) >= 2]


def url_variants(c):
    crawled = {m["url"] for _, m in c.valid}
    cands = crawled | {u for _, m in c.valid for u in m["urls"]}
    groups = defaultdict(list)
    for s in cands:
        groups[normal_url(s)].append(s)
    out = []
    for n, vs in groups.items():
        if len(vs) >= 2:
            vs = sorted(vs)
            out.append((n, vs, [helpers.md5_hex(v) for v in vs], sum(v in crawled for v in vs)))
    return out


def link_churn(c):
    per = defaultdict(list)
    for r, m in c.valid:
        per[m["url"]].append((r["seq"], m["urls"]))
    out = []
    for url, rows in per.items():
        if len(rows) < 2:
            continue
        rows.sort()
        (s2, u2), (s1, u1) = rows[-2], rows[-1]
        a, b = set(u1), set(u2)
        out.append((url, s1, s2, sorted(a - b), sorted(b - a), len(a & b)))
    return out


def _host_links(c):
    for url, (_, m) in c.winners().items():
        for u in m["urls"]:
            src, dst = host_of(url), host_of(u)
            if src is not None and dst is not None:
                yield url, src, dst


def host_link_graph(c):
    links, pages = Counter(), defaultdict(set)
    for url, src, dst in _host_links(c):
        links[(src, dst)] += 1
        pages[(src, dst)].add(url)
    return [(s, d, n, len(pages[(s, d)])) for (s, d), n in links.items()]


def host_pagerank(c):
    edges = sorted({(s, d) for _, s, d in _host_links(c) if s != d})
    return [(h, r) for h, (r, _) in helpers.converged_ranks(edges).items()]


def host_summary(c):
    pages, crawls = defaultdict(set), Counter()
    for _, m in c.valid:
        h = host_of(m["url"])
        if h is not None:
            pages[h].add(m["url"])
            crawls[h] += 1
    internal, external = Counter(), Counter()
    for url, (_, m) in c.winners().items():
        h = host_of(url)
        for u in m["urls"]:
            d = host_of(u)
            if h is not None and d is not None:
                (internal if d == h else external)[h] += 1
    return [(h, len(p), crawls[h], internal[h], external[h]) for h, p in pages.items()]


def store_ranks(folder):
    store = table(folder, "document_store")
    edges = [(d["id"], ch) for d in store if d["children"] for ch in d["children"]]
    ids = {d["id"] for d in store}
    return {k: r for k, (r, _) in helpers.converged_ranks(edges).items() if k in ids}


def host_rank_totals(c):
    ranks = store_ranks(c.folder)
    per = defaultdict(list)
    for d in table(c.folder, "document_store"):
        if d["url"] is not None and d["id"] in ranks and host_of(d["url"]) is not None:
            per[host_of(d["url"])].append((ranks[d["id"]], d["id"]))
    out = []
    for h, rows in per.items():
        top = min(rows, key=lambda x: (-x[0], x[1]))
        out.append((h, len(rows), sum(r for r, _ in rows), max(r for r, _ in rows), top[1]))
    return out


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def crawl_rate_by_hour(c):
    recs, valid, urls = Counter(), Counter(), defaultdict(set)
    for r, reason, _, m in c.classified:
        h = _hour(r["crawl_ts"])
        recs[h] += 1
        if reason is None:
            valid[h] += 1
            urls[h].add(m["url"])
    return [(h, n, valid[h], len(urls[h])) for h, n in recs.items()]


def hourly_link_activity(c):
    msgs, links, pairs = Counter(), Counter(), defaultdict(set)
    for r, m in c.valid:
        h = _hour(r["crawl_ts"])
        msgs[h] += 1
        links[h] += len(m["urls"])
        pairs[h].update((m["url"], u) for u in m["urls"])
    return [(h, n, links[h], len(pairs[h])) for h, n in msgs.items()]


def stream_new_pages(c):
    first = {}
    for r, m in c.valid:
        first.setdefault(m["url"], r)
    return [(u, helpers.md5_hex(u), r["seq"], r["crawl_ts"]) for u, r in first.items()]


def read_crawl_streams(c):
    return [(r["seq"], r["stream_name"], r["shard"], r["crawl_ts"], r["value"]) for r in c.records]


def stream_source(c):
    return read_crawl_streams(c)


def ingest_documents(c):
    store = {d["id"]: tuple(d[k] for k in ("id", "url", "title", "summary", "documentType", "document",
                                            "children", "pagerank")) for d in table(c.folder, "document_store")}
    for url, (r, m) in c.winners().items():
        store[helpers.md5_hex(url)] = document(m, r["seq"])[1:]
    return list(store.values())


def documents_replace(c):
    return ingest_documents(c)


def ingest_with_relationships(c):
    base = [(r["father"], r["child"]) for r in table(c.folder, "relationships")]
    return base + [(f, ch) for _, _, f, ch in message_edges(c)]


def relationships_append(c):
    return ingest_with_relationships(c)


def host_crawl_coverage(c):
    crawled = {m["url"] for _, m in c.valid}
    mentions = Counter(u for _, m in c.valid for u in m["urls"])
    per = defaultdict(lambda: [0, 0, 0])
    for t, n in mentions.items():
        h = host_of(t)
        if h is not None:
            per[h][0] += 1
            per[h][1] += t in crawled
            per[h][2] += n
    return [(h, a, b, m, b / a) for h, (a, b, m) in per.items()]
