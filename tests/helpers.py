"""Brute-force versions of the message rules, written with the standard library only."""

import hashlib
import json


def md5_hex(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def _no_constants(name):
    raise ValueError(name)


def classify(value: bytes | None):
    """(reason, field, message) for one raw payload."""
    if value is None:
        return "null_value", None, None
    text = bytes(value).decode("utf-8", "replace")
    try:
        msg = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "unreadable", None, None
    if not isinstance(msg, dict):
        return "not_object", None, None
    for name in ("url", "title", "document", "documentType"):
        if not isinstance(msg.get(name), str):
            return "bad_field", name, None
    urls = msg.get("urls")
    if not isinstance(urls, list) or not all(isinstance(u, str) for u in urls):
        return "bad_field", "urls", None
    return None, None, msg


def summary(document: str) -> str:
    clipped = document[:150]
    out = []
    i = 0
    terminators = "\n\r\u0085\u2028\u2029"
    while i < len(clipped):
        c = clipped[i]
        if c == "<":
            if i + 2 < len(clipped) and clipped[i + 2] == ">" and clipped[i + 1] not in terminators:
                i += 3
                continue
            if i + 1 < len(clipped) and clipped[i + 1] == ">":
                i += 2
                continue
        out.append(c)
        i += 1
    flat = "".join(out).replace("\r", "").replace("\n", "").replace("\t", " ")
    return flat + "..."


def converged_ranks(edges, tol=0.0001):
    """Delta PageRank by the recurrence, parallel edges counted: {id: (rank, last round)}."""
    from collections import Counter, defaultdict

    copies = Counter(edges)
    out = Counter(f for f, _ in edges)
    delta = {v: 0.15 for e in edges for v in e}
    rank = dict(delta)
    last = {v: 0 for v in delta}
    t = 0
    while any(d > tol for d in delta.values()):
        t += 1
        received = defaultdict(float)
        for (f, c), k in copies.items():
            if delta.get(f, 0.0) > tol:
                received[c] += delta[f] * k / out[f]
        delta = {v: 0.85 * s for v, s in received.items()}
        for v, d in delta.items():
            rank[v] += d
            last[v] = t
    return {v: (rank[v], last[v]) for v in rank}


def fixed_ranks(edges, iterations=10):
    """Fixed-round PageRank over distinct edges, ranks rebuilt from contributions each round."""
    from collections import Counter, defaultdict

    pairs = set(edges)
    out = Counter(f for f, _ in pairs)
    ranks = {f: 1.0 for f in out}
    for _ in range(iterations):
        received = defaultdict(float)
        for f, c in pairs:
            if f in ranks:
                received[c] += ranks[f] / out[f]
        ranks = {v: 0.15 + 0.85 * s for v, s in received.items()}
    return ranks
