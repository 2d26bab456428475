"""Usual forms against their patterns, the model against plain Viterbi, and the odd cases.

All addresses, cards and phone numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from crawlrank.llm import jobs
from crawlrank.llm import personal_data as pd
from crawlrank.llm.personal_data_examples import EXAMPLES


@pytest.fixture(scope="module")
def model():
    return pd.fit_model([pd.read_marks(line) for line in EXAMPLES])


def by_pattern(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_usual_forms_match_their_patterns():
    pick = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "1", "23", "255", "256", "4111111111111111", "+1 (212) 555-0142", "x@y.example", "10.0.0.7", "é", "0" * 300]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert pd.usual_forms(text.encode()) == [(len(text[:a].encode()), k, len(text[:b].encode())) for a, k, b in by_pattern(text)], text
    long = "m" * 3000 + "@post.example.org"
    assert pd.usual_forms(long.encode()) == [(0, 0, len(long))]


def test_best_tags_are_those_of_plain_viterbi(model):
    pick = random.Random(4)
    lines = [" ".join(w.decode() for w in pd.read_marks(line)[0]) for line in EXAMPLES]
    texts = [" ".join(pick.sample(lines, 3)).encode() for _ in range(40)]
    classes = [model.word_classes(t) for t in texts]
    at, tags = model.tags(classes)
    first = np.cumsum([0] + [len(c) + 2 for c in classes])
    for i, c in enumerate(classes):
        around = np.concatenate([[0, 0], c, [0, 0]])
        fit = model.fit(around, np.arange(2, len(around) - 2))
        score, back = model.follow[0] + fit[0], []
        for row in fit[1:]:
            paths = score[:, None] + model.follow
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + row
        best = [int((score + model.follow[:, 0]).argmax())]
        for b in reversed(back):
            best.append(int(b[best[-1]]))
        here = (at >= first[i]) & (at < first[i + 1])
        assert {(int(a - first[i]), int(t)) for a, t in zip(at[here], tags[here])} == {(k, t) for k, t in enumerate(best[::-1]) if t}


def test_sentences_held_out():
    lines = [pd.read_marks(line) for line in EXAMPLES]
    right = total = 0
    for part in range(5):
        learnt = pd.fit_model([s for i, s in enumerate(lines) if i % 5 != part])
        for words, tags in lines[part::5]:
            at, found = learnt.tags([learnt.word_classes(b" ".join(words))])
            right += len({(int(a), int(t)) for a, t in zip(at, found)} & {(i, t) for i, t in enumerate(tags) if t})
            total += sum(t > 0 for t in tags) + sum(tags[int(a)] == 0 for a in at)
    assert right / total > 0.6


def test_texts(spark):
    rows = [(1, "é Call +1 (212) 555-0142 4111111111111111 now"), (2, None), (3, ""), (4, "nothing here"), (4, "nothing here"),
            (5, "x " * 400_000 + "anna@post.example.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    found = pd.find_personal_data(docs, pd.train(pd.labelled_examples(spark))).orderBy("doc_id").collect()
    assert [(r.doc_id, [tuple(s) for s in r.usual], [tuple(s) for s in r.spans]) for r in found] == [
        (1, [], [("phone", 7, 24), ("card", 25, 41)]), (2, [], []), (3, [], []), (4, [], []), (4, [], []),
        (5, [("email", 800_000, 800_021)], [("email", 800_000, 800_021)])]


def test_job_on_all_documents(spark, sf001):
    docs = pq.read_table(os.path.join(sf001, "documents.parquet")).to_pydict()
    found = {r.doc_id: r for r in jobs.personal_data(spark, sf001).collect()}
    assert len(found) == len(docs["doc_id"])
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        row, spans = found[doc_id], by_pattern(text or "")
        listed = [f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",") if row.spans else [])
