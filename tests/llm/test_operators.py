"""Corpus operators on small made-up tables with odd rows: nulls, empty, repeated and very long texts, clashing names."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlrank.llm import (
    chat,
    decontamination,
    language_model,
    licences,
    line_windows,
    mixing,
    quality,
    simhash,
    toxicity,
    unit_dedup,
)

DOCS = "doc_id long, text string, lang string, source string, removed string, fence string"


def prose(seed: int, n: int) -> str:
    """Made-up text: ``n`` words in sentences and lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", " ", ". ", ".\n"]) for w in words)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents by id."""
    shared = prose(999, 80)
    made = {i: prose(i, 60 + i) for i in range(40)}
    made |= {50: made[3], 51: made[4] + " extra", 52: prose(52, 60) + shared, 53: prose(53, 60) + shared, 60: None, 61: "", 62: " \n\t ",
             63: "x" * 200_000, 64: prose(64, 60_000), 65: "same words here now " * 50}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en"][i % 2], [None, "a", "b"][i % 3], "r", "f") for i, t in texts.items()]
    rows += [(70, "a repeated row. " * 3, "en", "a", "r", "f")] * 2 + [(None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_a_plain_count(docs, texts, empty):
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, text in texts.items():
        w = (text or "").split()
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        seen = {x: windows.count(x) for x in set(windows)} if len(w) < 1000 else {}
        repeated = {k + j for k, x in enumerate(windows) if seen.get(x, 1) > 1 for j in range(8)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated)), i
    assert found[65]["base_failed"] and found[60]["base_failed"] and found[5]["kept"]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}
    assert quality.judge(empty).count() == quality.keep_good(empty).count() == 0


def test_limits_change_smoothly_with_the_size_of_a_source(spark):
    def fence(n):
        sketch = spark.createDataFrame([("en", "prose", "symbols", 0, 5000), ("en", "code", "symbols", 150, n)],
                                       "lang string, source string, measure string, bin int, n long")
        return next(r["fence"]["symbols"] for r in quality.fences(sketch).collect() if r["fence_source"] == "code")
    few, below, above, many = map(fence, (1, 199, 200, 4000))
    assert few < below < above < many and above - below < 0.01 * (many - few)


def test_copied_lines_go_once(spark, docs, empty):
    lines = [f"line number {i} of a made-up passage" for i in range(9)]
    made = spark.createDataFrame([(1, "\n".join(lines[:5])), (2, "new first line\n" + "\n".join(lines[1:5]) + "\nnew last line"),
                                  (3, "\n".join(lines[:2])), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_windows.drop_copied_lines(made).collect()}
    assert found[1]["removed"] == [] and found[3]["text"] == "\n".join(lines[:2]) and found[4]["text"] is None
    assert found[2]["text"] == "new first line\nnew last line"
    assert [(r["first_line"], r["end_line"]) for r in found[2]["removed"]] == [(1, 5)]
    assert line_windows.drop_copied_lines(docs).count() == docs.count()
    assert line_windows.drop_copied_lines(empty).count() == 0


def test_a_copied_list_of_short_lines_goes_but_not_closing_brackets(spark):
    numbers = "\n".join(str(i) for i in range(100, 120))
    made = spark.createDataFrame([(1, f"first\n{numbers}\n}}\n}}\n}}"), (2, f"second\nlonger\n{numbers}\nend"), (3, "third\n}\n}\n}")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_windows.drop_copied_lines(made).collect()}
    assert found[2]["text"] == "second\nlonger\nend" and [tuple(r) for r in found[2]["removed"]] == [(2, 22)]
    assert found[3]["text"] == "third\n}\n}\n}" and found[3]["removed"] == found[1]["removed"] == []


def test_copied_sentences_are_found_inside_other_lines(docs, texts, empty):
    texts = texts | {70: "a repeated row. " * 3}
    copies = unit_dedup.copied_units(docs).collect()
    assert {r["doc_id"] for r in copies} >= {50, 53} and not {r["doc_id"] for r in copies} & {*range(40), 52}
    for r in copies:
        assert texts[r["doc_id"]][r["start"]:r["end"]].split() == texts[r["first_doc_id"]][r["first_start"]:][:r["end"] - r["start"]].split()
    cleaned = {r["doc_id"]: r["text"] for r in unit_dedup.drop_copied_units(docs).collect()}
    assert len(cleaned[53]) < len(texts[53]) and cleaned[52] == texts[52] and cleaned[60] is None
    assert unit_dedup.copied_units(empty).count() == 0


def test_single_copied_sentences_and_passages_of_short_ones_go(spark):
    """The texts are made up."""
    notice, short = "Please read our house rules first.", "He came. She saw it. They left. Nobody spoke. It rained."
    made = spark.createDataFrame([(1, f"One. {notice} Two."), (2, f"Three. {notice} Four."), (3, f"Five. {short} Six."),
                                  (4, f"Seven. {short} Eight."), (5, "They left. Nobody else was there to see it.")], "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in unit_dedup.drop_copied_units(made).collect()}
    assert cleaned[1] == f"One. {notice} Two." and cleaned[3] == f"Five. {short} Six."
    assert (cleaned[2], cleaned[4]) == ("Three. Four.", "Seven. Eight.")
    assert cleaned[5] == "They left. Nobody else was there to see it."


@pytest.mark.parametrize("n, spread", [(400, 64), (3000, 12)])
def test_fingerprint_links_join_what_all_pairs_join(spark, n, spread):
    """Random fingerprints around a few centres, against a comparison of all pairs; the second case has one dense group."""
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(n // 10 if spread == 64 else 1)]
    prints = sorted({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(spread), rng.randint(0, 4))) for _ in range(n)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()

    def groups(pairs):
        parent = {p: p for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return [root(p) for p in prints]
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 4] if n < 1000 else [
        (prints[0], p) for p in prints]  # within twelve bits, chains of four-bit steps join everything
    assert groups([(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in links]) == groups(near)


def test_near_duplicates_of_odd_documents(docs, empty):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[50]["component_id"] == 3 and found[61]["component_id"] == found[62]["component_id"] == 60
    assert found[60]["fingerprint"] == "0" * 16 and found[5]["component_id"] == 5
    kept = {r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()}
    assert 3 in kept and 50 not in kept and 60 in kept and 61 not in kept
    assert simhash.near_duplicates(empty).count() == 0


def test_benchmark_passages(spark, docs, texts, empty):
    phrase = " ".join(decontamination.terms(texts[7].encode())[i].decode() for i in range(20, 35))
    items = spark.createDataFrame([(1, phrase.upper()), (2, "never seen words"), (3, None), (4, ""), (5, "no ID, here!")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
    assert (found[7]["n_hit"], found[7]["n_items"]) == (15, 1) and found[7]["items_sha256"] == hashlib.sha256(b"1").hexdigest()
    assert {i for i, r in found.items() if r["contaminated"]} == {7, None}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, items).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    found = mixing.mix(docs).collect()
    sizes = {}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        s = sizes.setdefault((r["source_size"], r["target"]), [0, 0])
        s[0] += r["size"]
        s[1] += r["taken"]
    assert all(size == held and abs(taken - target) <= 1 for (size, target), (held, taken) in sizes.items())
    assert abs(sum(t for _, t in sizes) - 1.5 * sum(s for s, _ in sizes)) < 1e-3
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, found))
    assert mixing.mix(empty).count() == 0


def test_toxicity_is_learnt_from_document_labels(spark, empty):
    bad = ["vilest", "vilely", "grotty"]
    made = [(i, prose(i, 80) + (f" {bad[i % 3]} {bad[i % 2]}. " if i % 4 == 0 else " ") + prose(i + 1000, 40)) for i in range(600)]
    rows = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in made], "doc_id long, toxic int")
    found = toxicity.scored_documents(rows, labels).collect()
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held_out) >= 0.95 * len(held_out)
    blamed = [made[r["doc_id"]][1][s["start"]:s["end"]] for r in held_out if r["doc_id"] % 4 == 0 for s in r["sentences"]]
    assert sum(any(b in s for b in bad) for s in blamed) >= 0.9 * len(blamed) > 0
    assert all(r["predicted"] == 0 for r in found if r["doc_id"] >= 900)
    assert toxicity.scored_documents(empty, labels).count() == 0


def test_language_model_beats_word_frequencies_and_sums_to_one(spark, empty):
    rng = random.Random(1)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "ab"]
    rows = spark.createDataFrame([(i, " ".join(rng.choices(kinds[i % 2], k=100)), "ab"[i % 2]) for i in range(400)] + [(900, None, None)],
                                 "doc_id long, text string, lang string")
    found = language_model.scored_documents(rows).collect()
    held_out = [r for r in found if r["held_out"] and r["n_tokens"] > 1]
    assert len(found) == 401 and sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    vocabulary = language_model.Vocabulary([(language_model.END, None, 5), (b"a", "x", 9), (b"b", "y", 7)], 25, 7)
    assert vocabulary.mass.sum() == pytest.approx(25 + 0.5 * 8)
    assert language_model.scored_documents(empty).count() == 0


def test_tokens_are_words_in_lower_case_and_an_end():
    texts = [None, "", "  ", "\x0b A É\x1c b  c \n", "x\r\n", "\x85 \x00 z"]
    words, at, lengths = language_model.tokens(pa.array(texts))
    expected = [(t or "").encode().lower().split() + [language_model.END] for t in texts]
    assert [words[i].as_py() for i in at.tolist()] == sum(expected, []) and lengths.tolist() == list(map(len, expected))


@pytest.mark.parametrize("size", [1, 50])
def test_class_probabilities_are_a_softmax(size):
    rng = np.random.default_rng(1)
    weights = (rng.normal(size=(language_model.FEATURE_ROWS + 1, language_model.CLASSES)) * size).astype(np.float32)
    rows, classes = rng.integers(0, language_model.FEATURE_ROWS, (40, 4)), rng.integers(0, language_model.CLASSES, 40)
    z = weights[rows].sum(axis=1, dtype=np.float64) + weights[-1]
    expected = (z - np.logaddexp.reduce(z, axis=1, keepdims=True))[np.arange(40), classes]
    assert language_model.ClassScorer(weights).log_shares(rows, classes) == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_texts_are_not_sorted_by_their_rare_words(spark):
    rows = spark.createDataFrame([(i, f"word{i} and", "en") for i in range(20)], "doc_id long, text string, lang string")
    plan = language_model.scored_documents(rows)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_the_word_three_back_counts():
    histories = [language_model._features(np.array([first, 5, 6, 7]), np.zeros(4, np.int64))[3] for first in (1, 2)]
    assert (histories[0] != histories[1]).any()


def test_chat_round_trip(spark):
    quoted = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>\\", None, "", "<|start|>user<|text|>", "<<SYS>>[[INST]"]
    rows = [(c, t, role, quoted[(c + t) % 6]) for c in range(6) for t, role in enumerate(["user", "user", "assistant", "assistant", None])]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    for r in formatted.select("conv_id", "segments", "formatted", chat.turns_of(F.col("formatted")).alias("turns")).collect():
        wanted = sorted((t, role or "", text or "") for c, t, role, text in rows + rows[:1] if c == r["conv_id"])
        assert [(t["role"], t["text"]) for t in r["turns"]] == [x[1:] for x in wanted]
        blocks = 1 + sum(a[1] != b[1] for a, b in pairwise(wanted))
        assert r["formatted"].count(chat.START) == blocks
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_licence_notices(spark, docs, empty):
    rows = spark.createDataFrame([(1, "Released under the MIT License. The mit-license!"), (2, "a license by MIT"), (3, None),
                                  (4, "x\nLicensed under CC BY-NC 4.0."), (5, "GNU Lesser General Public License")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licences.scan(rows).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 3, 6, "mit")
    assert (found[2]["n_base"], found[2]["labels"], found[2]["score"]) == (0, "", 0.0) and found[3]["n_words"] == 0
    assert found[4]["labels"] == "cc-by-nc" and found[4]["base_labels"] == "" and "gpl" in found[5]["base_labels"]
    assert licences.scan(docs).count() == docs.count() and licences.scan(empty).count() == 0
