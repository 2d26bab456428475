"""Repeated ids and repeated rows in the operators that choose among documents.  All texts are made up."""

import random

from crawlrank.llm import line_windows, mixing, simhash

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    rows = [(5, prose(1), "en", "a"), (3, prose(1), "en", "b"), (5, prose(2), "en", "a"), (7, prose(3), "en", "a"), (7, prose(3), "de", "a"),
            (None, prose(4), "en", "a"), (9, prose(4), "en", "a"), (None, prose(5), "en", None), (10, None, "en", "a"), (11, " ", "en", "a")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert kept.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, prose(1)), (5, prose(2)), (7, prose(3)), (9, prose(4)), (None, prose(5)), (10, None)], key=str)


def test_each_row_of_the_mix_has_its_own_size(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "x"), (1, "a b c", "en", "x"), (1, "d e", "en", "x"), (None, "f", "en", None), (2, None, "en", "x")], SCHEMA)
    found = mixing.mix(docs, weights=(1,), share=2, most_epochs=2).collect()
    assert sorted((str(r.doc_id), r.size, r.source_size, r.taken) for r in found) == [
        ("1", 2, 8, 4), ("1", 3, 8, 6), ("1", 3, 8, 6), ("2", 0, 8, 0), ("None", 1, 1, 2)]
    taken = mixing.take_mix(docs, weights=(1,), share=2, most_epochs=2)
    assert taken.columns == [*docs.columns, "taken"]
    assert sorted((r.text, r.taken) for r in taken.collect()) == [("a b c", 6), ("a b c", 6), ("d e", 4), ("f", 2)]


def test_white_space_around_lines_does_not_count(spark):
    lines = [prose(i, 5) for i in range(4)]
    docs = spark.createDataFrame([(1, "\n".join(lines), "en", "x"), (2, "new\r\n" + "".join(f"\t{line} \r\n" for line in lines) + "end", "en", "x")], SCHEMA)
    assert {r.doc_id: r.text for r in line_windows.drop_copied_lines(docs).collect()} == {1: "\n".join(lines), 2: "new\r\nend"}
