"""Licence notices: standard headers of common licences, and counts against a plain search for phrases."""

import re

import pytest

from crawlrank.llm import licences

# Lines as the licences themselves word them.
HEADERS = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "bsl": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",
    "apache": "you may not use this file except in compliance with the License.",
    "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl,lgpl": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by",
    "agpl,gpl": "it under the terms of the GNU Affero General Public License as published by",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "isc": "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": "for any purpose with or without fee is hereby granted.\nTHE SOFTWARE IS PROVIDED \"AS IS\"",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0": "has waived all copyright and related or neighboring rights to this work",
    "epl": "are made available under the terms of the Eclipse Public License 2.0",
    "zlib": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "ofl": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "Text: CC BY-SA 3.0", "cc-by-nc": "Licensed under CC BY-NC 4.0", "cc-by-nd": "CC BY-ND 4.0",
    "cc-by-nc-sa": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-nd": "CC BY-NC-ND 4.0",
    "ms-pl": "// SPDX-License-Identifier: MS-PL", "eupl": "# SPDX-License-Identifier: EUPL-1.2",
    "": "The authors may use any damages; a public software notice for this work 2.0 is provided.",
}


@pytest.fixture(scope="module")
def texts():
    lines = [f"word {n} before\n{text}\nand after" for n, text in enumerate(HEADERS.values())]
    return [*enumerate(lines), (100, "The MIT License"), (101, None), (102, ""), (None, lines[0]), (None, None), (0, lines[0]), (0, "nothing here")]


@pytest.fixture(scope="module")
def found(spark, texts):
    return licences.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()


def test_headers_are_told_apart(found, texts):
    labels = {(r["doc_id"], r["labels"]) for r in found}
    assert labels == {*enumerate(HEADERS), (100, "mit"), (101, ""), (102, ""), (None, "mit"), (None, ""), (0, "")}
    assert len(found) == len(texts)


def test_score_of_a_bare_name(found):
    assert [r["score"] for r in found if r["doc_id"] == 100] == [0.5]


def test_phrases(spark):
    some = [(n, f"{text} MIT-License, é apache  license; general public licenses mit" * (n % 4)) for n, text in enumerate(HEADERS.values())]
    expected = {}
    for doc_id, text in some:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        at = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        expected[doc_id] = (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in licences.scan(spark.createDataFrame(some, "doc_id long, text string")).collect()}
    assert got == expected and any(n for _, n, *_ in got.values())
