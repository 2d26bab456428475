"""Licence notices in documents, found with a positional index of licence wording.

The notices below are indexed word by word: which notice a word belongs to and
where it stands.  A document's licence words are looked up there; words whose
distance to the notice is the same belong to one occurrence of it.  Words
count by their rarity over all documents (IDF).  A notice is reported only if
its rarest word and its whole key phrase are in place.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.llm.text import let
from crawlrank.sources.storage import materialize

#: Label, wording and mandatory key phrase of notices and standard headers, as words in lower case.
TEXTS = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "person obtaining a copy"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license as published", "gnu lesser general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote products"),
    ("isc", "purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
     "fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "purpose with or without fee is hereby granted the software is provided as is", "fee is hereby granted the software is provided"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released"),
    ("cc0", "waived all copyright and related or neighboring rights", "related or neighboring rights"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy", "person or organization obtaining a copy"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable for any damages arising"),
    ("all-rights-reserved", "all rights reserved", "rights reserved"),
]

#: Licences whose full name is notice enough.
NAMES = {
    "agpl": "gnu affero general public license", "artistic": "artistic license 2 0", "bsl": "boost software license",
    "cc0": "cc0 1 0 universal", "cddl": "common development and distribution license", "epl": "eclipse public license",
    "eupl": "european union public licence", "ms-pl": "microsoft public license", "odbl": "open database license",
    "ofl": "sil open font license",
}

#: Identifiers in "SPDX-License-Identifier" lines, without their versions.
IDENTIFIERS = {
    "0bsd": "0bsd", "agpl": "agpl", "apache": "apache", "artistic": "artistic", "bsd": "bsd", "bsl": "bsl", "cc0": "cc0", "cddl": "cddl",
    "epl": "epl", "eupl": "eupl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "ms-pl": "ms pl",
    "odbl": "odbl", "ofl": "ofl", "unlicense": "unlicense", "zlib": "zlib",
}

#: Conditions of the Creative Commons licences, short and in full.
CONDITIONS = {"": "", "-nc": "noncommercial", "-sa": "sharealike", "-nd": "noderivatives",
              "-nc-sa": "noncommercial sharealike", "-nc-nd": "noncommercial noderivatives"}


def _notices() -> list[tuple[str, str, str]]:
    """Every notice in the index: the texts, names, identifier lines, and Creative Commons licences by version."""
    notices = TEXTS + [(label, name, name) for label, name in NAMES.items()]
    notices += [(label, f"spdx license identifier {name}", f"license identifier {name}") for label, name in IDENTIFIERS.items()]
    for short, full in CONDITIONS.items():
        for version in (2, 3, 4):
            for name in (f"cc by{short} {version}", f"creative commons attribution {full} {version}"):
                words = " ".join(name.replace("-", " ").split())
                notices.append((f"cc-by{short}", words, words))
    return notices


#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words too common in any text to be indexed.
COMMON = {"the", "of", "to", "is", "a", "any", "and", "in", "use", "with", "or", "are", "by", "all", "for", "free", "under",
          "this", "that", "it", "as", "not", "no", "you", "may", "be", "will", "from", "into", "used", "without", "event"}

#: Share of a notice's words, weighed by IDF, that must be in place.
LEAST_SHARE = 0.6

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _postings() -> list[tuple[int, str, str, int, bool]]:
    """Notice number, label, word, place, and whether the word belongs to the key phrase."""
    out = []
    for n, (label, wording, key) in enumerate(_notices()):
        found, keys = wording.split(), key.split()
        at = next(i for i in range(len(found)) if found[i:i + len(keys)] == keys)
        out += [(n, label, w, i, at <= i < at + len(keys)) for i, w in enumerate(found) if w not in COMMON]
    return out


def _lowered(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _licence_words(docs: DataFrame) -> DataFrame:
    """Number of words of each document, and its licence words with their places."""
    wanted = sorted({p[2] for p in _postings()} | {w for phrase in PHRASES for w in phrase.split()})
    found = F.array_remove(F.split(_lowered(F.coalesce(F.col("text"), F.lit(""))), _SEPARATORS), "")
    return docs.select("doc_id", F.struct("doc_id", F.xxhash64("text")).alias("doc"), let(found, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.filter(F.transform(w, lambda x, i: F.struct(i.cast("long").alias("at"), x.alias("word"))),
                 lambda x: x["word"].isin(wanted)).alias("hits"))).alias("found")).select("doc_id", "doc", "found.*")


def _phrase_places(hits: Column) -> Column:
    """Start and label of every phrase in ``PHRASES``; its words stand one after the other."""
    def starts(phrase: str, label: str) -> Column:
        wanted = phrase.split()

        def here(h: Column, i: Column) -> Column:
            ok = h["word"] == wanted[0]
            for k, w in enumerate(wanted[1:], 1):
                following = F.get(hits, i + k)
                ok = ok & F.coalesce((following["word"] == w) & (following["at"] == h["at"] + k), F.lit(False))
            return ok
        return F.transform(F.filter(hits, here), lambda h: F.struct(h["at"].alias("at"), F.lit(label).alias("label")))
    return F.concat(*[starts(p, label) for p, label in PHRASES.items()])


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    bare phrases; ``labels`` adds the notices that the index finds, and ``score``
    is the share of the best of them that is in place (0 without any).  Null,
    empty and wordless texts have no words and no labels.  Rows that repeat id
    and text get the same result each.  A document that only names a licence by a phrase scores one half.
    """
    spark = docs.sparkSession
    found = materialize(_licence_words(docs), "licence-words")
    total = found.count()
    seen = dict(found.select(F.explode(F.array_distinct("hits.word"))).groupBy("col").count().collect())  # one row per indexed word
    rows = _postings()
    idf = {w: log((total + 1) / (seen.get(w, 0) + 1)) + 0.1 for _, _, w, _, _ in rows}
    notices: dict[int, list[tuple[str, bool]]] = {}
    for n, _, w, _, key in rows:
        notices.setdefault(n, []).append((w, key))
    postings = spark.createDataFrame([(n, label, w, i, key, idf[w], idf[w] == max(idf[v] for v, _ in notices[n])) for n, label, w, i, key in rows],
                                     "notice int, label string, word string, place long, key boolean, idf double, rarest boolean")
    whole = spark.createDataFrame([(n, sum(idf[w] for w, _ in ws), sum(k for _, k in ws)) for n, ws in notices.items()],
                                  "notice int, whole double, keys long")
    hits = found.where(F.size("hits") > 0).select("doc", F.inline("hits")).distinct()
    # Only the rarest word of a notice is looked up; where it stands, the others are expected around it.
    starts = (hits.join(F.broadcast(postings.where("rarest").select("notice", "word", "place")), "word")
              .select("doc", "notice", (F.col("at") - F.col("place")).alias("start")).distinct())
    expected = starts.join(F.broadcast(postings), "notice").withColumn("at", F.col("start") + F.col("place"))
    labelled = (expected.join(hits, ["doc", "at", "word"])
                .groupBy("doc", "notice", "label", "start").agg(F.sum("idf").alias("idf"), F.count_if("key").alias("in_key"))
                .join(F.broadcast(whole), "notice")
                .where((F.col("in_key") == F.col("keys")) & (F.col("idf") >= LEAST_SHARE * F.col("whole")))
                .groupBy("doc").agg(F.collect_set("label").alias("more"), F.max(F.col("idf") / F.col("whole")).alias("score")))
    base = found.select("doc_id", "doc", "n_words", let(F.col("hits"), _phrase_places).alias("places"))
    names = F.array_distinct("places.label")
    named = F.when(F.size("places") > 0, 0.5).otherwise(0.0)
    return (base.join(labelled, "doc", "left")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.at").alias("first_word"),
                    F.array_max("places.at").alias("last_word"), F.array_join(F.sort_array(names), ",").alias("base_labels"),
                    F.array_join(F.sort_array(F.array_union(names, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.least(F.greatest("score", named), F.lit(1.0)).alias("score")))
