"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find what is written in the usual form.  A linear-chain conditional
random field adds what they miss: numbers in national forms, spelled-out
addresses, and numbers that stand side by side and look like one.  It
tags each word as outside, or as the first or a further word of a kind, from
the shapes of the word and its neighbours; the most probable tags of a text are found by Viterbi's method.
The model learns from a small table of marked sentences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from crawlrank.llm.personal_data_examples import EXAMPLES
from crawlrank.llm.text import split_words, with_text_columns

KINDS = ("email", "ip", "card", "phone")

_DIGIT = re.compile(rb"[0-9]")
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = re.compile(rb"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(rb"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPELLED_AT = re.compile(rb"(?i)[^a-z]at[^a-z]")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

#: The longest mailbox name looked at in one go, in bytes.
_MAILBOX_STEP = 256

# Tags: 0 is outside; kind k has 1 + 2k for its first word and 2 + 2k for further ones.
TAGS = 1 + 2 * len(KINDS)
FORBIDDEN = -1e4

#: Gain of a word that can't be tagged.  A smaller number would cost precision in sums over long texts.
RULED_OUT = -100.0

#: Words around a word whose shapes tell about it.
PLACES = (0, -1, 1, -2, 2)

STEPS, RATE, PENALTY = 250, 0.1, 0.02

#: Words whose fit is worked out at once.
FIT_WORDS = 1 << 16


def _digits(found: bytes) -> bytes:
    return b"".join(_DIGIT.findall(found))


def passes_luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * (c - 48) for c in digits[-2::-2]]
    return (sum(c - 48 for c in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_address(found: bytes) -> bool:
    """Whether text is four numbers up to 255 with dots between them."""
    return _IP.fullmatch(found) is not None and all(len(p.lstrip(b"0")) < 4 and int(p.lstrip(b"0") or b"0") <= 255 for p in found.split(b"."))


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Matches of mailbox, ``@`` and domain, found from the ``@`` so that ordinary words cost nothing."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free:
            step = max(free, start - _MAILBOX_STEP)
            name = _MAILBOX.search(text, step, start)
            if name is None:
                break
            start = name.start()
            if start > step:
                break
        if start < m.start():
            yield start, m.end()
            free = m.end()


def usual_forms(text: bytes) -> list[tuple[int, int, int]]:
    """``start, kind, end`` (bytes) of personal data in its usual form, by start, then kind.

    Matches of a kind don't overlap; one that fails its check (parts of an IP address up to 255, 14 to 19
    digits with a right check digit for a card, 10 to 15 digits for a phone) is dropped as a whole.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_address(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


# The model: what it sees of a word, how it learns, how it tags.

_SHAPE = bytes.maketrans(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
                         b"9" * 10 + b"X" * 26 + b"x" * 26 + b"x" * 128)
_LETTERS = re.compile(rb"([Xx])[Xx]+")
_MANY_DIGITS = re.compile(rb"9{6,}")


def _bare(word: bytes) -> bytes:
    return word.lower().strip(b".,;:!?\"'")


def clues(word: bytes) -> list[bytes]:
    """What the model knows about a word: its shape, its digits, and the word itself if it is short and has none."""
    word = word[:64]
    digits = _digits(word)
    shape = _MANY_DIGITS.sub(b"9+", _LETTERS.sub(rb"\1", word.translate(_SHAPE)))
    known = [b"any", b"shape " + shape, b"bare " + shape.strip(b".,;:!?\"'")]
    if digits:
        known.append(b"digits %d" % min(len(digits), 20))
        if len(digits) >= 13:
            known.append(b"card number" if passes_luhn(digits) else b"no card number")
    elif len(word) <= 12:
        known.append(b"word " + _bare(word))
    return known + [b"has " + c for c in (b"@", b"(", b"+") if c in word]


def read_marks(line: str) -> tuple[list[bytes], list[int]]:
    """Words and tags of a sentence with ``{kind:text}`` marks."""
    words, tags = [], []
    for plain, kind, marked in re.findall(r"([^{]+)|\{(\w+):([^}]*)\}", line):
        for i, word in enumerate((plain or marked).encode().split()):
            if plain and tags and not line[line.find(plain) - 1:line.find(plain)].isspace() and i == 0 and not plain[0].isspace():
                words[-1] += word  # A mark of punctuation right behind marked text belongs to its last word.
                continue
            words.append(word)
            tags.append(0 if plain else 1 + 2 * KINDS.index(kind) + (i > 0))
    return words, tags


class SpanModel:
    """Weights of the clues at each place around a word, and of one tag following another."""

    def __init__(self, rows: dict[bytes, int], weights: np.ndarray, follow: np.ndarray):
        self.rows, self.weights, self.follow = rows, weights, follow
        # Words that give the same known clues share a class.  Class 0 stands between texts: it is outside and tells nothing.
        self.classes: dict[tuple, int] = {(): 0}
        self.scores = np.zeros((1, len(PLACES), TAGS))
        self.scores[0, 0, 1:] = FORBIDDEN
        self.most = (self.scores[..., 1:] - self.scores[..., :1]).max(axis=2)
        self.memo: dict[bytes, int] = {}
        self.looks: dict[tuple, int] = {}

    def _class(self, word: bytes) -> int:
        # Most new words look like earlier ones: letters of known shape, and no word the model knows.
        look = (_LETTERS.sub(rb"\1", word.translate(_SHAPE)), self.rows.get(b"word " + _bare(word)) if len(word) <= 12 else None)
        found = self.looks.get(look)
        if found is None:
            known = tuple(self.rows[c] for c in clues(word) if c in self.rows)
            if known not in self.classes:
                self.classes[known] = len(self.classes)
                self.scores = np.concatenate([self.scores, self.weights[list(known)].sum(axis=0)[None]])
                self.most = (self.scores[..., 1:] - self.scores[..., :1]).max(axis=2)
            found = self.classes[known]
            if len(word) <= 64 and look[0].count(b"9") < 13:
                self.looks[look] = found
        if len(self.memo) + len(self.looks) > 300_000:
            self.memo.clear()
            self.looks.clear()
        self.memo[word] = found
        return found

    def word_classes(self, text: bytes) -> np.ndarray:
        known = self.memo.get
        return np.concatenate([np.zeros(0, np.int64), *(
            np.fromiter((c if (c := known(w)) is not None else self._class(w) for w in words), np.int64, len(words))
            for words in split_words(text))])

    def fit(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How much better than outside each tag fits the words at these places, their neighbours considered."""
        total = self.scores[classes[at], 0]
        for k, place in enumerate(PLACES[1:], 1):
            total += self.scores[classes[at + place], k]
        return total - total[:, :1]

    def tags(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The tags other than outside in the best sequence of each text, and their places in all texts, two words apart.

        A stretch of tagged words gains at most a known amount per word over
        leaving it out.  Only words in some stretch whose total is above zero can be tagged, so only
        these are decoded; the result is that of decoding everything.
        """
        apart = np.zeros(2, np.int64)
        classes = np.concatenate([apart, *(part for t in texts for part in (t, apart))])
        follow = self.follow - self.follow[0, 0]
        most = max(follow[1:, 1:].max(), follow[0, 1:].max() + follow[1:, 0].max())
        # First the sum of what each neighbour could add at best, then, where that isn't enough to rule a word out, the real gain.
        gain = np.full(len(classes), RULED_OUT)
        gain[2:-2] = most + sum(self.most[classes[2 + p:len(classes) - 2 + p], k] for k, p in enumerate(PLACES))
        left = np.flatnonzero(_in_gainful_stretch(gain) & (classes > 0))
        gain = np.full(len(classes), RULED_OUT)
        for start in range(0, len(left), FIT_WORDS):
            at = left[start:start + FIT_WORDS]
            gain[at] = most + self.fit(classes, at)[:, 1:].max(axis=1)
        possible = np.concatenate([[False], _in_gainful_stretch(gain) & (classes > 0), [False]])
        starts, ends = np.flatnonzero(possible[1:] & ~possible[:-1]), np.flatnonzero(possible[:-1] & ~possible[1:])
        at, tags = _decode(lambda places: self.fit(classes, places), follow, starts, ends)
        return at - 2, tags


def _in_gainful_stretch(gain: np.ndarray) -> np.ndarray:
    """Which places lie in a stretch whose gains add up to more than nothing (a little slack for rounding)."""
    total = np.concatenate([[0.0], np.cumsum(np.maximum(gain, RULED_OUT))])
    return np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1]) > -1e-6


def _decode(fit: Callable[[np.ndarray], np.ndarray], follow: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over many stretches at once, the longest first; the words around a stretch are outside."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    score = follow[0] + fit(starts)
    back, last = [], np.zeros(len(starts), np.int64)
    for t in range(1, lengths[0] + 1):
        # Stretches of t words end here; the first ``n`` go on.
        n = np.searchsorted(-lengths, -t, "left")
        done = slice(n, len(score))
        last[done] = (score[done] + follow[:, 0]).argmax(axis=1)
        if n:
            paths = score[:n, :, None] + follow
            back.append(paths.argmax(axis=1).astype(np.int8))
            score = paths.max(axis=1) + fit(starts[:n] + t)
        else:
            break
    at, tags = [starts + lengths - 1], [last]
    tag = last.copy()
    for t in range(lengths[0] - 1, 0, -1):
        n = len(back[t - 1])
        tag[:n] = back[t - 1][np.arange(n), tag[:n]]
        at.append(starts[:n] + t - 1)
        tags.append(tag[:n].copy())
    at, tags = np.concatenate(at), np.concatenate(tags)
    order = np.argsort(at)
    at, tags = at[order], tags[order]
    return at[tags > 0], tags[tags > 0]


def _allowed() -> np.ndarray:
    """0 where one tag may follow another: a further word of a kind only comes after a word of that kind."""
    barred = np.zeros((TAGS, TAGS))
    for k in range(len(KINDS)):
        barred[:, 2 + 2 * k] = FORBIDDEN
        barred[1 + 2 * k:3 + 2 * k, 2 + 2 * k] = 0
    return barred


def _grouped_sum(groups: np.ndarray, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that adds up the rows of each group; the groups are sorted once for all steps."""
    order = np.argsort(groups, kind="stable")
    present, starts = np.unique(groups[order], return_index=True)

    def add(rows: np.ndarray) -> np.ndarray:
        total = np.zeros((size, rows.shape[1]))
        total[present] = np.add.reduceat(rows[order], starts, axis=0)
        return total

    return add


def fit_model(sentences: list[tuple[list[bytes], list[int]]]) -> SpanModel:
    """Train by gradient ascent on the probability of the marked tags, all sentences at once."""
    sentences = [s for s in sentences if s[0]] or [([b"."], [0])]
    rows = {c: i for i, c in enumerate(sorted({c for words, _ in sentences for w in words for c in clues(w)}))}
    longest, count = max(len(w) for w, _ in sentences), len(sentences)
    truth = np.full((longest, count), -1)
    word, place, clue = [], [], []
    for s, (words, tags) in enumerate(sentences):
        truth[:len(tags), s] = tags
        for t in range(len(words)):
            for k, offset in enumerate(PLACES):
                if 0 <= t + offset < len(words):
                    for c in clues(words[t + offset]):
                        word.append(t * count + s)
                        place.append(k)
                        clue.append(rows[c])
    at, cell = np.array(word), np.array(clue) * len(PLACES) + np.array(place)
    of_word, of_clue = _grouped_sum(at, longest * count), _grouped_sum(cell, len(rows) * len(PLACES))
    inside = truth >= 0
    weights, follow, barred = np.zeros((len(rows) * len(PLACES), TAGS)), np.zeros((TAGS, TAGS)), _allowed()
    target = np.where(inside[..., None], np.eye(TAGS)[truth], 0)
    pairs = np.einsum("tsa,tsb->ab", target[:-1], target[1:]) + target[0].sum(0) * (np.arange(TAGS) == 0)[:, None]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, follow)]
    for step in range(1, STEPS + 1):
        fit, link = of_word(weights[cell]).reshape(longest, count, TAGS), np.exp(follow + barred)
        # Forwards and backwards sums, scaled at each word; a word before the sentence is outside.
        local = np.exp(fit - fit.max(axis=2, keepdims=True))
        ahead, behind = np.zeros_like(fit), np.ones_like(fit)
        for t in range(longest):
            ahead[t] = (ahead[t - 1] @ link if t else link[0]) * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            later = (local[t + 1] * behind[t + 1]) @ link.T
            behind[t] = np.where(inside[t + 1][:, None], later / later.sum(axis=1, keepdims=True), 1.0)
        chance = ahead * behind
        chance = np.where(inside[..., None], chance / chance.sum(axis=2, keepdims=True), 0)
        joint = ahead[:-1, :, :, None] * link * (local[1:] * behind[1:])[:, :, None, :]
        joint = np.where(inside[1:, :, None, None], joint / joint.sum(axis=(2, 3), keepdims=True), 0).sum(axis=(0, 1))
        joint[0] += chance[0].sum(axis=0)
        change = of_clue((target - chance).reshape(-1, TAGS)[at])
        for p, slope, (m, v) in zip((weights, follow), (change, pairs - joint), moments):
            slope = slope - PENALTY * p
            m *= 0.9
            m += 0.1 * slope
            v *= 0.99
            v += 0.01 * slope ** 2
            p += RATE * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return SpanModel(rows, weights.reshape(len(rows), len(PLACES), TAGS), follow + barred)


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The packaged table of marked sentences, column ``marked``."""
    return spark.createDataFrame([(line,) for line in EXAMPLES], "marked string")


#: Marked sentences to learn from, at most.
TRAINING_SENTENCES = 5000


def train(labelled: DataFrame) -> SpanModel:
    """A model from sentences in which personal data is marked as ``{kind:text}`` (column ``marked``).

    It learns from up to ``TRAINING_SENTENCES`` different ones, the first in alphabetical order.
    """
    lines = labelled.select("marked").where("marked is not null").distinct().orderBy("marked").limit(TRAINING_SENTENCES)
    return fit_model([read_marks(r[0]) for r in lines.collect()])


# Spans in texts.

_BLANKS = np.zeros(256, bool)
_BLANKS[[32, *range(9, 14)]] = True


def _word_starts(text: bytes) -> np.ndarray:
    blank = _BLANKS[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))


def _is_plausible(kind: int, found: bytes) -> bool:
    digits = _digits(found)
    if KINDS[kind] == "email":
        return b"@" in found or len(found.split()) <= 9 and _SPELLED_AT.search(found) is not None
    if KINDS[kind] == "ip":
        return _is_address(found)
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 7 <= len(digits) <= 15


def learnt_spans(text: bytes, at: np.ndarray, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, kind, end`` (bytes) of the tagged words, without the punctuation around them."""
    starts = _word_starts(text)
    first = np.flatnonzero((tags % 2 == 1) | (np.diff(at, prepend=-2) > 1))
    for i, j in zip(first, np.append(first[1:], len(at))):
        start, last = int(starts[at[i]]), int(starts[at[j - 1]])
        found = text[start:last] + _WORD.match(text, last)[0]
        core = found.strip(b"\"'<>[]{}|=,;:!?.")
        if b"(" not in core:
            core = core.strip(b")")
        if b")" not in core:
            core = core.strip(b"(")
        kind = (int(tags[i]) - 1) // 2
        if core and _is_plausible(kind, core):
            start += found.index(core)
            yield start, kind, start + len(core)


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
_SPAN_LIST = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _listed(text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Spans in code points, counted from one place to the next."""
    places, at, count = {}, 0, 0
    for place in sorted({p for a, _, b in spans for p in (a, b)}):
        count += len(text[at:place].decode())
        places[place], at = count, place
    return [{"kind": KINDS[k], "start": places[a], "end": places[b]} for a, k, b in spans]


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``usual`` and ``spans``: personal data in its usual form, and all that was found.

    Both list ``kind, start, end`` in characters (end exclusive), by start,
    then kind; ``spans`` holds ``usual`` and what the model adds where nothing else was found.
    Whole texts are searched.  A null or empty text has no spans; repeated rows get equal results.
    ``keep`` names the columns to return besides (default: all); columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.rows, model.weights, model.follow))
    models: list[SpanModel] = []

    def make(texts: list[bytes]) -> list[pa.Array]:
        if not models:
            models.append(SpanModel(*shared.value))
        classes = [models[0].word_classes(t) for t in texts]
        at, tags = models[0].tags(classes)
        first = np.cumsum([0] + [len(c) + 2 for c in classes])
        cut = np.searchsorted(at, first)
        usual, spans = [], []
        for i, t in enumerate(texts):
            known, here = usual_forms(t), slice(cut[i], cut[i + 1])
            added = learnt_spans(t, at[here] - first[i], tags[here]) if cut[i] < cut[i + 1] else ()
            added = [s for s in added if not any(a < s[2] and s[0] < b for a, _, b in known)]
            usual.append(_listed(t, known))
            spans.append(_listed(t, sorted(known + added)))
        return [pa.array(usual, _SPAN_LIST), pa.array(spans, _SPAN_LIST)]

    keep = [c for c in keep or docs.columns if c.lower() not in ("usual", "spans")]
    return with_text_columns(docs, make, [StructField("usual", SPANS), StructField("spans", SPANS)], text=text, keep=keep)
