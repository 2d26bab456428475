"""Chat conversations as training texts with a loss mask.

    <|start|>user<|text|>Hello.<|end|><|start|>assistant<|text|>Hi.<|next|>What now?<|end|>

Adjacent turns of one role share a block, with ``<|next|>`` between their texts.
Control strings inside roles and texts, those of other templates included, are
escaped with a backslash after their first character, so a text can't pass for
a mark, and ``turns_of`` gets the exact turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.llm.text import let

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"

#: The role whose texts are learnt.
LEARNT = "assistant"

# A control string: its first character, any backslashes, and the rest.
_FIRST, _REST = r"([<\[])", r"(\||/?s>|<?/?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` for every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``formatted`` is
    the segments' texts one after the other; a segment's ``loss`` says whether
    it is learnt, which only assistant texts are.  Null roles and texts count
    as empty.  Turns are ordered by number (null first), equal numbers by role
    and text; repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segments(sorted_turns: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            opening = F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT))
            mark = (F.when(i == 0, opening).when(F.get(sorted_turns, i - 1)["role"] == t["role"], F.lit(NEXT))
                    .otherwise(F.concat(F.lit(END), opening)))
            return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                           F.struct(escaped(t["text"]).alias("text"), (t["role"] == LEARNT).alias("loss")))
        last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
        return F.concat(F.flatten(F.transform(sorted_turns, one)), last)

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", let(F.col("turns"), segments).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def turns_of(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of ``role`` and ``text``."""
    def quoted(mark: str) -> str:
        return mark.replace("|", r"\|")

    def block(b: Column) -> Column:
        parts = F.split(b, quoted(TEXT))
        return F.transform(F.split(parts[1], quoted(NEXT)),
                           lambda t: F.struct(unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(F.regexp_replace(formatted, quoted(END), ""), quoted(START))
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), block))


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests, to compare with the source."""
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return (formatted.select("conv_id", turns_of(F.col("formatted")).alias("turns"), learnt.alias("learnt"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars"))
