"""Words, let-bindings and batches shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: Text handled at once inside a task, so a batch of long documents stays small in memory.
PIECE_BYTES = 2 << 20

_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it.

    Inside the lambda of a higher-order function an outside expression is
    computed again for every element; a value bound here is not.
    """
    return F.transform(F.array(value), body)[0]


def hashed(small: DataFrame) -> DataFrame:
    """``small`` for a join with a table of texts: both are shuffled by key, but the texts are never sorted."""
    return small.hint("shuffle_hash")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def pieces(batch: pa.RecordBatch, column: str, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` with the UTF-8 bytes of their texts; a null text is empty."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    start, held, values = 0, 0, []
    for i in range(len(texts)):
        value = texts[i].as_py() or b""
        values.append(value)
        held += len(value)
        if held >= piece_bytes:
            yield batch.slice(start, i + 1 - start), values
            start, held, values = i + 1, 0, []
    if values:
        yield batch.slice(start), values


def split_words(text: bytes, chunk: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, so that a very long text never stands in memory as one list of words."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + chunk)
        end = blank.start() if blank else len(text)
        yield text[at:end].split()
        at = end


def with_text_columns(docs: DataFrame, make: Callable[[list[bytes]], list[pa.Array]], fields: list[StructField],
                      text: str = "text", keep: list[str] | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with columns that ``make`` computes from slices of the texts, inside the tasks that read them.

    ``keep`` names the input columns to return (default: all).  The result
    has one row per input row; nothing is shuffled.
    """
    kept = docs.columns if keep is None else keep
    source = docs if keep is None else docs.select(*dict.fromkeys([*keep, text]))
    schema = StructType([source.schema[c] for c in kept] + fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, text, piece_bytes):
                old = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(old + make(texts), names=names)

    return source.mapInArrow(run, schema)
