"""From raw crawl records to typed messages, documents and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.functions.ids import child_ids, page_id
from crawlrank.functions.messages import is_one_value, message_fields, outline, outlined_fields, payload_text, validity
from crawlrank.functions.text import summary
from crawlrank.schemas import DOCUMENT_COLUMNS

MESSAGE_COLUMNS = ["url", "title", "document", "documentType", "urls"]


def classify_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every record once and say whether it is a valid message.

    Output columns: the ``keep`` columns of the record (default all but
    ``value``), ``reason`` and ``field`` (both null for a valid message) and the
    five message fields (null unless valid).

    The work is layered in separate projections (text, outline, its parse, the
    validity, the message) so that each expensive expression is
    evaluated once per record: Spark does not merge projections when merging
    would repeat a costly expression.
    """
    if keep is None:
        keep = [c for c in records.columns if c != "value"]
    text = records.select(*keep, "value", payload_text(F.col("value")).alias("_text"))
    outlined = text.select("*", outline(F.col("_text")).alias("_outline"))
    parsed = outlined.select(*keep, "value", "_text", is_one_value(F.col("_outline")).alias("_one_value"),
                             outlined_fields(F.col("_outline")).alias("_fields"))
    reason, field = validity(F.col("value"), F.col("_text"), F.col("_one_value"), F.col("_fields"))
    classified = parsed.select(*keep, "_text", reason.alias("reason"), field.alias("field"))
    message = F.when(F.col("reason").isNull(), message_fields(F.col("_text")))
    read = classified.select(*keep, "reason", "field", message.alias("_message"))
    return read.select(*keep, "reason", "field", *[F.col("_message")[name].alias(name) for name in MESSAGE_COLUMNS])


def only_valid(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``classify_records`` output that are valid messages, with ``columns``.

    Rows are dropped by a generator that emits zero or one row, not by a
    filter: the optimizer pushes filters below projections and would evaluate
    the JSON parse a second time inside the filter.
    """
    row = F.struct(*columns)
    return classified.select(F.inline(F.when(F.col("reason").isNull(), F.array(row)).otherwise(F.array())))


def only_invalid(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``classify_records`` output that are not valid messages, with ``columns``."""
    row = F.struct(*columns)
    return classified.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(row)).otherwise(F.array())))


def decode_messages(records: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Valid records only, as ``keep`` columns (default ``seq``) plus ``fields`` of the message (default all five).

    Name the fields where the messages are shuffled later: the optimizer can't
    see that a page's body isn't needed.
    """
    keep = keep or ["seq"]
    return only_valid(classify_records(records, keep=keep), [*keep, *(fields or MESSAGE_COLUMNS)])


def quarantine_records(records: DataFrame) -> DataFrame:
    """Every record that is not a valid message: ``seq``, raw ``value``, ``reason``, ``field``."""
    classified = classify_records(records, keep=["seq", "value"])
    return only_invalid(classified, ["seq", "value", "reason", "field"])


def document_ids(messages: DataFrame) -> DataFrame:
    """``seq, url, id`` for each message."""
    return messages.select("seq", "url", page_id("url").alias("id"))


def message_child_ids(messages: DataFrame) -> DataFrame:
    """``seq, id, children``: the id of each link target, same order, repeats kept."""
    return messages.select("seq", page_id("url").alias("id"), child_ids("urls").alias("children"))


def summaries(messages: DataFrame) -> DataFrame:
    """``seq, id, summary`` for each message."""
    return messages.select("seq", page_id("url").alias("id"), summary("document").alias("summary"))


def build_documents(messages: DataFrame) -> DataFrame:
    """The eight-field stored document of each message, unranked, with its ``seq``."""
    return messages.select(
        "seq",
        page_id("url").alias("id"),
        "url",
        "title",
        summary("document").alias("summary"),
        "documentType",
        "document",
        child_ids("urls").alias("children"),
        F.lit(0.0).alias("pagerank"),
    )


def message_edges(messages: DataFrame) -> DataFrame:
    """One ``(seq, pos, father, child)`` row per element of each message's links."""
    exploded = messages.select("seq", "url", F.posexplode("urls").alias("pos", "target"))
    return exploded.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        page_id("url").alias("father"),
        page_id("target").alias("child"),
    )


def latest_messages(messages: DataFrame) -> DataFrame:
    """The winning message per url (highest ``seq``) and the number of messages of the url.

    Uses ``max_by`` in a grouped aggregate, so a url crawled very often (a home
    page) is reduced to one row per task before the shuffle.
    """
    payload = F.struct(*[c for c in messages.columns if c != "url"])
    latest = messages.groupBy("url").agg(
        F.max_by(payload, F.col("seq")).alias("_m"), F.count(F.lit(1)).alias("crawls")
    )
    return latest.select("url", "_m.*", "crawls")


def latest_documents(messages: DataFrame) -> DataFrame:
    """The document built from the winning message of each url, with its ``seq``."""
    winners = latest_messages(messages.select("seq", *MESSAGE_COLUMNS)).drop("crawls")
    return build_documents(winners).select("seq", *DOCUMENT_COLUMNS)
