"""Decoding and validation of raw crawl payloads.

A payload is valid when its bytes, decoded as UTF-8 with each bad sequence
replaced by U+FFFD, hold exactly one JSON object (white space around it
allowed, nothing after it) whose ``url``, ``title``, ``document`` and
``documentType`` are JSON strings and whose ``urls`` is an array of strings.
Extra fields are ignored.

Validity is read off an outline of the payload: the same JSON with every
string cut to its first characters and marked by an ``s`` in front.  It is small however
long the page is, and in it a string can't be mistaken for a number or an
object.  The page itself is parsed once, into plain columns, and only when the
message is valid.  No parse builds a tree, so neither a very long page nor a
deeply nested field loses a message or overflows a task's stack.  Everything
runs on the JVM; no row visits Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four string fields of a crawl message, in the order faults are reported.
FIELDS = ("url", "title", "document", "documentType")

MESSAGE_SCHEMA = "url string, title string, document string, documentType string, urls array<string>"

# Reasons a record is not a valid message.
NULL_VALUE = "null_value"
UNREADABLE = "unreadable"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

# Strict JSON without the parser's default limits (20 million characters for a string, 1000 levels and digits).
JSON_OPTIONS = {"maxStringLen": "2147483647", "maxNestingDepth": "2147483647", "maxNumLen": "2147483647",
                "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON string: its first 20 characters, the others, and what ends it.  If that is
# no quote but a bad escape or a control character, the outline keeps it and is as unreadable as the payload.
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = (rf'"((?:[^"\\\x00-\x1F]|{_ESCAPE}){{0,20}}+)(?:[^"\\\x00-\x1F]++|{_ESCAPE})*+(["\\\x00-\x1F]|\z)')


def payload_text(value: Column) -> Column:
    """The payload bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def outline(text: Column) -> Column:
    """The payload with every string (field names too) marked and cut short: ``"url"`` becomes ``"surl"``."""
    return F.regexp_replace(text, _STRING, '"s$1$2')


def is_one_value(outlined: Column) -> Column:
    """Whether the outlined text is exactly one JSON value.

    It has to parse both as the only element of an array and as the value of a
    field: text after the first value would have to go on with ``]`` for one and not for the other.
    """
    def parses(before: str, after: str) -> Column:
        whole = F.concat(F.lit('{"v":' + before), outlined, F.lit(after + ',"end":1}'))
        return F.from_json(whole, "end int", JSON_OPTIONS)["end"].isNotNull()

    return parses("[", "]") & parses("", "")


def outlined_fields(outlined: Column) -> Column:
    """The marked fields of an outlined message; a field that is no string lacks the mark."""
    return F.from_json(outlined, ", ".join(f"s{name} string" for name in FIELDS) + ", surls array<string>", JSON_OPTIONS)


def validity(value: Column, text: Column, one_value: Column, fields: Column) -> tuple[Column, Column]:
    """``(reason, field)`` of one record from its outline.

    ``reason`` is null for a valid message, else null_value, unreadable,
    not_object or bad_field; ``field`` names the first faulty field of a
    bad_field record.
    """
    def is_string(c: Column) -> Column:
        return F.coalesce(c.startswith("s"), F.lit(False))

    fault = F.when(~F.coalesce(F.forall(fields["surls"], is_string), F.lit(False)), F.lit("urls"))
    for name in reversed(FIELDS):
        fault = F.when(~is_string(fields[f"s{name}"]), F.lit(name)).otherwise(fault)
    is_object = F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{"))
    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~one_value, F.lit(UNREADABLE))
        .when(~is_object, F.lit(NOT_OBJECT))
        .when(fault.isNotNull(), F.lit(BAD_FIELD))
    )
    field = F.when(value.isNotNull() & one_value & is_object, fault)
    return reason, field


def message_fields(text: Column) -> Column:
    """The five typed fields of a valid message's text, JSON escapes resolved."""
    return F.from_json(text, MESSAGE_SCHEMA, JSON_OPTIONS)
