"""Column expressions: message decoding, ids, snippets and URL parts.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so it runs inside whole-stage code generation on the JVM.
"""

from crawlrank.functions.ids import child_ids, page_id
from crawlrank.functions.messages import FIELDS, payload_text
from crawlrank.functions.text import summary
from crawlrank.functions.urls import ascii_lower, host_of, normal_url

__all__ = [
    "FIELDS",
    "ascii_lower",
    "child_ids",
    "host_of",
    "normal_url",
    "page_id",
    "payload_text",
    "summary",
]
