"""The search-result snippet stored with each document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snippet length in Unicode code points.
SUMMARY_CHARS = 150

# A '<', at most one character that is not a line terminator, then '>'.
# The optional character is greedy, so '<p>' is preferred over '<>' when both fit.
SHORT_TAG = r"<[^\n\r\u0085\u2028\u2029]?>"


def summary(document: Column | str) -> Column:
    """Clip to 150 code points, drop short tags, drop CR/LF, tab to space, append '...'.

    The order matters: clipping comes first (a tag can be cut in half), tags are
    removed in one left-to-right pass (so '<<p>>' leaves '<>', and '</p>' or
    '<br>' survive), and the suffix is added even to empty text.
    """
    doc = F.col(document) if isinstance(document, str) else document
    clipped = F.substring(doc, 1, SUMMARY_CHARS)
    untagged = F.regexp_replace(clipped, F.lit(SHORT_TAG), F.lit(""))
    flat = F.translate(untagged, "\t\r\n", " ")
    return F.concat(flat, F.lit("..."))
