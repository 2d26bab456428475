"""URL parts used by host-level reports and variant detection.

Only ASCII letters are lower-cased: hosts and schemes are compared the way
DNS and URL schemes compare them, and non-ASCII text stays as crawled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only."""
    return F.translate(_col(c), _UPPER, _LOWER)


def host_of(url: Column | str) -> Column:
    """Host of a URL: after the first '://' up to the next '/', '?', '#' or end.

    Lower-cased (ASCII).  Null when there is no '://' or the host is empty.
    """
    u = _col(url)
    return _host(u, F.instr(u, "://"))


def _host(u: Column, pos: Column) -> Column:
    after = F.substr(u, pos + F.lit(3))
    host = ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0))
    return F.when((pos > 0) & (F.length(host) > 0), host)


def is_home_page(url: Column | str) -> Column:
    """Whether nothing but a single '/' follows the URL's host."""
    u = _col(url)
    pos = F.instr(u, "://")
    return (pos > 0) & F.substr(u, pos + F.lit(3)).rlike(r"\A[^/?#]+/?\z")


def normal_url(url: Column | str) -> Column:
    """Normal form used to spot URL variants of one page.

    Cut from the first '#'; if the rest contains '://', lower-case (ASCII) the
    scheme and the host (which runs to the next '/', '?' or end); then remove
    every trailing '/'.
    """
    u = F.substring_index(_col(url), "#", 1)
    pos = F.instr(u, "://")
    scheme = F.substr(u, F.lit(1), pos - F.lit(1))
    after = F.substr(u, pos + F.lit(3))
    host = F.regexp_extract(after, r"^[^/?]*", 0)
    tail = F.substr(after, F.length(host) + F.lit(1))
    lowered = F.concat(ascii_lower(scheme), F.lit("://"), ascii_lower(host), tail)
    cased = F.when(pos > 0, lowered).otherwise(u)
    return F.regexp_replace(cased, r"/+\z", "")
