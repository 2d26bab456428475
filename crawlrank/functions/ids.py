"""Page ids: the lower-case hex MD5 of a URL's UTF-8 bytes, never normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_id(url: Column | str) -> Column:
    """Id of the page at ``url``; a trailing slash, fragment or case change gives a new id."""
    return F.md5(F.encode(F.col(url) if isinstance(url, str) else url, "UTF-8"))


def child_ids(urls: Column | str) -> Column:
    """Ids of each link target, same length and order, repeats and self-links kept."""
    arr = F.col(urls) if isinstance(urls, str) else urls
    return F.transform(arr, lambda u: F.md5(F.encode(u, "UTF-8")))
