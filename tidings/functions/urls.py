"""Parts of web addresses, also of those that strict URL parsers refuse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host, path, and query with its question mark.
URL_PARTS = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[^/?#]*)?([^?#]*)(\?[^#]*)?"


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL, NULL when it has none."""
    host = F.lower(F.regexp_extract(url, URL_PARTS, 1))
    return F.when(host != "", host)


def path_and_query(url: Column) -> Column:
    """Path and query of a URL; an empty path is ``/``."""
    path = F.regexp_extract(url, URL_PARTS, 2)
    return F.concat(F.when(path == "", "/").otherwise(path), F.regexp_extract(url, URL_PARTS, 3))
