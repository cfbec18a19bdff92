"""Stable identifiers derived from content, never from partitioning or order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_HEX_DIGITS = 15


def digest(col: Column) -> Column:
    """64 lower-case hex digits of SHA-256 over the UTF-8 bytes, leading zeros kept."""
    return F.sha2(col, 256)


def stable_id(col: Column) -> Column:
    """The first 15 hex digits of the SHA-256 digest as a non-negative 60-bit bigint."""
    return F.conv(F.substring(digest(col), 1, ID_HEX_DIGITS), 16, 10).cast("bigint")


def text_key(url: Column, text_type: Column, pos: Column) -> Column:
    """The string a text id hashes: url, type and position joined by line feeds."""
    return F.concat_ws("\n", url, text_type, pos.cast("string"))
