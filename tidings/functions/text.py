"""Text clean-up expressions for titles and descriptions.

All patterns use Java regular expressions, so ``\\s`` and ``\\W`` are ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.vocab import SENTENCE_ABBREVIATIONS

# A markup tag.
TAG = r"<[^>]+>"
# An HTML character reference with the white space around it.
ESCAPE = r"\s*&\S*;\s*"
# A web address up to its last word character.
WEB_ADDRESS = r"\bhttps?://\S+\b"
# The publisher suffix of an aggregator headline: the last '-' or '|' and all after it.
PUBLISHER_SUFFIX = r"[-|][^-|]*$"
# Punctuation at either edge of an entity name.
EDGE_PUNCTUATION = r"\W+$|^\W+"

MAX_DESCRIPTION_CHARS = 300
MIN_SENTENCE_CHARS = 10


def strip_markup(col: Column) -> Column:
    """Drop tags, collapse ASCII white space to one space, trim; keeps case and entities."""
    # Two plain patterns: one repeated group of both would recurse once for each tag or space.
    spaced = F.regexp_replace(F.regexp_replace(col, TAG, " "), r"\s+", " ")
    return F.regexp_replace(spaced, r"^ | $", "")


def scrub(col: Column) -> Column:
    """Blank HTML escapes, then web addresses, then trim the ends (no re-collapse)."""
    no_escapes = F.regexp_replace(col, ESCAPE, " ")
    no_links = F.regexp_replace(no_escapes, WEB_ADDRESS, " ")
    return F.trim(no_links)


def cut_publisher_suffix(col: Column) -> Column:
    return F.regexp_replace(col, PUBLISHER_SUFFIX, "")


def _sentence_break() -> str:
    """White space after '.', '!' or '?' that ends a sentence.

    No break after an abbreviation token such as ``Mr.`` or after a token holding a
    dot before its last character such as ``U.S.``. Tokens are runs of non-white
    space; descriptions are cut to 300 characters first, which bounds the lookbehind,
    and the costly lookbehinds are only tried right after '.', '!' or '?'.
    """
    abbreviations = "|".join(SENTENCE_ABBREVIATIONS)
    bound = MAX_DESCRIPTION_CHARS
    return (
        r"(?<=[.!?])"
        rf"(?<!(?<!\S)(?:{abbreviations})\.)"
        rf"(?<!\.\S{{0,{bound}}}[.!?])"
        r"\s+"
    )


SENTENCE_BREAK = _sentence_break()


def description_sentences(col: Column) -> Column:
    """Array of trimmed sentences longer than ten characters from the first 300 characters."""
    head = F.substring(strip_markup(col), 1, MAX_DESCRIPTION_CHARS)
    pieces = F.split(head, SENTENCE_BREAK, -1)
    trimmed = F.transform(pieces, lambda s: F.trim(s))
    return F.filter(trimmed, lambda s: F.length(s) > MIN_SENTENCE_CHARS)


def trim_space(col: Column) -> Column:
    """Remove surrounding ASCII white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def strip_tags_and_trim(col: Column) -> Column:
    """Delete markup tags and remove surrounding white space."""
    return trim_space(F.regexp_replace(col, TAG, ""))
