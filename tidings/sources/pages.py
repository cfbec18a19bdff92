"""Main-text extraction from crawled article pages, in Spark expressions.

Boilerplate containers (scripts, styles, navigation, headers, footers, asides, forms
and comments) and the headline are removed first. What is left between tags that begin or end a block,
be it a paragraph or a plain ``div``, is a block of text; blocks that are mostly links
are dropped and the others kept in document order, escapes decoded. Each page is
handled inside its own row.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidings.functions.text import strip_markup

BOILERPLATE = (
    r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<nav\b.*?</nav\s*>|<header\b.*?</header\s*>"
    r"|<h1\b.*?</h1\s*>|<footer\b.*?</footer\s*>|<aside\b.*?</aside\s*>|<form\b.*?</form\s*>|<!--.*?-->"
)
# Tags that begin or end a block of text.
BLOCK_TAG = (
    r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|dl|dt|dd|blockquote|pre|section|article|main|figure|figcaption"
    r"|table|tr|td|th|br|hr|body|html|head|title|meta|link)(?=[\s/>])[^>]*>"
)
BLOCK_END = "\x01"
ANCHOR_TEXT = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
MAX_LINK_DENSITY = 0.5
EXCERPT_CHARS = 200


@F.pandas_udf(StringType())
def decode_escapes(texts: pd.Series) -> pd.Series:
    """Replace HTML character references by their characters."""
    return texts.map(html.unescape, na_action="ignore")


def _decoded(text: Column) -> Column:
    """Escapes decoded; texts without any stay out of Python."""
    return F.when(text.contains("&"), decode_escapes(F.when(text.contains("&"), text))).otherwise(text)


def _block_score(block: Column) -> Column:
    text = strip_markup(block)
    links = F.array_join(F.regexp_extract_all(block, F.lit(ANCHOR_TEXT), 1), " ")
    density = F.when(F.length(text) > 0, F.length(strip_markup(links)) / F.length(text)).otherwise(F.lit(1.0))
    return F.struct(text.alias("text"), density.alias("density"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Title, main text and excerpt of each successfully fetched page with prose.

    The excerpt is the main text cut to at most 200 characters at a word boundary.
    Pages where no block reads like prose give no row.
    """
    ok = pages.where((F.col("status") == 200) & F.col("html").rlike(r"(?i)<(?:html|body|p|div)[\s>]"))
    body = F.regexp_replace(F.regexp_replace(F.col("html"), TITLE, " "), BOILERPLATE, " ")
    blocks = F.transform(F.split(F.regexp_replace(body, BLOCK_TAG, BLOCK_END), BLOCK_END), _block_score)
    kept = F.filter(blocks, lambda b: (b["text"] != "") & (b["density"] < MAX_LINK_DENSITY))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    title = strip_markup(F.regexp_extract(F.col("html"), TITLE, 1))
    main = F.col("text")
    head = F.substring(main, 1, EXCERPT_CHARS + 1)
    cut = F.when(F.length(main) <= EXCERPT_CHARS, main).otherwise(F.regexp_replace(head, r"\s+\S*$", ""))
    return (
        ok.select("page_id", "url", _decoded(title).alias("title"), _decoded(text).alias("text"))
        .where(F.col("text") != "")
        .withColumn("excerpt", F.regexp_replace(cut, r"\s+", " "))
    )
