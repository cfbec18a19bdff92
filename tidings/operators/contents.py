"""From feed items to the scrubbed, identified texts the models read.

Texts are an item's cleaned title (``text_type`` ``title``, ``pos`` 0) and the
sentences of the first 300 characters of its cleaned body (``description``, ``pos``
from 1). Every step is a per-row projection except the item deduplication, which
shuffles once on ``(category, url)`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import ids
from tidings.functions import text as tx
from tidings.operators.util import broadcast_if_small
from tidings.sources.feeds import AGGREGATOR_HOST

ITEM_KEY = ["payload_id", "item_pos", "related_pos"]


def strip_item_markup(items: DataFrame) -> DataFrame:
    """Titles and bodies with markup removed and white space collapsed."""
    return items.select(
        *ITEM_KEY,
        tx.strip_markup(F.col("title")).alias("title"),
        tx.strip_markup(F.col("body")).alias("body"),
    )


def _clean_title():
    stripped = tx.strip_markup(F.col("title"))
    is_aggregated = ~F.col("is_related") & F.col("url").contains(AGGREGATOR_HOST)
    return F.when(is_aggregated, tx.cut_publisher_suffix(stripped)).otherwise(stripped)


def clean_titles(items: DataFrame) -> DataFrame:
    """Stripped titles; aggregator headlines also lose their publisher suffix."""
    return items.select(*ITEM_KEY, _clean_title().alias("title"))


def description_sentences(items: DataFrame) -> DataFrame:
    """Sentences longer than ten characters from the first 300 characters of each body."""
    return items.select(
        *ITEM_KEY,
        F.posexplode(tx.description_sentences(F.col("body"))).alias("pos", "text"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def _texts_array():
    """Title then sentences of one item as an array of (text_type, pos, text)."""
    title = F.struct(
        F.lit("title").alias("text_type"), F.lit(0).alias("pos"), _clean_title().alias("text")
    )
    sentences = F.transform(
        tx.description_sentences(F.col("body")),
        lambda s, i: F.struct(
            F.lit("description").alias("text_type"), (i + 1).cast("int").alias("pos"), s.alias("text")
        ),
    )
    return F.concat(F.array(title), sentences)


def scrub_text(items: DataFrame) -> DataFrame:
    """Titles and sentences with escapes and web addresses blanked; empty texts dropped."""
    return (
        items.select(*ITEM_KEY, F.inline(_texts_array()))
        .withColumn("text", tx.scrub(F.col("text")))
        .where(F.col("text") != "")
    )


def current_cycles(items: DataFrame) -> DataFrame:
    """The newest cycle of each category: one row per category."""
    return items.groupBy("category").agg(F.max("cycle_id").alias("cycle_id"))


def dedupe_items(items: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One item per (category, url) of each category's current cycle.

    The survivor is the least (is_related, feed_url, item_pos, related_pos,
    payload_id). ``current`` gives each category's current cycle; by default it is
    the newest cycle among the items. With one row per category it is broadcast
    after a size check.
    The deduplication aggregates map-side before its shuffle, which keeps
    a URL repeated in many feeds from concentrating rows in one task.
    """
    table = broadcast_if_small(current_cycles(items) if current is None else current)
    in_current = items.join(table, ["category", "cycle_id"], "left_semi")
    survivor = F.min(
        F.struct(
            "is_related", "feed_url", "item_pos", "related_pos", "payload_id", "cycle_id", "title", "body"
        )
    ).alias("s")
    return (
        in_current.groupBy("category", "url")
        .agg(survivor)
        .select(
            "category",
            "url",
            "s.cycle_id",
            "s.payload_id",
            "s.feed_url",
            "s.item_pos",
            "s.related_pos",
            "s.is_related",
            "s.title",
            "s.body",
        )
    )


def build_contents(deduped: DataFrame) -> DataFrame:
    """Scrubbed titles and sentences of the current articles, with stable ids."""
    texts = deduped.select("category", "cycle_id", "url", F.inline(_texts_array()))
    return (
        texts.withColumn("text", tx.scrub(F.col("text")))
        .where(F.col("text") != "")
        .select(
            "category",
            "cycle_id",
            ids.stable_id(ids.text_key(F.col("url"), F.col("text_type"), F.col("pos"))).alias("text_id"),
            ids.stable_id(F.col("url")).alias("link_id"),
            "url",
            "text_type",
            "pos",
            "text",
        )
    )


def split_links(contents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(texts, links): texts keyed by id with their link id, and one row per link."""
    texts = contents.select("category", "text_id", "link_id", "text", "text_type")
    links = contents.select("category", "link_id", "url").dropDuplicates(["category", "url"])
    return texts, links


def stable_ids(values: DataFrame) -> DataFrame:
    """Digest and 60-bit id of every distinct string in column ``value``."""
    return values.select("value").distinct().select(
        "value", ids.digest(F.col("value")).alias("digest"), ids.stable_id(F.col("value")).alias("id")
    )
