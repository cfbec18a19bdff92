"""One story under many near-identical headlines.

Headlines are compared as sets of words. Two sets that share enough of their words also
share one of the rarest words of each (prefix filtering), so only sets that meet in such a
word are compared. A word can only be among a headline's rarest if most of its other words
are as common, which keeps common words out of the join, however many headlines hold them.
Headlines with equal words are one set from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.graphs import connected_components
from tidings.session import materialize

WORD = r"[\p{L}\p{Nd}]+"


def headline_words(text: Column) -> Column:
    """The distinct words of a text, lower-cased and sorted."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)))


def matching_sets(sets: DataFrame, min_share: float) -> DataFrame:
    """(category, a, b) of the ``sets`` (category, set_id, words) that share ``min_share`` of the words in either.

    Every pair that matches is found once, with ``a`` below ``b``.
    """
    words = sets.select("category", "set_id", F.explode("words").alias("word"))
    common = words.groupBy("category", "word").agg(F.count("*").alias("n"))
    ranked = words.join(common, ["category", "word"]).groupBy("category", "set_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")
    )
    # Of n words a partner shares n * min_share at least; one of them is among those left and the next.
    size = F.size("ranked")
    shared = F.ceil(size * F.lit(min_share) - F.lit(1e-9)).cast("int")
    rarest = F.transform(F.slice("ranked", F.lit(1), size - F.greatest(shared, F.lit(1)) + 1), lambda w: w["word"])
    entries = ranked.select("category", "set_id", F.transform("ranked", lambda w: w["word"]).alias("words"), F.explode(rarest).alias("word"))
    a, b = (entries.select("category", "word", F.col("set_id").alias(x), F.col("words").alias(f"{x}_words")) for x in "ab")
    fits = F.least(F.size("a_words"), F.size("b_words")) / F.greatest(F.size("a_words"), F.size("b_words")) >= min_share
    both = F.size(F.array_intersect("a_words", "b_words"))
    alike = both / (F.size("a_words") + F.size("b_words") - both) >= min_share
    return a.join(b, ["category", "word"]).where((F.col("a") < F.col("b")) & fits).where(alike).select("category", "a", "b").distinct()


def story_groups(titles: DataFrame, min_share: float = 0.8) -> DataFrame:
    """The group of each headline in ``titles`` (category, text_id, text): the smallest text id that matches lead to.

    Two headlines of a category match if the words they share are at least ``min_share`` of the words found in
    either; case, order, punctuation and repeated words don't matter. A headline without words is alone.
    """
    headlines = materialize(titles.select("category", "text_id", headline_words(F.col("text")).alias("words")))
    sets = materialize(headlines.where(F.size("words") > 0).groupBy("category", "words").agg(F.min("text_id").alias("set_id")))
    node = lambda c: F.struct("category", F.col(c).alias("id"))
    links = matching_sets(sets, min_share).select(node("a").alias("a"), node("b").alias("b"))
    roots = connected_components(links).select("node.category", F.col("node.id").alias("set_id"), F.col("root.id").alias("root"))
    grouped = sets.join(roots, ["category", "set_id"], "left").select("category", "words", F.coalesce("root", "set_id").alias("group_id"))
    return headlines.join(grouped, ["category", "words"], "left").select(
        "category", "text_id", F.coalesce("group_id", "text_id").alias("group_id")
    )
