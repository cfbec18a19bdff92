"""The entity report and the queries the site runs over it.

The report groups entity occurrences by ``(category, entity_name)``: that is the one
shuffle of the reporting stage. Every aggregate used supports map-side partial
aggregation, so an entity named in a third of all headlines is combined per input
partition before it reaches its reducer. Ranking pages use ``row_number`` with a
rank filter, which Spark turns into a per-partition group limit ahead of the
shuffle, so only the top rows of each category travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.vocab import ENTITY_TYPE_DESCRIPTIONS, LOWEST_MOOD, MOOD_BANDS
from tidings.operators.util import broadcast_if_small

REPORT_COLUMNS = [
    "category",
    "entity_name",
    "entity_type",
    "positive_text_ids",
    "negative_text_ids",
    "total_num_texts",
    "positive_mentions",
    "negative_mentions",
]


def entity_sentiments(entities: DataFrame, articles: DataFrame) -> DataFrame:
    """Each entity occurrence with its article's final sentiment; unmatched rows drop.

    Both sides are keyed by the article ``url`` within a category (a title's text id
    is a function of its url), so when both keep the hash partitioning of the item
    deduplication the join runs without a shuffle.
    """
    return entities.join(
        articles.select("category", "url", F.col("text_id").alias("_title_id"), "sentiment"),
        ["category", "url"],
        "inner",
    ).where(F.col("text_id") == F.col("_title_id")).drop("_title_id")


def entity_report(mentions: DataFrame) -> DataFrame:
    """Per (category, entity_name): id sets by sentiment, their sizes, distinct headlines.

    A headline has one sentiment, so the two sets never meet; reading a report where they do fails.
    """
    grouped = mentions.groupBy("category", "entity_name").agg(
        F.mode("entity_type", True).alias("entity_type"),
        F.array_sort(F.collect_set(F.when(F.col("sentiment") == "pos", F.col("text_id")))).alias("positive_text_ids"),
        F.array_sort(F.collect_set(F.when(F.col("sentiment") == "neg", F.col("text_id")))).alias("negative_text_ids"),
        F.collect_set("text_id").alias("_all"),
    )
    both = F.arrays_overlap("positive_text_ids", "negative_text_ids")
    fault = F.raise_error(F.concat(F.lit("headlines both positive and negative: "), "category", F.lit(", "), "entity_name"))
    return grouped.select(
        "category",
        "entity_name",
        "entity_type",
        F.when(both, fault.cast("array<long>")).otherwise(F.col("positive_text_ids")).alias("positive_text_ids"),
        "negative_text_ids",
        F.size("_all").cast("long").alias("total_num_texts"),
        F.size("positive_text_ids").cast("long").alias("positive_mentions"),
        F.size("negative_text_ids").cast("long").alias("negative_mentions"),
    )


def mention_counts(mentions: DataFrame) -> DataFrame:
    """The sizes that ``entity_report`` gives, without the ids behind them."""
    return mentions.groupBy("category", "entity_name").agg(
        F.mode("entity_type", True).alias("entity_type"),
        F.count_distinct("text_id").alias("total_num_texts"),
        F.count_distinct(F.when(F.col("sentiment") == "pos", F.col("text_id"))).alias("positive_mentions"),
        F.count_distinct(F.when(F.col("sentiment") == "neg", F.col("text_id"))).alias("negative_mentions"),
    )


def check_report(report: DataFrame) -> DataFrame:
    """Rows breaking the report laws: overlapping id sets or more mentions than texts."""
    return report.where(
        (F.size(F.array_intersect("positive_text_ids", "negative_text_ids")) > 0)
        | (F.col("positive_mentions") + F.col("negative_mentions") > F.col("total_num_texts"))
    )


def positivity_score(positive: Column, total: Column) -> Column:
    """``positive / total * 100`` in double precision, rounded half to even."""
    return F.bround(positive.cast("double") / total.cast("double") * F.lit(100.0), 0).cast("int")


def positivity(report: DataFrame, min_score: int = 0) -> DataFrame:
    """Score of each reported entity, keeping those at or above ``min_score``."""
    return report.select(
        "category",
        "entity_name",
        "entity_type",
        "total_num_texts",
        "positive_mentions",
        "negative_mentions",
        positivity_score(F.col("positive_mentions"), F.col("total_num_texts")).alias("positivity_score"),
    ).where(F.col("positivity_score") >= min_score)


def mood(score: Column) -> Column:
    """The five-step mood character of a positivity score."""
    out = None
    for lowest, face in MOOD_BANDS:
        out = F.when(score >= lowest, F.lit(face)) if out is None else out.when(score >= lowest, F.lit(face))
    return out.otherwise(F.lit(LOWEST_MOOD))


def mood_bands(ranking: DataFrame) -> DataFrame:
    return ranking.select("category", "entity_name", "positivity_score", mood(F.col("positivity_score")).alias("mood"))


def rank_order() -> list[Column]:
    """Most mentioned first, then entity name in binary order."""
    return [F.col("total_num_texts").desc(), F.col("entity_name").asc()]


def top_entities(ranking: DataFrame, category: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of a category's most-mentioned entities, ``rank`` 1-based over the full order.

    The sort runs as a distributed top-(offset + limit); only that many rows are
    numbered.
    """
    head = ranking.where(F.col("category") == category).orderBy(*rank_order()).limit(offset + limit)
    numbered = head.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))
    return numbered.where(F.col("rank") > offset).select(
        "rank",
        "entity_name",
        "entity_type",
        "total_num_texts",
        "positive_mentions",
        "negative_mentions",
        "positivity_score",
    )


def top_entities_by_category(ranking: DataFrame, k: int = 8) -> DataFrame:
    """The top ``k`` entities of every category by mentions, then name."""
    w = Window.partitionBy("category").orderBy(*rank_order())
    return (
        ranking.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "category",
            "rank",
            "entity_name",
            "entity_type",
            "total_num_texts",
            "positive_mentions",
            "negative_mentions",
            "positivity_score",
        )
    )


def entity_mentions(
    mentions: DataFrame,
    report: DataFrame | None = None,
    name: str | None = None,
    entity_type: str | None = None,
    sides: tuple[str, ...] = ("pos", "neg"),
    limit: int | None = 100,
    offset: int = 0,
) -> DataFrame:
    """Headlines and urls behind each entity's positive or negative count, paged by text id.

    ``mentions`` is the entity-sentiment table carrying each title's ``text`` and
    ``url``. ``name`` and ``entity_type`` narrow the report rows; the type is the
    report's type of the entity.
    """
    rows = mentions.where(F.col("sentiment").isin(list(sides)))
    if name is not None or entity_type is not None:
        chosen = report
        if name is not None:
            chosen = chosen.where(F.col("entity_name") == name)
        if entity_type is not None:
            chosen = chosen.where(F.col("entity_type") == entity_type)
        rows = rows.join(chosen.select("category", "entity_name"), ["category", "entity_name"], "left_semi")
    rows = rows.select("category", "entity_name", F.col("sentiment").alias("side"), "text_id", "text", "url")
    if limit is None:
        return rows.dropDuplicates(["category", "entity_name", "side", "text_id"])
    w = Window.partitionBy("category", "entity_name", "side").orderBy("text_id")
    paged = rows.withColumn("_r", F.dense_rank().over(w)).where(
        (F.col("_r") > offset) & (F.col("_r") <= offset + limit)
    )
    return paged.drop("_r").dropDuplicates(["category", "entity_name", "side", "text_id"])


def entity_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Per category, how many headlines each pair of entities shares.

    Pairs are formed within a headline, which names few entities, and counted map-side,
    so two entities named everywhere cost no more than their common headlines.
    """
    named = mentions.groupBy("category", "text_id").agg(F.array_sort(F.collect_set("entity_name")).alias("names"))
    pairs = F.flatten(
        F.transform(
            "names",
            lambda a, i: F.transform(
                F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("entity_a"), b.alias("entity_b"))
            ),
        )
    )
    return named.select("category", F.inline(pairs)).groupBy("category", "entity_a", "entity_b").agg(
        F.count("*").alias("headlines")
    )


def leading_mentions(mentions: DataFrame) -> DataFrame:
    """One headline and its url for each entity: the smallest text id, a positive one if there is any."""
    first = F.min_by(F.struct("text", "url"), F.struct(F.col("sentiment") != "pos", "text_id"))
    return mentions.groupBy("category", "entity_name").agg(first.alias("lead")).select("category", "entity_name", "lead.*")


def sides_for(sentiment: str) -> tuple[str, ...]:
    """Sides selected by a sentiment prefix: ``pos…``, ``neg…``, '' for both, else none."""
    if sentiment == "":
        return ("pos", "neg")
    if sentiment.startswith("pos"):
        return ("pos",)
    if sentiment.startswith("neg"):
        return ("neg",)
    return ()


def describe_type(entity_type: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in ENTITY_TYPE_DESCRIPTIONS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, entity_type), entity_type)


def describe_entity_types(ranking: DataFrame) -> DataFrame:
    return ranking.select("category", "entity_name", "entity_type", describe_type(F.col("entity_type")).alias("description"))


def recommend_reading(ranking: DataFrame, reading_pool: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Up to ``k`` seeded-random suggestions per entity and sentiment from the matching pool.

    The pool is ``negative`` for the ``negative`` sentiment, else the entity's type.
    Each pool is one row with its items (a curated list); a request sorts its pool's
    items by a seeded hash, so the choice is stable and only ``k`` of them become rows.
    """
    requests = ranking.select("category", "entity_name", "entity_type").withColumn(
        "sentiment", F.explode(F.array(F.lit("positive"), F.lit("negative")))
    )
    requests = requests.withColumn(
        "pool", F.when(F.col("sentiment") == "negative", F.lit("negative")).otherwise(F.col("entity_type"))
    )
    pools = reading_pool.where("item is not null").groupBy("pool").agg(F.collect_set("item").alias("items"))
    candidates = requests.join(broadcast_if_small(pools), "pool")
    keyed = F.transform(
        "items",
        lambda item: F.struct(
            F.xxhash64(F.lit(seed), "category", "entity_name", "sentiment", item).alias("order"), item.alias("item")
        ),
    )
    return candidates.select(
        "category", "entity_name", "sentiment", F.explode(F.slice(F.array_sort(keyed), 1, k)["item"]).alias("item")
    )


def search_suggestions(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-mentioned entities for every text that a reader may type to find one.

    An entity is found by the beginnings of its lower-cased name and of what follows a space in it.
    Only the first ``k`` of a text in each partition are shuffled, so short texts that many names match stay cheap.
    """
    name = F.lower("entity_name")
    places = F.sequence(F.lit(1), F.length(name))
    is_space = lambda i: name.substr(i, F.lit(1)) == " "
    starts = F.filter(places, lambda i: ~is_space(i) & ((i == 1) | is_space(i - 1)))
    ends = F.filter(places, lambda i: ~is_space(i))
    typed = F.flatten(
        F.transform(starts, lambda s: F.transform(F.filter(ends, lambda e: e >= s), lambda e: name.substr(s, e - s + 1)))
    )
    found = counts.where(F.length("entity_name") > 0).select(
        F.explode(F.array_distinct(typed)).alias("typed"), "category", "entity_name", "total_num_texts"
    )
    order = Window.partitionBy("typed").orderBy(*rank_order(), "category")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "typed", "rank", "category", "entity_name", "total_num_texts"
    )
