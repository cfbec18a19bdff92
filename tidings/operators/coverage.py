"""Coverage beyond one cycle's report: distant links between entities, trends, and what each source brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.report import positivity, positivity_score
from tidings.operators.util import broadcast_if_small
from tidings.session import materialize


def linked_entities(mentions: DataFrame, topics: DataFrame, nearest: int = 2, farthest: int = 3) -> DataFrame:
    """Entities that a chain of ``nearest`` to ``farthest`` shared headlines, and no shorter one, links to a topic.

    ``topics`` are rows of category and entity_name. Every step goes from the entities reached last to
    their headlines and on to the entities named there, and keeps new ones only. The steps
    work on headlines rather than on pairs of entities, which may be many more.
    """
    named = materialize(mentions.select("category", "text_id", "entity_name").distinct())
    key = ["category", "topic", "entity_name"]
    last = topics.select("category", F.col("entity_name").alias("topic"), "entity_name", F.lit(0).alias("distance"))
    reached = last
    for distance in range(1, farthest + 1):
        headlines = last.join(named, ["category", "entity_name"]).select("category", "topic", "text_id").distinct()
        met = headlines.join(named, ["category", "text_id"]).select(*key).distinct()
        last = materialize(met.join(reached, key, "left_anti").withColumn("distance", F.lit(distance)))
        reached = reached.unionByName(last)
    return reached.where(F.col("distance") >= nearest)


def entity_trends(history: DataFrame, cycles: int = 7) -> DataFrame:
    """Each entity's share of its category's coverage in the newest cycle, and its mean share in up to ``cycles`` before.

    ``history`` has a row per category, cycle and entity with ``total_num_texts``. Only cycles with rows count,
    and an entity without a row in one has no share there.
    """
    totals = history.groupBy("category", "cycle_id").agg(F.sum("total_num_texts").alias("total"))
    newest_first = Window.partitionBy("category").orderBy(F.desc("cycle_id"))
    recent = totals.withColumn("age", F.row_number().over(newest_first) - 1).where(F.col("age") <= cycles)
    recent = recent.withColumn("n_before", F.max("age").over(Window.partitionBy("category")))
    share = F.col("total_num_texts") / F.col("total")
    summed = history.join(broadcast_if_small(recent), ["category", "cycle_id"]).groupBy("category", "entity_name").agg(
        F.sum(F.when(F.col("age") == 0, share).otherwise(0.0)).alias("share"),
        F.sum(F.when(F.col("age") > 0, share).otherwise(0.0)).alias("before"),
        F.max("n_before").alias("n_before"),
    )
    usual = F.when(F.col("n_before") > 0, F.try_divide("before", "n_before"))
    return summed.select("category", "entity_name", "share", usual.alias("usual_share"))


def source_scorecard(sources: DataFrame, items: DataFrame, articles: DataFrame) -> DataFrame:
    """How many articles each source feed brings, how many are positive, and how many no other feed has.

    ``sources`` has category and url of the feeds, ``items`` all items of the current cycle before
    deduplication, and ``articles`` the final sentiment per category and url. A feed is credited with
    every article it carries, however many others do, once each.
    """
    carried = items.select("category", "url", "feed_url").distinct()
    carriers = carried.groupBy("category", "url").agg(F.count("*").alias("n_feeds"))
    judged = carriers.join(articles.select("category", "url", "sentiment"), ["category", "url"])
    scores = carried.join(judged, ["category", "url"]).groupBy("category", "feed_url").agg(
        F.count("*").alias("articles"),
        F.count_if(F.col("sentiment") == "pos").alias("positive_articles"),
        F.count_if(F.col("n_feeds") == 1).alias("exclusive_articles"),
    )
    counts = ["articles", "positive_articles", "exclusive_articles"]
    rows = sources.select("category", F.col("url").alias("feed_url")).join(scores, ["category", "feed_url"], "left").fillna(0, counts)
    score = F.when(F.col("articles") > 0, positivity_score(F.col("positive_articles"), F.greatest("articles", F.lit(1))))
    return rows.select("category", "feed_url", *counts, score.alias("positivity_score"))


def source_lean(mentions: DataFrame, items: DataFrame, counts: DataFrame) -> DataFrame:
    """How much more, or less, positive an entity's headlines in one source feed are than all its headlines.

    ``items`` are all items of the current cycle before deduplication: every feed that carries a headline's
    article counts. ``counts`` has the entities' numbers of headlines, as the report gives them.
    """
    named = mentions.select("category", "url", "text_id", "entity_name", "sentiment").distinct()
    carried = items.select("category", "url", "feed_url").distinct()
    own = named.join(carried, ["category", "url"]).groupBy("category", "entity_name", "feed_url").agg(
        F.count("*").alias("headlines"), F.count_if(F.col("sentiment") == "pos").alias("positive_headlines")
    )
    whole = positivity(counts).select("category", "entity_name", F.col("positivity_score").alias("overall"))
    scored = own.withColumn("positivity_score", positivity_score(F.col("positive_headlines"), F.col("headlines")))
    return scored.join(whole, ["category", "entity_name"]).select(
        *scored.columns, (F.col("positivity_score") - F.col("overall")).alias("lean")
    )


def words_beside_entities(titles: DataFrame) -> DataFrame:
    """(category, text_id, word): each title's lower-cased words outside its entities, without single letters.

    ``titles`` carry their matches in ``_entities``. A match is bounded by other characters than letters,
    so it never cuts a word.
    """
    begins = F.concat(F.col("_entities.begin"), F.array(F.length("text")))
    ends = F.concat(F.array(F.lit(0)), F.transform("_entities", lambda e: e["begin"] + F.length(e["entity_name"])))
    between = F.zip_with(ends, begins, lambda end, begin: F.col("text").substr(end + 1, begin - end))
    words = F.regexp_extract_all(F.array_join(between, " "), F.lit(r"\p{L}{2,}"), 0)
    return titles.select("category", "text_id", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))


def entity_context(titles: DataFrame, mentions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words whose share of an entity's headlines most exceeds their share of the category's others.

    ``titles`` are all current titles with their matches in ``_entities``. Entities meet words by
    headline, and the counts of the other headlines follow from the category's totals, so no
    entity is compared with the headlines that don't name it.
    """
    words = words_beside_entities(titles)
    named = mentions.select("category", "entity_name", "text_id").distinct()
    size = titles.groupBy("category").agg(F.count("*").alias("n_all"))
    of_entity = named.groupBy("category", "entity_name").agg(F.count("*").alias("n_own"))
    of_word = words.groupBy("category", "word").agg(F.count("*").alias("all_with"))
    both = named.join(words, ["category", "text_id"]).groupBy("category", "entity_name", "word").agg(F.count("*").alias("headlines"))
    counted = both.join(of_word, ["category", "word"]).join(of_entity, ["category", "entity_name"]).join(size, "category")
    elsewhere = F.try_divide(F.col("all_with") - F.col("headlines"), F.col("n_all") - F.col("n_own"))
    lifted = counted.withColumn("lift", F.col("headlines") / F.col("n_own") - F.coalesce(elsewhere, F.lit(0.0))).where("lift > 0")
    best = Window.partitionBy("category", "entity_name").orderBy(F.desc("lift"), "word")
    return lifted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "category", "entity_name", "rank", "word", "headlines", "lift"
    )
