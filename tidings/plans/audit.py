"""Row counts per stage of an analysis run, with integrity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import ids
from tidings.operators import entities as en
from tidings.operators import sentiment as st
from tidings.plans.news import analyse_parsed
from tidings.session import materialize, read_table
from tidings.sources import feeds


def _count(df: DataFrame, stage: str, expr=None) -> DataFrame:
    value = F.count(F.lit(1)) if expr is None else expr
    return df.agg(value.cast("long").alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")


def audit_counts(
    parsed: DataFrame, contents: DataFrame, articles: DataFrame, report: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """One row per stage of a run, counted from the frames (or written tables) of that run.

    ``parsed`` holds the parsed payload rows and ``contents`` the scrubbed texts.
    ``id_collisions`` counts text ids shared by different (url, text_type, pos) and is
    expected to be 0; ``voted_without_title`` counts voted articles whose title does
    not vote.
    """
    per_payload = parsed.groupBy("payload_id").agg(F.max(F.col("reason").isNull().cast("int")).alias("ok"))
    items = feeds.items_of(parsed).dropDuplicates(["payload_id", "item_pos", "related_pos"])
    titles = contents.where(F.col("text_type") == "title")
    entities = en.canonical_entities(en.filter_entities(en.extract_entities(titles, lexicon)))
    voting = st.sentiment_votes(st.score_sentiment(contents, lexicon)).select("category", "link_id").distinct()
    with_title = articles.select("category", "link_id")
    keys = contents.select("text_id", "url", "text_type", "pos").distinct()
    collisions = keys.groupBy("text_id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    parts = [
        _count(per_payload, "payloads"),
        _count(per_payload, "accepted", F.sum("ok")),
        _count(per_payload, "rejected", F.sum(1 - F.col("ok"))),
        _count(items, "items"),
        _count(contents, "contents"),
        _count(contents.select("category", "link_id").distinct(), "links"),
        _count(entities, "entities"),
        _count(articles, "articles"),
        _count(report, "report"),
        _count(voting.join(with_title, ["category", "link_id"], "left_anti"), "voted_without_title"),
        _count(collisions, "id_collisions"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.fillna(0, ["row_count"])


def stage_counts(parsed: DataFrame, contents: DataFrame, lexicon: DataFrame) -> dict[str, int]:
    """Counts of the stages that written tables of a run can answer, with few passes."""
    per_payload = parsed.groupBy("payload_id").agg(
        F.max(F.col("reason").isNull().cast("int")).alias("ok"),
        F.max(F.when(F.col("reason").isNull(), F.size("items"))).alias("n_items"),
    )
    p = per_payload.agg(
        F.count(F.lit(1)).alias("payloads"), F.sum("ok").alias("accepted"), F.sum("n_items").alias("items")
    ).first()
    titles = contents.where(F.col("text_type") == "title")
    keys = contents.select("text_id", "url", "text_type", "pos").distinct()
    counts = {
        "payloads": p["payloads"],
        "accepted": p["accepted"] or 0,
        "rejected": p["payloads"] - (p["accepted"] or 0),
        "items": p["items"] or 0,
        "contents": contents.count(),
        "links": contents.select("category", "link_id").distinct().count(),
        "entities": en.canonical_entities(en.filter_entities(en.extract_entities(titles, lexicon))).count(),
        "id_collisions": keys.groupBy("text_id").count().where("count > 1").count(),
    }
    return {k: int(v) for k, v in counts.items()}


STAGES = ["payloads", "accepted", "rejected", "items", "contents", "links", "entities", "articles", "report",
          "voted_without_title", "id_collisions"]


def audit_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The audit table from stage counts, in the usual stage order."""
    return spark.createDataFrame([(s, int(counts.get(s, 0))) for s in STAGES], "stage string, row_count bigint")


def audit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per stage of the analysis run over the whole payload table."""
    lexicon = read_table(spark, tables_dir, "term_lexicon")
    parsed = feeds.parse_once(read_table(spark, tables_dir, "feed_payloads"))
    run = analyse_parsed(parsed, lexicon)
    contents = materialize(run.contents)
    return audit_counts(parsed, contents, run.articles, run.report, lexicon)
