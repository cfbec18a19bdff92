"""Jobs on how coverage develops: stories, distant links, trends, sources, and articles and feeds over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import coverage as cv
from tidings.operators import entities as en
from tidings.operators import feeds as fd
from tidings.operators import report as rp
from tidings.operators import sentiment as st
from tidings.operators import stories
from tidings.plans import news
from tidings.session import materialize, new_run_dir, read_table
from tidings.sources import feeds, history

HISTORY_SCHEMA = (
    "category string, cycle_id int, entity_name string, entity_type string, positive_text_ids array<long>, "
    "negative_text_ids array<long>, total_num_texts long, positive_mentions long, negative_mentions long"
)


def story_groups_job(spark: SparkSession, tables_dir: str, min_share: float = 0.8) -> DataFrame:
    """The group of near-identical headlines that each current headline belongs to."""
    titles = news.build_contents_job(spark, tables_dir).where(F.col("text_type") == "title")
    return stories.story_groups(titles, min_share)


def linked_entities_job(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Entities two or three shared headlines away from each landing-page topic."""
    run = news.run_analysis(spark, tables_dir)
    topics = rp.top_entities_by_category(rp.positivity(run.counts), k)
    return cv.linked_entities(run.mentions, topics)


def refresh_report_history_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every cycle's entity report per category; ``folder`` names a table of earlier runs to add new cycles to."""
    lexicon = read_table(spark, tables_dir, "term_lexicon")
    payloads = read_table(spark, tables_dir, "feed_payloads")
    return history.update_report_history(
        spark, folder or new_run_dir(spark, "report_history"), payloads, lambda new: news.report_history(new, lexicon), HISTORY_SCHEMA
    )


def entity_trends_job(spark: SparkSession, tables_dir: str, cycles: int = 7) -> DataFrame:
    """Each entity's share of its category's coverage now, and its usual share in the cycles before."""
    return cv.entity_trends(refresh_report_history_job(spark, tables_dir), cycles)


def source_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles, positive articles and exclusive articles of every current source feed."""
    parsed = feeds.parse_current(read_table(spark, tables_dir, "feed_payloads"), keep_title=True)
    run = news.analyse_parsed(parsed, read_table(spark, tables_dir, "term_lexicon"))
    return cv.source_scorecard(fd.feed_sources(parsed), feeds.items_of(fd.current_cycle_payloads(parsed)), run.articles)


def source_lean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and source feed, how far the feed's headlines are from the entity's positivity as a whole."""
    run = news.run_analysis(spark, tables_dir)
    return cv.source_lean(run.mentions, feeds.items_of(fd.current_cycle_payloads(run.parsed)), run.counts)


def entity_context_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The words that set each entity's headlines apart from the rest of its category."""
    lexicon = read_table(spark, tables_dir, "term_lexicon")
    scored = st.score_sentiment(news.build_contents_job(spark, tables_dir), lexicon)
    is_title = F.col("text_type") == "title"
    tagged = materialize(en.match_entities(scored, lexicon, is_title))
    return cv.entity_context(tagged.where(is_title), news.report_inputs(tagged)[1], k)


def entity_search_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Suggestions for every text typed into the site's search, stored in its order so that a lookup reads few of them."""
    folder = new_run_dir(spark, "entity_search")
    suggestions = rp.search_suggestions(news.run_analysis(spark, tables_dir).counts, k)
    suggestions.repartitionByRange("typed").sortWithinPartitions("typed", "rank").write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def article_history_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """When each article was first and last seen; ``folder`` names a table of earlier runs to add to."""
    parsed = feeds.parse_once(read_table(spark, tables_dir, "feed_payloads"))
    return history.update_article_history(spark, folder or new_run_dir(spark, "article_history"), parsed)


def failed_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feeds that failed in each cycle, written as a table with a folder for each cycle."""
    folder = f"{new_run_dir(spark, 'failed_feeds')}/failed"
    failed = fd.failed_feeds(feeds.response_states(read_table(spark, tables_dir, "feed_payloads")))
    failed.write.mode("errorifexists").partitionBy("cycle_id").parquet(folder)
    return spark.read.schema(failed.schema).parquet(folder).select(failed.columns)
