"""The rows behind the site's pages, and the storage jobs around the analysis run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidings.operators import feeds as fd
from tidings.operators import report as rp
from tidings.operators.util import broadcast_if_small
from tidings.plans import news
from tidings.plans.audit import audit_frame, stage_counts
from tidings.session import new_run_dir, read_table, warehouse_dir
from tidings.sources import feeds
from tidings.sources.catalog import fetch_payloads, load_catalog, sample_feeds, sample_rows
from tidings.sources.tables import (
    METADATA_SCHEMA,
    STAMP_SUFFIX,
    SnapshotStore,
    merge_metadata,
    write_table,
)

DEFAULT_AS_OF = datetime(2026, 5, 30, tzinfo=timezone.utc)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_once(read_table(spark, tables_dir, "feed_payloads"), keep_title=True)


def feed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable source feeds of each category's current cycle."""
    return fd.feed_sources(feeds.parse_current(read_table(spark, tables_dir, "feed_payloads"), keep_title=True))


def display_times_job(spark: SparkSession, tables_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Display forms of every payload's fetch time."""
    return fd.display_times(read_table(spark, tables_dir, "feed_payloads"), zone)


def merge_metadata_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's last-updated stamp from its cycles' accepted payloads."""
    empty = spark.createDataFrame([], METADATA_SCHEMA)
    return merge_metadata(empty, fd.cycle_stamp_changes(_parsed(spark, tables_dir)))


def stamps(metadata: DataFrame) -> DataFrame:
    """(category, last_updated) from the last-updated keys of a metadata table."""
    return metadata.where(F.col("key").endswith(STAMP_SUFFIX)).select(
        F.expr(f"left(key, length(key) - {len(STAMP_SUFFIX)})").alias("category"),
        F.col("value").alias("last_updated"),
    )


def category_overview(ranking: DataFrame, sources: DataFrame, metadata: DataFrame, limit: int = 100) -> DataFrame:
    """Per category with a stamp: its ranked entities, source feeds and stamp."""
    top = rp.top_entities_by_category(ranking, limit)
    ranked = top.groupBy("category").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank",
                    "entity_name",
                    "entity_type",
                    "total_num_texts",
                    "positive_mentions",
                    "negative_mentions",
                    "positivity_score",
                )
            )
        ).alias("ranking")
    )
    listed = sources.groupBy("category").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("url", "title"))),
            lambda s: F.struct(s["title"].alias("title"), s["url"].alias("url")),
        ).alias("feeds")
    )
    empty_ranking = F.array().cast(ranked.schema["ranking"].dataType.simpleString())
    empty_feeds = F.array().cast(listed.schema["feeds"].dataType.simpleString())
    return (
        stamps(metadata)
        .join(ranked, "category", "left")
        .join(listed, "category", "left")
        .select(
            "category",
            "last_updated",
            F.coalesce("ranking", empty_ranking).alias("ranking"),
            F.coalesce("feeds", empty_feeds).alias("feeds"),
        )
    )


def category_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked entities, source feeds and stamp of every stamped category."""
    current = feeds.parse_current(read_table(spark, tables_dir, "feed_payloads"), keep_title=True)
    ranking = rp.positivity(news.analyse_parsed(current, read_table(spark, tables_dir, "term_lexicon")).counts)
    metadata = merge_metadata(spark.createDataFrame([], METADATA_SCHEMA), fd.cycle_stamp_changes(current))
    return category_overview(ranking, fd.feed_sources(current), metadata)


def _counts_and_stamps(spark: SparkSession, tables_dir: str, categories: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Mention counts and last-updated stamps, both from one parse of the current cycles."""
    current = feeds.parse_current(news.payloads_of(spark, tables_dir, categories))
    counts = news.analyse_parsed(current, read_table(spark, tables_dir, "term_lexicon")).counts
    changes = fd.cycle_stamp_changes(current)
    return counts, stamps(merge_metadata(spark.createDataFrame([], METADATA_SCHEMA), changes))


def category_page_job(
    spark: SparkSession, tables_dir: str, category: str = "world", min_score: int = 0, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Ranked entities of one category with mood, type description and stamp."""
    counts, stamp = _counts_and_stamps(spark, tables_dir, [category])
    page = rp.top_entities(rp.positivity(counts, min_score), category, limit, offset)
    return page.withColumn("category", F.lit(category)).join(broadcast_if_small(stamp), "category").select(
        "rank",
        "entity_name",
        "entity_type",
        rp.describe_type(F.col("entity_type")).alias("description"),
        "total_num_texts",
        "positivity_score",
        rp.mood(F.col("positivity_score")).alias("mood"),
        "last_updated",
    )


def home_page_job(spark: SparkSession, tables_dir: str, k: int = 8, min_score: int = 50) -> DataFrame:
    """Top entities of every stamped category with mood, above a positivity threshold."""
    counts, stamp = _counts_and_stamps(spark, tables_dir)
    top = rp.top_entities_by_category(rp.positivity(counts, min_score), k)
    return top.join(broadcast_if_small(stamp), "category").select(
        "category",
        "rank",
        "entity_name",
        "entity_type",
        "positivity_score",
        rp.mood(F.col("positivity_score")).alias("mood"),
        "last_updated",
    )


def entity_page_job(spark: SparkSession, tables_dir: str, k: int = 8, limit: int = 100) -> DataFrame:
    """Both sides' mentions of every landing-page entity, with its type description."""
    run = news.run_analysis(spark, tables_dir)
    top = rp.top_entities_by_category(rp.positivity(run.counts), k)
    mentions = rp.entity_mentions(
        run.mentions.join(top.select("category", "entity_name"), ["category", "entity_name"], "left_semi"),
        limit=limit,
    )
    return mentions.join(top.select("category", "entity_name", "entity_type"), ["category", "entity_name"]).select(
        "category",
        "entity_name",
        rp.describe_type(F.col("entity_type")).alias("description"),
        "side",
        "text_id",
        "text",
        "url",
    )


def publish_snapshot_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish report, feeds, links and texts as a new version; return the metadata after."""
    return analysis_cycle(spark, tables_dir, as_of=as_of)["metadata"]


def read_table_job(spark: SparkSession, tables_dir: str, name: str = "report", category: str = "world") -> DataFrame:
    """One published table of one category, from the snapshot just published."""
    store = analysis_cycle(spark, tables_dir)["store"]
    return store.read(name, category)


def write_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity report written as a named catalog table, replacing earlier content."""
    report = news.run_analysis(spark, tables_dir).report
    return write_table(report, "tidings", "entity_report", f"{warehouse_dir(spark)}/catalog")


def analysis_cycle(
    spark: SparkSession,
    tables_dir: str,
    categories: list[str] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> dict:
    """The batch run: ingest, analyse, publish, stamp and audit.

    Payloads are parsed once: the parsed rows (items, reason, feed title) are written
    to this run's folder partitioned by cycle, with the rejects beside them. The
    report is computed in one pass from that table; the texts are written once and
    feed the published texts and links and the audit, so nothing is parsed twice.
    Article counts for the audit are observed while the report is written.
    """
    run_dir = new_run_dir(spark, "analysis_cycle")
    payloads = news.payloads_of(spark, tables_dir, categories)
    parsed = feeds.parsed_payloads(payloads)
    parsed.select(
        "payload_id", "cycle_id", "category", "feed_url", "status", "fetched_at", "reason", "items",
        feeds.feed_title(F.col("body")).alias("title"),
    ).write.mode("errorifexists").partitionBy("cycle_id").parquet(f"{run_dir}/parsed")
    landed = spark.read.parquet(f"{run_dir}/parsed")
    landed.where(F.col("reason").isNotNull()).select("payload_id", "reason").dropDuplicates(["payload_id"]).write.mode(
        "errorifexists"
    ).parquet(f"{run_dir}/rejects")
    lexicon = read_table(spark, tables_dir, "term_lexicon")
    observed = Observation("analysis_cycle")
    run = news.analyse_parsed(landed, lexicon, observed)
    run.contents.write.mode("errorifexists").parquet(f"{run_dir}/contents")
    contents = spark.read.parquet(f"{run_dir}/contents")
    texts, links = news.ct.split_links(contents)
    analysed = sorted(r["category"] for r in landed.where("category is not null").select("category").distinct().collect())
    store = SnapshotStore(spark, root or f"{warehouse_dir(spark)}/published")
    metadata = store.publish(
        {"report": run.report, "feeds": fd.feed_sources(landed), "links": links, "texts": texts},
        as_of,
        categories=analysed,
    )
    report = store.read_all("report", analysed)
    counts = {**stage_counts(landed, contents, lexicon), **observed.get, "report": report.count()}
    audit_frame(spark, counts).write.mode("errorifexists").parquet(f"{run_dir}/audit_counts")
    return {"report": report, "metadata": metadata, "store": store, "run_dir": run_dir}


def analysis_cycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity report rows of every category, as published by the batch run."""
    return analysis_cycle(spark, tables_dir)["report"].select(*rp.REPORT_COLUMNS)


def load_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listed feed URLs per category with their host."""
    return load_catalog(read_table(spark, tables_dir, "feed_catalog"))


def sample_feeds_job(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 7) -> DataFrame:
    """Two random catalog feeds per category, as development runs use."""
    return sample_feeds(load_catalog_job(spark, tables_dir), k, seed)


def sample_rows_job(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 7) -> DataFrame:
    """A reproducible sample of about five catalog rows for inspection."""
    return sample_rows(load_catalog_job(spark, tables_dir), n, seed, key=["category", "url"])


def fetch_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every catalog feed for the next cycle, answered offline by archived payloads."""
    archive = read_table(spark, tables_dir, "feed_payloads")
    next_cycle = archive.agg(F.max("cycle_id")).first()[0] or 0
    return fetch_payloads(load_catalog_job(spark, tables_dir), next_cycle + 1, DEFAULT_AS_OF, archive)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# display-time and catalog queries return; the test suite compares the jobs with it.

DISPLAY_TIMES_SQL = """
WITH p AS (SELECT DISTINCT payload_id, fetched_at FROM feed_payloads),
f AS (SELECT payload_id, fetched_at,
             strftime(timezone('America/Los_Angeles', fetched_at), '%b %-d, %Y, %-I:%M:%S %p') AS long_form,
             strftime(timezone('America/Los_Angeles', fetched_at), '%a, %-d %b %Y') AS short_form
      FROM p)
SELECT payload_id, long_form, short_form, date_trunc('second', fetched_at) AS parsed FROM f
"""

LISTED_FEEDS_SQL = """
WITH t AS (
  SELECT DISTINCT category,
         CASE WHEN regexp_matches(trim(url, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[A-Za-z][A-Za-z0-9+.\\-]*://')
              THEN lower(regexp_extract(trim(url, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([A-Za-z][A-Za-z0-9+.\\-]*)://', 1))
                   || regexp_replace(trim(url, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[A-Za-z][A-Za-z0-9+.\\-]*', '')
              ELSE trim(url, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS url
  FROM feed_catalog WHERE category IS NOT NULL AND url IS NOT NULL)
SELECT category, url,
       nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host
FROM t
"""
