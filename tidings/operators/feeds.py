"""Per-feed views of the payload table: source feeds, display times, cycle stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import ids, times
from tidings.operators.util import broadcast_if_small
from tidings.sources.feeds import feed_title
from tidings.sources.tables import stamp_key


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted payload rows (repeated rows may remain; callers aggregate)."""
    return parsed.where(F.col("reason").isNull())


def current_cycles(parsed: DataFrame) -> DataFrame:
    """Each category's newest cycle with accepted payloads: one row per category."""
    newest = F.max(F.when(F.col("reason").isNull(), F.col("cycle_id")))
    return (
        parsed.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(newest.alias("cycle_id"))
        .where(F.col("cycle_id").isNotNull())
    )


def current_cycle_payloads(parsed: DataFrame) -> DataFrame:
    """Accepted payloads of each category's current cycle."""
    return accepted(parsed).join(broadcast_if_small(current_cycles(parsed)), ["category", "cycle_id"], "left_semi")


def feed_sources(parsed: DataFrame) -> DataFrame:
    """One row per (category, feed url) of the current cycle, titled by its latest payload.

    The title is the first ``title`` element of the latest payload (ties: larger
    payload id); the feed url stands in when it is missing or empty. ``parsed`` holds
    either the raw ``body`` or the already extracted feed ``title``.
    """
    current = current_cycle_payloads(parsed)
    title = F.col("title") if "title" in current.columns else feed_title(F.col("body"))
    rows = current.select("category", "feed_url", "payload_id", "fetched_at", title.alias("title"))
    latest = F.struct("fetched_at", "payload_id")
    return rows.groupBy("category", "feed_url").agg(
        F.max_by("title", latest).alias("title"), F.max("fetched_at").alias("last_scraped")
    ).select(
        "category",
        ids.stable_id(F.col("feed_url")).alias("feed_id"),
        F.col("feed_url").alias("url"),
        F.when(F.col("title") == "", F.col("feed_url")).otherwise(F.col("title")).alias("title"),
        "last_scraped",
    )


def display_times(payloads: DataFrame, zone: str = times.DISPLAY_ZONE) -> DataFrame:
    """Long and short display forms of each payload's fetch time, and the long form parsed back."""
    rows = payloads.select("payload_id", "fetched_at").dropDuplicates(["payload_id"])
    long = times.long_form(F.col("fetched_at"), zone)
    return rows.select(
        "payload_id",
        long.alias("long_form"),
        times.short_form(F.col("fetched_at"), zone).alias("short_form"),
        times.parse_long_form(long, zone).alias("parsed"),
    )


def cycle_stamp_changes(parsed: DataFrame, zone: str = times.DISPLAY_ZONE) -> DataFrame:
    """One metadata upsert per category and cycle with accepted payloads.

    The key is the category's last-updated key, the sequence number the cycle, and
    the value the long display form of the cycle's latest accepted fetch time.
    """
    per_cycle = accepted(parsed).groupBy("category", "cycle_id").agg(F.max("fetched_at").alias("latest"))
    return per_cycle.select(
        stamp_key(F.col("category")).alias("key"),
        times.long_form(F.col("latest"), zone).alias("value"),
        F.col("cycle_id").cast("bigint").alias("seq"),
        F.lit("upsert").alias("op"),
    )


def failed_feeds(responses: DataFrame) -> DataFrame:
    """Feeds that failed in a cycle, with the reason of the latest response there and how long this has lasted.

    ``responses`` are the rows of ``response_states``. A feed fails in a cycle if it has responses there and
    none works. Returns ``last_worked``, the newest earlier cycle in which it did, and ``failed_in_a_row``, the
    cycles since in which it failed, this one included; cycles without a response don't count.
    """
    latest = F.struct("fetched_at", "payload_id")
    cycles = responses.groupBy("feed_url", "cycle_id").agg(F.max("works").alias("works"), F.max_by("reason", latest).alias("reason"))
    so_far = Window.partitionBy("feed_url").orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A run of failures shares the cycle that worked before it.
    runs = cycles.withColumn("last_worked", F.max(F.when(F.col("works"), F.col("cycle_id"))).over(so_far)).where(~F.col("works"))
    in_run = Window.partitionBy("feed_url", "last_worked").orderBy("cycle_id")
    return runs.select("cycle_id", "feed_url", "reason", "last_worked", F.row_number().over(in_run).cast("long").alias("failed_in_a_row"))
