"""Lasting tables that every cycle adds to: when articles were seen, and each cycle's entity report.

Both are folders that runs only append to. A run writes what its own payloads say, so its
cost follows the new cycles, and readers combine the rows. Adding the same payloads twice
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.util import broadcast_if_small
from tidings.session import ensure_table

SIGHTINGS_SCHEMA = "category string, url string, first_seen timestamp, last_seen timestamp, cycles array<int>"


def sightings(parsed: DataFrame) -> DataFrame:
    """When each article was seen in the accepted payloads of ``parsed``, and in which cycles."""
    urls = F.explode(F.array_distinct(F.col("items")["url"])).alias("url")
    rows = parsed.where(F.col("reason").isNull()).select("category", urls, "fetched_at", "cycle_id")
    return rows.groupBy("category", "url").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.collect_set("cycle_id").alias("cycles")
    )


def article_history(seen: DataFrame) -> DataFrame:
    """When each article of a category was first and last seen, in how many cycles, and whether it is stale.

    ``seen`` are sightings of any number of runs. An article is stale if it is in the category's newest cycle and
    in an earlier one.
    """
    rows = seen.groupBy("category", "url").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("cycles"))).alias("in_cycles"),
    )
    newest = seen.groupBy("category").agg(F.max(F.array_max("cycles")).alias("newest"))
    stale = F.array_contains("in_cycles", F.col("newest")) & (F.size("in_cycles") > 1)
    return rows.join(broadcast_if_small(newest), "category").select(
        "category", "url", "first_seen", "last_seen", F.size("in_cycles").cast("long").alias("cycles"), stale.alias("stale")
    )


def update_article_history(spark: SparkSession, folder: str, parsed: DataFrame) -> DataFrame:
    """Add the sightings of new payloads to the table in ``folder`` and return the history of all articles."""
    sightings(parsed).write.mode("append").parquet(folder)
    return article_history(ensure_table(spark, folder, SIGHTINGS_SCHEMA))


def _newest_refresh(table: DataFrame) -> DataFrame:
    """The rows that each category's cycle got when it was last refreshed."""
    refreshed = table.groupBy("category", "cycle_id").agg(F.max("refresh").alias("refresh"))
    return table.join(broadcast_if_small(refreshed), ["category", "cycle_id", "refresh"], "left_semi").drop("refresh")


def update_report_history(
    spark: SparkSession, folder: str, payloads: DataFrame, analyse: Callable[[DataFrame], DataFrame], schema: str
) -> DataFrame:
    """Add the entity reports of new cycles to the table in ``folder`` and return it.

    ``analyse`` gives the report of every cycle in a payload table, with columns ``schema``. A category's
    cycles before its newest stored one are final and are not read again; that one may have had
    further payloads, so it is refreshed.
    """
    stored = ensure_table(spark, folder, f"{schema}, refresh int")
    newest = stored.groupBy("category").agg(F.max("cycle_id").alias("_newest"))
    number = (stored.agg(F.max("refresh")).first()[0] or 0) + 1
    # The rows to come are worked out before the folder that they are compared with changes.
    open_cycles = payloads.join(broadcast_if_small(newest), "category", "left")
    new = open_cycles.where(F.col("_newest").isNull() | (F.col("cycle_id") >= F.col("_newest"))).drop("_newest")
    analyse(new).withColumn("refresh", F.lit(number)).write.mode("append").parquet(folder)
    return _newest_refresh(ensure_table(spark, folder, f"{schema}, refresh int"))
