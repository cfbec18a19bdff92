"""The feed catalog: listed feeds per category, sampling, and fetching payloads."""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import trim_space
from tidings.functions.urls import url_host
from tidings.session import materialize

SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*)(://.*)$"


def normalize_url(url: Column) -> Column:
    """Trim surrounding white space and lower-case the scheme; the rest keeps its case."""
    trimmed = trim_space(url)
    return F.when(
        trimmed.rlike(SCHEME),
        F.concat(F.lower(F.regexp_extract(trimmed, SCHEME, 1)), F.regexp_extract(trimmed, SCHEME, 2)),
    ).otherwise(trimmed)


def load_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct (category, url) of listed feeds with their host."""
    return (
        catalog.where(F.col("category").isNotNull() & F.col("url").isNotNull())
        .select("category", normalize_url(F.col("url")).alias("url"))
        .distinct()
        .select("category", "url", url_host(F.col("url")).alias("host"))
    )


PRESET_SCHEMA = "urls array<string>"


def preset_catalog(spark, files: dict[str, str]) -> DataFrame:
    """Catalog rows from preset files holding ``{"urls": [...]}``, one file per category.

    ``files`` maps a category to its preset file; the result has the catalog's
    ``category``, ``url`` and ``preset_file`` columns and feeds ``load_catalog``.
    """
    frames = [
        spark.read.schema(PRESET_SCHEMA).option("multiLine", True).json(path).select(
            F.lit(category).alias("category"), F.explode_outer("urls").alias("url"), F.lit(path).alias("preset_file")
        )
        for category, path in sorted(files.items())
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("url").isNotNull())


def _uniform(seed: int, *cols: str) -> Column:
    """A reproducible number in [0, 1) from a seeded hash of ``cols``."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_feeds(catalog: DataFrame, k: int = 2, seed: int = 0) -> DataFrame:
    """At most ``k`` catalog rows per category, chosen at random with a seed.

    The rank filter lets Spark keep only ``k`` rows per category in each partition
    before the shuffle, so the four categories never pull the catalog into four tasks.
    """
    w = Window.partitionBy("category").orderBy(_uniform(seed, "category", "url"), "url")
    return catalog.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def sample_rows(df: DataFrame, n: int = 5, seed: int = 0, key: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``n / max(n, count)``.

    The draw is a seeded hash of the row's ``key`` columns (all columns by default),
    so the same seed and input give the same rows under any partitioning.
    """
    total = df.count()
    fraction = n / max(n, total) if total else 1.0
    cols = key or df.columns
    return df.where(_uniform(seed, *cols) < F.lit(fraction))


PAYLOAD_SCHEMA = (
    "category string, feed_url string, status int, content_type string, body string, fetched_at timestamp"
)


def replay_payloads(catalog: DataFrame, archive: DataFrame) -> DataFrame:
    """Offline transport: each catalog feed answered by its latest archived response.

    Feeds the archive never saw get a row with a NULL status (no response).
    """
    latest = (
        archive.where(F.col("feed_url").isNotNull())
        .groupBy("feed_url")
        .agg(F.max_by(F.struct("status", "content_type", "body"), F.struct("fetched_at", "payload_id")).alias("r"))
    )
    return catalog.join(latest, catalog["url"] == latest["feed_url"], "left").select(
        "category",
        catalog["url"].alias("feed_url"),
        F.col("r")["status"].alias("status"),
        F.col("r")["content_type"].alias("content_type"),
        F.col("r")["body"].alias("body"),
    )


Transport = Callable[[str, float], tuple]


def fetch_by_host(catalog: DataFrame, transport: Transport, pause_seconds: float = 1.0, timeout: float = 10.0) -> DataFrame:
    """Fetch every catalog URL once, serially within a host with a pause between requests.

    ``transport(url, timeout)`` returns ``(status, content_type, body)`` and may raise;
    a failed URL gets a NULL status and does not stop the others. Hosts are fetched in
    parallel, one task per host group.
    """

    def fetch_host(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for i, row in enumerate(rows.sort_values("url").itertuples(index=False)):
            if i:
                time.sleep(pause_seconds)
            try:
                status, content_type, body = transport(row.url, timeout)
            except Exception:
                status, content_type, body = None, None, None
            out.append((row.category, row.url, status, content_type, body, pd.Timestamp.now(tz="UTC")))
        return pd.DataFrame(out, columns=["category", "feed_url", "status", "content_type", "body", "fetched_at"])

    return catalog.groupBy("host").applyInPandas(fetch_host, PAYLOAD_SCHEMA)


def fetch_payloads(
    catalog: DataFrame, cycle_id: int, fetched_at, transport: Transport | DataFrame, **kwargs
) -> DataFrame:
    """One payload row per catalog feed for ``cycle_id``.

    ``transport`` is either a callable doing network requests (see ``fetch_by_host``)
    or an archive of earlier payloads answering offline through a join.
    """
    if isinstance(transport, DataFrame):
        fetched = replay_payloads(catalog, transport).withColumn("fetched_at", F.lit(fetched_at).cast("timestamp"))
    else:
        # Stored before anything reads it, so that no later step fetches again.
        fetched = materialize(fetch_by_host(catalog, transport, **kwargs))
    return fetched.select(
        F.xxhash64(F.lit(cycle_id), "category", "feed_url").alias("payload_id"),
        F.lit(cycle_id).cast("int").alias("cycle_id"),
        "category",
        "feed_url",
        "status",
        "content_type",
        "body",
        "fetched_at",
        F.col("fetched_at").alias("landed_at"),
    )
