"""Signup verification on streams of requests and confirmation clicks.

Requests are validated as they arrive (rejects go to a quarantine sink) and joined
to confirmation clicks with an event-time interval join on the token. Watermarks on
both sides let Spark drop a token's state once no click within its 24 hours can
still arrive (clicks are at most two hours out of order). Matches go through
``foreachBatch`` into a table of the earliest confirmation per token. Each batch writes
a folder of its own, recorded only after the write, so a replayed batch is skipped and a
failed attempt leaves nothing that readers follow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.subscribers import EMAIL_PATTERN
from tidings.functions.vocab import FREQUENCIES
from tidings.session import ensure_table
from tidings.sources.tables import stream_path

REQUEST_SCHEMA = "token string, email string, frequency string, requested_at timestamp"
CONFIRMATION_SCHEMA = "token string, confirmed_at timestamp"
VERIFIED_SCHEMA = "token string, email string, frequency string, requested_at timestamp, confirmed_at timestamp"


def _reason() -> F.Column:
    return F.when(~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)), F.lit("email")).when(
        ~F.coalesce(F.col("frequency").isin(FREQUENCIES), F.lit(False)), F.lit("frequency")
    )



def _earliest() -> F.Column:
    return F.min_by(F.struct("email", "frequency", "requested_at", "confirmed_at"), "confirmed_at").alias("v")


class VerifiedSink:
    """Keeps one row per verified token with its earliest confirmation.

    A batch adds a folder with its own tokens, so its cost does not grow with the table. A
    token confirmed in several batches is settled when the table is read.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.root = f"{out_dir.rstrip('/')}/verified"

    def _written(self) -> DataFrame:
        return ensure_table(self.spark, f"{self.root}/_batches", "batch_id long, path string")

    def current(self) -> DataFrame:
        paths = [r["path"] for r in self._written().collect()]
        rows = self.spark.read.schema(VERIFIED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], VERIFIED_SCHEMA)
        return rows.groupBy("token").agg(_earliest()).select("token", "v.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self._written().where(F.col("batch_id") == batch_id).isEmpty():
            return
        path = f"{self.root}/batch={batch_id}-{uuid.uuid4().hex}"
        verified = batch.groupBy("token").agg(_earliest()).select("token", "v.*")
        verified.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode("append").parquet(
            f"{self.root}/_batches"
        )


def verify_signups_stream(
    spark: SparkSession,
    requests_table: str,
    confirmations_table: str,
    out_dir: str,
    ttl: str = "24 hours",
    lateness: str = "2 hours",
) -> DataFrame:
    """Drain both streams and return the verified tokens."""
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA).parquet(stream_path(requests_table))
        .withColumn("reason", _reason())
    )
    clicks = (
        spark.readStream.schema(CONFIRMATION_SCHEMA).parquet(stream_path(confirmations_table))
        .where(F.col("token").isNotNull() & F.col("confirmed_at").isNotNull())
        .withWatermark("confirmed_at", lateness)
        .alias("c")
    )
    rejects = (
        requests.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rejects")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/rejects")
        .trigger(availableNow=True)
        .start()
    )
    good = (
        requests.where(F.col("reason").isNull())
        .drop("reason")
        .withWatermark("requested_at", lateness)
        .dropDuplicatesWithinWatermark(["token"])
        .alias("r")
    )
    matched = good.join(
        clicks,
        F.expr(
            f"r.token = c.token AND c.confirmed_at >= r.requested_at "
            f"AND c.confirmed_at < r.requested_at + INTERVAL {ttl}"
        ),
    ).select("r.token", "r.email", "r.frequency", "r.requested_at", "c.confirmed_at")
    sink = VerifiedSink(spark, out_dir)
    query = (
        matched.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/verified")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rejects.awaitTermination()
    return sink.current()
