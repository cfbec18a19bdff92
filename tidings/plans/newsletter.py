"""Newsletter jobs: signup processing, digests and the admin views."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import report as rp
from tidings.operators import subscribers as sb
from tidings.plans import news
from tidings.session import new_run_dir, read_table

DEFAULT_AS_OF = datetime(2026, 5, 30, tzinfo=timezone.utc)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signup_requests")


def _subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscriber_list").select(*sb.SUBSCRIBER_COLUMNS)


def validate_signups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signup request with its rejection reason; rejects are written to the work area."""
    validated = sb.validate_signups(_requests(spark, tables_dir))
    out = new_run_dir(spark, "validate_signups")
    validated.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejects")
    return validated


def classify_signups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests marked new or update."""
    return sb.classify_signups(sb.validate_signups(_requests(spark, tables_dir)), _subscribers(spark, tables_dir))


def _verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sb.verify_signups(
        sb.validate_signups(_requests(spark, tables_dir)), read_table(spark, tables_dir, "signup_confirmations")
    )


def verify_signups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests confirmed within 24 hours, one row per token."""
    return _verified(spark, tables_dir)


def upsert_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscriber table with verified signups applied, written as a new version."""
    merged = sb.upsert_subscribers(_subscribers(spark, tables_dir), _verified(spark, tables_dir))
    out = new_run_dir(spark, "subscribers")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def remove_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers without those who sent a request with no frequency (unsubscribe)."""
    leaving = _requests(spark, tables_dir).where(F.col("frequency").isNull()).select("email")
    return sb.remove_subscribers(_subscribers(spark, tables_dir), leaving)


def due_subscribers_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers due a digest at ``as_of``."""
    return sb.due_subscribers(_subscribers(spark, tables_dir), as_of)


def mark_digests_sent_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The subscriber table after recording digests sent at ``as_of`` to everyone due."""
    subscribers = _subscribers(spark, tables_dir)
    return sb.mark_digests_sent(subscribers, sb.due_subscribers(subscribers, as_of), as_of)


def list_subscribers_job(spark: SparkSession, tables_dir: str, limit: int = 10, offset: int = 0) -> DataFrame:
    """One admin page of subscribers, oldest first."""
    return sb.list_subscribers(_subscribers(spark, tables_dir), limit, offset)


def subscriber_capacity_job(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Subscriber count and the free-plan capacity flag."""
    return sb.subscriber_capacity(_subscribers(spark, tables_dir), cap)


def signup_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many signups were requested, valid and verified, and the new subscribers they brought."""
    validated = sb.validate_signups(_requests(spark, tables_dir))
    return sb.signup_funnel(validated, _verified(spark, tables_dir), _subscribers(spark, tables_dir))


def _top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.top_entities_by_category(rp.positivity(news.run_analysis(spark, tables_dir).counts), 8)


def digest_outbox_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Digest rows for everyone due at ``as_of``, written to an outbox table; nothing is sent."""
    outbox = sb.digest_outbox(sb.due_subscribers(_subscribers(spark, tables_dir), as_of), _top_topics(spark, tables_dir))
    out = new_run_dir(spark, "digest_outbox")
    outbox.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def digest_rendering_job(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, host: str = "https://news.example"
) -> DataFrame:
    """The digest text each due subscriber would receive, written to the work area; nothing is sent."""
    run = news.run_analysis(spark, tables_dir)
    top = rp.top_entities_by_category(rp.positivity(run.counts), 8)
    due = sb.due_subscribers(_subscribers(spark, tables_dir), as_of)
    out = new_run_dir(spark, "digests")
    sb.render_digests(due, top, rp.leading_mentions(run.mentions), host).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def subscription_cycle(spark: SparkSession, tables_dir: str, cap: int = 100) -> dict:
    """Validate, classify and verify signups, then merge them into the subscriber table."""
    out = new_run_dir(spark, "subscription_cycle")
    validated = sb.validate_signups(_requests(spark, tables_dir))
    validated.write.mode("errorifexists").parquet(f"{out}/validated")
    validated = spark.read.parquet(f"{out}/validated")
    validated.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejects")
    subscribers = _subscribers(spark, tables_dir)
    sb.classify_signups(validated, subscribers).write.mode("errorifexists").parquet(f"{out}/classified")
    verified = sb.verify_signups(validated, read_table(spark, tables_dir, "signup_confirmations"))
    verified.write.mode("errorifexists").parquet(f"{out}/verified")
    merged = sb.upsert_subscribers(subscribers, spark.read.parquet(f"{out}/verified"))
    merged.write.mode("errorifexists").parquet(f"{out}/subscribers")
    result = spark.read.parquet(f"{out}/subscribers")
    sb.subscriber_capacity(result, cap).write.mode("errorifexists").parquet(f"{out}/capacity")
    return {"subscribers": result, "capacity": spark.read.parquet(f"{out}/capacity"), "run_dir": out}


def subscription_cycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged subscriber table after one signup-processing run."""
    return subscription_cycle(spark, tables_dir)["subscribers"]


def digest_cycle(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, subscribers: DataFrame | None = None) -> dict:
    """Find who is due, write their digest rows, then write the table marking them sent."""
    out = new_run_dir(spark, "digest_cycle")
    current = _subscribers(spark, tables_dir) if subscribers is None else subscribers
    due = sb.due_subscribers(current, as_of)
    outbox = sb.digest_outbox(due, _top_topics(spark, tables_dir))
    outbox.write.mode("errorifexists").parquet(f"{out}/outbox")
    sent = spark.read.parquet(f"{out}/outbox").select("email")
    sb.mark_digests_sent(current, sent, as_of).write.mode("errorifexists").parquet(f"{out}/subscribers")
    return {
        "outbox": spark.read.parquet(f"{out}/outbox"),
        "subscribers": spark.read.parquet(f"{out}/subscribers"),
        "run_dir": out,
    }


def digest_cycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest rows of one digest run at the default time."""
    return digest_cycle(spark, tables_dir)["outbox"]


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# newsletter queries return; the test suite compares the jobs with it.

EMAIL_REGEX = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*$"
)

VALIDATED_SIGNUPS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (token) token, email, frequency, requested_at FROM signup_requests ORDER BY token)
SELECT token, email, frequency, requested_at,
       CASE WHEN NOT coalesce(regexp_full_match(email, '{EMAIL_REGEX.replace("'", "''")}'), false) THEN 'email'
            WHEN NOT coalesce(frequency IN ('Weekly', 'Monthly', 'Never'), false) THEN 'frequency' END AS reason
FROM r
"""

SIGNUP_CLASSES_SQL = f"""
WITH v AS ({VALIDATED_SIGNUPS_SQL})
SELECT token, email, frequency, email IN (SELECT email FROM subscriber_list) AS is_update
FROM v WHERE reason IS NULL
"""

VERIFIED_SIGNUPS_SQL = f"""
WITH v AS ({VALIDATED_SIGNUPS_SQL})
SELECT v.token, v.email, v.frequency, v.requested_at, min(c.confirmed_at) AS confirmed_at
FROM v JOIN signup_confirmations c
  ON c.token = v.token AND c.confirmed_at >= v.requested_at AND c.confirmed_at < v.requested_at + INTERVAL 24 HOURS
WHERE v.reason IS NULL
GROUP BY ALL
"""

DUE_SUBSCRIBERS_SQL = """
SELECT subscriber_id, email, frequency, created_at,
       CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                 AND json_type(metadata, '$.source') = 'VARCHAR'
            THEN json_extract_string(metadata, '$.source') END AS metadata_source
FROM subscriber_list
WHERE (frequency = 'Monthly' AND (last_digest_at IS NULL OR last_digest_at < TIMESTAMPTZ '2026-05-30 00:00:00+00' - INTERVAL 30 DAYS))
   OR (frequency = 'Weekly' AND (last_digest_at IS NULL OR last_digest_at < TIMESTAMPTZ '2026-05-30 00:00:00+00' - INTERVAL 7 DAYS))
"""

DIGESTS_MARKED_SENT_SQL = f"""
SELECT s.subscriber_id, s.email, s.created_at, s.frequency,
       CASE WHEN s.email IN (SELECT email FROM ({DUE_SUBSCRIBERS_SQL})) THEN TIMESTAMPTZ '2026-05-30 00:00:00+00'
            ELSE s.last_digest_at END AS last_digest_at,
       s.metadata
FROM subscriber_list s
"""

REMAINING_SUBSCRIBERS_SQL = """
SELECT subscriber_id, email, created_at, frequency, last_digest_at, metadata FROM subscriber_list
WHERE email NOT IN (SELECT email FROM signup_requests WHERE frequency IS NULL)
"""

SUBSCRIBER_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at, email) AS INTEGER) AS rank,
         email, frequency, created_at, last_digest_at
  FROM subscriber_list) WHERE rank BETWEEN 1 AND 10
"""

SUBSCRIBER_CAPACITY_SQL = "SELECT count(*) AS subscribers, count(*) >= 100 AS at_capacity FROM subscriber_list"

MERGED_SUBSCRIBERS_SQL = f"""
WITH v AS ({VERIFIED_SIGNUPS_SQL}),
pe AS (SELECT email, arg_max(frequency, struct_pack(c := confirmed_at, t := token)) AS new_frequency,
              min(confirmed_at) AS first_confirmed
       FROM v GROUP BY email),
top AS (SELECT coalesce(max(subscriber_id), 0) AS top FROM subscriber_list)
SELECT s.subscriber_id, s.email, s.created_at, coalesce(pe.new_frequency, s.frequency) AS frequency,
       s.last_digest_at, s.metadata
FROM subscriber_list s LEFT JOIN pe USING (email)
UNION ALL
SELECT top.top + 1 + ('0x' || substr(md5(pe.email), 1, 4))::BIGINT
           + 65536 * (row_number() OVER (PARTITION BY substr(md5(pe.email), 1, 4) ORDER BY pe.email) - 1) AS subscriber_id, pe.email, pe.first_confirmed AS created_at,
       pe.new_frequency AS frequency, CAST(NULL AS TIMESTAMPTZ) AS last_digest_at, CAST(NULL AS VARCHAR) AS metadata
FROM pe, top WHERE pe.email NOT IN (SELECT email FROM subscriber_list)
"""

SIGNUP_FUNNEL_SQL = f"""
WITH r AS (SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({VALIDATED_SIGNUPS_SQL})),
v AS (SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({VERIFIED_SIGNUPS_SQL})),
fresh AS (SELECT arg_min(day, struct_pack(c := confirmed_at, t := token)) AS day FROM v
          WHERE email NOT IN (SELECT email FROM subscriber_list) GROUP BY email)
SELECT day, count(*) AS requests, count(*) FILTER (reason IS NULL) AS valid,
       (SELECT count(*) FROM v WHERE v.day = r.day) AS verified,
       (SELECT count(*) FROM fresh WHERE fresh.day = r.day) AS new_subscribers,
       (SELECT median((epoch_us(confirmed_at) - epoch_us(requested_at)) / 1e6) FROM v WHERE v.day = r.day) AS median_seconds
FROM r GROUP BY day
"""
