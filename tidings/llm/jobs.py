"""Runnable jobs ``job(spark, tables_dir)`` over the corpus tables, with production parameters."""

from __future__ import annotations

import secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.decontamination import remove_passages
from tidings.llm.licenses import find_licenses
from tidings.llm.lines import drop_shared_lines
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.packing import pack_sequences
from tidings.llm.phrases import mine_phrases
from tidings.llm.pseudonyms import pseudonymise
from tidings.llm.quality import judge_quality
from tidings.llm.toxicity import fit_toxicity, score_toxicity
from tidings.llm.url_templates import judge_urls
from tidings.llm.vector_search import top_inner_products
from tidings.llm.warc import normalise_archives, read_archives, write_archives
from tidings.session import new_run_dir, read_table

#: Which sites and sections the corpus takes pages from; the longest rule that fits a URL decides.
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: The setting that holds the secret key of pseudonyms. Without it each run draws a new key,
#: and pseudonyms are linked within that run only.
PSEUDONYM_KEY = "spark.tidings.pseudonym.key"


def shared_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many of them others repeat, and the digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and which items those come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    items = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return remove_passages(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of documents that share at least 80% of its four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text counts and whether it passes the basic rules and is no outlier of its kind."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("text", "lang", "source")


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence, and the place in it, of every piece of every document."""
    return pack_sequences(read_table(spark, tables_dir, "documents"))


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with keyed pseudonyms for its personal data, and where they stand."""
    key = spark.conf.get(PSEUDONYM_KEY, None)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key.encode() if key else secrets.token_bytes(32))


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licence texts and notices found in it."""
    return find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model that a fifth of the documents take no part in training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the normalised WARC archives that the pages were written to."""
    folder = new_run_dir(spark, "warc")
    written = write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/streams", f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    records = read_archives(normalise_archives(written, f"{folder}/archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the site rule or path template that allows or blocks it."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words meet far more often than chance."""
    return mine_phrases(read_table(spark, tables_dir, "documents").select("lang", "text"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For a twentieth of all vectors, the 20 vectors with the largest inner products."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
