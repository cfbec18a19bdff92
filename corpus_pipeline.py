"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet, and returns
those that it keeps, with their columns. The last returns the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.decontamination import remove_passages
from tidings.llm.lines import drop_shared_lines
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.packing import pack_sequences
from tidings.llm.quality import judge_quality
from tidings.session import new_run_dir, read_table


def _set_apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` that an operator reads, and all but the text in one struct that its results can't clash with."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*rest).alias("row"), *columns)


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the result's text; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the basic rules or are outliers of their language and source."""
    return _restored(judge_quality(_set_apart(docs, "text", "lang", "source")).filter("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that three documents or more share from all but one of them; every document stays."""
    return _restored(drop_shared_lines(_set_apart(docs, "doc_id", "text")), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest doc_id.

    Rows may repeat a doc_id, so each is known by a key of its own, which must be stored to stay the same.
    """
    path = new_run_dir(spark, "corpus")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key")
    first = rows.select("key", "row.doc_id").join(groups, "key").groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages of ``benchmark`` out of the documents; every document stays."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _restored(remove_passages(_set_apart(docs, "text"), benchmark), docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's documents are kept as a table of this run."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
