"""Session helpers: table loading, the shared work area and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tidings.warehouse.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs write their tables (published snapshots, quarantines).

    ``spark.tidings.warehouse.dir`` when set; else a ``tidings`` folder beside the
    session's checkpoints; else one inside the session's ``spark.sql.warehouse.dir``.
    All three name storage the session already uses for shared tables.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoints = _configured_checkpoint_dir(spark)
    if checkpoints:
        return checkpoints.rstrip("/") + "/tidings"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidings"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one; only when it is unset
    does it choose a ``_checkpoints`` folder under the warehouse root.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{warehouse_dir(spark)}/{kind}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate feeds several branches, so the expensive parse
    upstream runs once and a lost executor recomputes from the checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, created empty with ``schema`` when missing.

    Appending an empty frame creates the folder once and changes nothing after, so
    readers never probe for a path that may not exist.
    """
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
