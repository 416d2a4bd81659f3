"""Idempotent per-micro-batch output folders.

Each micro-batch writes its rows to ``<state>/batch_id=<n>``. A batch retried
after a failure overwrites its own folder only, and later batches read the
folders of *earlier* batches as state, so a retry never sees its own output
and a restart never emits a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def batch_dir(state: str, batch_id: int) -> str:
    return f"{state}/batch_id={batch_id}"


def earlier_batches(spark: SparkSession, state: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first write)."""
    try:
        rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(state)
    except AnalysisException as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return rows.filter(F.col("batch_id") < batch_id).drop("batch_id")


def write_batch(rows: DataFrame, state: str, batch_id: int) -> None:
    """Write one batch's rows; a retry of the same batch replaces its own folder."""
    rows.write.mode("overwrite").parquet(batch_dir(state, batch_id))


def read_all(spark: SparkSession, state: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(state)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        raise
