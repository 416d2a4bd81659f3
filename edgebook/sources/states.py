"""Versions of a set of tables, committed by one small record.

A job writes what changed into new folders and then commits a record that names
the parts of the new state. Readers go by the last record, so a job that
crashes before it leaves the old state in force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def last_state(spark: SparkSession, folder: str, schema: str) -> Row | None:
    """The record with the highest ``version``, or None if none was ever committed."""
    try:
        records = spark.read.schema(schema).option("recursiveFileLookup", True).json(f"{folder}/states")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return records.orderBy(F.desc("version")).first()


def commit_state(spark: SparkSession, folder: str, schema: str, version: int, *parts) -> None:
    """Make a state the current one. Of two jobs that commit the same version, one fails."""
    record: DataFrame = spark.createDataFrame([(version, *parts)], schema)
    record.coalesce(1).write.mode("errorifexists").json(f"{folder}/states/{version:012d}")
