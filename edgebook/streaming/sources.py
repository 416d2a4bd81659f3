"""Streaming reads of landed tables.

A landed table is a folder of Parquet files (or one file among other tables'
files, selected by name). Files are taken in landing order, one or more per
micro-batch; the declared schema is always given, since a stream cannot infer
one safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgebook.sources.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files of one table from ``folder``.

    ``file_glob`` selects the table's files when the folder also holds other
    tables; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream one landed table: the file ``<root>/<table>.parquet`` or the files in that folder."""
    path = table_path(root, table)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if any(file.rstrip("/").endswith(f"/{table}.parquet") for file in files):
        return read_stream(spark, root, table, file_glob=f"{table}.parquet")
    return read_stream(spark, path, table)


def trigger_options(processing_time: str | None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``: a processing-time
    trigger when given, else process everything available and stop."""
    return {"processingTime": processing_time} if processing_time else {"availableNow": True}
