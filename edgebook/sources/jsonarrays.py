"""Reading files that each hold one JSON array of objects.

Each file is read whole (one task per file) and parsed with a declared
element schema in FAILFAST mode, so a truncated or corrupt file raises
instead of reading as empty. ``seq`` follows the file name, then the list
position, and is unique and increasing in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of one file get seq values file_no * FILE_STRIDE + position.
FILE_STRIDE = 1 << 32


def read_json_arrays(spark: SparkSession, path: str, element_ddl: str) -> DataFrame:
    """One row per array element with its fields, plus ``seq`` and any partition columns.

    Files are numbered from a listing that reads no file contents (the
    binary-file source without its content column), so each file's text is
    read once, by the task that parses it.
    """
    raw = spark.read.text(path, wholetext=True).select("*", F.col("_metadata.file_path").alias("file"))
    parsed = raw.withColumn(
        "rows", F.from_json("value", f"array<struct<{element_ddl}>>", {"mode": "FAILFAST"})
    ).drop("value")
    # A crashed writer leaves an empty or blank file, which must not read as an empty table.
    blank = F.raise_error(F.concat(F.lit("no JSON array in "), F.col("file"))).cast(parsed.schema["rows"].dataType)
    # One row per file: the numbering window spans the file list only, which
    # the planner already holds when it lists the folder.
    listing = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"))
    # Scans skip files without a byte, which the file index still lists.
    if len(raw.inputFiles()) > listing.count():
        raise ValueError(f"empty file in {path}")
    files = listing.withColumn("file_no", F.row_number().over(Window.orderBy("file")) - 1)
    extra = [c for c in parsed.columns if c not in ("file", "rows")]
    complete = files.join(parsed, "file", "left").withColumn("rows", F.coalesce("rows", blank))
    exploded = complete.select(
        "file_no", *extra, F.posexplode("rows").alias("pos", "r")
    )
    seq = F.col("file_no").cast("long") * F.lit(FILE_STRIDE) + F.col("pos")
    return exploded.select(seq.alias("seq"), *extra, "r.*")
