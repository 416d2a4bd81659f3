"""Reading the corpus tables and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgebook.session import checkpoint_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of the corpus."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, written once to the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document is in one of ``parts`` folds, by the checksum of its id.

    Rows without an id are in every fold, so nothing is learnt from them.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(True))


def quoted(names: list[str]) -> list[str]:
    """Column names that may hold dots, spaces or backticks, for use in select."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns inside one, whatever their names."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*quoted(others)).alias("row"))


def unpacked(frame: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The columns of the original table, with ``text`` as the new text."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return frame.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in columns))


def with_fields(frame: DataFrame, added: str) -> StructType:
    """The frame's schema followed by the fields of a DDL string."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(added).fields])
