"""From landed documents to token ids: the corpus for language-model training.

Every stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns token ids. ``run`` writes each stage's result
to the shared checkpoint folder, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import bpe_codec, decontamination, jaccard_join, language_id, repeated_passages
from edgebook.llm.storage import packed, quoted, table, unpacked
from edgebook.llm.tokenizer_files import tokenizer_path
from edgebook.session import new_work_dir


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language, known or not; those without a letter go."""
    found = language_id.identify(packed(docs), language_id.train(docs))
    return unpacked(found.where("readable"), "text", docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates.

    Rows that share an id stay or go together, but for exact repeats.
    """
    found = jaccard_join.near_duplicates(docs)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(*quoted(docs.columns))
    twice = found.groupBy("doc_id").count().where("count > 1")
    return left.dropDuplicates() if not twice.isEmpty() else left


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds, if words are left."""
    found = repeated_passages.remove_repeats(packed(docs))
    return unpacked(found.where("n_removed < n_words or n_words = 0"), "kept_text", docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages, if words are left."""
    found = decontamination.remove_passages(packed(docs), table(spark, tables_dir, "benchmark"))
    return unpacked(found.where("size(hits) < n_words or n_words = 0"), "clean_text", docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian 32-bit integers."""
    coded = bpe_codec.encode_texts(docs, tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language identification", keep_readable),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
