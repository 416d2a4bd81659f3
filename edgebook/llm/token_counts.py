"""Token counts of whole texts under a byte-level BPE tokenizer.

A text's tokens never cross its pre-tokens (words with the space before them),
so its count is the sum of their lengths. Lengths come from two tiers: a
compact table of the corpus's frequent pre-tokens, broadcast to all workers, and
a cache in each worker that encodes what the table misses. No pre-token is
shuffled: the frequent ones are found with mergeable top-k sketches.

Counts equal those of the tokenizers library without added tokens. A missing or
empty text has none. Special strings inside a text count as the single token
the library makes of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import textwords as tw
from edgebook.llm.storage import table
from edgebook.llm.tokenizer_files import (
    LETTER,
    NUMBER,
    SPACE,
    UNUSUAL,
    read_file,
    special_splitter,
    tokenizer,
    tokenizer_path,
)

PRE_TOKEN = re.compile(
    rf" ?[{LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Entries of the broadcast table, and of the sketches that find them.
FREQUENT = 20_000
TRACKED = 65_536
#: Entries after which a worker starts its cache anew.
CACHE_ENTRIES = 300_000
TOKEN_LIMIT = 512

_caches: dict[int, dict[str, int]] = {}


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``FREQUENT``."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
    # Sketches of tasks merge in groups first, so the last step sees few of them.
    merged = (
        words.groupBy(F.expr("pmod(spark_partition_id(), 16)").alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
        # Grouped by a constant, as an ungrouped sketch can't be empty in any task.
        .groupBy(F.lit(0).alias("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    )
    found = merged.selectExpr(f"approx_top_k_estimate(sketch, {FREQUENT}) as top").first()
    return [row["item"] for row in found["top"]] if found and found["top"] else []


def _lengths(definition: str, words: list[str]) -> list[int]:
    return [len(x.ids) for x in tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)]


def _pre_tokens(definition: str, text: str) -> list[str]:
    if UNUSUAL.search(text):
        return [text[a:b] for _, (a, b) in tokenizer(definition).pre_tokenizer.pre_tokenize_str(text)]
    return PRE_TOKEN.findall(text)


def _count(definition: str, frequent: Broadcast):
    special = special_splitter([x["content"] for x in json.loads(definition)["added_tokens"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in tw.pieces(batches):
            known = _caches.get(frequent.value[0])
            if known is None or len(known) > CACHE_ENTRIES:
                _caches.clear()
                known = _caches[frequent.value[0]] = dict(frequent.value[1])
            texts = [special.split(x or "") if special else [x or ""] for x in piece.column("text").to_pylist()]
            words = [[w for part in parts[::2] for w in _pre_tokens(definition, part)] for parts in texts]
            missing = [w for w in set().union(*words) if w not in known]
            known.update(zip(missing, _lengths(definition, missing), strict=True))
            length = known.__getitem__
            counts = [len(parts) // 2 + sum(map(length, own)) for parts, own in zip(texts, words, strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` of UTF-8 and ``n_tokens``."""
    definition = read_file(tokenizer_file)
    words = frequent_pre_tokens(docs)
    lengths = dict(zip(words, _lengths(definition, words), strict=True))
    frequent = docs.sparkSession.sparkContext.broadcast((hash((definition, tuple(words))), lengths))
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sized.mapInArrow(_count(definition, frequent), "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed the context length."""
    counted = count_tokens(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
