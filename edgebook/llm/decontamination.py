"""Finding and cutting benchmark passages in documents.

Benchmark items are cut to windows of ``WINDOW`` consecutive normalised words;
an item of fewer words, but not none, is one window. The windows' hashes are
broadcast and every window of every document is looked up; a match counts once
its words are the same. A document word inside a matching window is hit.

Windows are broadcast in blocks of at most about ``BLOCK_WINDOWS``; a larger
benchmark takes one pass over the documents per block. Missing texts have no
words. Items without an id find passages, but are not listed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import textwords as tw
from edgebook.llm.storage import keep, table, with_fields

WINDOW = 10
BLOCK_WINDOWS = 500_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_FILTER_BITS = 20


def words_of(text: str | None) -> list[str]:
    """The normalised words of a text."""
    return WORD.findall((text or "").translate(_LOWER))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in tw.pieces(batches):
        items, windows = [], []
        for item, text in zip(piece.column("item_id").to_pylist(), piece.column("text").to_pylist(), strict=True):
            words = words_of(text)
            found = {" ".join(words[i : i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))} if words else ()
            items += [item] * len(found)
            windows += found
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.string())], names=["item_id", "window"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window): the distinct windows of every item, as text."""
    texts = benchmark.select(F.col("item_id").cast("string"), "text")
    return texts.mapInArrow(_item_windows, "item_id string, window string")


class WindowBlock:
    """Windows by length, with their sorted hashes and the items that hold them."""

    def __init__(self, rows: list[tuple[str | None, str]]):
        self.items: dict[str, list[str]] = defaultdict(list)
        for item, window in rows:
            self.items[window] += [] if item is None else [item]
        by_length = defaultdict(list)
        for window in self.items:
            by_length[window.count(" ") + 1].append(window)
        self.hashes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, windows in by_length.items():
            words, counts = tw.hash_words(pa.array(windows), tw.ALPHANUMERIC_FOLDED)
            hashes = np.unique(tw.hash_sequences(words, counts, length, short_texts=False)[0])
            likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
            likely[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.hashes[length] = likely, hashes


def _scan(block: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in tw.pieces(batches):
            words, counts = tw.hash_words(piece.column("text"), tw.ALPHANUMERIC_FOLDED)
            matches: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for length, (likely, known) in block.value.hashes.items():
                rolled, text = tw.hash_sequences(words, counts, length, short_texts=False)
                at = np.flatnonzero(likely[rolled >> np.uint64(64 - _FILTER_BITS)])
                at = at[np.isin(rolled[at], known)]
                # Texts of fewer words have no run of this length.
                runs = np.maximum(counts - length + 1, 0)
                first = np.cumsum(runs) - runs
                for doc, position in zip(text[at].tolist(), (at - first[text[at]]).tolist(), strict=True):
                    matches[doc].append((position, length))
            hits = piece.column("hits").to_pylist()
            items = piece.column("items").to_pylist()
            for doc, found in matches.items():
                own = words_of(piece.column("text")[doc].as_py())
                hit, held = set(hits[doc]), set(items[doc])
                for position, length in found:
                    window = " ".join(own[position : position + length])
                    if window in block.value.items:
                        hit.update(range(position, position + length))
                        held.update(block.value.items[window])
                hits[doc], items[doc] = sorted(hit), sorted(held)
            columns = {n: piece.column(n) for n in piece.schema.names}
            columns |= {
                "n_words": pa.array(counts, pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text``, ``row`` if given, ``n_words``, ``hits``, ``items``.

    ``hits`` are the places of the hit words, ``items`` the sorted ids of the
    items with a matching window.
    """
    windows = keep(benchmark_windows(benchmark))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = docs.select(
        F.col("doc_id").cast("bigint"), "text", *(["row"] if "row" in docs.columns else []), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k).collect()
        block = docs.sparkSession.sparkContext.broadcast(WindowBlock([tuple(r) for r in rows]))
        found = found.mapInArrow(_scan(block), found.schema)
        if k + 1 < blocks:
            found = keep(found)
    return found


def cut_words(text: str, hits: list[int]) -> str:
    """The text without its hit words and what stands between neighbouring ones."""
    spans = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    kept, at, hit = [], 0, set(hits)
    for place in sorted(hit):
        if place - 1 not in hit:
            kept.append(text[at : spans[place][0]])
        at = spans[place][1]
    return "".join([*kept, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i in np.flatnonzero(batch.column("hits").value_lengths().to_numpy()):
            texts[i] = cut_words(texts[i], batch.column("hits")[i].as_py())
        columns = {n: batch.column(n) for n in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"clean_text": pa.array(texts, pa.string())})


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of :func:`find_passages` and ``clean_text`` without the hit words."""
    found = find_passages(docs, benchmark)
    return found.mapInArrow(_cut, with_fields(found, "clean_text string"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many are benchmark text, and of which items."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
