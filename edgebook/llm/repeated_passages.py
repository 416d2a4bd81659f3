"""Removing passages that an earlier document already holds.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash, and Spark
finds, per hash, the smallest document id in which the window starts. In every
other document the windows that share this hash are repeats; overlapping
repeats merge into maximal intervals, whose words are removed.

Windows are compared by 62 bits or more of their hash. A missing text has no
words. Documents without an id neither lose words nor cause any to be lost.
Rows that share an id do not count as repeats of each other.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import hashblocks as hb
from edgebook.llm import textwords as tw
from edgebook.llm.storage import table, with_fields

WINDOW = 13
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_HASH_BYTES = 7
_LOW = np.uint64((1 << 8 * _HASH_BYTES) - 1)
_REPEATS = "home int, ids binary, tags binary, sizes binary, repeats binary"
_BLOCKS = f"bucket int, hashes binary, texts binary, {_REPEATS}"
_NAMES = ["bucket", "hashes", "texts", "home", "ids", "tags", "sizes", "repeats"]


def _repeats_by_home(hashes, text, ids, tags, homes: int) -> pa.Table:
    """Repeated windows, packed per group of documents that are stripped together."""
    home = (ids % homes + tags) % homes
    order = np.lexsort((text, home[text]))
    hashes, text = hashes[order], text[order]
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.empty(0, dtype=np.int64)
    owner, sizes = text[starts], np.diff(np.append(starts, len(text)))
    used, first = np.unique(home[owner], return_index=True)
    texts = np.append(first, len(owner))
    windows = np.append(starts, len(text))[texts]
    return pa.table(
        [
            pa.array(used, pa.int32()),
            hb.binary_array(ids[owner].astype("<i8").view(np.uint8), texts * 8),
            hb.binary_array(tags[owner].astype("<u4").view(np.uint8), texts * 4),
            hb.binary_array(sizes.astype("<u4").view(np.uint8), texts * 4),
            hb.binary_array(hb.byte_columns(hashes, _HASH_BYTES), windows * _HASH_BYTES),
        ],
        names=["home", "ids", "tags", "sizes", "repeats"],
    )


def _window_blocks(buckets: int):
    """Blocks of window hashes, and the repeats already visible in a piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in tw.pieces(batches):
            words, counts = tw.hash_words(piece.column("text"), tw.SPACED)
            hashes, text = tw.hash_sequences(words, counts, WINDOW, short_texts=False)
            if not len(hashes):
                continue
            ids = piece.column("doc_id").to_numpy()
            tags = piece.column("tag").to_numpy()
            order = np.lexsort((tags[text], ids[text], hashes))
            hashes, text = hashes[order], text[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            earliest = ids[text[first]][np.cumsum(first) - 1]
            late = ids[text] > earliest
            known = _repeats_by_home(hashes[late], text[late], ids, tags, buckets)
            for batch in known.to_batches():
                nothing = pa.nulls(batch.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("home"), nothing, nothing, *batch.columns], names=_NAMES)
            # Texts that share the smallest id each send the window: any may repeat a document of another piece.
            other = np.concatenate([[True], tags[text[1:]] != tags[text[:-1]]])
            send = np.sort(order[~late & (first | other)])
            back = np.empty(len(order), dtype=np.int64)
            back[order] = np.arange(len(order))
            send = back[send]
            dealt = hb.split_by_bucket(hashes[send], text[send], buckets, _HASH_BYTES)
            nothing = pa.nulls(len(dealt.used), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(dealt.used, pa.int32()),
                    dealt.hashes,
                    dealt.index,
                    pa.nulls(len(dealt.used), pa.int32()),
                    dealt.per_text(ids.astype("<i8")),
                    dealt.per_text(tags.astype("<u4")),
                    nothing,
                    nothing,
                ],
                names=_NAMES,
            )

    return run


def _later_windows(homes: int):
    """For one bucket: the windows of each text that start in an earlier document."""

    def run(group: pa.Table) -> pa.Table:
        known = group.filter(group.column("repeats").is_valid()).select(_NAMES[3:])
        blocks = group.filter(group.column("hashes").is_valid())
        if not blocks.num_rows:
            return known
        hashes = hb.from_bytes(hb.joined(blocks.column("hashes"), "u1")[0], _HASH_BYTES)
        text, sizes = hb.joined(blocks.column("texts"), "<u2")
        ids, per_block = hb.joined(blocks.column("ids"), "<i8")
        tags = hb.joined(blocks.column("tags"), "<u4")[0].astype(np.int64)
        text = text + np.repeat(np.cumsum(per_block) - per_block, sizes)
        order = np.argsort(hashes, kind="stable")
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        owner = ids[text[order]]
        earliest = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
        late = order[owner > earliest]
        found = pa.concat_tables([known, _repeats_by_home(hashes[late], text[late], ids, tags, homes)])
        del blocks, hashes, text, order, owner, earliest, late
        tw.give_back_memory()
        return found

    return run


def _covered(words: int, windows: np.ndarray) -> np.ndarray:
    """Which of ``words`` words lie in a repeated window (by its start)."""
    depth = np.zeros(words + 1, dtype=np.int64)
    depth[: len(windows)] += windows
    depth[WINDOW : WINDOW + len(windows)] -= windows[: words + 1 - WINDOW]
    return np.cumsum(depth[:words]) > 0


def _strip(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Texts of one home without the words of their repeated windows."""
    repeats: dict[tuple[int, int], list[np.ndarray]] = defaultdict(list)
    for ids, tags, sizes, hashes in zip(*(found.column(c) for c in _NAMES[4:]), strict=True):
        ids, tags, sizes = (np.frombuffer(x.as_buffer(), t) for x, t in ((ids, "<i8"), (tags, "<u4"), (sizes, "<u4")))
        hashes = hb.from_bytes(np.frombuffer(hashes.as_buffer(), np.uint8), _HASH_BYTES)
        for key, own in zip(zip(ids.tolist(), tags.tolist(), strict=True), np.split(hashes, np.cumsum(sizes)[:-1]), strict=True):
            repeats[key].append(own)
    out = []
    for piece in tw.pieces(texts.to_batches()):
        words, counts = tw.hash_words(piece.column("text"), tw.SPACED)
        ends = np.cumsum(counts)
        removed = np.zeros(piece.num_rows, dtype=np.int64)
        kept = piece.column("text").to_pylist()
        for i, key in enumerate(zip(piece.column("doc_id").to_pylist(), piece.column("tag").to_pylist(), strict=True)):
            if key in repeats:
                own, _ = tw.hash_sequences(words[ends[i] - counts[i] : ends[i]], counts[i : i + 1], WINDOW, short_texts=False)
                gone = _covered(int(counts[i]), np.isin(own & _LOW, np.concatenate(repeats[key])).astype(np.int64))
                removed[i] = gone.sum()
                kept[i] = " ".join(w for w, out in zip(WORD.findall(kept[i]), gone, strict=True) if not out)
        columns = {n: piece.column(n) for n in piece.schema.names if n not in ("home", "tag")}
        columns |= {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed), "kept_text": pa.array(kept, pa.string())}
        out.append(pa.RecordBatch.from_pydict(columns))
    return pa.Table.from_batches(out)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``row`` if given, ``n_words``, ``n_removed``, ``kept_text``.

    ``kept_text`` is the text itself where nothing is removed, and the kept
    words joined by one space elsewhere.
    """
    passed = ["row"] if "row" in docs.columns else []
    # The checksum tells rows with one id apart.
    tagged = docs.select(F.col("doc_id").cast("bigint"), "text", *passed, F.crc32(F.coalesce("text", F.lit(""))).alias("tag"))
    homes = hb.bucket_count(docs)
    blocks = tagged.where("doc_id is not null").drop("row").mapInArrow(_window_blocks(homes), _BLOCKS)
    found = blocks.groupBy("bucket").applyInArrow(_later_windows(homes), _REPEATS)
    home = F.pmod(F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(homes)) + F.col("tag"), F.lit(homes)).cast("int")
    housed = tagged.withColumn("home", home)
    fields = with_fields(tagged.drop("tag"), "n_words bigint, n_removed bigint, kept_text string")
    return housed.groupBy("home").cogroup(found.groupBy("home")).applyInArrow(_strip, fields)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [
            hashlib.sha256(" ".join(WORD.findall(text or "")).encode()).hexdigest()
            for text in batch.column("kept_text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), batch.column("n_removed"), pa.array(digests, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many are repeats, and a digest of the rest."""
    return remove_repeats(table(spark, tables_dir, "documents")).mapInArrow(
        _digests, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    )
