"""Shuffling one hash per word window as packed blocks instead of rows.

Counting a window over the whole corpus needs every window of every text at the
task that owns its hash. As one row each they would be several times the size
of the corpus. Here each piece of text sends one row per bucket of the hash
space, holding the bucket's hashes as bytes beside the index of their text; the
bucket is one task's group and answers per text. Windows that repeat within a
piece are sent once, so a window that a third of all texts share arrives once
per piece, not once per text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text behind one bucket: about a million words.
BUCKET_BYTES = 8 << 20


def bucket_count(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets that hold about ``bucket_bytes`` of text each, whatever the total."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / bucket_bytes))


def byte_columns(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bytes of each 64-bit value, as a flat byte array."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).reshape(-1)


def from_bytes(data: np.ndarray, width: int) -> np.ndarray:
    """Values written by :func:`byte_columns`."""
    wide = np.zeros((len(data) // width, 8), dtype=np.uint8)
    wide[:, :width] = data.reshape(-1, width)
    return wide.reshape(-1).view("<u8")


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring byte bounds, without copying."""
    bounds = np.asarray(bounds, dtype=np.int32)
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])


@dataclass(frozen=True)
class Buckets:
    """Hashes of a piece dealt to buckets, one value per bucket in use.

    ``index`` numbers a hash's text among those that the bucket has of this
    piece; ``members`` says which texts of the piece these are. So a row holds
    only its own texts, however many buckets the corpus has.
    """

    used: np.ndarray
    hashes: pa.Array
    index: pa.Array
    texts: np.ndarray
    bounds: np.ndarray

    @property
    def members(self) -> pa.Array:
        return self.per_text(np.arange(self.texts.max() + 1 if len(self.texts) else 0, dtype="<u2"))

    def per_text(self, values: np.ndarray) -> pa.Array:
        """Each bucket's part of an array that has one value per text of the piece."""
        own = values[self.texts]
        return binary_array(own.view(np.uint8), self.bounds * own.itemsize)


def split_by_bucket(hashes: np.ndarray, texts: np.ndarray, buckets: int, width: int) -> Buckets:
    """Deal hashes, in rising order of their 16-bit text numbers, to buckets.

    The bucket comes from the high half of the hash, the stored bytes are its
    low ones.
    """
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 65536 else np.uint32), kind="stable")
    bucket, text = bucket[order], texts[order]
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = bucket[1:] != bucket[:-1]
    new = opens.copy()
    new[1:] |= text[1:] != text[:-1]
    starts = np.flatnonzero(opens)
    bounds = np.append(starts, len(order))
    number = np.cumsum(new) - 1
    index = number - np.repeat(number[starts], np.diff(bounds))
    return Buckets(
        bucket[starts].astype(np.int64),
        binary_array(byte_columns(hashes[order], width), bounds * width),
        binary_array(index.astype("<u2").view(np.uint8), bounds * 2),
        text[new],
        np.append(number[starts], new.sum()),
    )


def joined(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """(all values of a binary column as one array, number of values per row)."""
    parts = [np.frombuffer(x.as_buffer(), dtype=dtype) for x in column]
    sizes = np.array([len(x) for x in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else np.empty(0, dtype=dtype)), sizes
