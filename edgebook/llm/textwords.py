"""Word and word-sequence hashes of many texts at once, with numpy.

A word is a run of word bytes in the UTF-8 text. Its 64-bit hash is a
polynomial over its bytes, taken for all words of a slice from one running sum,
so no Python object is made per word. Texts of any length work: they are read
in slices that end between words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
PIECE_BYTES = 4 << 20
PIECE_ROWS = 60_000

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C13)
_BYTE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class WordBytes:
    """Which bytes belong to words, and the value each adds to a word's hash."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.value = mix(codes + np.uint64(0x632BE59BD9B4E019))
        self.value[~self.is_word] = 0


#: Words end at white space (space, tab to carriage return).
SPACED = WordBytes(b"\x20\x09\x0a\x0b\x0c\x0d", fold_case=False)
SPACED_FOLDED = WordBytes(b"\x20\x09\x0a\x0b\x0c\x0d", fold_case=True)
#: Words are digits, letters and every character beyond ASCII.
ALPHANUMERIC_FOLDED = WordBytes(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)

_powers: dict[str, np.ndarray] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        size = max(length, SLICE_BYTES + 4096)
        for name, base in (("up", _BYTE_BASE), ("down", _BYTE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, where each text starts, with the last end)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, starts: np.ndarray, kind: WordBytes) -> Iterator[tuple]:
    """Slices of the texts: (first byte, bytes, word starts, word ends in it)."""
    low = 0
    while low < len(data):
        high = min(low + SLICE_BYTES, len(data))
        while high < len(data):
            gaps = np.flatnonzero(~kind.is_word[data[high : high + 4096]])
            if len(gaps):
                high += int(gaps[0])
                break
            high = min(high + 4096, len(data))
        piece = data[low:high]
        inside = kind.is_word[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0] if inside[0] else [], edges, [len(piece)] if inside[-1] else []])
        edges = edges.astype(np.int64)
        # Words that touch across two texts are two words.
        cuts = starts[np.searchsorted(starts, low + 1) : np.searchsorted(starts, high)] - low
        cuts = np.unique(cuts)
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        yield low, piece, edges[0::2], edges[1::2]
        low = high


def hash_words(
    texts: pa.Array, kind: WordBytes, first_bytes: int | None = None, last_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts in order, number of words per text).

    With ``first_bytes`` or ``last_bytes``, only these of each word are hashed.
    """
    data, starts = text_bytes(texts)
    hashes, positions = [], []
    for low, piece, begins, ends in word_spans(data, starts, kind):
        up, down = _power_tables(len(piece) + 1)
        if first_bytes:
            ends = np.minimum(ends, begins + first_bytes)
        opens = np.maximum(begins, ends - last_bytes) if last_bytes else begins
        running = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(kind.value[piece] * up[: len(piece)], out=running[1:])
        hashes.append(mix((running[ends] - running[opens]) * down[opens]))
        positions.append(begins + low)
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    counts = np.diff(np.searchsorted(np.concatenate(positions), starts))
    return np.concatenate(hashes), counts


def hash_sequences(
    words: np.ndarray, counts: np.ndarray, length: int, short_texts: bool
) -> tuple[np.ndarray, np.ndarray]:
    """(rolling hash of each run of ``length`` words, index of its text).

    Runs stay inside one text. With ``short_texts``, a text of fewer words,
    but not none, gives one run of all its words.
    """
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    size = max(0, len(words) - length + 1)
    rolled = words[:size].copy()
    for k in range(1, length):
        rolled *= _WORD_BASE
        rolled += words[k : k + size]
    whole = np.arange(size) + length <= ends[text[:size]] if size else np.empty(0, dtype=bool)
    rolled, owner = mix(rolled[whole] + np.uint64(length)), text[:size][whole]
    if short_texts:
        short = np.flatnonzero((counts > 0) & (counts < length))
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(length - 1):
            has = counts[short] > k
            at = (ends - counts)[short[has]] + k
            extra[has] = extra[has] * _WORD_BASE + words[at]
        extra = mix(extra + counts[short].astype(np.uint64))
        rolled, owner = np.concatenate([rolled, extra]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        rolled, owner = rolled[order], owner[order].astype(np.int32)
    return rolled, owner


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later tasks, and idle ones would hold on to
    what their largest piece took.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.maximum(np.cumsum(lengths) // size, np.arange(len(lengths)) // PIECE_ROWS)
        bounds = [0, *(np.flatnonzero(np.diff(block)) + 1), len(lengths)]
        for low, high in zip(bounds, bounds[1:], strict=False):
            yield batch.slice(low, high - low)
    give_back_memory()
