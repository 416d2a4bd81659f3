"""Encoding texts to the ids of a word-end BPE tokenizer, and decoding them.

Each new word is encoded by speculation: the longest known tokens are taken
greedily, then every pair of neighbouring tokens is tested at once with numpy.
A pair is compatible if no merge across its border would come before the merges
that build its two tokens. Words whose pairs are all compatible are right as
proposed; only the others go through the exact merges.

Ids equal those of the tokenizers library without added tokens; special strings
inside a text become their own id. A missing text gives no ids.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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

WORD = re.compile(rf" ?([{LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+)")
#: Bytes of cached words after which a worker starts its cache anew.
CACHE_BYTES = 64 << 20
#: Text whose words are Python objects at one time.
ENCODED_BYTES = 1 << 20
#: What a cached word takes besides its letters and ids.
ENTRY_BYTES = 200
#: Longer words are merged one by one through a heap.
LONG_WORD = 256
_NEVER = np.iinfo(np.int64).max


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Codec:
    """Greedy proposals, pair tests and exact merges over one vocabulary."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        model = described["model"]
        self.definition = definition
        self.end = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: token for token, i in self.vocab.items()}
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.names |= {i: token for token, i in self.special.items()}
        self.split = special_splitter(list(self.special))
        self.letters = str.maketrans({chr(b): c for b, c in byte_alphabet().items()})
        self.ranks: dict[tuple[int, int], int] = {}
        built: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = (self.vocab[left], self.vocab[right])
            self.ranks[pair] = rank
            built.setdefault(self.vocab[left + right], (rank, *pair))
        self._merge_table()
        self._borders(built)
        self.inner = {t: i for t, i in self.vocab.items() if i in self.whole and not t.endswith(self.end)}
        self.final = {t[: -len(self.end)]: i for t, i in self.vocab.items() if i in self.whole and t.endswith(self.end)}
        # The longest token that starts with two given letters.
        self.longest: dict[str, int] = {}
        for token in self.inner:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))
        self.longest_final = max(map(len, self.final))
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _merge_table(self) -> None:
        width = self.width = max(self.vocab.values()) + 1
        keys = np.array([a * width + b for a, b in self.ranks], dtype=np.int64)
        order = np.argsort(keys)
        self.merge_keys = np.append(keys[order], _NEVER)
        self.merge_ranks = np.append(np.array(list(self.ranks.values()), dtype=np.int64)[order], _NEVER)
        self.merged = np.array([self.vocab[self.names[a] + self.names[b]] for a, b in self.ranks], dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, if there is one."""
        key = left * self.width + right
        slot = np.searchsorted(self.merge_keys, key)
        return np.where(self.merge_keys[slot] == key, self.merge_ranks[slot], _NEVER)

    def _borders(self, built: dict[int, tuple[int, int, int]]) -> None:
        """For each token the parts that end at its right (left) border over time.

        Row 0 is the token itself, which lasts; each next part lasts until the
        rank of the merge that takes it in.
        """
        parts = np.full((2, self.width), -1, dtype=np.int64)
        rank = np.full(self.width, _NEVER, dtype=np.int64)
        for token, (made, left, right) in built.items():
            parts[:, token] = right, left
            rank[token] = made
        self.border = []
        for side in parts:
            part, until = [np.arange(self.width)], [np.full(self.width, _NEVER)]
            while (part[-1] >= 0).any():
                last = part[-1]
                until.append(np.where(last >= 0, rank[last], -1))
                part.append(np.where(last >= 0, side[last], -1))
            self.border.append((np.array(part), np.array(until)))
        # Tokens that their own text doesn't encode to are never proposed.
        made = np.array(sorted(built))
        first = self._first_cross(parts[1][made], parts[0][made])
        wrong = set(made[first != rank[made]].tolist())
        self.whole = set()
        for token in sorted(self.vocab.values(), key=lambda t: int(rank[t]) if t in built else -1):
            if token not in built or token not in wrong and built[token][1] in self.whole and built[token][2] in self.whole:
                self.whole.add(token)

    def _first_cross(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the border of each pair, if any."""
        first = np.full(len(left), _NEVER, dtype=np.int64)
        (ends, ends_until), (begins, begins_until) = self.border
        for i in range(len(ends)):
            one, one_until = ends[i][left], ends_until[i][left]
            if not (one >= 0).any():
                break
            for j in range(len(begins)):
                two, two_until = begins[j][right], begins_until[j][right]
                at = np.flatnonzero((one >= 0) & (two >= 0))
                if not len(at):
                    break
                rank = self._ranks(one[at], two[at])
                # Of equal merges in a row, the left one comes first.
                happens = (rank < one_until[at]) & (rank <= two_until[at])
                first[at[happens]] = np.minimum(first[at[happens]], rank[happens])
        return first

    def _propose(self, word: str) -> list[int]:
        tokens, at, n = [], 0, len(word)
        inner, final, longest = self.inner, self.final, self.longest
        while True:
            if n - at <= self.longest_final and (rest := final.get(word[at:])) is not None:
                tokens.append(rest)
                return tokens
            stop = min(n - 1, at + longest.get(word[at : at + 2], 1))
            while (token := inner.get(word[at:stop])) is None:
                stop -= 1
            tokens.append(token)
            at = stop

    def _merge(self, words: list[str]) -> list[list[int]]:
        """The exact merges of many words, lowest rank first: short ones side by side."""
        last = [self.vocab[w[-1] + self.end] for w in words]
        tokens = [[self.vocab[c] for c in w[:-1]] + [end] for w, end in zip(words, last, strict=True)]
        by_length = sorted((i for i in range(len(words)) if len(tokens[i]) <= LONG_WORD), key=lambda i: len(tokens[i]))
        at = 0
        while at < len(by_length):
            # Rows of about one length, of bounded size together.
            width = len(tokens[by_length[at]]) * 5 // 4 + 2
            stop = at
            while stop < len(by_length) and len(tokens[by_length[stop]]) <= width and (stop - at) * width < 1 << 20:
                stop += 1
            rows = by_length[at:stop]
            for i, merged in zip(rows, self._merge_rows([tokens[i] for i in rows], width), strict=True):
                tokens[i] = merged
            at = stop
        return [self._merge_long(word) if len(word) > LONG_WORD else word for word in tokens]

    def _merge_long(self, word: list[int]) -> list[int]:
        """The merges of one word of any length, in time that grows with its length.

        Neighbours are linked, so a merge moves nothing; a heap gives the next
        merge, and its entries for pairs that are gone are passed over.
        """
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        heap = [ranks[pair] * size + i for i, pair in enumerate(zip(word, word[1:], strict=False)) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            right = after[left]
            if word[left] < 0 or right == size or ranks.get((word[left], word[right])) != rank:
                continue
            word[left], word[right] = int(self.merged[rank]), -1
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if (next_rank := ranks.get((word[left], word[following]))) is not None:
                    heapq.heappush(heap, next_rank * size + left)
            if (previous := before[left]) >= 0 and (next_rank := ranks.get((word[previous], word[left]))) is not None:
                heapq.heappush(heap, next_rank * size + previous)
        return [token for token in word if token >= 0]

    def _merge_rows(self, words: list[list[int]], width: int) -> list[list[int]]:
        sizes = np.array([len(w) for w in words])
        table = np.zeros((len(words), width + 1), dtype=np.int64)
        inside = np.arange(width + 1) < sizes[:, None]
        table[inside] = [t for w in words for t in w]
        pairs = inside[:, 1:]
        ranks = np.full((len(words), width), _NEVER)
        ranks[pairs] = self._ranks(table[:, :-1][pairs], table[:, 1:][pairs])
        place = np.arange(width + 1)
        active = np.arange(len(words))
        while len(active):
            best = ranks[active].argmin(axis=1)
            lowest = ranks[active, best]
            active, best, lowest = (x[lowest < _NEVER] for x in (active, best, lowest))
            if not len(active):
                break
            # The pair becomes one token, and what follows moves up.
            rows = np.take_along_axis(table[active], np.minimum(place + (place > best[:, None]), width), axis=1)
            rows[np.arange(len(active)), best] = self.merged[lowest]
            moved = np.minimum(place[:-1] + (place[:-1] > best[:, None]), width - 1)
            after = np.take_along_axis(ranks[active], moved, axis=1)
            sizes[active] -= 1
            each = np.arange(len(active))
            after[each, sizes[active] - 1] = _NEVER
            right = best < sizes[active] - 1
            after[each[right], best[right]] = self._ranks(rows[each[right], best[right]], rows[each[right], best[right] + 1])
            left = best > 0
            after[each[left], best[left] - 1] = self._ranks(rows[each[left], best[left] - 1], rows[each[left], best[left]])
            table[active], ranks[active] = rows, after
        return [row[:n] for row, n in zip(table.tolist(), sizes.tolist(), strict=True)]

    def learn(self, words: list[str]) -> None:
        """Add words to the cache: propose, test all pairs, merge the failures."""
        spelled = [w.encode().decode("latin-1").translate(self.letters) for w in words]
        proposed = [self._propose(w) for w in spelled]
        flat = np.array([t for p in proposed for t in p], dtype=np.int64)
        ends = np.cumsum([len(p) for p in proposed])
        inside = np.ones(len(flat), dtype=bool)
        inside[ends - 1] = False
        border = np.flatnonzero(inside)
        keys, back = np.unique(flat[border] * self.width + flat[border + 1], return_inverse=True)
        new = np.array([k for k in keys.tolist() if k not in self.compatible], dtype=np.int64)
        if len(new):
            fine = self._first_cross(new // self.width, new % self.width) == _NEVER
            self.compatible.update(zip(new.tolist(), fine.tolist(), strict=True))
        fine = np.array([self.compatible[k] for k in keys.tolist()], dtype=bool)
        failed = np.unique(np.searchsorted(ends, border[~fine[back]], side="right")) if len(border) else []
        for i, tokens in zip(failed, self._merge([spelled[i] for i in failed]), strict=True):
            proposed[i] = tokens
        packed = np.array([t for p in proposed for t in p], dtype="<u4").tobytes()
        start = 0
        for word, tokens in zip(words, proposed, strict=True):
            end = start + 4 * len(tokens)
            self.known[word] = packed[start:end]
            self.known_bytes += ENTRY_BYTES + 5 * len(word) + end - start
            start = end

    def words(self, text: str) -> list[str]:
        """The normalised words of a text without special strings."""
        if UNUSUAL.search(text):
            known = tokenizer(self.definition)
            text = known.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in known.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        if self.known_bytes > CACHE_BYTES:
            self.known.clear()
            self.known_bytes = 0
        split = [self.split.split(x) if self.split else [x] for x in texts]
        split = [[self.words(part) if i % 2 == 0 else part for i, part in enumerate(parts)] for parts in split]
        used = set().union(*(words for parts in split for words in parts[::2]))
        if missing := [w for w in used if w not in self.known]:
            self.learn(missing)
        known = self.known.__getitem__
        return [
            b"".join(
                self.special[part].to_bytes(4, "little") if i % 2 else b"".join(map(known, part))
                for i, part in enumerate(parts)
            )
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for: the names of their tokens, joined by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_codecs: dict[str, Codec] = {}


def _encode(definition: str, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(definition) or _codecs.setdefault(definition, Codec(definition))
        tw.give_back_memory()
        for piece in tw.pieces(batches, size=ENCODED_BYTES):
            coded = codec.encode([text or "" for text in piece.column("text").to_pylist()])
            columns = {
                "doc_id": piece.column("doc_id"),
                "n_tokens": pa.array([len(ids) // 4 for ids in coded], pa.int64()),
                "ids": pa.array(coded, pa.binary()),
            }
            if decoded:
                columns["decoded"] = pa.array([codec.decode(ids) for ids in coded], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` and ``ids`` (packed).

    With ``decoded``, also the text that the ids decode to.
    """
    schema = "doc_id bigint, n_tokens bigint, ids binary" + (", decoded string" if decoded else "")
    return docs.select("doc_id", "text").mapInArrow(_encode(read_file(tokenizer_file), decoded), schema)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of ids and decoded text."""
    coded = encode_texts(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), decoded=True)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
