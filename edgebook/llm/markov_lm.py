"""Text likelihood under a hidden Markov language model.

A text is a sequence of words (A-Z lower-cased) and one end token. Each token
belongs to a symbol: a frequent word is its own symbol, other words share one of
``ENDINGS`` symbols by how they end. Hidden states emit symbols, and a word of a
shared symbol then has the share of its own count in it. So the probabilities of
all words add up to one, those never seen included.

Word counts cover all training texts. States start from a bounded sample and are
then trained by Baum-Welch over every training text: tasks add up the expected
counts of their texts, and the driver only sees these sums. Scoring runs the
scaled forward recursion over whole texts.

A missing text is an empty one: just the end token. Rows without an id are scored,
but nothing is learnt from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import hashblocks as hb
from edgebook.llm import textwords as tw
from edgebook.llm.storage import in_fold, keep, table

FREQUENT = 4096
ENDINGS = 256
STATES = 6
#: Added to every count, of words and of events between states.
PRIOR = 0.1
SAMPLE_TEXTS = 400
SAMPLE_STEPS, STEPS = 25, 2
#: Tokens of one training sequence; longer texts give several.
SEQUENCE = 512
BUCKET_BYTES = 24 << 20
_HASH_BYTES = 7


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes whose low byte tells the word's ending, words per text)."""
    words, counts = tw.hash_words(texts, tw.SPACED_FOLDED)
    endings, _ = tw.hash_words(texts, tw.SPACED_FOLDED, last_bytes=3)
    return (words & ~np.uint64(ENDINGS - 1)) | (endings >> np.uint64(56)), counts


# --- frequent words -------------------------------------------------------------


def _heavy_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are frequent in a piece: every one frequent overall is, somewhere."""
    for piece in tw.pieces(batches):
        words, uses = np.unique(hashed_tokens(piece.column("text"))[0], return_counts=True)
        heavy = uses * 2 * FREQUENT >= uses.sum()
        yield pa.RecordBatch.from_arrays([pa.array(words[heavy].view(np.int64)), pa.array(uses[heavy])], names=["word", "uses"])


def frequent_words(training: DataFrame) -> np.ndarray:
    """Sorted hashes of at most ``FREQUENT`` words that make up much of the text."""
    heavy = training.select("text").mapInArrow(_heavy_words, "word bigint, uses bigint")
    top = heavy.groupBy("word").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(FREQUENT)
    return np.sort(top.toArrow().column("word").to_numpy().astype(np.int64).view(np.uint64))


def symbols_of(words: np.ndarray, counts: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbol of every token with an end after each text, tokens per text)."""
    symbol = len(frequent) + (words & np.uint64(ENDINGS - 1)).astype(np.int64)
    if len(frequent):
        slot = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        symbol = np.where(frequent[slot] == words, slot, symbol)
    out = np.full(len(words) + len(counts), len(frequent) + ENDINGS, dtype=np.uint16)
    is_word = np.ones(len(out), dtype=bool)
    is_word[np.cumsum(counts + 1) - 1] = False
    out[is_word] = symbol
    return out, counts + 1


def _symbol_rows(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in tw.pieces(batches):
            symbols, sizes = symbols_of(*hashed_tokens(piece.column("text")), frequent)
            packed = hb.binary_array(symbols.view(np.uint8), 2 * np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("doc_id", "tag", "training")), packed], names=["doc_id", "tag", "training", "symbols"])

    return run


# --- counts of the other words --------------------------------------------------


def _word_blocks(buckets: int, frequent: np.ndarray):
    names = ["bucket", "hashes", "texts", "piece", "members", "ids", "tags", "training"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, piece in enumerate(tw.pieces(batches)):
            words, counts = hashed_tokens(piece.column("text"))
            text = np.repeat(np.arange(len(counts)), counts)
            if len(frequent):
                slot = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
                rare = frequent[slot] != words
                words, text = words[rare], text[rare]
            ids = piece.column("doc_id").fill_null(-1).to_numpy()
            tags = piece.column("tag").to_numpy()
            training = piece.column("training").to_numpy(zero_copy_only=False)
            dealt = hb.split_by_bucket(words, text, buckets, _HASH_BYTES)
            rows = len(dealt.used)
            if rows:
                own = [pa.array([x.tobytes()] + [None] * (rows - 1), pa.binary()) for x in (ids.astype("<i8"), tags.astype("<u4"))]
                # Named by place: pieces with the same rows stay apart.
                name = pa.array([task << 32 | number] * rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(dealt.used, pa.int32()), dealt.hashes, dealt.index, name, dealt.members, *own, dealt.per_text(training.astype("u1"))], names=names
                )

    return run


def _bucket_counts(group: pa.Table) -> pa.Table:
    """For one bucket: per piece the texts' sums of log counts, and the bucket's totals."""
    hashes = hb.from_bytes(hb.joined(group.column("hashes"), "u1")[0], _HASH_BYTES)
    text, sizes = hb.joined(group.column("texts"), "<u2")
    training, per_piece = hb.joined(group.column("training"), "u1")
    first = np.cumsum(per_piece) - per_piece
    text = text + np.repeat(first, sizes)
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    count = np.add.reduceat(training[text[order]].astype(np.int64), np.flatnonzero(new))
    ending = (hashes[order][new] & np.uint64(ENDINGS - 1)).astype(np.int64)
    own = np.empty(len(order), dtype=np.int64)
    own[order] = count[np.cumsum(new) - 1]
    logs = np.bincount(text, np.log10(own + PRIOR), len(training))
    known = np.bincount(text[own > 0], minlength=len(training))
    total = np.bincount(text, minlength=len(training))
    bounds = np.append(first, len(training))
    sums = [hb.binary_array(x.view(np.uint8), bounds * w) for x, w in ((logs, 8), (known.astype("<u4"), 4), (total.astype("<u4"), 4))]
    seen = count > 0
    totals = [np.bincount(ending[seen], w, ENDINGS) for w in (count[seen], None)]
    rows = group.num_rows
    once = pa.array([np.concatenate(totals).astype("<f8").tobytes()] + [None] * (rows - 1), pa.binary())
    columns = [*(group.column(c) for c in ("piece", "members", "ids", "tags")), *sums, once]
    return pa.table(columns, names=["piece", "members", "ids", "tags", "logs", "known", "total", "endings"])


def _text_sums(group: pa.Table) -> pa.Table:
    """One row per text of a piece, with the sums of all buckets added."""
    first = [next(x for x in group.column(c) if x.is_valid) for c in ("ids", "tags")]
    ids, tags = (np.frombuffer(x.as_buffer(), dtype=t) for x, t in zip(first, ("<i8", "<u4"), strict=True))
    members = hb.joined(group.column("members"), "<u2")[0]
    sums = [np.bincount(members, hb.joined(group.column(c), t)[0], len(ids)) for c, t in (("logs", "<f8"), ("known", "<u4"), ("total", "<u4"))]
    return pa.table([ids, tags.astype(np.int64), *sums], names=["doc_id", "tag", "logs", "known", "total"])


# --- the Markov model -----------------------------------------------------------


def padded(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order of the texts by falling length, how many reach each position)."""
    order = np.argsort(-sizes, kind="stable")
    reach = np.searchsorted(-sizes[order], -np.arange(sizes.max() if len(sizes) else 0), side="left")
    return order, reach


class MarkovModel:
    """Start, move and symbol probabilities of the states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        """Counts of events; each row is scaled to probabilities."""
        self.start = (start + PRIOR) / (start + PRIOR).sum()
        self.move = (move + PRIOR) / (move + PRIOR).sum(axis=1, keepdims=True)
        self.emit = np.ascontiguousarray(((emit + PRIOR) / (emit + PRIOR).sum(axis=0)))

    def forward(self, symbols: np.ndarray, sizes: np.ndarray, keep_steps: bool = False):
        """log10 probability of each text; with ``keep_steps`` also the scaled states."""
        order, reach = padded(symbols, sizes)
        begins = (np.cumsum(sizes) - sizes)[order]
        logs, state, steps = np.zeros(len(sizes)), None, []
        for t, n in enumerate(reach):
            seen = self.emit[symbols[begins[:n] + t]]
            state = seen * (self.start if t == 0 else state[:n] @ self.move)
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:n] += np.log10(scale)
            if keep_steps:
                steps.append((state, scale, seen))
        back = np.empty(len(sizes))
        back[order] = logs
        return (back, steps, begins) if keep_steps else back

    def expected(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of starts, moves and emitted symbols (Baum-Welch)."""
        _, steps, begins = self.forward(symbols, sizes, keep_steps=True)
        weight = np.empty((len(symbols), len(self.start)))
        move = np.zeros_like(self.move)
        later = np.empty((0, len(self.start)))
        for t in range(len(steps) - 1, -1, -1):
            state, _, _ = steps[t]
            after = np.ones_like(state)
            if len(later):
                _, scale, seen = steps[t + 1]
                weighed = seen * later / scale[:, None]
                after[: len(later)] = weighed @ self.move.T
                move += self.move * (state[: len(later)].T @ weighed)
            weight[begins[: len(state)] + t] = state * after
            later = after
        emit = np.stack([np.bincount(symbols, weight[:, k], len(self.emit)) for k in range(len(self.start))], axis=1)
        return weight[begins].sum(axis=0), move, emit


def _sequences(batch: pa.RecordBatch, longest: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, sizes) of a batch, cut to sequences of at most ``longest`` tokens."""
    symbols, sizes = hb.joined(pa.chunked_array([batch.column("symbols")]), "<u2")
    if longest:
        parts = -(-sizes // longest)
        whole = np.full(parts.sum(), longest)
        whole[np.cumsum(parts) - 1] = sizes - (parts - 1) * longest
        sizes = whole
    return symbols, sizes


def _small(batches: Iterator[pa.RecordBatch], tokens: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about so many tokens."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum([len(x.as_buffer()) // 2 for x in batch.column("symbols")])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // tokens)) + 1), batch.num_rows]
            for low, high in zip(cuts, cuts[1:], strict=False):
                yield batch.slice(low, high - low)


def _expected_counts(model: MarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _small(batches):
            found = np.concatenate([x.ravel() for x in model.expected(*_sequences(batch, SEQUENCE))])
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["event", "count"])

    return run


def _as_model(counts: np.ndarray) -> MarkovModel:
    return MarkovModel(counts[:STATES], counts[STATES : STATES + STATES**2].reshape(STATES, STATES), counts[STATES + STATES**2 :].reshape(-1, STATES))


def train_states(symbols: DataFrame, n_symbols: int) -> MarkovModel:
    """Baum-Welch over all training texts, from states found on a sample."""
    training = symbols.where("training")
    texts = max(1, training.count())
    drawn = F.pmod(F.xxhash64("doc_id", "tag"), F.lit(1_000_003)) < SAMPLE_TEXTS / texts * 1_000_003
    sample = training.where(drawn).select("symbols").toArrow().combine_chunks().to_batches()
    random = np.random.default_rng(5)
    # States that rarely change, and each its own view of the symbols.
    model = MarkovModel(np.ones(STATES), np.eye(STATES) * 50 + 1, random.gamma(1.0, size=(n_symbols, STATES)) * 10)
    for _ in range(SAMPLE_STEPS if sample else 0):
        model = MarkovModel(*model.expected(*_sequences(sample[0], 128)))
    events = STATES + STATES**2 + n_symbols * STATES
    for _ in range(STEPS):
        sums = training.select("symbols").mapInArrow(_expected_counts(model), "event bigint, count double")
        found = sums.groupBy("event").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros(events)
        counts[found.column("event").to_numpy()] = found.column("count").to_numpy()
        model = _as_model(counts)
    return model


def _score(model: MarkovModel, word_logs: np.ndarray, shared_logs: np.ndarray):
    """Forward scores, with what is known of each symbol without its words' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            symbols, sizes = _sequences(batch, None)
            text = np.repeat(np.arange(len(sizes)), sizes)
            rare = np.isfinite(shared_logs[symbols])
            columns = [
                sizes,
                np.bincount(text[rare], minlength=len(sizes)),
                np.bincount(text[~rare], word_logs[symbols[~rare]], len(sizes)),
                model.forward(symbols, sizes) - np.bincount(text[rare], shared_logs[symbols[rare]], len(sizes)),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tag"), batch.column("training"), *map(pa.array, columns)],
                names=["doc_id", "tag", "training", "n_tokens", "n_rare", "word_logs", "state_logs"],
            )

    return run


def _symbol_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for part in batch.column("symbols"):
            uses += np.bincount(np.frombuffer(part.as_buffer(), dtype="<u2"), minlength=len(uses))
    used = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["symbol", "uses"])


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """Per row, with ``training`` the SQL condition of the texts to learn from.

    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` tokens seen in training,
    ``train_tokens``, ``base_score`` of smoothed word counts alone, and ``score``,
    the model's log10 probability of the text.
    """
    keyed = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), F.expr(training).alias("training")
    ).withColumn("tag", F.crc32("text"))
    frequent = frequent_words(keyed.where("training"))
    symbols = keep(keyed.mapInArrow(_symbol_rows(frequent), "doc_id bigint, tag bigint, training boolean, symbols binary"))

    blocks = keyed.mapInArrow(
        _word_blocks(hb.bucket_count(keyed, BUCKET_BYTES), frequent),
        "bucket int, hashes binary, texts binary, piece bigint, members binary, ids binary, tags binary, training binary",
    )
    counted = keep(blocks.groupBy("bucket").applyInArrow(
        _bucket_counts, "piece bigint, members binary, ids binary, tags binary, logs binary, known binary, total binary, endings binary"
    ))
    sums = counted.groupBy("piece").applyInArrow(_text_sums, "doc_id bigint, tag bigint, logs double, known double, total double")
    sums = sums.groupBy("doc_id", "tag").agg(*(F.sum(c).alias(c) for c in ("logs", "known", "total")))

    # Tokens and distinct words of each shared symbol, and the tokens of the others.
    endings = counted.where("endings is not null").select("endings").mapInArrow(_ending_totals, "place int, total double")
    endings = endings.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    shared = np.zeros(2 * ENDINGS)
    shared[endings.column("place").to_numpy()] = endings.column("total").to_numpy()
    used = symbols.where("training").select("symbols").mapInArrow(_symbol_uses, "symbol bigint, uses bigint")
    used = used.groupBy("symbol").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(len(frequent) + ENDINGS + 1)
    uses[used.column("symbol").to_numpy()] = used.column("uses").to_numpy()
    own = np.ones(len(uses), dtype=bool)
    own[len(frequent) : len(frequent) + ENDINGS] = False
    train_tokens = int(uses.sum())
    distinct = int((uses[own] > 0).sum() + shared[ENDINGS:].sum())
    base = float(np.log10(train_tokens + PRIOR * (distinct + 1)))

    word_logs = np.where(own, np.log10(uses + PRIOR), 0)
    shared_logs = np.full(len(uses), np.inf)
    shared_logs[~own] = np.log10(shared[:ENDINGS] + PRIOR * (shared[ENDINGS:] + 1))
    model = train_states(symbols, len(uses))
    scored = symbols.mapInArrow(
        _score(model, word_logs, shared_logs),
        "doc_id bigint, tag bigint, training boolean, n_tokens bigint, n_rare bigint, word_logs double, state_logs double",
    )
    # Equal rows with one id were summed together; each gets its own share.
    part = F.when(F.col("n_rare") > 0, F.col("n_rare") / F.col("total")).otherwise(0.0)
    rare_logs, rare_known = (F.coalesce(F.col(c) * part, F.lit(0.0)) for c in ("logs", "known"))
    ended = F.lit(1 if uses[-1] > 0 else 0)
    return scored.withColumn("key", F.coalesce("doc_id", F.lit(-1))).join(
        sums.withColumnRenamed("doc_id", "key"), ["key", "tag"], "left"
    ).select(
        "doc_id", "training", "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") - 1 + ended + F.round(rare_known)).cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("word_logs") + rare_logs - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (F.col("state_logs") + rare_logs).alias("score"),
    )


def _ending_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2 * ENDINGS)
    for batch in batches:
        for part in batch.column("endings"):
            total += np.frombuffer(part.as_buffer(), dtype="<f8")
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["place", "total"])


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every document; a tenth is held out of learning."""
    docs = table(spark, tables_dir, "documents")
    scored = score_texts(docs, "coalesce(crc32(cast(doc_id as string)) % 10 <> 0, false)")
    return scored.select("doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
