"""Toxicity scores from a sparse logistic model over hashed word n-grams.

A text's features are its distinct words, the starts of these (so that inflected
and compounded forms share a weight), word pairs, and pairs with one word between
them, hashed to ``FEATURES`` places. Weights are learnt with the
FTRL-proximal method: every place has its own learning rate, and an L1 penalty
keeps most weights at zero, so the model that tasks receive is small.

Learning uses at most about ``SAMPLE_TEXTS`` labelled texts, and the features
that at least ``LEAST_TEXTS`` of them have. The texts are dealt to ``SHARDS``
tasks, whose changes to the state are averaged after each of ``ROUNDS`` rounds.
Missing and empty texts have no features and get the model's base rate. Without
labels every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import textwords as tw
from edgebook.llm.storage import in_fold, keep, table

FEATURES = 1 << 20
#: Bytes of a word's starts.
STEMS = (5, 6, 7)
SAMPLE_TEXTS = 20_000
LEAST_TEXTS = 5
SHARDS, ROUNDS = 4, 10
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 6.0, 0.0


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(distinct feature places of each text, the text of each); place 0 is the offset.

    With ``wanted``, which says so for every place, only the wanted ones.
    """
    words, counts = tw.hash_words(texts, tw.ALPHANUMERIC_FOLDED)
    text = np.repeat(np.arange(len(counts)), counts)
    hashed, owner = [words], [text]
    for length in STEMS:
        hashed.append(tw.hash_words(texts, tw.ALPHANUMERIC_FOLDED, length)[0] + np.uint64(length))
        owner.append(text)
    for gap in (1, 2):
        pair = text[gap:] == text[:-gap]
        hashed.append(tw.mix(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(gap))[pair])
        owner.append(text[gap:][pair])
    places = (np.concatenate(hashed) >> np.uint64(44)).astype(np.int64) % (FEATURES - 1) + 1
    places = np.concatenate([places, np.zeros(len(counts), dtype=np.int64)])
    owner = np.concatenate([*owner, np.arange(len(counts))])
    if wanted is not None:
        among = wanted[places]
        places, owner = places[among], owner[among]
    # np.unique would hash the values before it sorts them, which takes far longer than sorting them all.
    both = owner * FEATURES + places
    both.sort()
    both = both[np.diff(both, prepend=-1) > 0]
    return both % FEATURES, both // FEATURES


def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that a state of sums ``z`` and squared gradients ``n`` stands for."""
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)


def learn(z: np.ndarray, n: np.ndarray, places: np.ndarray, toxic: int) -> None:
    """One step on one text."""
    own_z, own_n = z[places], n[places]
    weights = weights_of(own_z, own_n)
    slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - toxic
    after = own_n + slope * slope
    z[places] = own_z + slope - (np.sqrt(after) - np.sqrt(own_n)) / ALPHA * weights
    n[places] = after


def pack_places(places: np.ndarray) -> bytes:
    """Ascending places as compressed gaps, about a third of their size as integers."""
    gaps = np.diff(places, prepend=0).astype("<u4")
    # All low bytes come first, then all middle ones, which are mostly alike.
    return zlib.compress(gaps.view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes(), 1)


def unpack_places(packed: bytes) -> np.ndarray:
    """The places that :func:`pack_places` got."""
    low, middle, high = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(3, -1).astype(np.int64)
    return np.cumsum(low | middle << 8 | high << 16)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in tw.pieces(batches):
        places, owner = text_features(piece.column("text"))
        ends = np.searchsorted(owner, np.arange(1, piece.num_rows))
        lists = pa.array([pack_places(own) for own in np.split(places, ends)], pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column("toxic"), lists], names=["toxic", "places"])


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each place occurs."""
    uses = np.zeros(FEATURES, dtype="<i4")
    for batch in batches:
        for packed in batch.column("places"):
            uses[unpack_places(packed.as_buffer())] += 1
    yield pa.RecordBatch.from_arrays([pa.array([uses.tobytes()], pa.binary())], names=["uses"])


def _learn_shard(state: Broadcast):
    """One pass of a task over its texts; gives the changed slots as bits, and their changes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, z, n = state.value
        own_z, own_n = z.astype(np.float64), n.astype(np.float64)
        slot_of = np.full(FEATURES, -1)
        slot_of[common] = np.arange(len(common))
        for batch in batches:
            for packed, toxic in zip(batch.column("places"), batch.column("toxic").to_pylist(), strict=True):
                slots = slot_of[unpack_places(packed.as_buffer())]
                learn(own_z, own_n, slots[slots >= 0], toxic)
        used = own_n != n
        changes = [np.packbits(used), (own_z - z)[used].astype("<f4"), (own_n - n)[used].astype("<f4")]
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in changes], names=["used", "z", "n"])

    return run


def train(labelled: DataFrame) -> np.ndarray:
    """Weights of all places, from ``text`` and ``toxic``."""
    rows = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(_feature_rows, "toxic int, places binary")
    # Dealt once and written, so that no round moves texts again.
    shards = keep(rows.repartition(SHARDS))
    uses = np.zeros(FEATURES, dtype=np.int64)
    for counted in shards.mapInArrow(_count_uses, "uses binary").toArrow().column("uses"):
        uses += np.frombuffer(counted.as_buffer(), dtype="<i4")
    enough = uses >= LEAST_TEXTS
    enough[0] = uses[0] > 0
    common = np.flatnonzero(enough)
    weights = np.zeros(FEATURES)
    if not len(common):
        return weights
    z, n = np.zeros(len(common)), np.zeros(len(common))
    for _ in range(ROUNDS):
        # Dropped after its round, so that only one state takes up memory and disk.
        state = labelled.sparkSession.sparkContext.broadcast((common.astype(np.int32), z.astype(np.float32), n.astype(np.float32)))
        changes = shards.mapInArrow(_learn_shard(state), "used binary, z binary, n binary").toArrow()
        state.destroy()
        seen, more_z, more_n = np.zeros(len(common), dtype=np.int32), np.zeros(len(common)), np.zeros(len(common))
        for used, own_z, own_n in zip(*changes.columns, strict=True):
            slots = np.flatnonzero(np.unpackbits(np.frombuffer(used.as_buffer(), np.uint8), count=len(common)))
            seen[slots] += 1
            more_z[slots] += np.frombuffer(own_z.as_buffer(), "<f4")
            more_n[slots] += np.frombuffer(own_n.as_buffer(), "<f4")
        z += more_z / np.maximum(seen, 1)
        n += more_n / np.maximum(seen, 1)
    weights[common] = weights_of(z, n)
    return weights


def _score(places: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, dtype=np.float64)
        table[places] = weights
        # The other weights are zero and add nothing to a text's total.
        weighty = table != 0
        for piece in tw.pieces(batches):
            found, owner = text_features(piece.column("text"), weighty)
            total = np.bincount(owner, table[found], minlength=piece.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row; only weights other than zero are shipped."""
    used = np.flatnonzero(weights)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_score(used, weights[used]), "doc_id bigint, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their ``toxic`` label, at most about ``SAMPLE_TEXTS`` of them."""
    labels = labels.where("toxic is not null").where(~in_fold(5, 0)).select("doc_id", "toxic")
    share = min(1.0, SAMPLE_TEXTS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["doc_id"])
    # The sample is bounded by its size above, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth is held out of learning."""
    docs = table(spark, tables_dir, "documents")
    weights = train(labelled_sample(docs, table(spark, tables_dir, "labels")))
    return score_texts(docs, weights).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
