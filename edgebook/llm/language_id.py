"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One logistic classifier per bit reads
the hashed byte trigrams of a text, and the text gets the language whose
codeword fits the classifiers best, each bit weighted by its loss. A text that
fits two codewords about equally is flagged as ambiguous.

Classifiers are fitted on at most about ``SAMPLE_TEXTS`` whole texts, spread
evenly over the languages. A text that is missing or has no letter is ``und``
with score 0, as is every text when there is nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm import textwords as tw
from edgebook.llm.storage import in_fold, table, with_fields

UNKNOWN = "und"
SAMPLE_TEXTS = 3000
FEATURES = 4096
#: Below this share of the two best codewords' fit, a text is ambiguous.
CLEAR = 0.6
#: Texts whose features are held at once.
ROWS = 256
_LETTER = re.compile(r"[^\W\d_]")
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """Square roots of each hashed trigram's share of a text, one row per text."""
    data, starts = tw.text_bytes(texts)
    counts = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for low in range(0, len(data), tw.SLICE_BYTES):
        codes = _FOLDED[data[low : low + tw.SLICE_BYTES + 2]]
        if len(codes) < 3:
            break
        hashed = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        first, last = np.searchsorted(starts, [low, low + len(hashed)], side="right") - 1
        last = min(last, len(texts) - 1)
        for row in range(first, last + 1):
            inside = hashed[max(0, starts[row] - low) : max(0, starts[row + 1] - 2 - low)]
            counts[row] += np.bincount(inside, minlength=FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language, every column splitting the languages.

    Up to five languages get every possible split; more get the random code
    with the largest distance between its nearest rows.
    """
    if languages <= 5:
        splits = range(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 if languages > 1 and s >> i & 1 else -1 for s in splits] for i in range(languages)])
    random = np.random.default_rng(17)
    bits = 4 * int(np.ceil(np.log2(languages))) + 8
    codes = (random.choice([-1, 1], size=(languages, bits)) for _ in range(100))
    return max(codes, key=lambda c: (bits - c @ c.T + 2 * bits * np.eye(languages)).min())


def fit_bits(shares: np.ndarray, targets: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights (with a last row of offsets) of one logistic classifier per bit."""
    rows = np.hstack([shares, np.ones((len(shares), 1), dtype=np.float32)])
    weights = np.zeros((rows.shape[1], targets.shape[1]), dtype=np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = targets / (1 + np.exp(np.clip(targets * (rows @ weights), -30, 30)))
        speed = 0.9 * speed + rows.T @ error.astype(np.float32) / len(rows)
        weights += 4 * speed
    return weights


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in tw.pieces(batches):
        for low in range(0, piece.num_rows, ROWS):
            part = piece.slice(low, ROWS)
            shares = trigram_shares(part.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([x.tobytes() for x in shares], pa.binary())], names=["lang", "shares"])


class LanguageModel:
    """Languages, their codewords and the weights of the bits."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights
        self.codes = codewords(len(languages))

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: index of the nearest codeword, its score, and ambiguity."""
        margins = shares @ self.weights[:-1] + self.weights[-1]
        losses = np.logaddexp(0, -self.codes[None] * margins[:, None]).sum(axis=2)
        fit = np.exp(losses.min(axis=1, keepdims=True) - losses)
        best = np.sort(fit, axis=1)[:, -2:]
        return fit.argmax(axis=1), 1 / fit.sum(axis=1), best[:, -1] < CLEAR * best.sum(axis=1)


def train(labelled: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``lang`` from the texts of ``labelled``."""
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    # An even share of the sample for each language, drawn by the text's hash.
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_TEXTS / len(sizes) / n)))
    drawn = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    sample = labelled.where(drawn).select("lang", "text").mapInArrow(_sample_rows, "lang string, shares binary").toArrow()
    languages = sorted(sizes)
    shares = np.array([np.frombuffer(x.as_buffer(), dtype=np.float16) for x in sample.column("shares")], dtype=np.float32)
    owner = np.array([languages.index(x) for x in sample.column("lang").to_pylist()], dtype=np.int64)
    targets = codewords(len(languages))[owner].astype(np.float32)
    return LanguageModel(languages, fit_bits(shares.reshape(-1, FEATURES), targets.reshape(len(owner), -1)))


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in tw.pieces(batches):
            for low in range(0, piece.num_rows, ROWS):
                part = piece.slice(low, ROWS)
                readable = np.array([bool(x and _LETTER.search(x)) for x in part.column("text").to_pylist()])
                names, scores, unclear = np.full(len(readable), UNKNOWN, dtype=object), np.zeros(len(readable)), ~readable
                if model:
                    best, score, close = model.decode(trigram_shares(part.column("text")))
                    names = np.where(readable, np.array(model.languages, dtype=object)[best], UNKNOWN)
                    scores, unclear = np.where(readable, score, 0.0), unclear | close
                columns = {n: part.column(n) for n in part.schema.names}
                columns |= {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()), "ambiguous": pa.array(unclear), "readable": pa.array(readable)}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (with ``text``) plus ``lang_pred``, ``score``, ``ambiguous`` and ``readable``.

    A text is readable if it has a letter, whether or not there is a model.
    """
    return docs.mapInArrow(_predict(model), with_fields(docs, "lang_pred string, score double, ambiguous boolean, readable boolean"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out of learning."""
    docs = table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs.where(~in_fold(4, 2))))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")
