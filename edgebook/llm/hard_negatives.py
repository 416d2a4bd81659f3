"""Hard negatives for contrastive training: other labels that score nearly as high as a positive.

Every vector is stored with a few one-bit codes. The first holds the signs of its
rotated coordinates, each next one those of what the codes before it leave over,
and beside each code stand its alignment with the vector and the length still left
over. An anchor's product with a code comes from population counts, so each code
narrows an interval that surely holds the true score (by Cauchy and Schwarz, what is
left over adds at most its length times the anchor's). Rows whose interval can't reach
the result go; the others are scored exactly, in integers. No result is missed.

Vectors count in whole steps of 1/256, up to 4096. Rows without a label, or whose
vector is missing, empty or holds a null or non-finite component, take no part. Only
vectors of one length have a score. Of rows that share an id, the one of the least
label and vector counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgebook.llm.storage import keep

STEPS = 256
LARGEST = 1 << 20
#: One-bit codes per vector, and bits of an anchor's coordinate when it meets them.
CODES = 5
ANCHOR_BITS = 8
#: Rows and anchors that meet in one task.
TILE_ROWS = 8192
TILE_ANCHORS = 8192

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95

_USABLE = """label is not null and size(embedding) > 0
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
_INDEXED = "vec_id bigint, label bigint, width int, steps array<int>, codes binary, lengths binary"


@cache
def rotation(width: int, number: int) -> np.ndarray:
    """The rotation of the code of this number, the same in every task."""
    return np.linalg.qr(np.random.default_rng(number).normal(size=(width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    whole = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), dtype=bool)
    whole[:, : bits.shape[1]] = bits
    return np.packbits(whole, axis=1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes as row x code x word, alignments and lengths left over as row x 2 x code)."""
    width, rest = vectors.shape[1], vectors.astype(np.float64)
    codes, lengths = [], np.empty((len(vectors), 2, CODES))
    for number in range(CODES):
        turn = rotation(width, number)
        signs = rest @ turn > 0
        direction = (2.0 * signs - 1) @ turn.T / math.sqrt(width)
        aligned = np.einsum("ij,ij->i", rest, direction)
        rest = rest - aligned[:, None] * direction
        codes.append(_packed(signs))
        lengths[:, 0, number], lengths[:, 1, number] = aligned, np.linalg.norm(rest, axis=1)
    return np.stack(codes, axis=1), lengths


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column("embedding").value_lengths().to_numpy()
        for width in np.unique(widths).tolist():
            own = batch.filter(pa.array(widths == width))
            vectors = own.column("embedding").flatten().to_numpy().astype(np.float64).reshape(-1, width)
            steps = np.clip(np.floor(STEPS * vectors), -LARGEST, LARGEST).astype(np.int32)
            codes, lengths = one_bit_codes(steps)
            starts = pa.array(np.arange(len(steps) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("vec_id"), own.column("label"), pa.array(np.full(len(steps), width, dtype=np.int32)),
                    pa.ListArray.from_arrays(starts, pa.array(steps.reshape(-1))),
                    pa.array([x.tobytes() for x in codes], pa.binary()), pa.array([x.tobytes() for x in lengths], pa.binary()),
                ],
                names=["vec_id", "label", "width", "steps", "codes", "lengths"],
            )


class Tile:
    """Some indexed rows, and which of them may belong to an anchor's result."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id").combine_chunks()
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        self.steps = rows.column("steps").chunk(0).flatten().to_numpy().reshape(-1, width) if len(rows) else np.empty((0, width), np.int32)
        codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint64).reshape(len(rows), CODES, -(-width // 64))
        self.codes = np.ascontiguousarray(codes.transpose(1, 2, 0))
        self.lengths = np.frombuffer(b"".join(rows.column("lengths").to_pylist())).reshape(len(rows), 2, CODES)
        self.width = width

    def scores(self, anchor: np.ndarray, rows: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
        """(rows, exact scores) of all rows that ``possible`` keeps by the bounds of their scores."""
        size = float(np.linalg.norm(anchor))
        middle, slack = np.zeros(len(rows)), 1e-9 * size * size + 1e-6
        for number in range(CODES):
            turned = anchor @ rotation(self.width, number)
            low, high = float(turned.min()), float(turned.max())
            step = (high - low) / ((1 << ANCHOR_BITS) - 1) or 1.0
            levels = np.rint((turned - low) / step).astype(np.int64)
            rounded = low + step * levels
            planes = _packed(levels >> np.arange(ANCHOR_BITS)[:, None] & 1 == 1)
            signs, levels_there = np.zeros((2, len(rows)), dtype=np.uint32)
            for place, words in enumerate(self.codes[number]):
                words = words if len(rows) == len(words) else words[rows]
                signs += np.bitwise_count(words)
                for bit in range(ANCHOR_BITS):
                    levels_there += np.left_shift(np.bitwise_count(words & planes[bit, place]), bit, dtype=np.uint32)
            positive = low * signs + step * levels_there
            product = (2 * positive - rounded.sum()) / math.sqrt(self.width)
            aligned, rest = self.lengths[rows, 0, number], self.lengths[rows, 1, number]
            middle += aligned * product
            slack = slack + np.abs(aligned) * float(np.linalg.norm(turned - rounded))
            reach = slack + rest * size * (1 + 1e-9)
            kept = possible(middle - reach, middle + reach)
            rows, middle, slack = rows[kept], middle[kept], slack[kept]
        return rows, self.steps[rows].astype(np.int64) @ anchor


def _among_highest(count: int) -> Callable:
    """Rows that may be among the ``count`` highest."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), dtype=bool)

    return possible


def _inside(windows: np.ndarray, count: int) -> Callable:
    """Rows that may be among the ``count`` highest within any (lowest, highest) window."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(low), dtype=bool)
        for least, most in windows:
            sure = low[(low >= least) & (high <= most)]
            floor = max(least, np.partition(sure, -count)[-count]) if len(sure) >= count else least
            kept |= (high >= floor) & (low <= most)
        return kept

    return possible


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores; of equal ones the first."""
    return np.argsort(-scores, kind="stable")[:count]


def _meetings(key: tuple, group: pa.Table) -> tuple[Tile, list[dict]]:
    is_anchor = group.column("anchor")
    anchors = group.filter(is_anchor).select(["vec_id", "label", "steps", "positives"]).to_pylist()
    return Tile(group.filter(pa.compute.invert(is_anchor)), key[0].as_py()), anchors


def _tile_positives(key: tuple, group: pa.Table) -> pa.Table:
    """Per anchor: the best other rows of its label within the tile."""
    tile, anchors = _meetings(key, group)
    found = []
    for anchor in anchors:
        rows = np.flatnonzero(tile.ids != anchor["vec_id"])
        rows, scores = tile.scores(np.array(anchor["steps"], dtype=np.int64), rows, _among_highest(POSITIVES))
        found += [(anchor["vec_id"], int(tile.ids[rows[i]]), int(scores[i])) for i in _first(scores, POSITIVES)]
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _tile_negatives(key: tuple, group: pa.Table) -> pa.Table:
    """Per anchor and positive: the best rows of other labels within the tile and the allowed scores."""
    tile, anchors = _meetings(key, group)
    found = []
    for anchor in anchors:
        positives = np.array([p["positive_score"] for p in anchor["positives"]], dtype=np.int64)
        windows = np.stack([-(-positives * LOWEST // 100), positives * HIGHEST // 100], axis=1)
        rows = np.flatnonzero(tile.labels != anchor["label"])
        rows, scores = tile.scores(np.array(anchor["steps"], dtype=np.int64), rows, _inside(windows, NEGATIVES))
        for positive, (least, most) in zip(anchor["positives"], windows, strict=True):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_first(scores[inside], NEGATIVES)]:
                found.append((anchor["vec_id"], positive["positive_id"], int(tile.ids[rows[i]]), positive["positive_score"], int(scores[i])))
    return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _meet(rows: DataFrame, anchors: DataFrame, tiles: int, blocks: int, keys: list[str]):
    """All rows beside all anchors, in tiles of bounded size: groups to apply a function to."""
    def copies(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return frame.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    both = copies(rows.withColumn("anchor", F.lit(False)), "tile", tiles, "block", blocks).unionByName(
        copies(anchors.drop("codes", "lengths").withColumn("anchor", F.lit(True)), "block", blocks, "tile", tiles),
        allowMissingColumns=True,
    )
    return both.groupBy(*keys, "tile", "block")


def mine_negatives(vectors: DataFrame, is_anchor: str) -> DataFrame:
    """Per anchor (rows where ``is_anchor`` holds) and positive: the ranked hard negatives.

    An anchor's positives are the highest-scoring other rows of its label. Equal
    scores are ordered by id.
    """
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding").where(_USABLE)
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    indexed = keep(single.mapInArrow(_index, _INDEXED))
    anchors = indexed.where(is_anchor)
    tiles = max(1, math.ceil(indexed.count() / TILE_ROWS))
    blocks = max(1, math.ceil(anchors.count() / TILE_ANCHORS))

    no_positives = F.lit(None).cast("array<struct<positive_id: bigint, positive_score: bigint>>")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        _meet(indexed, anchors.withColumn("positives", no_positives), tiles, blocks, ["width", "label"])
        .applyInArrow(_tile_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _meet(indexed, anchors.join(positives, "vec_id"), tiles, blocks, ["width"])
        .applyInArrow(_tile_negatives, "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
        .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= NEGATIVES)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
