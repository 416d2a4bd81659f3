"""Near-duplicate embeddings, found through binary codes and checked exactly.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates (against their medians, so that codes are balanced) keep its angles.
The codes of several rotations are cut into bytes, and each byte indexes
one Hamming table: vectors that share a byte at the same place are compared by
the cosine of their original coordinates in double precision.

Only vectors with equal labels and lengths are compared, and equal ones first
collapse to one. Vectors that are null or zero, hold a null or non-finite
component, or have no label link with nothing. Two vectors at the least
similarity share none of the tables with a chance of about 1 in 1000.

The rotations are learnt from at most about ``SAMPLE_VECTORS`` vectors per length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm.components import connected_components
from edgebook.llm.storage import keep, table, with_fields

SIMILAR = 0.93
#: Least number of Hamming tables; each rotation gives one per eight coordinates.
TABLES = 16
SAMPLE_VECTORS = 10_000
#: Vectors of one tile of a table's bucket.
TILE_ROWS = 2048

_USABLE = """label is not null and embedding is not null and size(embedding) > 0
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
    and exists(embedding, x -> x <> 0)"""


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """(rotation, thresholds) that fit the vectors' signs to their coordinates."""
    width = vectors.shape[1]
    principal = np.linalg.svd(vectors.T @ vectors)[0]
    projected = vectors @ principal
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ turn))
        turn = left @ right
    return principal @ turn, np.median(vectors @ principal @ turn, axis=0)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision and safe from overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def learn_codes(vectors: DataFrame) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """The rotations for each vector length."""
    lengths = {r["width"]: r["count"] for r in vectors.groupBy(F.size("embedding").alias("width")).count().collect()}
    learnt = {}
    for width, count in lengths.items():
        own = vectors.where(F.size("embedding") == width)
        drawn = F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < SAMPLE_VECTORS / count * 1_000_003
        rows = own.where(drawn).select("embedding").toArrow().column("embedding").combine_chunks()
        sample = unit(_matrix(rows, width)) if len(rows) else np.eye(width)
        learnt[width] = [learn_rotation(sample, seed) for seed in range(-(-TABLES // -(-width // 8)))]
    return learnt


def _codes(learnt: dict[int, list[tuple[np.ndarray, np.ndarray]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty(batch.num_rows, dtype=object)
            widths = batch.column("embedding").value_lengths().to_numpy()
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                own = unit(_matrix(batch.column("embedding").take(pa.array(rows)), width))
                bits = np.hstack([np.packbits(own @ turn > middle, axis=1) for turn, middle in learnt[width]])
                codes[rows] = [x.tobytes() for x in bits]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], names=[*batch.schema.names, "code"])

    return run


def _bucket_links(key: tuple, group: pa.Table) -> pa.Table:
    """Per vector of a bucket: its links first seen in this table, and its group."""
    place, low, high = (x.as_py() for x in key[2:])
    group = group.combine_chunks()
    rows = group.num_rows
    vectors = unit(_matrix(group.column("embedding").chunk(0), len(group.column("embedding")[0])))
    codes = np.array([np.frombuffer(x.as_buffer(), np.uint8) for x in group.column("code")])
    copies, tile = group.column("copies").to_numpy(), group.column("tile").to_numpy()
    links, label = np.zeros(rows, dtype=np.int64), np.arange(rows)
    pairs = []
    for start in range(0, rows, 512):
        one, two = np.nonzero(vectors[start : start + 512] @ vectors.T >= SIMILAR)
        one += start
        fresh = (one != two) & ((codes[one] == codes[two]).argmax(axis=1) == place)
        # Between two tiles, pairs inside one of them belong to another task.
        fresh &= (low == high) | (tile[one] != tile[two])
        pairs.append((one[fresh], two[fresh]))
    one, two = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    np.add.at(links, one, copies[two])
    while len(one):
        lowest = label.copy()
        np.minimum.at(lowest, one, label[two])
        lowest = lowest[lowest]
        if (lowest == label).all():
            break
        label = lowest
    node = group.column("node").to_numpy()
    found = links > 0
    return pa.table([node[found], node[label[found]], links[found]], names=["node", "near", "links"])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the rows that bear it.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    usable = F.expr(_USABLE)
    keyed = vectors.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    classes = keep(
        keyed.where("node is not null").groupBy("node", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    coded = classes.mapInArrow(_codes(learn_codes(classes)), with_fields(classes, "code binary"))
    indexed = keep(coded.select(
        "label", "node", "copies", "embedding", "code", F.size("embedding").alias("width"),
        F.posexplode(F.expr("transform(sequence(1, length(code)), i -> substring(code, i, 1))")).alias("place", "value"),
    ))
    bucket = ["label", "width", "place", "value"]
    tiles = indexed.groupBy(*bucket).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    dealt = indexed.join(tiles, bucket).withColumn("tile", F.expr("cast(pmod(node, tiles) as int)"))
    paired = dealt.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        F.xxhash64(*bucket).alias("bucket"), "width", "place", F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "embedding", "code",
    )
    found = keep(
        paired.groupBy("bucket", "width", "place", "low", "high")
        .applyInArrow(_bucket_links, "node bigint, near bigint, links bigint")
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (
        classes.select("node", "vec_id", "copies").join(degrees, "node", "left")
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    placed = placed.join(smallest, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        keyed.select("vec_id", "node").join(placed, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all landed embeddings."""
    return link_vectors(table(spark, tables_dir, "embeddings"))
