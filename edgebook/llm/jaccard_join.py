"""Documents whose sets of word shingles are alike, joined exactly.

A document's set holds its distinct runs of ``SHINGLE`` words, A-Z lower-cased;
a shorter text gives one run of all its words, a missing or blank text none.
Two documents link when 100 * intersection >= 80 * union, and linked documents
form groups.

Steps, all exact:

1. Equal sets collapse to one. One shuffle of packed hashes tells how many
   shingles of each set occur in another set; a set with fewer than 80 % such
   shingles can't link and drops out.
2. The others form candidate regions: two sets that link share a shingle among
   the rarest 20 % of both, so regions are cut along these.
3. In a region, pivots are chosen and every set belongs to the Voronoi cell of
   its nearest one. As 1 - similarity is a metric, a set can only link into
   cells whose pivot is at most 2 * 0.2 farther than its own; it is copied to
   these, and cells are joined in the same way until they are small. A region
   too large for a task is dealt in tiles, and each pair of tiles is one task.

Rows without an id get their set size and link with nothing. Rows that share an
id are judged by their own text.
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
from edgebook.llm.components import connected_components
from edgebook.llm.storage import keep, table

SHINGLE = 5
#: Least similarity in percent, and the distance that it allows.
SIMILAR = 80
REACH = 1 - SIMILAR / 100
#: Shingles of one tile of a region.
TILE_SHINGLES = 200_000
PIVOTS = 8
SMALL_CELL = 64

#: With the bucket these tell about 15 of 16 shingles apart; a mix-up counts a
#: shingle as seen, so it only lets a set through to the exact comparison.
_HASH_BYTES = 3
#: In place of a set's fingerprint: a shingle that several sets of a piece hold.
_SEVERAL = np.iinfo(np.int64).min
_BLOCKS = "bucket int, hashes binary, texts binary, piece bigint, ids binary, prints binary, sizes binary, seen binary"
_NAMES = ["bucket", "hashes", "texts", "piece", "ids", "prints", "sizes", "seen"]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(shingles sorted within each text, their text, set sizes, set fingerprints)."""
    words, counts = tw.hash_words(texts, tw.SPACED_FOLDED)
    hashes, text = tw.hash_sequences(words, counts, SHINGLE, short_texts=True)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    sizes = np.bincount(text, minlength=len(texts))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(tw.mix(hashes + np.uint64(SHINGLE)))])
    ends = np.cumsum(sizes)
    prints = tw.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
    return hashes, text, sizes, prints.view(np.int64)


def _shingle_blocks(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, piece in enumerate(tw.pieces(batches)):
            hashes, text, sizes, prints = shingle_sets(piece.column("text"))
            ids = piece.column("doc_id").to_numpy()
            # Named by place, not by content: the same rows may come in several pieces.
            name = task << 32 | number
            # One of equal sets speaks for all of them.
            speaks = np.zeros(len(ids), dtype=bool)
            speaks[np.unique(prints, return_index=True)[1]] = True
            told = speaks[text]
            hashes, text = hashes[told], text[told]
            order = np.argsort(hashes, kind="stable")
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = hashes[1:] != hashes[:-1]
            alone = new & np.append(new[1:], True)
            seen = np.bincount(text[~alone], minlength=len(ids))
            owner = np.where(alone, text, len(ids))[new]
            back = np.argsort(owner, kind="stable")
            dealt = hb.split_by_bucket(hashes[new][back], owner[back], buckets, _HASH_BYTES)
            rows, nothing = len(dealt.used), pa.nulls(len(dealt.used), pa.binary())
            if rows:
                tellers = dealt.per_text(np.append(prints, _SEVERAL).astype("<i8"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(dealt.used, pa.int32()), dealt.hashes, dealt.index, pa.array([name] * rows, pa.int64()), dealt.members, tellers, nothing, nothing], names=_NAMES
                )
            own = [ids.astype("<i8"), prints.astype("<i8"), sizes.astype("<u4"), np.where(speaks, seen, 0).astype("<u4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task + number) % buckets], pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([name], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in own)],
                names=_NAMES,
            )

    return run


def _count_seen(group: pa.Table) -> pa.Table:
    """For one bucket and each piece: how many shingles of each set occur elsewhere.

    ``ids`` holds the numbers of these sets in their piece, where ``sizes`` is missing.
    """
    columns = ["piece", "ids", "prints", "sizes", "seen"]
    out = [group.filter(group.column("sizes").is_valid()).select(columns)]
    blocks = group.filter(group.column("hashes").is_valid())
    if blocks.num_rows:
        raw, _ = hb.joined(blocks.column("hashes"), "u1")
        hashes = hb.from_bytes(raw, _HASH_BYTES)
        text, sizes = hb.joined(blocks.column("texts"), "<u2")
        prints, per_block = hb.joined(blocks.column("prints"), "<i8")
        first = np.cumsum(per_block) - per_block
        at = text + np.repeat(first, sizes)
        several = prints[at] == _SEVERAL
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        owner = prints[at[order]]
        repeated = np.logical_or.reduceat(several[order], starts) | (np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts))
        repeated = np.repeat(repeated, np.diff(np.append(starts, len(order)))) & ~several[order]
        seen = np.bincount(at[order][repeated], minlength=len(prints)).astype("<u4")
        nothing = pa.nulls(blocks.num_rows, pa.binary())
        counts = hb.binary_array(seen.view(np.uint8), np.append(first, len(prints)) * 4)
        out.append(pa.table([blocks.column("piece"), blocks.column("ids"), nothing, nothing, counts], names=columns))
    return pa.concat_tables(out)


def _piece_rows(group: pa.Table) -> pa.Table:
    """One row per text of a piece, with the counts of all buckets added."""
    own = group.filter(group.column("sizes").is_valid())
    ids, prints, sizes = (hb.joined(own.column(c), t)[0] for c, t in (("ids", "<i8"), ("prints", "<i8"), ("sizes", "<u4")))
    seen = hb.joined(own.column("seen"), "<u4")[0].astype(np.int64)
    told = group.filter(group.column("sizes").is_null())
    # The number after the last set stands for shingles of several sets.
    seen += np.bincount(hb.joined(told.column("ids"), "<u2")[0], hb.joined(told.column("seen"), "<u4")[0], len(ids) + 1)[:-1].astype(np.int64)
    return pa.table([ids, prints, sizes.astype(np.int64), seen], names=["doc_id", "print", "n_shingles", "n_seen"])


def set_sizes(docs: DataFrame) -> DataFrame:
    """Per row with an id: its set's fingerprint and size, and how much of it recurs."""
    keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    blocks = keyed.mapInArrow(_shingle_blocks(hb.bucket_count(keyed)), _BLOCKS)
    counted = blocks.groupBy("bucket").applyInArrow(_count_seen, "piece bigint, ids binary, prints binary, sizes binary, seen binary")
    return counted.groupBy("piece").applyInArrow(_piece_rows, "doc_id bigint, print bigint, n_shingles bigint, n_seen bigint")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in tw.pieces(batches):
        hashes, _, sizes, prints = shingle_sets(piece.column("text"))
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64)))
        rows = pa.RecordBatch.from_arrays([pa.array(prints), pa.array(sizes, pa.int64()), sets], names=["print", "n", "shingles"])
        yield rows.filter(pa.array(prints == piece.column("print").to_numpy()))


def candidate_regions(sets: DataFrame) -> DataFrame:
    """(print, region): sets that may link share a region."""
    members = sets.select("print", F.explode("shingles").alias("shingle"))
    common = members.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = (
        members.join(common, "shingle")
        .groupBy("print")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("used"))
        .join(sets.select("print", "n"), "print")
        # Shingles of no other set are the rarest and fill the first places.
        .withColumn("places", F.expr(f"n - cast(ceil(n * {SIMILAR} / 100) as bigint) + 1 - (n - size(used))").cast("int"))
        .where("places > 0")
        .select("print", F.explode(F.slice("used", 1, F.col("places"))).alias("key"))
        .select("print", F.col("key.shingle").alias("shingle"))
    )
    ranked = keep(ranked)
    first = ranked.groupBy("shingle").agg(F.min("print").alias("a"))
    links = ranked.join(first, "shingle").select("a", F.col("print").alias("b"))
    return connected_components(links).select(F.col("node").alias("print"), F.col("component").alias("region"))


class _Region:
    """The sets of one task, with exact similarities and the groups found so far."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        self.codes = np.unique(shingles, return_inverse=True)[1]
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.marked = np.zeros(len(shingles) + 1, dtype=bool)
        self.group = np.arange(len(sizes))
        self.links: list[tuple[int, int]] = []

    def distances(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Distance of each of ``others`` from ``pivot``; those in reach are linked."""
        own = self.codes[self.starts[pivot] : self.starts[pivot] + self.sizes[pivot]]
        self.marked[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[others] - (ends - sizes), sizes)
        shared = np.add.reduceat(self.marked[self.codes[at]].astype(np.int64), ends - sizes)
        self.marked[own] = False
        union = sizes + self.sizes[pivot] - shared
        for other in others[100 * shared >= SIMILAR * union]:
            if self.group[other] != self.group[pivot]:
                self.links.append((pivot, int(other)))
                self.group[self.group == self.group[other]] = self.group[pivot]
        return 1 - shared / union

    def join(self, members: np.ndarray) -> None:
        """Find links until the groups among ``members`` are complete."""
        if len(members) < 2 or (self.group[members] == self.group[members[0]]).all():
            return
        if len(members) <= SMALL_CELL:
            return self.compare(members, np.zeros((len(members), 0)))
        # Each next pivot is the set farthest from the pivots so far.
        away = np.empty((len(members), PIVOTS))
        pivot = int(np.argmax(self.sizes[members]))
        for k in range(PIVOTS):
            away[:, k] = self.distances(int(members[pivot]), members)
            pivot = int(np.argmax(away[:, : k + 1].min(axis=1)))
        nearest = away.min(axis=1)
        cells = [np.flatnonzero(away[:, k] <= nearest + 2 * REACH + 1e-9) for k in range(PIVOTS) if (away.argmin(axis=1) == k).any()]
        if max(map(len, cells)) > 0.7 * len(members):
            return self.compare(members, away)
        for cell in cells:
            self.join(members[cell])

    def compare(self, members: np.ndarray, away: np.ndarray) -> None:
        """Each set against those later ones that distances to pivots leave open."""
        sizes = self.sizes[members]
        for i, one in enumerate(members[:-1]):
            rest = slice(i + 1, None)
            may = self.group[members[rest]] != self.group[one]
            may &= 100 * np.minimum(sizes[rest], sizes[i]) >= SIMILAR * np.maximum(sizes[rest], sizes[i])
            may &= (np.abs(away[rest] - away[i]) <= REACH + 1e-9).all(axis=1)
            if may.any():
                self.distances(int(one), members[rest][may])


def _region_links(group: pa.Table) -> pa.Table:
    """Links (a, b) that connect the same sets as all links of the region do."""
    group = group.sort_by([("n", "descending"), ("print", "ascending")])
    sets = group.column("shingles").combine_chunks()
    region = _Region(sets.flatten().to_numpy(), group.column("n").to_numpy())
    region.join(np.arange(group.num_rows))
    prints = group.column("print").to_numpy()
    a, b = (np.array([x[k] for x in region.links], dtype=np.int64) for k in (0, 1))
    return pa.table([prints[a], prints[b]], names=["a", "b"])


def similar_sets(sets: DataFrame) -> DataFrame:
    """(a, b): links that connect all sets of ``sets`` which similarity connects."""
    regions = keep(candidate_regions(sets).join(sets.select("print", "n"), "print"))
    tiles = regions.groupBy("region").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("tiles"))
    placed = regions.drop("n").join(tiles, "region")
    dealt = sets.join(placed, "print").withColumn("tile", F.expr("cast(pmod(xxhash64(print), tiles) as int)"))
    paired = dealt.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        "region", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "print", "n", "shingles"
    )
    return paired.groupBy("region", "low", "high").applyInArrow(_region_links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach, the own one included;
    null where the row has no id.
    """
    texts = keep(set_sizes(docs))
    distinct = texts.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"), F.max("n_seen").alias("n_seen"),
    )
    open_sets = distinct.where(f"100 * n_seen >= {SIMILAR} * n_shingles").select("doc_id", "print")
    sets = (
        docs.select(F.col("doc_id").cast("bigint"), "text").join(open_sets, "doc_id")
        .mapInArrow(_full_sets, "print bigint, n bigint, shingles array<bigint>")
    )
    sets = keep(sets.dropDuplicates(["print"]))
    groups = connected_components(similar_sets(sets)).select(F.col("node").alias("print"), F.col("component").alias("group"))
    # Sets that stand for several rows or link: the others are their own component.
    grouped = distinct.join(groups, "print", "left").where("copies > 1 or group is not null")
    grouped = grouped.select("print", "doc_id", F.coalesce("group", "print").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    placed = grouped.join(smallest, "group").select("print", "component_id")
    with_id = texts.join(placed, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id")
    ).withColumn("component_id", F.coalesce("component_id", "doc_id"))
    without_id = docs.where("doc_id is null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _sizes_only, "doc_id bigint, n_shingles bigint, component_id bigint"
    )
    return with_id.unionByName(without_id)


def _sizes_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in tw.pieces(batches):
        sizes = shingle_sets(piece.column("text"))[2]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes, pa.int64()), piece.column("doc_id")], names=["doc_id", "n_shingles", "component_id"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
