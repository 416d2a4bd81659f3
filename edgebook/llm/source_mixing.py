"""Mixing sources to target sizes by repeating or leaving out whole documents.

Every source gets a share of the mix by weight, up to a greatest number of
repeats. Each of its documents should then occur target / size times, a fraction
as a rule. Dependent rounding makes these whole: two fractional documents are
paired, and words move at random from one to the other until one of them is
whole. Neither the expected copies of a document nor the words of the source
change. What stays fractional meets again on the next level of a reduction tree.
Only documents of about one size are paired there, and each size leaves a few to the
root. There the largest come first, and the smaller ones make up for what they take.

The mix depends on ids, sizes and sources alone, not on how rows are partitioned.
Repeated ids are rounded one by one. A null text has no words; documents without
words, or of a source without any, are not taken. A null source is a source, the last one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.llm.storage import keep, table
from edgebook.operators.ordered import running_totals

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus, and the most copies of a source.
MIX_SIZE = 1.5
MOST_COPIES = 2.0
#: Documents that meet in one node of the tree, and those that it leaves fractional.
NODE_ROWS = 4096
NODE_LEAVES = 32

_SCHEMA = (
    "doc_id bigint, source string, size bigint, source_size bigint, target double, copies bigint, left double, "
    "scale int, node bigint"
)
_WHOLE = 1e-9


def word_count(text: str):
    """Words of a text as a column: each becomes one letter, so nothing is split."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for every row of (source, source_size).

    What a source can't take goes to the others by weight, until none is above
    its limit; each round of that is one small aggregation.
    """
    place = F.struct(F.col("source").isNull(), "source")
    numbered = running_totals(sources, [place], {}, count_as="number")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int") + 1)
    weighed = keep(numbered.select("source", "source_size", weight.cast("double").alias("weight")))
    limit = F.col("source_size") * F.lit(MOST_COPIES)
    wanted = MIX_SIZE * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:
        full = limit <= F.col("weight") * rate
        taken, free = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (wanted - (taken or 0.0)) / free if free else rate
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    return weighed.select("source", "source_size", F.least(limit, F.col("weight") * rate).alias("target"))


def _pair_off(size: np.ndarray, left: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whole copies gained, fraction left) after pairing documents one after the other."""
    gained = np.zeros(len(size), dtype=np.int64)
    fractions, sizes, draws = left.tolist(), size.tolist(), chance.tolist()
    held = 0
    for new in range(1, len(fractions) + 1 - NODE_LEAVES):
        if fractions[held]:
            up = min(sizes[held] * (1 - fractions[held]), sizes[new] * fractions[new])
            down = min(sizes[held] * fractions[held], sizes[new] * (1 - fractions[new]))
            # The chances are such that neither document's expected copies change.
            words = up if draws[new] * (up + down) < down else -down
            for one, change in ((held, words), (new, -words)):
                fraction = fractions[one] + change / sizes[one]
                if min(fraction, 1 - fraction) < _WHOLE:
                    gained[one], fraction = round(fraction), 0.0
                fractions[one] = fraction
        if not fractions[held]:
            held = new
    return gained, np.array(fractions)


def _settle(size: np.ndarray, left: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Whole copies of the last documents of a source, their sizes falling."""
    gained = np.zeros(len(size), dtype=np.int64)
    left, owed = left.copy(), float(size @ left)
    for i in range(len(size)):
        smaller = size[i + 1 :].sum()
        can_take, can_leave = size[i] <= owed, owed <= smaller
        if can_take and can_leave:
            gained[i] = chance[i] < left[i]
        elif can_take or can_leave:
            gained[i] = can_take
        else:
            gained[i] = size[i] - owed < owed - smaller
        owed -= size[i] * gained[i]
        # The smaller documents become likelier or less likely by what is now owed.
        expected = size[i + 1 :] @ left[i + 1 :]
        if owed < expected:
            left[i + 1 :] *= max(owed, 0.0) / expected
        elif smaller > expected:
            left[i + 1 :] = 1 - (1 - left[i + 1 :]) * max(smaller - owed, 0.0) / (smaller - expected)
    return gained


def _node(root: bool):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")]).combine_chunks()
        size, left = (group.column(c).to_numpy().astype(np.float64) for c in ("size", "left"))
        chance = np.random.default_rng(key[-1].as_py() % (1 << 64)).random(len(size))
        gained, rest = (_settle(size, left, chance), np.zeros(len(size))) if root else _pair_off(size, left, chance)
        columns = {name: group.column(name) for name in group.column_names}
        columns["copies"] = pa.array(group.column("copies").to_numpy() + gained, pa.int64())
        return pa.table(columns | {"left": pa.array(rest, pa.float64())})

    return run


def _meet(rows: DataFrame, keys: list[str], root: bool = False) -> DataFrame:
    """The fractional rows after their node, with a seed that depends on the node alone."""
    seed = F.xxhash64(F.lit(root), *keys).alias("seed")
    return keep(rows.groupBy(*keys, seed).applyInArrow(_node(root), _SCHEMA))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, at most twice.
    """
    sized = keep(
        docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count("text").alias("size"))
        .withColumn("scale", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
    )
    counts = keep(sized.groupBy("source", "scale").agg(F.count("*").alias("rows"), F.sum("size").alias("words")))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    nodes = F.ceil(F.col("rows") / NODE_ROWS)
    plan = (
        counts.withColumnsRenamed({"source": "of", "scale": "at"}).join(targets, F.col("of").eqNullSafe(F.col("source")))
        .select("of", "at", "source_size", "target", nodes.alias("nodes"))
    )
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    left = F.col("expected") - F.col("copies")
    rows = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("scale") == F.col("at")))
        .withColumn("expected", expected).withColumn("copies", F.floor(F.col("expected") + _WHOLE).cast("bigint"))
        .withColumn("left", F.when(left > _WHOLE, left).otherwise(F.lit(0.0)))
        .withColumn("node", F.pmod(F.xxhash64("doc_id", "size"), F.col("nodes")))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "left", "scale", "node")
    )
    whole = [rows.where("left = 0")]
    fan = NODE_ROWS // NODE_LEAVES
    open_nodes = counts.agg(F.max(nodes)).first()[0] or 0
    rows = rows.where("left > 0")
    while True:
        rows = _meet(rows, ["source", "scale", "node"])
        whole.append(rows.where("left = 0"))
        rows = rows.where("left > 0").withColumn("node", F.floor(F.col("node") / fan))
        if open_nodes <= 1:
            break
        open_nodes = -(-open_nodes // fan)
    whole.append(_meet(rows, ["source"], root=True))
    return reduce(DataFrame.unionByName, whole).drop("left", "scale", "node")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
