"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgebook.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a bigint, b bigint).

    ``component`` is the smallest node that links reach. Each round maps every
    node to its smallest neighbour and redraws the links between the images.
    Nodes should be hashes: in random order a constant share of them disappears
    per round, whereas a chain of rising ids would lose one node per round.
    """
    links = keep(links.where("a <> b").distinct())
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("image")))
        rounds.append(nearest)
        left = nearest.select(F.col("node").alias("a"), F.col("image").alias("new_a"))
        right = nearest.select(F.col("node").alias("b"), F.col("image").alias("new_b"))
        links = keep(
            links.join(left, "a").join(right, "b").where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[0].select("node", F.col("image").alias("component"))
    for later in rounds[1:]:
        moved = later.select(F.col("node").alias("component"), F.col("image").alias("next"))
        labels = labels.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return labels
