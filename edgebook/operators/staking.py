"""Sharing the money at hand among simultaneous picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgebook.functions.money import MONEY, money_sum
from edgebook.operators.reporting import bankroll_totals
from edgebook.operators.settlement import dedupe_coupons
from edgebook.session import checkpoint_root

#: Return thresholds tried in one pass over the picks, and the number of passes.
#: Together they narrow the range to what a double can tell.
TRIED = 100
PASSES = 8


def free_money(ledger: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row: the bankroll less what open coupons tie up (``free``)."""
    waiting = dedupe_coupons(coupons).join(ledger.select("id"), "id", "left_anti").agg(money_sum("stake").alias("tied"))
    return bankroll_totals(ledger).select((F.col("bankroll") - waiting.scalar()).cast(MONEY).alias("free"))


def share(odds: Column, edge: Column, threshold: Column) -> Column:
    """The part of the money to stake on a pick so that its last unit still adds ``threshold`` to expected log growth.

    With threshold 0 that is edge / (odds - 1), the stake of a bet that
    stands alone. The form below has no difference of nearly equal numbers.
    """
    win = odds - 1
    b = win + threshold * (win - 1)
    spare = edge - threshold
    root = F.sqrt(b * b - 4 * threshold * win * spare)
    return F.when(spare > 0, 2 * spare / (b + root)).otherwise(0.0)


def budget_stakes(picks: DataFrame, free: DataFrame) -> DataFrame:
    """Stakes that make the money grow fastest, without ever staking more than there is.

    ``picks`` has odds and edge, ``free`` one row with the money. Each pick's
    expected log growth counts for itself. At the best stakes, the last unit
    on every pick that gets any adds the same. That threshold is 0 if the
    money suffices. Otherwise it is searched for: each pass sums the stakes
    under many thresholds at once, so only sums reach the driver and no order
    over all picks is needed. A pick that seems sure to win (a chance of 1 or
    more), or without an edge, gets nothing.
    """
    checkpoint_root(picks.sparkSession)
    kept = picks.withColumn("free", free.scalar()).checkpoint()
    odds, edge = F.col("odds"), F.col("edge")
    unsure = (1 + edge) / odds < 1

    def totals(thresholds: list[float]) -> list[float]:
        tried = kept.filter(unsure).select("odds", "edge", F.posexplode(F.lit(thresholds)).alias("i", "threshold"))
        return [row.total for row in tried.groupBy("i").agg(F.sum(share(odds, edge, F.col("threshold"))).alias("total")).orderBy("i").collect()]

    low = threshold = 0.0
    if sum(totals([0.0])) > 1:
        threshold = kept.filter(unsure).agg(F.max(edge)).first()[0]
        for _ in range(PASSES):
            step = (threshold - low) / (TRIED + 1)
            steps = [low + step * i for i in range(1, TRIED + 1)]
            fits = next((i for i, total in enumerate(totals(steps)) if total <= 1), TRIED)
            low, threshold = [low, *steps][fits], [*steps, threshold][fits]
    money = F.greatest(F.col("free"), F.lit(0)).cast("double")
    return kept.withColumn("stake", F.when(unsure, share(odds, edge, F.lit(threshold)) * money).otherwise(0.0))
