"""Finding what crashed or repeated runs left wrong in the ledger and the coupon table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgebook.config import ARCHIVED, FINANCE, LOSS, WIN
from edgebook.functions.money import money
from edgebook.operators.audit import settlement_audit

REMOVED, CORRECTED, KEPT = "removed", "corrected", "kept"


def _is_bet():
    return F.col("status").isin(WIN, LOSS, ARCHIVED) & ~F.col("sport").eqNullSafe(F.lit(FINANCE))


def judged_ledger(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """The ledger with an ``action`` per row and, where corrected, the ``true_`` status, profit and score.

    A bet settled twice is removed but for its first row. A remaining WIN or
    LOSS row is corrected if its match's result, as now known, says otherwise.
    Archived bets and cash rows stay as they are.
    """
    bets = ledger.filter(_is_bet())
    repeated = bets.groupBy("id").agg(F.min("seq").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    wrong = settlement_audit(bets, results).filter(
        F.col("finding").isin("status", "profit", "score") & F.col("true_profit").isNotNull()
    )
    marked = ledger.join(repeated, "id", "left").join(wrong.select("seq", "true_status", "true_profit", "true_score"), "seq", "left")
    action = (
        F.when(_is_bet() & (F.col("seq") > F.col("_first")), REMOVED)
        .when(F.col("true_status").isNotNull(), CORRECTED)
        .otherwise(KEPT)
    )
    return marked.select(*ledger.columns, action.alias("action"), "true_status", "true_profit", "true_score")


def judged_coupons(coupons: DataFrame, ledger: DataFrame) -> DataFrame:
    """The coupon table with an ``action`` per row: settled bets and all but the last coupon of a bet are removed."""
    settled = ledger.filter(_is_bet()).join(coupons.select("id"), "id", "left_semi").select("id").distinct()
    last = coupons.groupBy("id").agg(F.max("seq").alias("_last"))
    marked = coupons.join(last, "id", "left").join(settled.withColumn("_settled", F.lit(True)), "id", "left")
    gone = F.col("_settled").isNotNull() | (F.col("seq") < F.col("_last"))
    return marked.select(*coupons.columns, F.when(gone, REMOVED).otherwise(KEPT).alias("action"))


def repaired_ledger(judged: DataFrame) -> DataFrame:
    """The ledger as it should be: without removed rows, with corrected values."""
    wrong = F.col("action") == CORRECTED
    values = {
        name: F.when(wrong, F.col(f"true_{name}").cast(judged.schema[name].dataType)).otherwise(F.col(name))
        for name in ("status", "profit", "score")
    }
    return judged.filter(F.col("action") != REMOVED).withColumns(values).drop("action", "true_status", "true_profit", "true_score")


def repair_report(ledger: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per judged row of both tables: what was done, and the values that a kept ledger row now has."""
    kept, wrong = F.col("action") != REMOVED, F.col("action") == CORRECTED
    value = lambda name, old: F.when(wrong, F.col(f"true_{name}")).when(kept, old).alias(name)
    rows = ledger.select(
        F.lit("ledger").alias("source"), "seq", "id", "action",
        value("status", F.col("status")), value("profit", money("profit")), value("score", F.col("score")),
    )
    return rows.unionByName(coupons.select(F.lit("coupon").alias("source"), "seq", "id", "action"), allowMissingColumns=True)
