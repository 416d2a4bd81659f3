"""Audits: what settled bets and skipped polls should have come to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, LOSS, WIN, BettingConfig
from edgebook.functions.money import MONEY, money
from edgebook.operators.ordered import running_totals
from edgebook.operators.replay import best_per_poll, first_pick_per_match, poll_candidates
from edgebook.operators.reporting import active_bets
from edgebook.operators.settlement import grade, latest_results, match_scores
from edgebook.functions.times import parse_iso_utc


def _staked(*fallbacks):
    """A bet's stake: ``stake`` or the older ``stawka``, whichever is first neither null nor 0."""
    return F.coalesce(F.nullif(F.col("stake"), F.lit(0.0)), F.nullif(F.col("stawka"), F.lit(0.0)), *fallbacks)


def settlement_audit(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Every WIN or LOSS row beside its match's result as now known.

    ``finding`` names the first thing that is wrong, ``correction`` is what
    the row's profit lacks. Only results of settled matches are aggregated.
    """
    bets = ledger.filter(F.col("status").isin(WIN, LOSS)).select(
        "seq", "id", "outcome", "odds", _staked().alias("stake"), F.col("status").alias("old_status"),
        money("profit").alias("old_profit"), F.col("score").alias("old_score"),
    )
    known = results.join(bets.select("id").distinct(), "id", "left_semi")
    true = grade(bets, match_scores(latest_results(known)), how="left")
    same_profit = F.coalesce(F.col("old_profit") == F.col("profit"), F.lit(False))
    finding = (
        F.when(F.col("status").isNull(), "no_result")
        .when(F.col("old_status") != F.col("status"), "status")
        .when(~same_profit, "profit")
        .when(~F.col("old_score").eqNullSafe(F.col("score")), "score")
        .otherwise("ok")
    )
    return true.select(
        "seq", "id", F.col("old_status").alias("status"), F.col("status").alias("true_status"), F.col("profit").alias("true_profit"),
        F.col("score").alias("true_score"), finding.alias("finding"),
        (F.col("profit") - F.coalesce("old_profit", F.lit(0))).cast(MONEY).alias("correction"),
    )


def alias_poll_gaps(
    polls: DataFrame, aliases: DataFrame, tracked: DataFrame, policy: DataFrame, coupons: DataFrame, cfg: BettingConfig = DEFAULT
) -> DataFrame:
    """Per old league key and week: polls that the scan skips, and the picks it loses by that.

    A match counts as lost once per old key, in the week of the first poll
    that would have made it a pick under the new key.
    """
    leagues = tracked.select("league_key")
    renamed = (
        aliases.join(leagues, F.col("old_key") == F.col("league_key"), "left_anti")
        .join(leagues, F.col("new_key") == F.col("league_key"), "left_semi")
    )
    week = F.to_date(F.date_trunc("week", "polled_at")).alias("week")
    skipped = polls.join(F.broadcast(renamed), F.col("sport") == F.col("old_key"))
    counted = skipped.groupBy("old_key", week, "new_key").agg(F.count("*").alias("polls"), F.countDistinct("id").alias("matches"))
    judged = best_per_poll(poll_candidates(skipped.drop("sport").withColumn("sport", F.col("new_key")), tracked, policy, cfg))
    picks = judged.select("seq", "id").join(coupons.select("id"), "id", "left_anti").join(skipped.select("seq", "old_key", week), "seq")
    first = picks.groupBy("old_key", "id").agg(F.min_by("week", "seq").alias("week"))
    lost = first.groupBy("old_key", "week").agg(F.count("*").alias("lost_picks"))
    return counted.join(lost, ["old_key", "week"], "left").select(
        "old_key", "week", "new_key", "polls", "matches", F.coalesce("lost_picks", F.lit(0)).cast("bigint").alias("lost_picks")
    )


def league_change_points(ledger: DataFrame, least: int = 10, cfg: BettingConfig = DEFAULT, partitions: int | None = None) -> DataFrame:
    """Per league, the bet from which on its returns differ most from those before.

    Every bet is weighed as the first of the later part, from the league's
    running total, so a league with many bets is spread over many tasks. Sums
    are decimal: they don't depend on how rows are partitioned.
    """
    bets = active_bets(ledger).filter(F.col("status").isin(WIN, LOSS) & F.col("sport").isNotNull())
    earned = F.coalesce("profit", F.lit(0.0)) / _staked(F.lit(cfg.default_turnover_stake))
    rows = bets.select("seq", "sport", parse_iso_utc("time").alias("at"), earned.alias("earned"))
    order = [F.col("at").asc_nulls_first(), F.col("seq").asc()]
    exact = F.col("earned").cast("decimal(28,14)")
    placed = running_totals(rows, order, {"total": exact}, ["sport"], count_as="number", partitions=partitions)
    whole = rows.groupBy("sport").agg(
        F.count("*").alias("bets"), F.sum(exact).alias("all"), F.stddev_pop("earned").alias("spread"),
        (F.min("earned") < F.max("earned")).alias("varies"),
    ).filter("varies")
    n, k = F.col("bets"), F.col("number") - 1
    before = (F.col("total") - exact).cast("double") / k
    after = (F.col("all") - F.col("total") + exact).cast("double") / (n - k)
    strength = F.abs(after - before) * F.sqrt(k * (n - k) / n) / F.col("spread")
    splits = placed.join(whole, "sport").filter((k >= least) & (n - k >= least)).select(
        "sport", "bets", "number", F.col("seq").alias("changed_seq"), F.col("at").alias("changed_at"),
        before.alias("return_before"), after.alias("return_after"), strength.alias("strength"),
    )
    best = F.max_by(F.struct(*(c for c in splits.columns if c not in ("sport", "number"))), F.struct(F.round("strength", 9), -F.col("number")))
    return splits.groupBy("sport").agg(best.alias("b")).select("sport", "b.*")
