"""Replays: judging every poll on its own, and restaking the ledger's bets.

``poll_picks`` scores each poll separately with its own poll time as
``as_of`` and keeps, per match, the lowest-seq poll that yields a pick. It
is three partial aggregations (per poll and outcome, per poll, per match), so
no match or league is gathered into one task.

``replay_stakes`` restakes the ledger's bets in time order, each stake set by
the league's replayed profit so far. That is a recurrence within a league (a
stake depends on all earlier replayed results), so the bets of one league
pass through one task in order; they are streamed in Arrow batches with the
running league profit as the only state, so memory stays bounded however
large a league is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, DRAW, LOSS, WIN, BettingConfig
from edgebook.operators.market import EDGE_PLACES, best_first, kickoff, quote_rows
from edgebook.operators.ordered import running_totals
from edgebook.functions.times import parse_iso_utc


# Names of the stake policy tiers, from the losing tier up.
TIERS = ("loss", "base", "level_1", "level_2")


def poll_candidates(polls: DataFrame, tracked: DataFrame, policy: DataFrame, cfg: BettingConfig = DEFAULT) -> DataFrame:
    """Value candidates of every tracked poll, each judged at its own poll time.

    One read of the polls: the poll's details are grouping keys of the
    per-outcome hash aggregation (they depend on the poll only), so nothing
    is joined back to the heavy table.
    """
    leagues = tracked.select(F.col("league_key").alias("sport"), "league_pos")
    horizon = F.make_dt_interval(F.lit(0), F.lit(cfg.horizon_hours))
    live = (
        polls.join(leagues, "sport", "inner")
        .withColumn("kickoff", kickoff("commence_time"))
        .filter((F.col("kickoff") > F.col("polled_at")) & (F.col("kickoff") < F.col("polled_at") + horizon))
    )
    info = ["seq", "id", "sport", "polled_at", "home_team", "away_team", "commence_time", "league_pos"]
    quotes = quote_rows(live, info, cfg.market).filter(F.col("price") > 0)
    cons = quotes.groupBy(*info, "outcome").agg(
        F.count("*").alias("n_quotes"),
        F.max("price").alias("best_price"),
        F.avg(1.0 / F.col("price")).alias("fair_prob"),
        F.min("quote_key").alias("first_key"),
    ).withColumn("edge", F.col("fair_prob") * F.col("best_price") - 1.0)
    rules = policy.select(F.col("league_key").alias("sport"), "stake", "min_edge")
    scored = cons.join(rules, "sport")
    return scored.filter(
        (F.lower(F.col("outcome")) != DRAW)
        & (F.col("n_quotes") >= cfg.min_quotes)
        & (F.col("best_price") >= cfg.min_price)
        & (F.col("best_price") <= cfg.max_price)
        & (F.round(F.col("edge"), EDGE_PLACES) > F.col("min_edge").cast("double"))
    )


def best_per_poll(candidates: DataFrame) -> DataFrame:
    """The best outcome of each poll: highest rounded edge, ties to the first-quoted."""
    keep = [c for c in candidates.columns if c != "seq"]
    rank_key = best_first(F.col("edge"), F.col("first_key"))
    return candidates.groupBy("seq").agg(F.min_by(F.struct(*keep), rank_key).alias("b")).select("seq", "b.*")


def first_pick_per_match(per_poll: DataFrame) -> DataFrame:
    """Per match, the pick of its lowest-seq qualifying poll."""
    keep = [c for c in per_poll.columns if c != "id"]
    return per_poll.groupBy("id").agg(F.min_by(F.struct(*keep), F.col("seq")).alias("p")).select("id", "p.*")


def poll_picks(polls: DataFrame, tracked: DataFrame, policy: DataFrame, cfg: BettingConfig = DEFAULT) -> DataFrame:
    return first_pick_per_match(best_per_poll(poll_candidates(polls, tracked, policy, cfg)))


def _restaker(cfg: BettingConfig):
    """The per-partition replay function.

    It is a closure over plain numbers that uses only pandas, so Spark ships
    it to the Python workers by value and they need no access to this
    package. It walks sorted bets and carries each league's replayed profit
    (in cents) across Arrow batches.
    """
    base = cfg.base_stake
    loss_limit, level_1, level_2 = cfg.loss_limit, cfg.profit_level_1, cfg.profit_level_2
    loss_mult, base_mult = cfg.loss_tier.multiplier, cfg.base_tier.multiplier
    mult_1, mult_2, hockey_mult = cfg.level_1_multiplier, cfg.level_2_multiplier, cfg.hockey_profit_multiplier
    loss_tier, base_tier, tier_1, tier_2 = TIERS

    def stake_cents(p_cents, hockey):
        """The stake in cents and the policy tier it comes from."""
        p = p_cents / 100.0
        if p <= loss_limit:
            stake, tier = base * loss_mult, loss_tier
        elif p >= level_2:
            stake, tier = base * mult_2, tier_2
        elif p >= level_1:
            stake, tier = base * mult_1, tier_1
        else:
            stake, tier = base * base_mult, base_tier
        if hockey and p > 0:
            stake *= hockey_mult
        return int(round(round(stake, 2) * 100)), tier

    def restake(batches):
        league_cents = {}
        for pdf in batches:
            stakes, profits, tiers = [], [], []
            for sport, status, odds in zip(pdf["sport"], pdf["status"], pdf["odds"]):
                key = None if sport is None or (isinstance(sport, float) and pd.isna(sport)) else sport
                p = league_cents.get(key, 0)
                stake_c, tier = stake_cents(p, key is not None and "icehockey" in str(key).lower())
                stake = stake_c / 100.0
                if status == "WIN":
                    profit_c = int(round(round(stake * float(odds) - stake, 2) * 100))
                else:
                    profit_c = -stake_c
                league_cents[key] = p + profit_c
                stakes.append(stake_c)
                profits.append(profit_c)
                tiers.append(tier)
            yield pd.DataFrame({
                "seq": pdf["seq"].values, "sport": pdf["sport"].values, "event_time": pdf["event_time"].values,
                "tier": tiers, "stake_cents": stakes, "profit_cents": profits,
            })

    return restake


def stake_tier_history(replayed: DataFrame) -> DataFrame:
    """Per league, UTC month of the bet and policy tier: replayed bets, wins, stakes and profit.

    ``replayed`` is the output of :func:`replay_stakes`. Bets without a
    usable time fall in a null month.
    """
    month = F.date_format("event_time", "yyyy-MM")
    return replayed.groupBy("sport", month.alias("month"), "tier").agg(
        F.count("*").alias("bets"),
        F.count_if(F.col("profit") > 0).alias("wins"),
        F.sum("stake").cast("decimal(18,2)").alias("staked"),
        F.sum("profit").cast("decimal(18,2)").alias("profit"),
    )


def _cents_to_money(cents):
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def replay_stakes(ledger: DataFrame, cfg: BettingConfig = DEFAULT) -> DataFrame:
    """Each WIN or LOSS bet restaked from its league's replayed profit, with the running bankroll.

    Besides seq, sport, stake, profit and bankroll, each row keeps its
    parsed time and the policy tier its stake came from.
    """
    bets = ledger.filter(F.col("status").isin(WIN, LOSS)).select(
        "seq", "sport", "status", "odds", parse_iso_utc("time").alias("event_time")
    )
    ordered = bets.repartition("sport").sortWithinPartitions(
        F.col("sport").asc_nulls_first(), F.col("event_time").asc_nulls_first(), F.col("seq").asc()
    )
    restaked = ordered.mapInPandas(
        _restaker(cfg), "seq long, sport string, event_time timestamp, tier string, stake_cents long, profit_cents long"
    )
    run = running_totals(
        restaked,
        [F.col("event_time").asc_nulls_first(), F.col("seq").asc()],
        {"cum_cents": F.col("profit_cents")},
    )
    return run.select(
        "seq",
        "sport",
        "event_time",
        "tier",
        _cents_to_money(F.col("stake_cents")).alias("stake"),
        _cents_to_money(F.col("profit_cents")).alias("profit"),
        (F.lit(cfg.capital).cast("decimal(18,2)") + _cents_to_money(F.col("cum_cents"))).cast("decimal(18,2)").alias(
            "bankroll"
        ),
    )
