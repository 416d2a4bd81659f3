"""Market operators: from landed odds polls to staked value picks.

The scan keeps one poll per match (the latest at or before ``as_of``), so that
repeated polls are never pooled, unnests that poll's quotes of one market and
scores each outcome against the market consensus:

    edge = mean(1 / price) x best_price - 1

The mean keeps the bookmakers' margin and includes the best price itself. An
outcome qualifies when it is not a draw, has enough quotes, its best price is
inside the price band and its edge beats the league's required edge; each
match keeps at most its best outcome.

Plan shape: choosing the latest poll aggregates only the light columns
(``id``, ``polled_at``, ``seq`` and a few texts) with a partial
``max_by``; the nested quotes are unnested only for polls that pass
row-local filters every chosen poll satisfies, reduced per poll and outcome
where they are read, and only those light rows are joined to the chosen
polls, so the nested column is never broadcast or shuffled. Consensus and
best pick are partial aggregations, so a match or a league that holds a
large share of rows never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, DRAW, BettingConfig
from edgebook.functions.labels import is_hockey
from edgebook.functions.money import MONEY, money_sum
from edgebook.functions.times import parse_iso_utc, ts_literal

# Edges are compared after rounding to this many places, so that summation
# order cannot flip a comparison or a tie.
EDGE_PLACES = 9


def tracked_events(polls: DataFrame, tracked: DataFrame) -> DataFrame:
    """Polls of the tracked leagues (exact key), with the league's scan position."""
    leagues = tracked.select(F.col("league_key").alias("sport"), "league_pos")
    return polls.join(leagues, "sport", "inner")


def kickoff(commence_time: Column | str) -> Column:
    """Kick-off of a poll: ISO text ending in Z or +00:00, else null."""
    return parse_iso_utc(commence_time, require_offset=True)


def in_horizon(kick: Column, as_of: datetime, hours: int) -> Column:
    start = ts_literal(as_of)
    end = ts_literal(as_of + timedelta(hours=hours))
    return (kick > start) & (kick < end)


def events_in_horizon(polls: DataFrame, as_of: datetime, hours: int = DEFAULT.horizon_hours) -> DataFrame:
    """Polls whose kick-off lies strictly inside (as_of, as_of + hours)."""
    with_kick = polls.withColumn("kickoff", kickoff("commence_time"))
    return with_kick.filter(in_horizon(F.col("kickoff"), as_of, hours))


def latest_odds_poll(polls: DataFrame, as_of: datetime) -> DataFrame:
    """Per match, the poll with the greatest polled_at at or before as_of (ties: higher seq)."""
    kept = polls.filter(F.col("polled_at") <= ts_literal(as_of))
    latest = kept.groupBy("id").agg(
        F.max_by(
            F.struct("seq", "polled_at", "sport", "commence_time", "home_team", "away_team"),
            F.struct("polled_at", "seq"),
        ).alias("p")
    )
    return latest.select("id", "p.*")


def quote_rows(polls: DataFrame, carry: Sequence[str], market: str = DEFAULT.market) -> DataFrame:
    """One row per quote of one market: the carried columns, ``quote_key``,
    bookmaker, outcome name and price.

    ``quote_key`` is the quote's (bookmaker, market, outcome) index triple; its
    order is list order, so the smallest key of a group is its first-quoted
    quote. The unnesting is a chain of generators over the nested lists,
    which stays inside whole-stage code generation; missing bookmaker,
    market or outcome lists give no rows.
    """
    carry = list(carry)
    books = polls.select(*carry, F.posexplode("bookmakers").alias("_bpos", "_b"))
    markets = books.select(
        *carry, "_bpos", F.col("_b.key").alias("bookmaker"), F.posexplode("_b.markets").alias("_mpos", "_m")
    ).filter(F.col("_m.key") == F.lit(market))
    outs = markets.select(*carry, "_bpos", "_mpos", "bookmaker", F.posexplode("_m.outcomes").alias("_opos", "_o"))
    key = F.struct(F.col("_bpos").alias("b"), F.col("_mpos").alias("m"), F.col("_opos").alias("o"))
    return outs.select(
        *carry, key.alias("quote_key"), "bookmaker", F.col("_o.name").alias("outcome"), F.col("_o.price").alias("price")
    )


def best_first(edge: Column, first_key: Column) -> Column:
    """Ordering key for ``min_by``: highest rounded edge, then the first-quoted outcome."""
    return F.struct(-F.round(edge, EDGE_PLACES), first_key)


def quote_list(bookmakers: Column | str, market: str = DEFAULT.market) -> Column:
    """The poll's outcomes of one market as one list, in list order (bookmaker, market, outcome).

    Its positions are the dense quote numbers 0, 1, 2, ... of the poll.
    Missing bookmaker, market or outcome lists contribute nothing instead of
    voiding the whole poll. Building the list runs lambda functions outside
    code generation, so the hot paths use :func:`quote_rows` instead.
    """
    books = F.col(bookmakers) if isinstance(bookmakers, str) else bookmakers
    empty = F.array().cast("array<struct<bookmaker:string,name:string,price:double>>")

    def per_book(b: Column) -> Column:
        markets = F.filter(F.coalesce(b["markets"], F.array()), lambda m: m["key"] == F.lit(market))
        per_market = F.transform(
            markets,
            lambda m: F.transform(
                F.coalesce(m["outcomes"], F.array()),
                lambda o: F.struct(
                    b["key"].alias("bookmaker"), o["name"].alias("name"), o["price"].alias("price")
                ),
            ),
        )
        return F.coalesce(F.flatten(per_market), empty)

    return F.coalesce(F.flatten(F.transform(F.coalesce(books, F.array()), per_book)), empty)


def flatten_quotes(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """One row per quote of one market, numbered by quote_pos in list order."""
    return polls.select(
        "seq", "id", F.posexplode(quote_list("bookmakers", market)).alias("quote_pos", "q")
    ).select(
        "seq",
        F.col("quote_pos").cast("int").alias("quote_pos"),
        "id",
        F.col("q.bookmaker").alias("bookmaker"),
        F.col("q.name").alias("outcome"),
        F.col("q.price").alias("price"),
    )


def market_consensus(quotes: DataFrame) -> DataFrame:
    """Per match and outcome name: quote count, best price, mean implied probability, edge.

    Null and non-positive prices are dropped; a price of zero would otherwise
    make the implied probability infinite.
    """
    valid = quotes.filter(F.col("price") > 0)
    agg = valid.groupBy("id", "outcome").agg(
        F.count("*").alias("n_quotes"),
        F.max("price").alias("best_price"),
        F.avg(1.0 / F.col("price")).alias("fair_prob"),
        F.min("quote_pos").alias("first_pos"),
    )
    return agg.withColumn("edge", F.col("fair_prob") * F.col("best_price") - 1.0)


def league_profit(ledger: DataFrame) -> DataFrame:
    """Ledger profit per exact league key, every status included; null profit is 0."""
    return (
        ledger.filter(F.col("sport").isNotNull())
        .groupBy("sport")
        .agg(money_sum("profit").alias("profit"))
    )


def stake_for(profit: Column, sport: Column, cfg: BettingConfig = DEFAULT) -> Column:
    """Stake of the policy tier for a league profit (decimal) and key."""
    base = cfg.base_stake
    soccer = (
        F.when(profit <= cfg.loss_limit, F.lit(base * cfg.loss_tier.multiplier))
        .when(profit >= cfg.profit_level_2, F.lit(base * cfg.level_2_multiplier))
        .when(profit >= cfg.profit_level_1, F.lit(base * cfg.level_1_multiplier))
        .otherwise(F.lit(base * cfg.base_tier.multiplier))
    )
    grown = F.when(is_hockey(sport) & (profit > 0), soccer * cfg.hockey_profit_multiplier).otherwise(soccer)
    return F.bround(grown, 2).cast(MONEY)


def min_edge_for(profit: Column, sport: Column, cfg: BettingConfig = DEFAULT) -> Column:
    """Required edge of the policy tier (strictly exceeded by a pick)."""
    edge = F.when(profit <= cfg.loss_limit, F.lit(cfg.loss_tier.min_edge)).otherwise(
        F.lit(cfg.base_tier.min_edge)
    )
    edge = F.when(is_hockey(sport), edge - cfg.hockey_edge_discount).otherwise(edge)
    return F.bround(edge, 3).cast("decimal(6,3)")


def stake_policy(tracked: DataFrame, profits: DataFrame, cfg: BettingConfig = DEFAULT) -> DataFrame:
    """Stake and required edge for every tracked league from its past profit."""
    p = F.coalesce(F.col("profit"), F.lit(0).cast(MONEY)).cast(MONEY)
    joined = tracked.join(profits.withColumnRenamed("sport", "league_key"), "league_key", "left")
    return joined.select(
        "league_key",
        "league_pos",
        "icon",
        p.alias("profit"),
        stake_for(p, F.col("league_key"), cfg).alias("stake"),
        min_edge_for(p, F.col("league_key"), cfg).alias("min_edge"),
    )


def upcoming_unseen(
    polls: DataFrame,
    tracked: DataFrame,
    coupons: DataFrame,
    as_of: datetime,
    cfg: BettingConfig = DEFAULT,
) -> DataFrame:
    """Latest polls of tracked matches kicking off within the horizon and not on a coupon."""
    latest = latest_odds_poll(polls.select(
        "seq", "polled_at", "sport", "id", "commence_time", "home_team", "away_team"
    ), as_of)
    upcoming = events_in_horizon(latest, as_of, cfg.horizon_hours)
    leagues = tracked.select(F.col("league_key").alias("sport"), "league_pos")
    return upcoming.join(leagues, "sport", "inner").join(coupons.select("id"), "id", "left_anti")


def latest_consensus(polls: DataFrame, latest: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """Consensus per match and outcome in each match's latest poll (``latest``: id, seq).

    Every poll's quotes are reduced to one row per poll and outcome where
    they are read (all quotes of a poll sit in one row, so the partial
    aggregation finishes the reduction), and only those light rows are
    joined to the latest poll ids; the nested bookmaker lists are never
    shuffled or joined.

    ``first_pos`` is the dense list number of the outcome's first valid
    quote. The generators emit a poll's quotes one after another in list
    order inside one task, so an id taken right after them
    (``monotonically_increasing_id``) is consecutive within the poll, and the
    dense number is the quote's id minus the poll's first quote id (taken
    over all of the poll's quotes, valid price or not).
    """
    rows = quote_rows(polls, ["seq", "id"], market).withColumn("_qid", F.monotonically_increasing_id())
    valid = F.col("price") > 0
    per_poll = rows.groupBy("seq", "id", "outcome").agg(
        F.count_if(valid).alias("n_quotes"),
        F.max(F.when(valid, F.col("price"))).alias("best_price"),
        F.avg(F.when(valid, 1.0 / F.col("price"))).alias("fair_prob"),
        F.min(F.when(valid, F.col("_qid"))).alias("_first_qid"),
        F.min("_qid").alias("_any_qid"),
    )
    # An inner join (latest has one seq per id) keeps the reduction below the
    # join; a semi join would be pushed under the aggregation onto every quote.
    chosen = per_poll.join(latest.select("id", "seq"), ["id", "seq"], "inner")
    # One window partition per poll: a handful of outcome rows.
    base = F.min("_any_qid").over(Window.partitionBy("seq"))
    numbered = chosen.withColumn("first_pos", (F.col("_first_qid") - base).cast("int"))
    return numbered.filter(F.col("n_quotes") > 0).select(
        "seq", "id", "outcome", "n_quotes", "best_price", "fair_prob", "first_pos",
        (F.col("fair_prob") * F.col("best_price") - 1.0).alias("edge"),
    )


INFO = ("seq", "sport", "league_pos", "home_team", "away_team", "commence_time")


def chosen_consensus(
    polls: DataFrame,
    chosen: DataFrame,
    as_of: datetime,
    cfg: BettingConfig = DEFAULT,
) -> DataFrame:
    """Consensus per outcome of the chosen polls, carrying each poll's details.

    The nested bookmaker lists never enter a join: the scan is narrowed by
    row-local filters that every chosen poll satisfies (poll time at or
    before as_of and kick-off inside the horizon), those polls' quotes are reduced to one row per poll and
    outcome where they are read, and only those light rows are joined to the
    chosen polls. A join on the nested column would let the planner
    broadcast or shuffle it whenever its compressed size looks small.
    """
    heavy = polls.select("seq", "polled_at", "sport", "commence_time", "bookmakers").filter(
        (F.col("polled_at") <= ts_literal(as_of))
        & in_horizon(kickoff("commence_time"), as_of, cfg.horizon_hours)
    )
    quotes = quote_rows(heavy, ["seq"], cfg.market).filter(F.col("price") > 0)
    per_poll = quotes.groupBy("seq", "outcome").agg(
        F.count("*").alias("n_quotes"),
        F.max("price").alias("best_price"),
        F.avg(1.0 / F.col("price")).alias("fair_prob"),
        F.min("quote_key").alias("first_key"),
    )
    joined = per_poll.join(chosen.select("id", *INFO), "seq", "inner")
    return joined.select("id", *INFO, "outcome", "n_quotes", "best_price", "fair_prob", "first_key").withColumn(
        "edge", F.col("fair_prob") * F.col("best_price") - 1.0
    )


def value_candidates(
    consensus: DataFrame, events: DataFrame | None, policy: DataFrame, cfg: BettingConfig = DEFAULT
) -> DataFrame:
    """Outcomes that beat their league's required edge inside the price band.

    ``events`` carries id and sport of each chosen poll (None when the
    consensus already carries sport); ``policy`` the stake and min_edge per
    league key.
    """
    rules = policy.select(F.col("league_key").alias("sport"), "stake", "min_edge")
    scored = consensus if events is None else consensus.join(events, "id", "inner")
    scored = scored.join(rules, "sport", "inner")
    return scored.filter(
        (F.lower(F.col("outcome")) != DRAW)
        & (F.col("n_quotes") >= cfg.min_quotes)
        & (F.col("best_price") >= cfg.min_price)
        & (F.col("best_price") <= cfg.max_price)
        & (F.round(F.col("edge"), EDGE_PLACES) > F.col("min_edge").cast("double"))
    )


def best_pick(candidates: DataFrame) -> DataFrame:
    """At most one pick per match: highest rounded edge, ties to the first-quoted outcome.

    Candidates carry ``first_key``, the list position of the outcome's first quote.
    """
    keep = [c for c in candidates.columns if c != "id"]
    return candidates.groupBy("id").agg(
        F.min_by(F.struct(*keep), best_first(F.col("edge"), F.col("first_key"))).alias("b")
    ).select("id", "b.*")
