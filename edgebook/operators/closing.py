"""The closing market: how each match was priced just before kick-off.

The last prices before kick-off are the market's best estimate of a match, so
they are the yardstick for two reviews:

* closing line value: a pick taken at odds above the closing price beat the
  market, whatever the result. ``clv = odds / closing_price - 1`` and
  ``closing_edge = odds x closing_fair_prob - 1`` (the pick's expected
  return at the closing consensus);
* bookmaker margin: the overround of one bookmaker's market,
  ``sum(1 / price) - 1`` over its outcomes, shows how much it keeps.

A poll counts as pre-kick-off when its poll time lies strictly before its own
kick-off text (Z or +00:00 form); polls with junk or offset-less kick-offs do
not count. Outcome names are matched after trimming and lower-casing, since
feeds spell the same team with stray spaces or another case.

Plan shape of the closing prices: every pre-kick-off poll's quotes are unnested
and reduced to one row per poll and outcome before anything is shuffled; all
quotes of a poll sit in one row, so the map-side partial aggregation already
finishes that reduction and only small rows move. The latest poll per match and
outcome is then a partial ``max_by`` aggregation. Closing markets per bookmaker
keep most of what a poll lists, so there the polls are cut down and shuffled
first (:func:`closing_markets`). Either way, a match polled very often never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, LOSS, WIN
from edgebook.functions.times import parse_iso_utc
from edgebook.operators.market import kickoff, quote_rows
from edgebook.operators.prices import LONG_MATCH
from edgebook.operators.settlement import dedupe_coupons


def outcome_key(name: Column | str) -> Column:
    """Outcome name as matched across feeds: trimmed, lower case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(c))


def pre_kickoff(polls: DataFrame) -> DataFrame:
    """Polls taken strictly before their own kick-off."""
    return polls.filter(F.col("polled_at") < kickoff("commence_time"))


def poll_outcome_prices(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """Per pre-kick-off poll and outcome: quote count, best price, mean implied probability."""
    quotes = quote_rows(pre_kickoff(polls), ["seq", "id", "polled_at"], market).filter(F.col("price") > 0)
    return quotes.groupBy("seq", "id", "polled_at", outcome_key("outcome").alias("outcome_key")).agg(
        F.count("*").alias("n_quotes"),
        F.max("price").alias("best_price"),
        F.avg(1.0 / F.col("price")).alias("fair_prob"),
    )


def closing_prices(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """Per match and outcome, its prices in the latest pre-kick-off poll that quotes it."""
    prices = poll_outcome_prices(polls, market)
    latest = prices.groupBy("id", "outcome_key").agg(
        F.max_by(
            F.struct("seq", "polled_at", "n_quotes", "best_price", "fair_prob"),
            F.struct("polled_at", "seq"),
        ).alias("c")
    )
    return latest.select(
        "id", "outcome_key",
        F.col("c.seq").alias("closing_seq"),
        F.col("c.polled_at").alias("closing_polled_at"),
        F.col("c.n_quotes").alias("closing_quotes"),
        F.col("c.best_price").alias("closing_price"),
        F.col("c.fair_prob").alias("closing_fair_prob"),
    )


PICK_COLUMNS = ("id", "seq", "sport", "home", "away", "outcome", "odds", "stake")


def placed_picks(coupons: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every pick placed: open coupons (one per match id, none already in the ledger) and the ledger's WIN and LOSS bets."""
    waiting = coupons.join(ledger.select("id"), "id", "left_anti")
    open_ = dedupe_coupons(waiting).select(F.lit("open").alias("state"), *PICK_COLUMNS)
    settled = ledger.filter(F.col("status").isin(WIN, LOSS)).select(F.lit("settled").alias("state"), *PICK_COLUMNS)
    return open_.unionByName(settled)


def closing_line_value(picks: DataFrame, closing: DataFrame) -> DataFrame:
    """Each pick beside the closing price of its outcome; picks without one keep nulls."""
    keyed = picks.withColumn("outcome_key", outcome_key("outcome"))
    joined = keyed.join(closing, ["id", "outcome_key"], "left").drop("outcome_key")
    odds = F.col("odds").cast("double")
    return joined.select(
        *picks.columns,
        "closing_polled_at", "closing_quotes", "closing_price", "closing_fair_prob",
        (odds / F.col("closing_price") - 1.0).alias("clv"),
        (odds * F.col("closing_fair_prob") - 1.0).alias("closing_edge"),
        (odds > F.col("closing_price")).alias("beat_close"),
    )


def closing_line_by_league(clv: DataFrame) -> DataFrame:
    """Per league and state (open, settled): picks, picks with a closing price,
    how many and what share beat the close, mean clv and mean closing edge."""
    priced = F.col("closing_price").isNotNull()
    agg = clv.groupBy("sport", "state").agg(
        F.count("*").alias("picks"),
        F.count_if(priced).alias("priced"),
        F.count_if(F.col("beat_close")).alias("beat_close"),
        F.avg("clv").alias("mean_clv"),
        F.avg("closing_edge").alias("mean_closing_edge"),
    )
    return agg.withColumn(
        "beat_share", F.when(F.col("priced") > 0, F.col("beat_close") / F.col("priced"))
    )


def closing_line_trend(clv: DataFrame) -> DataFrame:
    """Per league and week (Monday, UTC) of the closing poll: priced picks, how many
    beat the close, mean clv and mean closing edge, to see whether the market
    is catching up with the picks over time. Picks without a closing price
    have no week and are left out."""
    priced = clv.filter(F.col("closing_price").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("closing_polled_at")))
    return priced.groupBy("sport", week.alias("week")).agg(
        F.count("*").alias("picks"),
        F.count_if(F.col("beat_close")).alias("beat_close"),
        F.avg("clv").alias("mean_clv"),
        F.avg("closing_edge").alias("mean_closing_edge"),
    )


def _first_market(b: Column, market: str) -> Column:
    """Outcomes of a bookmaker's first listed market with the given key (null if none)."""
    return F.get(F.filter(F.coalesce(b["markets"], F.array()), lambda m: m["key"] == F.lit(market)), 0)["outcomes"]


def with_their_match(polls: DataFrame, long_match: int = LONG_MATCH) -> DataFrame:
    """The polls of a match in one place, or in many places if it has more than ``long_match``."""
    long = polls.groupBy("id").count().filter(F.col("count") > long_match).select("id", F.lit(True).alias("_long"))
    if long.isEmpty():
        return polls.repartition("id")
    dealt = polls.join(F.broadcast(long), "id", "left")
    return dealt.repartition("id", F.when(F.col("_long"), F.col("seq"))).drop("_long")


def closing_markets(
    polls: DataFrame, keep: Callable[[Column], Column], market: str = DEFAULT.market, long_match: int = LONG_MATCH
) -> DataFrame:
    """Per bookmaker and match its closing market: the league (``sport``) and what ``keep`` makes of its outcomes (``kept``).

    It is taken from the latest pre-kick-off poll in which the bookmaker lists
    a complete market, from the first listing when it appears twice there. A
    market is complete when it lists at least two outcomes and every price is
    positive.

    Where polls are read, each is only cut down to what is kept, row by row.
    Listings are unnested and compared behind the shuffle, so the memory of a
    task follows the size of a partition and not that of a file.
    """
    listed = F.transform(
        F.coalesce("bookmakers", F.array()),
        lambda b: F.struct(b["key"].alias("bookmaker"), _first_market(b, market).alias("outcomes")),
    )
    complete = F.filter(listed, lambda m: (F.size(m["outcomes"]) >= 2) & F.forall(m["outcomes"], lambda o: F.coalesce(o["price"] > 0, F.lit(False))))
    kept = F.transform(complete, lambda m: F.struct(m["bookmaker"].alias("bookmaker"), keep(m["outcomes"]).alias("kept")))
    light = pre_kickoff(polls).select("id", "seq", "polled_at", "sport", kept.alias("books"))
    # An inner unnesting would have every list built twice, first to drop polls without any.
    books = with_their_match(light, long_match).select("id", "seq", "polled_at", "sport", F.posexplode_outer("books").alias("pos", "b"))
    latest = books.filter(F.col("b").isNotNull()).groupBy("id", F.col("b.bookmaker").alias("bookmaker")).agg(
        F.max_by(F.struct("sport", "b.kept"), F.struct("polled_at", "seq", -F.col("pos"))).alias("m")
    )
    return latest.select("id", "bookmaker", "m.sport", "m.kept")


def bookmaker_margin(polls: DataFrame, market: str = DEFAULT.market, long_match: int = LONG_MATCH) -> DataFrame:
    """Per bookmaker and league: mean, lowest and highest overround of its closing markets.

    A market's overround is ``sum(1 / price) - 1``. See :func:`closing_markets`
    for which market closes; the league is that poll's league key.
    """
    def overround(outcomes: Column) -> Column:
        return F.aggregate(outcomes, F.lit(0.0), lambda acc, o: acc + 1.0 / o["price"]) - 1.0

    return closing_markets(polls, overround, market, long_match).groupBy("bookmaker", "sport").agg(
        F.count("*").alias("matches"),
        F.avg("kept").alias("mean_overround"),
        F.min("kept").alias("min_overround"),
        F.max("kept").alias("max_overround"),
    )


def bookmaker_best_price_share(polls: DataFrame, market: str = DEFAULT.market, long_match: int = LONG_MATCH) -> DataFrame:
    """Per bookmaker and league: how many closing quotes it gave and how many were the best price.

    Each bookmaker's closing market per match is chosen as in
    :func:`bookmaker_margin`; an outcome's best price is the highest among
    all bookmakers' closing markets of that match (outcome names matched
    trimmed and lower-cased). Ties count as best for every bookmaker that
    quotes the top price.
    """
    def prices(outcomes: Column) -> Column:
        return F.transform(outcomes, lambda o: F.struct(o["name"].alias("name"), o["price"].alias("price")))

    latest = closing_markets(polls, prices, market, long_match)
    quotes = latest.select("id", "bookmaker", "sport", F.explode("kept").alias("q")).select(
        "id", "bookmaker", "sport", outcome_key("q.name").alias("outcome_key"), "q.price"
    ).filter(F.col("outcome_key").isNotNull())
    best = F.max("price").over(Window.partitionBy("id", "outcome_key"))
    agg = quotes.withColumn("best_price", best).groupBy("bookmaker", "sport").agg(
        F.count("*").alias("quotes"),
        F.count_if(F.col("price") == F.col("best_price")).alias("best_quotes"),
    )
    return agg.withColumn("best_share", F.col("best_quotes") / F.col("quotes"))


def bookmaker_quote_age(polls: DataFrame, stale_minutes: int = 30) -> DataFrame:
    """Per bookmaker: how old its prices were when polled.

    Every listing of a bookmaker in a poll counts once; its age is the poll
    time minus the bookmaker's ``last_update`` (ISO text in the Z or +00:00
    form; other text leaves the listing untimed). ``stale`` counts listings
    older than ``stale_minutes``, whose prices may no longer be on offer and
    so make false edges; ``ahead`` counts listings stamped after the poll,
    a clock problem in the feed.
    """
    books = polls.select("polled_at", F.explode("bookmakers").alias("b"))
    updated = parse_iso_utc(F.col("b.last_update"), require_offset=True)
    age = (F.unix_micros(F.col("polled_at")) - F.unix_micros(updated)) / F.lit(60_000_000.0)
    aged = books.select(F.col("b.key").alias("bookmaker"), age.alias("age_minutes"))
    return aged.groupBy("bookmaker").agg(
        F.count("*").alias("listings"),
        F.count("age_minutes").alias("timed"),
        F.avg("age_minutes").alias("mean_age_minutes"),
        F.max("age_minutes").alias("max_age_minutes"),
        F.count_if(F.col("age_minutes") > stale_minutes).alias("stale"),
        F.count_if(F.col("age_minutes") < 0).alias("ahead"),
    )
