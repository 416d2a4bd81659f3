"""Price series: what each bookmaker offered on an outcome, and from when to when.

A series is one match, bookmaker and outcome name. Polls count by poll time,
so one that lands late takes its place between the others; of a match's polls
at one moment only the last landed counts.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, DRAW
from edgebook.functions.money import MONEY
from edgebook.functions.times import ts_literal
from edgebook.operators.market import EDGE_PLACES, kickoff, latest_odds_poll, quote_list, quote_rows
from edgebook.operators.ordered import value_runs

SERIES = ("id", "bookmaker", "outcome")
#: A match with more polls than this is spread over many tasks.
LONG_MATCH = 10_000
_QUOTES = "array<struct<bookmaker: string, name: string, price: double>>"
_LAST_AT_ITS_TIME = "_next is null or not (_next.polled_at <=> polled_at)"


def quoted_prices(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """One positive price per series and poll time: the last one listed.

    The nested lists are shuffled once, to settle which poll counts. Their
    quotes are unnested behind that and stay where they are.
    """
    single = (
        polls.groupBy("id", "polled_at").agg(F.max_by("bookmakers", "seq").alias("bookmakers"))
    )
    quotes = quote_rows(single, ["id", "polled_at"], market).filter(
        (F.col("price") > 0) & F.col("bookmaker").isNotNull() & F.col("outcome").isNotNull()
    )
    return quotes.groupBy("id", "polled_at", "bookmaker", "outcome").agg(F.max_by("price", "quote_key").alias("price"))


def match_runs(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """Runs of equal prices, for matches whose polls fit into a task.

    Only the quotes of the market are shuffled, once and as one text per poll,
    which packs into half the bytes of a nested list. Behind that a match's quotes are
    sorted once by series and time, and the windows follow that order.
    """
    quotes = quote_list("bookmakers", market)
    listed = polls.select("id", "polled_at", "seq", F.to_json(quotes).alias("quotes")).repartition("id")
    polled_next = F.lead(F.struct("polled_at")).over(Window.partitionBy("id").orderBy("polled_at", "seq"))
    counted = listed.withColumn("_next", polled_next).filter(_LAST_AT_ITS_TIME)
    quotes = counted.select("id", "polled_at", F.posexplode(F.from_json("quotes", _QUOTES, {"mode": "FAILFAST"})).alias("pos", "q")).select(
        "id", "q.bookmaker", F.col("q.name").alias("outcome"), "polled_at", "pos", "q.price"
    ).filter("price > 0 and bookmaker is not null and outcome is not null")

    series = Window.partitionBy(*SERIES)
    by_time = series.orderBy("polled_at")
    quoted_next = F.lead(F.struct("polled_at")).over(series.orderBy("polled_at", "pos"))
    prices = quotes.withColumn("_next", quoted_next).filter(_LAST_AT_ITS_TIME).drop("_next", "pos")
    marked = prices.select(
        "*", F.lag("price").over(by_time).alias("_before"), F.row_number().over(by_time).cast("bigint").alias("_nth"),
        F.count("*").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    starts = marked.filter("_before is null or _before <> price")
    until = F.coalesce(F.lead("_nth").over(by_time), F.col("_all") + 1)
    return starts.select(
        *SERIES, F.col("polled_at").alias("valid_from"), F.lead("polled_at").over(by_time).alias("valid_to"), "price",
        (until - F.col("_nth")).alias("polls"),
    )


def price_histories(
    polls: DataFrame, market: str = DEFAULT.market, partitions: int | None = None, long_match: int = LONG_MATCH
) -> list[DataFrame]:
    """The price history in one or two parts, each with whole matches.

    Matches with more than ``long_match`` polls, if there are any, are a part
    of their own, whose series are dealt out over ``partitions`` by time.
    """
    long = polls.groupBy("id").count().filter((F.col("count") > long_match) & F.col("id").isNotNull()).select("id")
    if long.isEmpty():
        return [match_runs(polls, market)]
    runs = value_runs(quoted_prices(polls.join(long, "id", "left_semi"), market), SERIES, "polled_at", "price", partitions)
    runs = runs.select(*SERIES, "valid_from", "valid_to", "price", F.col("n").alias("polls"))
    return [match_runs(polls.join(long, "id", "left_anti"), market), runs]


def price_history(
    polls: DataFrame, market: str = DEFAULT.market, partitions: int | None = None, long_match: int = LONG_MATCH
) -> DataFrame:
    """One row per unbroken run of equal prices in a series.

    A poll that lacks the series neither ends nor extends a run, and a price
    that returns later starts a new one.
    """
    return reduce(DataFrame.unionByName, price_histories(polls, market, partitions, long_match))


def sure_bets(polls: DataFrame, as_of: datetime, stake: float = DEFAULT.base_stake, market: str = DEFAULT.market) -> DataFrame:
    """Upcoming matches whose best prices pay more than all results cost, with the stake for each.

    A result may be spelt with spaces around it, a draw in any case. A match
    with a listed result that nobody prices is left out.
    """
    light = polls.select("id", "seq", "polled_at", "sport", "commence_time", "home_team", "away_team")
    upcoming = latest_odds_poll(light, as_of).filter(kickoff("commence_time") > ts_literal(as_of))
    teams = upcoming.select("id", "seq", F.trim("home_team").alias("home"), F.trim("away_team").alias("away")).filter("home <> away")
    read = polls.filter((F.col("polled_at") <= ts_literal(as_of)) & (kickoff("commence_time") > ts_literal(as_of)))
    name = F.trim("outcome")
    result = F.when(name == F.trim("home_team"), "home").when(name == F.trim("away_team"), "away").when(F.lower(name) == DRAW, DRAW)
    paid = F.col("price") > 0
    best = F.min_by(F.when(paid, F.struct("price", "bookmaker")), F.when(paid, F.struct(-F.col("price"), "quote_key")))
    # Each poll's quotes are reduced where they are read; light rows are joined.
    offers = quote_rows(read, ["seq", "home_team", "away_team"], market).withColumn("result", result).filter("result is not null")
    per_result = offers.groupBy("seq", "result").agg(best.alias("best")).select("seq", F.struct("result", "best.*").alias("offer"))
    matches = teams.join(per_result, "seq").groupBy("id").agg(
        F.collect_list("offer").alias("offers"), F.sum(1.0 / F.col("offer.price")).alias("cost"),
        F.count_if(F.col("offer.price").isNull()).alias("unpriced"), F.count_if(F.col("offer.result") != DRAW).alias("sides"),
    )
    margin = F.col("cost") - 1
    sure = matches.filter((F.col("unpriced") == 0) & (F.col("sides") == 2) & (F.round(margin, EDGE_PLACES) < 0))
    rows = sure.select("id", margin.alias("margin"), F.explode("offers").alias("o"))
    share = F.lit(stake) / (F.col("o.price") * (1 + F.col("margin")))
    return rows.select("id", "o.result", "o.bookmaker", "o.price", F.round(share, 2).cast(MONEY).alias("stake"), "margin")
