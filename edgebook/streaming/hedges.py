"""Watching open bets: each is reported once, when backing the other results locks in a profit.

Odds polls arrive in landing order and each is judged alone. What has been
reported is kept as keyed state, one number per reported bet, so a trigger's
work follows its own polls and never reads what earlier ones reported. The
outbox is a file sink: with the checkpoint, a restart reports nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, DRAW
from edgebook.operators.market import EDGE_PLACES, kickoff, quote_list
from edgebook.operators.settlement import dedupe_coupons
from edgebook.plans import sqlparts as P
from edgebook.session import new_work_dir
from edgebook.sources.tables import read_table
from edgebook.streaming.keyed import first_of_each
from edgebook.streaming.sources import table_stream, trigger_options

#: The least profit worth reporting.
LEAST_PROFIT = 0.01
REPORT_SCHEMA = "id string, poll_seq bigint, outcome string, hedge_stake double, locked_profit double, message string"


def open_bets(coupons: DataFrame, ledger: DataFrame) -> DataFrame:
    """Coupons that aren't settled, each with the payout that it promises."""
    waiting = dedupe_coupons(coupons).join(ledger.select("id"), "id", "left_anti")
    return waiting.select("id", "outcome", "stake", (F.col("stake") * F.col("odds")).alias("payout"))


def result_prices(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """Per poll before kick-off, the best price of home, away and draw, and whether a draw is listed.

    All of it comes from the poll's own row; the nested lists go no further.
    """
    quotes = polls.filter(kickoff("commence_time") > F.col("polled_at")).select(
        "id", F.col("seq").alias("poll_seq"), "home_team", "away_team", quote_list("bookmakers", market).alias("q")
    ).filter(F.trim("home_team") != F.trim("away_team"))

    def of(named) -> F.Column:
        return F.filter("q", lambda q: named(F.trim(q["name"])))

    def best(found) -> F.Column:
        return F.array_max(F.transform(F.filter(found, lambda q: q["price"] > 0), lambda q: q["price"]))

    is_draw = lambda name: F.lower(name) == DRAW
    return quotes.select(
        "id", "poll_seq", "home_team", "away_team",
        best(of(lambda name: name == F.trim("home_team"))).alias("home"), best(of(lambda name: name == F.trim("away_team"))).alias("away"),
        best(of(is_draw)).alias("draw"), (F.size(of(is_draw)) > 0).alias("may_draw"),
    )


def hedges(polls: DataFrame, bets: DataFrame) -> DataFrame:
    """Every poll at which an open bet can be closed with a profit, whatever the result.

    The other results are staked so that each pays what the bet would.
    """
    offers = result_prices(polls).join(bets, "id")
    other = F.when(F.col("outcome") == F.col("home_team"), F.col("away")).when(F.col("outcome") == F.col("away_team"), F.col("home"))
    hedge = F.col("payout") / other + F.when(F.col("may_draw"), F.col("payout") / F.col("draw")).otherwise(0.0)
    found = offers.withColumn("hedge_stake", hedge).withColumn("locked_profit", F.col("payout") - F.col("stake") - F.col("hedge_stake"))
    message = F.format_string(
        "%s vs %s: %s can be closed for %.2f PLN with a profit of %.2f PLN", "home_team", "away_team", "outcome", "hedge_stake", "locked_profit"
    )
    return found.filter(F.round("locked_profit", EDGE_PLACES) >= LEAST_PROFIT).select(
        "id", "poll_seq", "outcome", "hedge_stake", "locked_profit", message.alias("message")
    )


def start_hedges(spark: SparkSession, polls: DataFrame, bets: DataFrame, outbox: str, checkpoint: str, processing_time: str | None = None):
    """Start the watch; reports are appended to the ``outbox`` folder."""
    return (
        first_of_each(hedges(polls, bets), "id", "poll_seq").writeStream.format("parquet")
        .option("path", outbox)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def stream_hedges(spark: SparkSession, root: str) -> DataFrame:
    """Run the watch over the landed odds polls and return its reports."""
    work = new_work_dir(spark, "stream-hedges")
    bets = open_bets(read_table(spark, root, "coupons"), read_table(spark, root, "bet_ledger"))
    start_hedges(spark, table_stream(spark, root, "odds_polls"), bets, f"{work}/outbox", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{work}/outbox").select("id", "poll_seq", "hedge_stake", "locked_profit")


# Reference SQL (DuckDB): the batch replay the stream must equal.
STREAM_HEDGES_SQL = f"""
WITH {P.DEDUPED_COUPONS_CTE},
bets AS (SELECT *, stake * odds AS payout FROM deduped WHERE id NOT IN (SELECT id FROM bet_ledger)),
live AS (
  SELECT o.*, b.outcome AS backed, b.stake, b.payout FROM odds_polls o JOIN bets b ON b.id = o.id
  WHERE {P.iso_utc('commence_time', True)} > timezone('UTC', polled_at) AND trim(home_team) <> trim(away_team)
    AND b.outcome IN (home_team, away_team)),
{P.quotes_cte('live')},
named AS (
  SELECT q.seq, CASE WHEN trim(q.outcome) = trim(home_team) THEN home_team WHEN trim(q.outcome) = trim(away_team) THEN away_team
                     WHEN lower(trim(q.outcome)) = 'draw' THEN 'draw' END AS result, price
  FROM quotes q JOIN live l ON l.seq = q.seq),
best AS (SELECT seq, result, max(price) FILTER (WHERE price > 0) AS price FROM named WHERE result IS NOT NULL GROUP BY seq, result),
hedged AS (
  SELECT id, l.seq AS poll_seq, sum(payout / price) AS hedge_stake, any_value(payout - stake) AS won
  FROM live l JOIN best b ON b.seq = l.seq AND b.result <> backed GROUP BY id, l.seq
  HAVING count(*) = count(price) AND count(*) FILTER (WHERE result <> 'draw') = 1)
SELECT id, poll_seq, hedge_stake, won - hedge_stake AS locked_profit FROM hedged
WHERE round(won - hedge_stake, 9) >= 0.01 QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_seq) = 1"""
