"""Backtests: replaying the scan at every poll, and restaking the ledger.

``pick_backtest`` judges every poll of a tracked league at its own poll
time, keeps each match's first pick and grades it against the match's last
landed result. ``bankroll_replay`` restakes the ledger's bets in time order
from each league's replayed profit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.config import WIN
from edgebook.functions.money import money_sum
from edgebook.operators import market as M
from edgebook.operators import replay as RP
from edgebook.operators import settlement as S
from edgebook.plans import sqlparts as P
from edgebook.sources.tables import read_table


def first_poll_picks(spark: SparkSession, root: str) -> DataFrame:
    """Per match, the pick of its lowest-seq poll that yields one (no coupon exclusion)."""
    tracked = read_table(spark, root, "tracked_leagues")
    policy = M.stake_policy(tracked, M.league_profit(read_table(spark, root, "bet_ledger")))
    return RP.poll_picks(read_table(spark, root, "odds_polls"), tracked, policy)


def graded_first_picks(spark: SparkSession, root: str) -> DataFrame:
    """Each match's first backtested pick, graded against its last landed result (null when ungraded)."""
    picks = first_poll_picks(spark, root).select(
        "id", "sport", F.col("outcome"), F.col("best_price").alias("odds"), "stake", "edge"
    )
    scores = S.match_scores(S.latest_results(read_table(spark, root, "score_polls")))
    return S.grade(picks, scores, how="left").withColumnRenamed("profit", "graded_profit")


def _backtest_figures(graded: DataFrame, *keys) -> DataFrame:
    is_graded = F.col("status").isNotNull()
    return graded.groupBy(*keys).agg(
        F.count("*").alias("picks"),
        F.count_if(is_graded).alias("graded"),
        F.count_if(F.col("status") == WIN).alias("wins"),
        money_sum("graded_profit").alias("profit"),
        money_sum(F.when(is_graded, F.col("stake"))).alias("staked"),
    ).withColumn(
        "roi",
        F.when(F.col("staked") != 0, F.col("profit").cast("double") / F.col("staked").cast("double") * 100),
    )


def pick_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked league: backtested first picks, graded ones, wins, profit, stakes and roi."""
    return _backtest_figures(graded_first_picks(spark, root), "sport")


def backtest_by_edge(spark: SparkSession, root: str, band_width: float = 0.025) -> DataFrame:
    """The backtest per band of the pick's edge at pick time: [w x floor(edge / w), + w).

    Tells whether larger edges really earned more, to tune the required edge.
    """
    # Decimals, so that an edge right at a band's limit is not rounded into the band below.
    width = F.lit(band_width).cast("decimal(8,3)")
    low = (F.floor(F.col("edge").cast("decimal(18,9)") / width) * width).cast("decimal(8,3)")
    graded = graded_first_picks(spark, root).withColumn("edge_low", low)
    out = _backtest_figures(graded, "edge_low")
    return out.select(
        "edge_low", (F.col("edge_low") + F.lit(band_width)).cast("decimal(8,3)").alias("edge_high"),
        "picks", "graded", "wins", "profit", "staked", "roi",
    )


def bankroll_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every WIN or LOSS bet restaked from its league's replayed profit, with the running bankroll."""
    return RP.replay_stakes(read_table(spark, root, "bet_ledger")).select("seq", "sport", "stake", "profit", "bankroll")


def stake_tier_history(spark: SparkSession, root: str) -> DataFrame:
    """Per league, month and stake tier of the replayed staking: bets, wins, stakes and profit."""
    return RP.stake_tier_history(RP.replay_stakes(read_table(spark, root, "bet_ledger")))





# Reference SQL (DuckDB): every tracked poll judged at its own poll time, the
# first pick per match, graded against the match's last landed result.

FIRST_POLL_PICKS_CTE = f"""
{P.POLICY_CTE},
live AS (
  SELECT p.* FROM odds_polls p JOIN tracked_leagues t ON t.league_key = p.sport
  WHERE {P.iso_utc('p.commence_time', True)} > timezone('UTC', p.polled_at)
    AND {P.iso_utc('p.commence_time', True)} < timezone('UTC', p.polled_at) + INTERVAL 48 HOUR),
{P.quotes_cte('live')},
cons AS (
  SELECT seq, id, outcome, count(*) AS n_quotes, max(price) AS best_price, avg(1.0 / price) * max(price) - 1 AS edge,
         min(quote_pos) AS first_pos
  FROM quotes WHERE price > 0 GROUP BY seq, id, outcome),
cand AS (
  SELECT c.*, l.sport, pol.stake FROM cons c JOIN live l ON l.seq = c.seq JOIN policy pol ON pol.league_key = l.sport
  WHERE lower(c.outcome) <> 'draw' AND c.n_quotes >= 3 AND c.best_price BETWEEN 1.80 AND 4.50
    AND round(c.edge, 9) > CAST(pol.min_edge AS DOUBLE)),
per_poll AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY round(edge, 9) DESC, first_pos) AS rk
                 FROM cand) WHERE rk = 1),
first_pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rk2 FROM per_poll) WHERE rk2 = 1)"""

BACKTEST_BY_EDGE_SQL = f"""
WITH {FIRST_POLL_PICKS_CTE}, {P.MATCH_SCORES_CTE},
picks AS (SELECT id, sport, outcome, best_price AS odds, stake,
                 CAST(floor(CAST(edge AS DECIMAL(18,9)) * 40) * 0.025 AS DECIMAL(8,3)) AS edge_low FROM first_pick),
graded AS ({P.graded_select('picks')}),
agg AS (
  SELECT p.edge_low, count(*) AS picks, count(g.id) AS graded, count(*) FILTER (WHERE g.status = 'WIN') AS wins,
         {P.money_sum('g.profit')} AS profit, {P.money_sum('CASE WHEN g.id IS NOT NULL THEN p.stake END')} AS staked
  FROM picks p LEFT JOIN graded g ON g.id = p.id GROUP BY p.edge_low)
SELECT edge_low, CAST(edge_low + 0.025 AS DECIMAL(8,3)) AS edge_high, picks, graded, wins, profit, staked,
       CASE WHEN staked <> 0 THEN CAST(profit AS DOUBLE) / CAST(staked AS DOUBLE) * 100 END AS roi
FROM agg"""

PICK_BACKTEST_SQL = f"""
WITH {FIRST_POLL_PICKS_CTE}, {P.MATCH_SCORES_CTE},
picks AS (SELECT id, sport, outcome, best_price AS odds, stake FROM first_pick),
graded AS ({P.graded_select('picks')}),
agg AS (
  SELECT p.sport, count(*) AS picks, count(g.id) AS graded, count(*) FILTER (WHERE g.status = 'WIN') AS wins,
         {P.money_sum('g.profit')} AS profit, {P.money_sum('CASE WHEN g.id IS NOT NULL THEN p.stake END')} AS staked
  FROM picks p LEFT JOIN graded g ON g.id = p.id GROUP BY p.sport)
SELECT sport, picks, graded, wins, profit, staked,
       CASE WHEN staked <> 0 THEN CAST(profit AS DOUBLE) / CAST(staked AS DOUBLE) * 100 END AS roi
FROM agg"""
