"""Audits over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgebook.operators import audit as A
from edgebook.operators import market as M
from edgebook.plans import sqlparts as P
from edgebook.sources.tables import read_table


def settlement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every settled bet against its match's result as now known, and the correction due."""
    return A.settlement_audit(read_table(spark, root, "bet_ledger"), read_table(spark, root, "score_polls"))


def alias_poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """What the scan loses per old league key and week, because it looks for exact tracked keys."""
    tracked = read_table(spark, root, "tracked_leagues")
    policy = M.stake_policy(tracked, M.league_profit(read_table(spark, root, "bet_ledger")))
    return A.alias_poll_gaps(
        read_table(spark, root, "odds_polls"), read_table(spark, root, "league_aliases"), tracked, policy, read_table(spark, root, "coupons")
    )


def league_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Since when each league's bets have earned more or less than before."""
    return A.league_change_points(read_table(spark, root, "bet_ledger"))


# Reference SQL (DuckDB) of the audits.

_STAKED = "coalesce(nullif(stake, 0), nullif(stawka, 0))"

SETTLEMENT_AUDIT_SQL = f"""
WITH {P.MATCH_SCORES_CTE},
bets AS (
  SELECT seq, id, outcome, odds, {_STAKED} AS stake, status AS old, CAST(profit AS DECIMAL(18,2)) AS kept, score AS old_score
  FROM bet_ledger WHERE status IN ('WIN', 'LOSS')),
graded AS (SELECT seq AS bet, status AS s, profit AS p, score AS r FROM ({P.graded_select('bets')}))
SELECT seq, id, old AS status, s AS true_status, p AS true_profit, r AS true_score,
       CASE WHEN s IS NULL THEN 'no_result' WHEN old <> s THEN 'status' WHEN coalesce(kept <> p, true) THEN 'profit'
            WHEN old_score IS DISTINCT FROM r THEN 'score' ELSE 'ok' END AS finding, p - coalesce(kept, 0) AS correction
FROM bets LEFT JOIN graded ON bet = seq"""

ALIAS_POLL_GAPS_SQL = f"""
WITH {P.POLICY_CTE},
skipped AS (
  SELECT o.*, a.old_key, a.new_key, CAST(date_trunc('week', timezone('UTC', polled_at)) AS DATE) AS week
  FROM odds_polls o JOIN league_aliases a ON a.old_key = o.sport
  WHERE a.new_key IN (SELECT league_key FROM tracked_leagues) AND a.old_key NOT IN (SELECT league_key FROM tracked_leagues)),
live AS (
  SELECT * FROM skipped WHERE {P.iso_utc('commence_time', True)} > timezone('UTC', polled_at)
    AND {P.iso_utc('commence_time', True)} < timezone('UTC', polled_at) + INTERVAL 48 HOUR
    AND id NOT IN (SELECT id FROM coupons)),
{P.quotes_cte('live')},
offers AS (
  SELECT seq, outcome, count(*) AS n, max(price) AS best, avg(1 / price) * max(price) - 1 AS edge
  FROM quotes WHERE price > 0 GROUP BY seq, outcome),
picked AS (
  SELECT old_key, id, arg_min(week, l.seq) AS week FROM live l JOIN offers o ON o.seq = l.seq JOIN policy p ON p.league_key = l.new_key
  WHERE lower(outcome) <> 'draw' AND n >= 3 AND best BETWEEN 1.80 AND 4.50 AND round(edge, 9) > CAST(min_edge AS DOUBLE)
  GROUP BY old_key, id)
SELECT s.old_key, s.week, new_key, count(*) AS polls, count(DISTINCT s.id) AS matches,
       (SELECT count(*) FROM picked p WHERE p.old_key = s.old_key AND p.week = s.week) AS lost_picks
FROM skipped s GROUP BY s.old_key, s.week, new_key"""

LEAGUE_CHANGE_POINTS_SQL = f"""
WITH r AS (
  SELECT seq, sport, {P.iso_utc('time')} AS moment, coalesce(profit, 0) / coalesce({_STAKED}, 250) AS x FROM bet_ledger
  WHERE {P.ACTIVE} AND status IN ('WIN', 'LOSS') AND sport IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER w - 1 AS k, sum(x) OVER w - x AS before, count(*) OVER (PARTITION BY sport) AS n,
         sum(x) OVER (PARTITION BY sport) AS total, stddev_pop(x) OVER (PARTITION BY sport) AS sd,
         min(x) OVER (PARTITION BY sport) < max(x) OVER (PARTITION BY sport) AS varies
  FROM r WINDOW w AS (PARTITION BY sport ORDER BY moment ASC NULLS FIRST, seq)),
splits AS (
  SELECT *, before / k AS b, (total - before) / (n - k) AS a FROM placed WHERE varies AND k >= 10 AND n - k >= 10),
weighed AS (SELECT *, abs(a - b) * sqrt(k * (n - k) / n) / sd AS strength FROM splits)
SELECT sport, n AS bets, seq AS changed_seq, moment AS changed_at, b AS return_before, a AS return_after, strength
FROM (SELECT *, row_number() OVER (PARTITION BY sport ORDER BY round(strength, 9) DESC, k) AS rn FROM weighed) WHERE rn = 1"""
