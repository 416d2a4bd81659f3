"""Market reviews: did the picks beat the closing market, and what do bookmakers keep?

``closing_line_value`` sets every placed pick (open coupons and settled WIN
or LOSS bets) beside the closing price of its outcome, the latest
pre-kick-off quote, to tell whether picks were taken above the market's final
view. ``closing_line_by_league`` sums that up per league and state.
``bookmaker_margin`` reports, per bookmaker and league, the overround of
its closing h2h markets. See :mod:`edgebook.operators.closing` for the rules
and the plan shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgebook.operators import closing as C
from edgebook.plans import sqlparts as P
from edgebook.sources.tables import read_table


def closing_line_value(spark: SparkSession, root: str) -> DataFrame:
    """Every placed pick with its outcome's closing price, clv, closing edge and whether it beat the close."""
    polls = read_table(spark, root, "odds_polls")
    picks = C.placed_picks(read_table(spark, root, "coupons"), read_table(spark, root, "bet_ledger"))
    return C.closing_line_value(picks, C.closing_prices(polls))


def closing_line_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Per league and state: picks priced at the close, share beating it, mean clv and closing edge."""
    return C.closing_line_by_league(closing_line_value(spark, root))


def closing_line_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per league and week of the closing poll: priced picks, picks beating the close, mean clv and closing edge."""
    return C.closing_line_trend(closing_line_value(spark, root))


def bookmaker_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per bookmaker and league: closing markets counted and their mean, lowest and highest overround."""
    return C.bookmaker_margin(read_table(spark, root, "odds_polls"))


def bookmaker_best_price_share(spark: SparkSession, root: str) -> DataFrame:
    """Per bookmaker and league: closing quotes, how many were the match's best price, and that share."""
    return C.bookmaker_best_price_share(read_table(spark, root, "odds_polls"))


def bookmaker_quote_age(spark: SparkSession, root: str, stale_minutes: int = 30) -> DataFrame:
    """Per bookmaker: listings, timed ones, mean and largest age in minutes at poll time, stale and ahead counts."""
    return C.bookmaker_quote_age(read_table(spark, root, "odds_polls"), stale_minutes)


# Reference SQL (DuckDB) of the market reviews.

_PRE_KICKOFF = f"""
pre AS (
  SELECT * FROM odds_polls WHERE timezone('UTC', polled_at) < {P.iso_utc('commence_time', True)})"""

CLOSING_LINE_VALUE_SQL = f"""
WITH {_PRE_KICKOFF}, {P.quotes_cte('pre')}, {P.DEDUPED_COUPONS_CTE},
poll_prices AS (
  SELECT q.seq, q.id, any_value(pre.polled_at) AS polled_at, lower(trim(q.outcome)) AS outcome_key,
         count(*) AS n_quotes, max(q.price) AS best_price, avg(1.0 / q.price) AS fair_prob
  FROM quotes q JOIN pre ON pre.seq = q.seq WHERE q.price > 0 GROUP BY q.seq, q.id, lower(trim(q.outcome))),
closing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, outcome_key ORDER BY polled_at DESC, seq DESC) AS rn
                 FROM poll_prices) WHERE rn = 1),
picks AS (
  SELECT 'open' AS state, id, seq, sport, home, away, outcome, odds, stake FROM deduped
  WHERE id NOT IN (SELECT id FROM bet_ledger WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'settled', id, seq, sport, home, away, outcome, odds, stake FROM bet_ledger WHERE status IN ('WIN', 'LOSS'))
SELECT p.state, p.id, p.seq, p.sport, p.home, p.away, p.outcome, p.odds, p.stake,
       c.polled_at AS closing_polled_at, c.n_quotes AS closing_quotes, c.best_price AS closing_price,
       c.fair_prob AS closing_fair_prob, p.odds / c.best_price - 1 AS clv, p.odds * c.fair_prob - 1 AS closing_edge,
       p.odds > c.best_price AS beat_close
FROM picks p LEFT JOIN closing c ON c.id = p.id AND c.outcome_key = lower(trim(p.outcome))"""

CLOSING_LINE_BY_LEAGUE_SQL = f"""
SELECT sport, state, count(*) AS picks, count(closing_price) AS priced,
       count(*) FILTER (WHERE beat_close) AS beat_close, avg(clv) AS mean_clv,
       avg(closing_edge) AS mean_closing_edge,
       CASE WHEN count(closing_price) > 0
            THEN count(*) FILTER (WHERE beat_close) / count(closing_price) END AS beat_share
FROM ({CLOSING_LINE_VALUE_SQL}) GROUP BY sport, state"""

CLOSING_LINE_TREND_SQL = f"""
SELECT sport, CAST(date_trunc('week', closing_polled_at) AS DATE) AS week, count(*) AS picks,
       count(*) FILTER (WHERE beat_close) AS beat_close, avg(clv) AS mean_clv, avg(closing_edge) AS mean_closing_edge
FROM ({CLOSING_LINE_VALUE_SQL}) WHERE closing_price IS NOT NULL GROUP BY 1, 2"""

_CLOSING_MARKETS_CTE = f"""
{_PRE_KICKOFF},
books AS (
  SELECT seq, id, sport, polled_at, unnest(bookmakers) AS bk, unnest(range(0, len(bookmakers))) AS bpos FROM pre),
firsts AS (
  SELECT seq, id, sport, polled_at, bpos, bk.key AS bookmaker,
         list_filter(coalesce(bk.markets, []), lambda m: m.key = 'h2h')[1].outcomes AS outs
  FROM books),
markets AS (
  SELECT seq, id, sport, polled_at, bpos, bookmaker, outs,
         list_sum(list_transform(outs, lambda o: 1.0 / o.price)) - 1 AS overround
  FROM firsts
  WHERE len(outs) >= 2 AND list_bool_and(list_transform(outs, lambda o: coalesce(o.price > 0, false)))),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bookmaker, id ORDER BY polled_at DESC, seq DESC, bpos)
                 AS rn FROM markets) WHERE rn = 1)"""

BOOKMAKER_MARGIN_SQL = f"""
WITH {_CLOSING_MARKETS_CTE}
SELECT bookmaker, sport, count(*) AS matches, avg(overround) AS mean_overround, min(overround) AS min_overround,
       max(overround) AS max_overround
FROM latest GROUP BY bookmaker, sport"""

BOOKMAKER_BEST_PRICE_SHARE_SQL = f"""
WITH {_CLOSING_MARKETS_CTE},
quotes AS (
  SELECT bookmaker, id, sport, lower(trim(o.name)) AS outcome_key, o.price AS price
  FROM (SELECT bookmaker, id, sport, unnest(outs) AS o FROM latest)),
best AS (SELECT id, outcome_key, max(price) AS best_price FROM quotes GROUP BY id, outcome_key)
SELECT bookmaker, sport, count(*) AS quotes, count(*) FILTER (WHERE q.price = b.best_price) AS best_quotes,
       count(*) FILTER (WHERE q.price = b.best_price) / count(*) AS best_share
FROM quotes q JOIN best b USING (id, outcome_key)
GROUP BY bookmaker, sport"""

BOOKMAKER_QUOTE_AGE_SQL = f"""
WITH books AS (SELECT polled_at, unnest(bookmakers) AS bk FROM odds_polls),
aged AS (
  SELECT bk.key AS bookmaker,
         (epoch_us(timezone('UTC', polled_at)) - epoch_us({P.iso_utc('bk.last_update', True)})) / 60000000.0 AS age_minutes
  FROM books)
SELECT bookmaker, count(*) AS listings, count(age_minutes) AS timed, avg(age_minutes) AS mean_age_minutes,
       max(age_minutes) AS max_age_minutes, count(*) FILTER (WHERE age_minutes > 30) AS stale,
       count(*) FILTER (WHERE age_minutes < 0) AS ahead
FROM aged GROUP BY bookmaker"""
