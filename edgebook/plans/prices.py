"""Price reviews over the landed odds polls."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from edgebook.config import EXAMPLE_AS_OF
from edgebook.operators import leads
from edgebook.operators import prices as PR
from edgebook.operators import settlement as S
from edgebook.operators import winning
from edgebook.plans import sqlparts as P
from edgebook.sources.tables import read_table


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each bookmaker offered which price on an outcome."""
    return PR.price_history(read_table(spark, root, "odds_polls"))


def sure_bets(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Upcoming matches that pay whatever happens, with the stake for each result."""
    return PR.sure_bets(read_table(spark, root, "odds_polls"), as_of)


def bookmaker_leads(spark: SparkSession, root: str) -> DataFrame:
    """Which bookmakers move their prices first, who follows them, and how fast."""
    return leads.bookmaker_leads(*PR.price_histories(read_table(spark, root, "odds_polls")))


#: Matches kicking off before this teach how often prices come true.
LEARN_UNTIL = datetime(2026, 3, 14, tzinfo=timezone.utc)


def win_probabilities(spark: SparkSession, root: str, learn_until: datetime = LEARN_UNTIL) -> DataFrame:
    """Later matches priced without the bookmakers' margin, by what earlier ones came to."""
    scores = S.match_scores(S.latest_results(read_table(spark, root, "score_polls")))
    return winning.win_probabilities(read_table(spark, root, "odds_polls"), scores, learn_until)


# Reference SQL (DuckDB) of the price reviews.

PRICE_HISTORY_CTE = """
single AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, polled_at ORDER BY seq DESC) AS rn FROM odds_polls)
  WHERE rn = 1),
ph_books AS (SELECT id, polled_at, unnest(bookmakers) AS bk, unnest(range(0, len(bookmakers))) AS b FROM single),
ph_markets AS (
  SELECT id, polled_at, b, bk.key AS bookmaker, unnest(bk.markets) AS mk, unnest(range(0, len(bk.markets))) AS m FROM ph_books),
ph_quotes AS (
  SELECT id, polled_at, b, m, bookmaker, unnest(mk.outcomes) AS oc, unnest(range(0, len(mk.outcomes))) AS o
  FROM ph_markets WHERE mk.key = 'h2h'),
series AS (
  SELECT id, bookmaker, oc.name AS outcome, polled_at, arg_max(oc.price, b * 1000000 + m * 1000 + o) AS price
  FROM ph_quotes WHERE oc.price > 0 AND bookmaker IS NOT NULL AND oc.name IS NOT NULL GROUP BY ALL),
stepped AS (
  SELECT *, lag(price) OVER w IS DISTINCT FROM price AS starts FROM series
  WINDOW w AS (PARTITION BY id, bookmaker, outcome ORDER BY polled_at)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id, bookmaker, outcome ORDER BY polled_at) AS run FROM stepped),
runs AS (
  SELECT id, bookmaker, outcome, min(polled_at) AS valid_from, any_value(price) AS price, count(*) AS polls
  FROM numbered GROUP BY id, bookmaker, outcome, run),
history AS (
  SELECT id, bookmaker, outcome, valid_from,
         lead(valid_from) OVER (PARTITION BY id, bookmaker, outcome ORDER BY valid_from) AS valid_to, price, polls
  FROM runs)"""

PRICE_HISTORY_SQL = f"""
WITH {PRICE_HISTORY_CTE}
SELECT id, bookmaker, outcome, valid_from, valid_to, price, polls FROM history"""

BOOKMAKER_LEADS_SQL = f"""
WITH {PRICE_HISTORY_CTE},
stepped_runs AS (SELECT *, lag(price) OVER (PARTITION BY id, bookmaker, outcome ORDER BY valid_from) AS old FROM history),
moves AS (SELECT id, bookmaker, outcome, valid_from AS at, price > old AS up FROM stepped_runs WHERE old IS NOT NULL),
pairs AS (
  SELECT l.bookmaker AS leader, f.bookmaker AS follower, f.id, date_diff('microsecond', l.at, f.at) / 60000000 AS lag,
         rank() OVER (PARTITION BY f.id, f.outcome, f.bookmaker, f.at ORDER BY l.at DESC) AS rk
  FROM moves f JOIN moves l ON l.id = f.id AND l.outcome = f.outcome AND l.up = f.up AND l.bookmaker <> f.bookmaker
       AND l.at < f.at AND l.at >= f.at - INTERVAL 24 HOUR),
led AS (
  SELECT leader, follower, count(*) AS answers, count(DISTINCT id) AS matches, avg(lag) AS mean_lag
  FROM pairs WHERE rk = 1 GROUP BY leader, follower)
SELECT l.*, coalesce(b.answers, 0) AS answers_back FROM led l LEFT JOIN led b ON b.leader = l.follower AND b.follower = l.leader"""

SURE_BETS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, seq DESC) AS rn
                 FROM odds_polls WHERE polled_at <= {P.AS_OF_TZ})
  WHERE rn = 1 AND {P.iso_utc('commence_time', True)} > {P.AS_OF} AND trim(home_team) <> trim(away_team)),
{P.quotes_cte('latest')},
named AS (
  SELECT q.*, CASE WHEN trim(outcome) = trim(home_team) THEN 'home' WHEN trim(outcome) = trim(away_team) THEN 'away'
                   WHEN lower(trim(outcome)) = 'draw' THEN 'draw' END AS result
  FROM quotes q JOIN latest l ON l.seq = q.seq),
best AS (
  SELECT id, result, max(price) FILTER (WHERE price > 0) AS price,
         arg_min(bookmaker, -price * 1000000000 + quote_pos) FILTER (WHERE price > 0) AS bookmaker
  FROM named WHERE result IS NOT NULL GROUP BY id, result),
margins AS (
  SELECT id, sum(1 / price) - 1 AS margin FROM best GROUP BY id
  HAVING count(*) = count(price) AND count(*) FILTER (WHERE result <> 'draw') = 2)
SELECT b.id, result, bookmaker, price, CAST(round(250 / (price * (1 + margin)), 2) AS DECIMAL(18,2)) AS stake, margin
FROM best b JOIN margins m ON m.id = b.id WHERE round(margin, 9) < 0"""
