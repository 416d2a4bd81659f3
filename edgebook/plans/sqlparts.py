"""Shared fragments of the reference SQL (DuckDB dialect).

The reference SQL states, table by table, what a query returns; tests run it
on DuckDB over the same Parquet tables and compare it with the Spark plan.
These fragments keep the common rules (time parsing, money sums, active rows,
the stake policy) identical across the statements.
"""

from __future__ import annotations

# The example queries' reference instant, as naive UTC and as an instant.
AS_OF = "TIMESTAMP '2026-03-20 12:00:00'"
AS_OF_TZ = "TIMESTAMPTZ '2026-03-20 12:00:00+00'"

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def iso_utc(col: str, require_offset: bool = False) -> str:
    """ISO text as a naive UTC timestamp: Z, +00:00 and (unless excluded) no offset."""
    suffix = r"(Z|\+00:00)" if require_offset else r"(Z|\+00:00)?"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_ISO}{suffix}') "
        rf"THEN try_cast(regexp_replace({col}, '(Z|\+00:00)$', '') AS TIMESTAMP) END)"
    )


def money_sum(expr: str) -> str:
    """Sum as DECIMAL(18,2), nulls as 0, no rows as 0."""
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(18,2))), 0) AS DECIMAL(18,2))"


def win_profit(stake: str, odds: str) -> str:
    """stake x odds - stake rounded half-even on the binary double value."""
    return f"CAST(printf('%.2f', CAST({stake} AS DOUBLE) * CAST({odds} AS DOUBLE) - CAST({stake} AS DOUBLE)) AS DECIMAL(18,2))"


ACTIVE = "(sport IS DISTINCT FROM 'FINANCE' AND status IS DISTINCT FROM 'ARCHIVED')"

DISCIPLINE_LABEL = "coalesce(upper(replace(replace(sport, 'soccer_', ''), '_', ' ')), 'INNE')"

# Per tracked league: past ledger profit, stake and required edge.
POLICY_CTE = """
league_profit AS (
  SELECT sport, CAST(coalesce(sum(CAST(profit AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS profit
  FROM bet_ledger WHERE sport IS NOT NULL GROUP BY sport),
policy AS (
  SELECT league_key, league_pos, icon, p AS profit,
    CAST((CASE WHEN p <= -700 THEN 125 WHEN p >= 3000 THEN 400 WHEN p >= 1000 THEN 325 ELSE 250 END)
         * (CASE WHEN hockey AND p > 0 THEN 1.25 ELSE 1 END) AS DECIMAL(18,2)) AS stake,
    CAST((CASE WHEN p <= -700 THEN 0.08 ELSE 0.035 END) - (CASE WHEN hockey THEN 0.01 ELSE 0 END)
         AS DECIMAL(6,3)) AS min_edge
  FROM (SELECT t.league_key, t.league_pos, t.icon, CAST(coalesce(lp.profit, 0) AS DECIMAL(18,2)) AS p,
               contains(lower(t.league_key), 'icehockey') AS hockey
        FROM tracked_leagues t LEFT JOIN league_profit lp ON lp.sport = t.league_key))"""


def quotes_cte(polls: str) -> str:
    """h2h quotes of the given polls with quote_pos in list order."""
    return f"""
q_books AS (
  SELECT seq, id, unnest(bookmakers) AS bk, unnest(range(0, len(bookmakers))) AS bpos FROM {polls}),
q_markets AS (
  SELECT seq, id, bpos, bk.key AS bookmaker, unnest(bk.markets) AS mk, unnest(range(0, len(bk.markets))) AS mpos
  FROM q_books),
q_outcomes AS (
  SELECT seq, id, bpos, mpos, bookmaker, unnest(mk.outcomes) AS oc, unnest(range(0, len(mk.outcomes))) AS opos
  FROM q_markets WHERE mk.key = 'h2h'),
quotes AS (
  SELECT seq, id, bookmaker, oc.name AS outcome, oc.price AS price,
         CAST(row_number() OVER (PARTITION BY seq ORDER BY bpos, mpos, opos) - 1 AS INTEGER) AS quote_pos
  FROM q_outcomes)"""


CONSENSUS_SELECT = """
  SELECT id, outcome, count(*) AS n_quotes, max(price) AS best_price, avg(1.0 / price) AS fair_prob,
         avg(1.0 / price) * max(price) - 1 AS edge, min(quote_pos) AS first_pos
  FROM quotes WHERE price > 0 GROUP BY id, outcome"""

# Usable scores of a result row: every entry of the two teams is integer text.
SCORES_USABLE = (
    "(scores IS NOT NULL AND coalesce(list_bool_and(list_transform("
    "list_filter(scores, lambda s: s.name = home_team OR s.name = away_team), "
    r"lambda s: coalesce(regexp_full_match(s.score, '\s*[0-9]+\s*'), false))), true))"
)


def goals(team: str) -> str:
    return f"coalesce(try_cast(trim(list_filter(scores, lambda s: s.name = {team})[-1].score) AS INTEGER), 0)"



def _last_usable(team: str) -> str:
    entries = f"list_filter(scores, lambda s: s.name = {team})"
    return rf"(len({entries}) = 0 OR coalesce(regexp_full_match({entries}[-1].score, '\s*[0-9]+\s*'), false))"


# The same, asked only of the entry that counts for each team.
USED_SCORES_USABLE = f"(scores IS NOT NULL AND {_last_usable('home_team')} AND {_last_usable('away_team')})"


def match_scores_cte(usable: str) -> str:
    """Goals per match from its last landed result, when completed with usable scores."""
    return f"""
latest_result AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM score_polls) WHERE rn = 1),
match_scores AS (
  SELECT id, seq AS result_seq, home_team, away_team, {goals('home_team')} AS home_goals,
         {goals('away_team')} AS away_goals
  FROM latest_result WHERE coalesce(completed, false) AND {usable})"""


MATCH_SCORES_CTE = match_scores_cte(USED_SCORES_USABLE)

DEDUPED_COUPONS_CTE = """
deduped AS (
  SELECT id, min(seq) AS seq, arg_max(home, seq) AS home, arg_max(away, seq) AS away,
         arg_max(outcome, seq) AS outcome, arg_max(odds, seq) AS odds, arg_max(stake, seq) AS stake,
         arg_max(sport, seq) AS sport, arg_max(time, seq) AS time
  FROM coupons GROUP BY id)"""


def graded_select(coupons: str) -> str:
    won = (
        "((c.outcome = m.home_team AND m.home_goals > m.away_goals) OR "
        "(c.outcome = m.away_team AND m.away_goals > m.home_goals))"
    )
    return f"""
  SELECT c.*, m.result_seq, CASE WHEN coalesce({won}, false) THEN 'WIN' ELSE 'LOSS' END AS status,
         CASE WHEN coalesce({won}, false) THEN {win_profit('c.stake', 'c.odds')}
              ELSE CAST(-c.stake AS DECIMAL(18,2)) END AS profit,
         CAST(m.home_goals AS VARCHAR) || ':' || CAST(m.away_goals AS VARCHAR) AS score
  FROM {coupons} c JOIN match_scores m ON m.id = c.id"""


# The equity curve: seed point 0, then capital plus running profit in time order.
EQUITY_CURVE_CTE = f"""
curve_rows AS (
  SELECT seq, {iso_utc('time')} AS event_time, CAST(coalesce(profit, 0) AS DECIMAL(18,2)) AS p FROM bet_ledger),
curve AS (
  SELECT 0 AS point_no, NULL::BIGINT AS seq, NULL::TIMESTAMP AS event_time, CAST(5000 AS DECIMAL(18,2)) AS bankroll
  UNION ALL
  SELECT row_number() OVER w, seq, event_time, CAST(5000 + sum(p) OVER w AS DECIMAL(18,2))
  FROM curve_rows
  WINDOW w AS (ORDER BY event_time ASC NULLS FIRST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""
