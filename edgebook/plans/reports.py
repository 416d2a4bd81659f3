"""Report and dashboard queries over the ledger and the coupon table.

Each function reads the tables it needs from a folder of landed tables and
returns one DataFrame; none collects data to the driver.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, EXAMPLE_AS_OF, LOSS, WIN
from edgebook.functions.labels import alert_label, dashboard_label, discipline_label, report_label
from edgebook.functions.money import MONEY, money_sum, ratio_pct
from edgebook.functions.times import parse_iso_utc, ts_literal
from edgebook.operators import maintenance as MT
from edgebook.operators import outbox as O
from edgebook.operators import reporting as R
from edgebook.plans import sqlparts as P
from edgebook.sources.tables import read_table

log = logging.getLogger(__name__)

EXAMPLE_DAY = date(2026, 3, 19)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bet_ledger")


def active_bets(spark: SparkSession, root: str) -> DataFrame:
    return R.active_bets(_ledger(spark, root)).select("seq", "id", "sport", "status", "profit")


def bankroll_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.bankroll_totals(_ledger(spark, root))


def settled_yield(spark: SparkSession, root: str) -> DataFrame:
    return R.settled_yield(_ledger(spark, root))


def hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return R.hit_rate(_ledger(spark, root))


def win_rate(spark: SparkSession, root: str) -> DataFrame:
    return R.win_rate(_ledger(spark, root))


def trailing_profit(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    return R.trailing_profit(_ledger(spark, root), as_of)


def day_profit(spark: SparkSession, root: str, day: date = EXAMPLE_DAY) -> DataFrame:
    return R.day_profit(_ledger(spark, root), day)


def monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_profit(_ledger(spark, root))


def discipline_ranking(spark: SparkSession, root: str) -> DataFrame:
    return R.discipline_ranking(_ledger(spark, root))


def league_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.league_breakdown(_ledger(spark, root))


def league_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Per league: bets, profit, turnover, yield, the best level reached and the deepest fall from it."""
    return R.league_drawdown(_ledger(spark, root))


def odds_band_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per 0.25-wide odds band of settled bets: bets, wins, hit rate, implied probability, profit and yield."""
    return R.odds_band_calibration(_ledger(spark, root))


def cash_moved(spark: SparkSession, root: str) -> DataFrame:
    return R.cash_moved(_ledger(spark, root))


def dashboard_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_counts(_ledger(spark, root), read_table(spark, root, "coupons"))


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return R.equity_curve(_ledger(spark, root))


def equity_tail(spark: SparkSession, root: str, n: int = DEFAULT.curve_points) -> DataFrame:
    return R.equity_tail(_ledger(spark, root), n)


def downsample_curve(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    return R.downsample_curve(R.equity_curve(_ledger(spark, root)), buckets)


def ledger_tail(spark: SparkSession, root: str, n: int = 5, newest_first: bool = True) -> DataFrame:
    return R.ledger_tail(_ledger(spark, root), n, newest_first).select("position", "seq", "id", "status", "profit")


def recent_bets(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.recent_bets(_ledger(spark, root), n).select("position", "seq", "home", "away", "shown", "profit")


def first_coupons(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.first_coupons(read_table(spark, root, "coupons"), n).select(
        "position", "seq", "id", "home", "away", "time"
    )


def league_history(spark: SparkSession, root: str) -> DataFrame:
    return R.league_history(_ledger(spark, root)).select(
        "seq", "sport", "rank", "profit", "league_profit", "league_bets"
    )


def dashboard_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline tiles in one row, from one ledger scan plus counts."""
    ledger = _ledger(spark, root)
    active = R.is_active()
    tiles = ledger.agg(
        money_sum(F.when(active, F.col("profit"))).alias("profit"),
        F.count_if(active & (F.col("status") == WIN)).alias("wins"),
        F.count_if(active & (F.col("status") == LOSS)).alias("losses"),
        F.count_if(active).alias("active_bets"),
    )
    cash = R.cash_moved(ledger).scalar()
    open_coupons = read_table(spark, root, "coupons").agg(F.count("*")).scalar()
    return tiles.select(
        "profit",
        "wins",
        "losses",
        ratio_pct(F.col("wins"), F.col("wins") + F.col("losses"), 1).alias("hit_rate"),
        cash.alias("cash_moved"),
        open_coupons.alias("open_coupons"),
        "active_bets",
    )


def full_report(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Overall, today, month and discipline sections from one grouping-sets aggregation.

    An empty ledger gives no rows and a notice in the log.
    """
    ledger = _ledger(spark, root)
    if ledger.isEmpty():
        log.warning("The ledger has no bets yet: the report is empty.")
    t = parse_iso_utc("time")
    today = F.to_date(ts_literal(as_of))
    rows = ledger.select(
        "seq",
        F.coalesce(F.col("profit").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("p"),
        F.date_format(t, "yyyy-MM").alias("month"),
        discipline_label("sport").alias("label"),
        (F.to_date(t) == today).alias("is_today"),
    )
    agg = rows.groupingSets([[], ["month"], ["label"]], "month", "label").agg(
        F.grouping_id().alias("gid"),
        F.sum("p").cast(MONEY).alias("profit"),
        F.count("*").alias("n"),
        F.count_if(F.col("p") > 0).alias("wins"),
        F.coalesce(F.sum(F.when(F.col("is_today"), F.col("p"))), F.lit(0)).cast(MONEY).alias("today_profit"),
        F.count_if(F.col("is_today")).alias("today_n"),
        F.min("seq").alias("first_seq"),
    )
    total = agg.filter(F.col("gid") == 3)
    overall = total.filter(F.col("n") > 0).select(
        F.lit("overall").alias("section"), F.lit(1).alias("position"), F.lit(None).cast("string").alias("label"),
        "profit", "n", F.round(F.col("wins") / F.col("n") * 100.0, 1).alias("win_rate"),
    )
    today_row = total.filter(F.col("n") > 0).select(
        F.lit("today").alias("section"), F.lit(1).alias("position"),
        F.date_format(ts_literal(as_of), "dd.MM").alias("label"),
        F.col("today_profit").alias("profit"), F.col("today_n").alias("n"),
        F.lit(None).cast("double").alias("win_rate"),
    )
    # Month and label groups are small (one row per month or label).
    months = agg.filter(F.col("gid") == 1).select(
        F.lit("month").alias("section"),
        F.row_number().over(Window.orderBy(F.col("month").desc_nulls_last())).alias("position"),
        F.col("month").alias("label"), "profit", "n", F.lit(None).cast("double").alias("win_rate"),
    )
    labels = agg.filter(F.col("gid") == 2).select(
        F.lit("discipline").alias("section"),
        F.row_number().over(Window.orderBy(F.col("profit").desc(), F.col("first_seq").asc())).alias("position"),
        "label", "profit", "n", F.lit(None).cast("double").alias("win_rate"),
    )
    out = overall.unionByName(today_row).unionByName(months).unionByName(labels)
    return out.select(
        "section", F.col("position").cast("int"), "label", F.col("profit").cast(MONEY), "n", "win_rate",
        (F.col("profit") >= 0).alias("positive"),
    )


def league_labels(spark: SparkSession, root: str) -> DataFrame:
    sports = _ledger(spark, root).select("sport").distinct()
    return sports.select(
        "sport",
        alert_label("sport").alias("alert"),
        report_label("sport").alias("report"),
        dashboard_label("sport").alias("dashboard"),
    )


def ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    return O.ledger_lines(_ledger(spark, root))


def league_country(spark: SparkSession, root: str) -> DataFrame:
    return MT.league_country(_ledger(spark, root), read_table(spark, root, "country_rules"))


def league_table_flags(spark: SparkSession, root: str) -> DataFrame:
    table = R.league_breakdown(_ledger(spark, root))
    flagged = MT.with_country(table, read_table(spark, root, "country_rules"))
    return flagged.select("sport", "code", "profit", "bets", "position")


def country_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit, bet count and league count per country code over active rows.

    League keys are resolved to codes once per distinct key, then the rows
    are aggregated per code; a null league key counts as one league.
    """
    active = R.active_bets(_ledger(spark, root)).select("sport", "profit")
    per_league = active.groupBy("sport").agg(money_sum("profit").alias("profit"), F.count("*").alias("bets"))
    coded = MT.with_country(per_league, read_table(spark, root, "country_rules"))
    return coded.groupBy("code").agg(
        F.sum("profit").cast(MONEY).alias("profit"),
        F.sum("bets").cast("long").alias("bets"),
        F.count("*").alias("leagues"),
    )


def alias_league_profit(spark: SparkSession, root: str) -> DataFrame:
    return MT.alias_league_profit(_ledger(spark, root), read_table(spark, root, "league_aliases"))


# Reference SQL (DuckDB) of the report queries.

_TURNOVER = (
    "coalesce(nullif(CAST(stake AS DECIMAL(18,2)), 0), nullif(CAST(stawka AS DECIMAL(18,2)), 0), 250)"
)


def _pct(num: str, den: str, places: int) -> str:
    return f"CASE WHEN {den} > 0 THEN round(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100, {places}) ELSE 0.0 END"


ACTIVE_BETS_SQL = f"SELECT seq, id, sport, status, profit FROM bet_ledger WHERE {P.ACTIVE}"

BANKROLL_TOTALS_SQL = f"""
SELECT s AS profit, CAST(5000 + s AS DECIMAL(18,2)) AS bankroll, t AS turnover, {_pct('s', 't', 2)} AS yield
FROM (SELECT {P.money_sum('profit')} AS s, CAST(coalesce(sum({_TURNOVER}), 0) AS DECIMAL(18,2)) AS t FROM bet_ledger)"""

SETTLED_YIELD_SQL = f"""
SELECT s AS profit, CAST(5000 + s AS DECIMAL(18,2)) AS bankroll, t AS turnover, {_pct('s', 't', 2)} AS yield
FROM (SELECT {P.money_sum('profit')} AS s,
             {P.money_sum("CASE WHEN status IN ('WIN', 'LOSS') THEN stake END")} AS t FROM bet_ledger)"""

HIT_RATE_SQL = f"""
SELECT w AS wins, l AS losses, {_pct('w', 'w + l', 1)} AS hit_rate
FROM (SELECT count(*) FILTER (WHERE status = 'WIN') AS w, count(*) FILTER (WHERE status = 'LOSS') AS l
      FROM bet_ledger)"""

WIN_RATE_SQL = f"""
SELECT s AS profit, n AS rows, pos AS positive, {_pct('pos', 'n', 1)} AS win_rate
FROM (SELECT {P.money_sum('profit')} AS s, count(*) AS n, count(*) FILTER (WHERE profit > 0) AS pos FROM bet_ledger)"""

TRAILING_PROFIT_SQL = f"""
SELECT {P.money_sum('profit')} AS profit, count(*) AS rows FROM bet_ledger
WHERE {P.iso_utc('time', True)} > {P.AS_OF} - INTERVAL 24 HOUR"""

DAY_PROFIT_SQL = f"""
SELECT DATE '2026-03-19' AS day, {P.money_sum('profit')} AS profit, count(*) AS rows FROM bet_ledger
WHERE CAST({P.iso_utc('time')} AS DATE) = DATE '2026-03-19'"""

MONTHLY_PROFIT_SQL = f"""
SELECT month, profit, rows, CAST(row_number() OVER (ORDER BY month DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT strftime({P.iso_utc('time')}, '%Y-%m') AS month, {P.money_sum('profit')} AS profit, count(*) AS rows
      FROM bet_ledger GROUP BY 1)"""

DISCIPLINE_RANKING_SQL = f"""
SELECT label, profit, rows, CAST(row_number() OVER (ORDER BY profit DESC, first_seq) AS INTEGER) AS position
FROM (SELECT {P.DISCIPLINE_LABEL} AS label, {P.money_sum('profit')} AS profit, count(*) AS rows, min(seq) AS first_seq
      FROM bet_ledger GROUP BY 1)"""

_BREAKDOWN = f"""
SELECT sport, profit, bets, CAST(row_number() OVER (ORDER BY profit DESC, first_seq) AS INTEGER) AS position
FROM (SELECT sport, {P.money_sum('profit')} AS profit, count(*) AS bets, min(seq) AS first_seq
      FROM bet_ledger WHERE {P.ACTIVE} GROUP BY sport)"""

LEAGUE_BREAKDOWN_SQL = _BREAKDOWN

LEAGUE_DRAWDOWN_SQL = f"""
WITH r AS (
  SELECT sport, seq, {P.iso_utc('time')} AS event_time, CAST(coalesce(CAST(profit AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS p,
         {_TURNOVER} AS t
  FROM bet_ledger WHERE {P.ACTIVE}),
c AS (
  SELECT *, sum(p) OVER w AS cum, greatest(0, max(s) OVER w) AS peak
  FROM (SELECT *, sum(p) OVER w AS s FROM r
        WINDOW w AS (PARTITION BY sport ORDER BY event_time ASC NULLS FIRST, seq ROWS UNBOUNDED PRECEDING))
  WINDOW w AS (PARTITION BY sport ORDER BY event_time ASC NULLS FIRST, seq ROWS UNBOUNDED PRECEDING)),
agg AS (
  SELECT sport, count(*) AS bets, {P.money_sum('p')} AS profit, {P.money_sum('t')} AS turnover,
         CAST(max(peak) AS DECIMAL(18,2)) AS peak_profit, CAST(max(peak - cum) AS DECIMAL(18,2)) AS max_drawdown
  FROM c GROUP BY sport)
SELECT *, {_pct('profit', 'turnover', 2)} AS yield FROM agg"""

ODDS_BAND_CALIBRATION_SQL = f"""
WITH agg AS (
  SELECT CAST(floor(odds / 0.25) * 0.25 AS DECIMAL(10,2)) AS band_low, count(*) AS bets,
         count(*) FILTER (WHERE status = 'WIN') AS wins, avg(1.0 / odds) AS implied_prob,
         {P.money_sum('profit')} AS profit, {P.money_sum(_TURNOVER)} AS turnover
  FROM bet_ledger WHERE status IN ('WIN', 'LOSS') AND odds > 0 GROUP BY 1)
SELECT band_low, CAST(band_low + 0.25 AS DECIMAL(10,2)) AS band_high, bets, wins, wins / bets AS hit_rate, implied_prob,
       wins / bets - implied_prob AS excess_hit_rate, profit, turnover, {_pct('profit', 'turnover', 2)} AS yield
FROM agg"""

CASH_MOVED_SQL = f"""
SELECT {P.money_sum('abs(profit)')} AS cash_moved FROM bet_ledger
WHERE (sport IS NOT DISTINCT FROM 'FINANCE' OR entry_type IS NOT DISTINCT FROM 'WITHDRAW')
  AND status IS DISTINCT FROM 'ARCHIVED'"""

DASHBOARD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM coupons) AS open_coupons,
       (SELECT count(*) FROM bet_ledger WHERE {P.ACTIVE}) AS active_bets"""

EQUITY_CURVE_SQL = f"""
WITH {P.EQUITY_CURVE_CTE}
SELECT point_no, seq, event_time, bankroll FROM curve"""

EQUITY_TAIL_SQL = f"""
WITH {P.EQUITY_CURVE_CTE}
SELECT point_no, bankroll FROM curve ORDER BY point_no DESC LIMIT 100"""

DOWNSAMPLE_CURVE_SQL = f"""
WITH {P.EQUITY_CURVE_CTE}, n AS (SELECT count(*) AS n FROM curve)
SELECT point_no, event_time, bankroll FROM curve, n
WHERE point_no % CAST(ceil(n / 8.0) AS BIGINT) = 0 OR point_no = n - 1"""

LEDGER_TAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS position, seq, id, status, profit
FROM (SELECT * FROM bet_ledger ORDER BY seq DESC LIMIT 5)"""

RECENT_BETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS position, seq, home, away,
       coalesce(nullif(score, ''), '@' || regexp_replace(regexp_replace(CAST(CAST(odds AS DECIMAL(18,6)) AS VARCHAR),
                '0+$', ''), '\\.$', '')) AS shown,
       profit
FROM (SELECT * FROM bet_ledger WHERE {P.ACTIVE} ORDER BY seq DESC LIMIT 10)"""

FIRST_COUPONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS position, seq, id, home, away, time
FROM (SELECT * FROM coupons ORDER BY seq LIMIT 10)"""

LEAGUE_HISTORY_SQL = f"""
SELECT seq, sport, CAST(row_number() OVER (PARTITION BY sport ORDER BY seq DESC) AS INTEGER) AS rank, profit,
       CAST(sum(CAST(coalesce(profit, 0) AS DECIMAL(18,2))) OVER (PARTITION BY sport) AS DECIMAL(18,2))
         AS league_profit,
       count(*) OVER (PARTITION BY sport) AS league_bets
FROM bet_ledger WHERE {P.ACTIVE}"""

DASHBOARD_TILES_SQL = f"""
SELECT profit, w AS wins, l AS losses, {_pct('w', 'w + l', 1)} AS hit_rate,
       ({CASH_MOVED_SQL}) AS cash_moved, (SELECT count(*) FROM coupons) AS open_coupons, n AS active_bets
FROM (SELECT {P.money_sum(f"CASE WHEN {P.ACTIVE} THEN profit END")} AS profit,
             count(*) FILTER (WHERE {P.ACTIVE} AND status = 'WIN') AS w,
             count(*) FILTER (WHERE {P.ACTIVE} AND status = 'LOSS') AS l,
             count(*) FILTER (WHERE {P.ACTIVE}) AS n
      FROM bet_ledger)"""

FULL_REPORT_SQL = f"""
WITH r AS (
  SELECT seq, CAST(coalesce(profit, 0) AS DECIMAL(18,2)) AS p, {P.iso_utc('time')} AS t, {P.DISCIPLINE_LABEL} AS label
  FROM bet_ledger)
SELECT 'overall' AS section, 1 AS position, NULL AS label, CAST(sum(p) AS DECIMAL(18,2)) AS profit, count(*) AS n,
       round(count(*) FILTER (WHERE p > 0) / count(*) * 100, 1) AS win_rate, sum(p) >= 0 AS positive
FROM r HAVING count(*) > 0
UNION ALL
SELECT 'today', 1, '20.03', CAST(coalesce(sum(p) FILTER (WHERE CAST(t AS DATE) = DATE '2026-03-20'), 0)
       AS DECIMAL(18,2)), count(*) FILTER (WHERE CAST(t AS DATE) = DATE '2026-03-20'), NULL,
       coalesce(sum(p) FILTER (WHERE CAST(t AS DATE) = DATE '2026-03-20'), 0) >= 0
FROM r HAVING count(*) > 0
UNION ALL
SELECT 'month', CAST(row_number() OVER (ORDER BY m DESC NULLS LAST) AS INTEGER), m, s, n, NULL, s >= 0
FROM (SELECT strftime(t, '%Y-%m') AS m, CAST(sum(p) AS DECIMAL(18,2)) AS s, count(*) AS n FROM r GROUP BY 1)
UNION ALL
SELECT 'discipline', CAST(row_number() OVER (ORDER BY s DESC, f) AS INTEGER), label, s, n, NULL, s >= 0
FROM (SELECT label, CAST(sum(p) AS DECIMAL(18,2)) AS s, count(*) AS n, min(seq) AS f FROM r GROUP BY 1)"""

LEAGUE_LABELS_SQL = """
SELECT sport,
       replace(replace(replace(upper(sport), 'SOCCER_', ''), 'ICEHOCKEY_', ''), '_', ' ') AS alert,
       coalesce(replace(replace(upper(sport), 'SOCCER_', ''), '_', ' '), 'INNE') AS report,
       replace(sport, '_', ' ') AS dashboard
FROM (SELECT DISTINCT sport FROM bet_ledger)"""

_COUNTRY_CTE = """
league_codes AS (
  SELECT s.sport, coalesce(arg_min(r.code, r.priority), 'un') AS code
  FROM (SELECT DISTINCT sport FROM bet_ledger) s
  LEFT JOIN country_rules r ON contains(lower(s.sport), r.keyword)
  GROUP BY s.sport)"""

LEAGUE_COUNTRY_SQL = f"""
WITH {_COUNTRY_CTE}
SELECT sport, code FROM league_codes"""

LEAGUE_TABLE_FLAGS_SQL = f"""
WITH {_COUNTRY_CTE}, b AS ({_BREAKDOWN})
SELECT b.sport, coalesce(c.code, 'un') AS code, b.profit, b.bets, b.position
FROM b LEFT JOIN league_codes c ON c.sport IS NOT DISTINCT FROM b.sport"""

COUNTRY_PROFIT_SQL = f"""
WITH {_COUNTRY_CTE}
SELECT coalesce(c.code, 'un') AS code, {P.money_sum('l.profit')} AS profit, count(*) AS bets,
       count(DISTINCT coalesce(l.sport, chr(0))) AS leagues
FROM bet_ledger l LEFT JOIN league_codes c ON c.sport IS NOT DISTINCT FROM l.sport
WHERE {P.ACTIVE.replace('sport', 'l.sport').replace('status', 'l.status')}
GROUP BY 1"""

ALIAS_LEAGUE_PROFIT_SQL = f"""
SELECT coalesce(a.new_key, l.sport) AS sport, {P.money_sum('l.profit')} AS profit, count(*) AS rows
FROM bet_ledger l LEFT JOIN league_aliases a ON a.old_key = l.sport
WHERE coalesce(a.new_key, l.sport) IS NOT NULL GROUP BY 1"""

LEDGER_LINES_SQL = f"""
SELECT seq, status IS NOT DISTINCT FROM 'WIN' AS won,
       CASE WHEN status IS NOT DISTINCT FROM 'WIN' THEN '✅' ELSE '❌' END || ' ' || coalesce(home, '') || ' - '
         || coalesce(away, '') || ' (' || coalesce(CAST(profit AS VARCHAR), 'None') || ' PLN)' AS line,
       strftime({P.iso_utc('time')}, '%d.%m') AS day,
       CASE WHEN profit IS NOT NULL THEN printf('%+.2f', profit) END AS signed_profit
FROM bet_ledger"""
