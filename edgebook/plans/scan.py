"""The scan job and its steps, as queries over a folder of landed tables.

``scan_value_bets`` answers: which upcoming matches of the tracked leagues are
priced above the market consensus, and at what stake? It is one lazy plan:

1. the latest poll per match at or before ``as_of`` (light columns only),
2. tracked leagues, kick-off strictly inside the horizon, no open coupon,
3. the chosen polls' h2h quotes (nested lists read for those polls only),
4. consensus per outcome, the league stake policy from past ledger profit,
5. candidates inside the price band above the required edge, best per match.

:func:`run_scan` adds the job's side effects: the picks are appended to a
new version of the coupon table and one alert per pick goes to an outbox; a
scan without picks writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, EXAMPLE_AS_OF, BettingConfig
from edgebook.functions.times import ts_literal
from edgebook.operators import market as M
from edgebook.operators import staking
from edgebook.plans import sqlparts as P
from edgebook.operators.outbox import pick_alerts as alert_rows
from edgebook.operators.settlement import append_with_seq
from edgebook.sources.tables import read_table


@dataclass
class ScanInputs:
    polls: DataFrame
    coupons: DataFrame
    ledger: DataFrame
    tracked: DataFrame


def load(spark: SparkSession, root: str) -> ScanInputs:
    return ScanInputs(
        polls=read_table(spark, root, "odds_polls"),
        coupons=read_table(spark, root, "coupons"),
        ledger=read_table(spark, root, "bet_ledger"),
        tracked=read_table(spark, root, "tracked_leagues"),
    )


def policy_of(inputs: ScanInputs, cfg: BettingConfig = DEFAULT) -> DataFrame:
    return M.stake_policy(inputs.tracked, M.league_profit(inputs.ledger), cfg)


def candidates_of(inputs: ScanInputs, as_of: datetime, cfg: BettingConfig = DEFAULT) -> DataFrame:
    """Value candidates of one scan, each carrying its poll's details."""
    chosen = M.upcoming_unseen(inputs.polls, inputs.tracked, inputs.coupons, as_of, cfg)
    consensus = M.chosen_consensus(inputs.polls, chosen, as_of, cfg)
    return M.value_candidates(consensus, None, policy_of(inputs, cfg), cfg)


def picks_of(inputs: ScanInputs, as_of: datetime, cfg: BettingConfig = DEFAULT) -> DataFrame:
    """Staked picks with the chosen poll's details (seq, league_pos, kick-off text)."""
    cands = candidates_of(inputs, as_of, cfg)
    best = M.best_pick(cands.select("id", "outcome", "best_price", "edge", "stake", "first_key", *M.INFO))
    return best.select(
        "id", "sport", F.col("home_team").alias("home"), F.col("away_team").alias("away"), "outcome",
        F.col("best_price").alias("odds"), "stake", "edge", F.col("commence_time").alias("time"),
        F.col("seq").alias("poll_seq"), "league_pos",
    )


def scan_value_bets(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """At most one staked value pick per upcoming tracked match not already on a coupon."""
    return picks_of(load(spark, root), as_of).drop("poll_seq", "league_pos")


def stake_budget(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """The scan's picks, staked so that together they never exceed the money that isn't tied up."""
    inputs = load(spark, root)
    picks = picks_of(inputs, as_of).select("id", "outcome", "odds", "edge")
    return staking.budget_stakes(picks, staking.free_money(inputs.ledger, inputs.coupons))


def tracked_events(spark: SparkSession, root: str) -> DataFrame:
    polls = read_table(spark, root, "odds_polls").select("seq", "id", "sport")
    return M.tracked_events(polls, read_table(spark, root, "tracked_leagues")).select(
        "seq", "id", "sport", "league_pos"
    )


def events_in_horizon(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    polls = read_table(spark, root, "odds_polls").select("seq", "id", "commence_time")
    return M.events_in_horizon(polls, as_of).select("seq", "id", "kickoff")


def latest_odds_poll(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    polls = read_table(spark, root, "odds_polls").select("seq", "id", "polled_at", "sport", "commence_time")
    return M.latest_odds_poll(polls.withColumn("home_team", F.lit(None)).withColumn("away_team", F.lit(None)), as_of).select(
        "id", "seq", "polled_at", "sport", "commence_time"
    )


def flatten_quotes(spark: SparkSession, root: str, market: str = DEFAULT.market) -> DataFrame:
    return M.flatten_quotes(read_table(spark, root, "odds_polls"), market)


def market_consensus(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    polls = read_table(spark, root, "odds_polls")
    latest = M.latest_odds_poll(polls.select("seq", "id", "polled_at", "sport", "commence_time", "home_team", "away_team"), as_of)
    kept = polls.filter(F.col("polled_at") <= ts_literal(as_of))
    cons = M.latest_consensus(kept, latest)
    return cons.select("id", "outcome", "n_quotes", "best_price", "fair_prob", "edge", "first_pos")


def league_profit(spark: SparkSession, root: str) -> DataFrame:
    return M.league_profit(read_table(spark, root, "bet_ledger"))


def league_stake_policy(spark: SparkSession, root: str) -> DataFrame:
    inputs = load(spark, root)
    return M.stake_policy(inputs.tracked, M.league_profit(inputs.ledger)).select(
        "league_key", "profit", "stake", "min_edge"
    )


def value_candidates(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    cands = candidates_of(load(spark, root), as_of)
    return cands.select("id", "outcome", "best_price", "edge", "stake")


def best_pick(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    return picks_of(load(spark, root), as_of).select("id", "outcome", "odds", "edge", "stake")


def unseen_events(spark: SparkSession, root: str) -> DataFrame:
    polls = read_table(spark, root, "odds_polls").select("seq", "id")
    coupons = read_table(spark, root, "coupons").select("id")
    return polls.join(coupons, "id", "left_anti").select("seq", "id")


def coupon_rows(picks: DataFrame, polls: DataFrame) -> DataFrame:
    """Picks shaped as coupons; the edge is dropped.

    The order key puts picks in tracked-league order, then feed order: the
    poll's seq is offset by the league position times a bound on all poll
    seqs (a scalar subquery over the seq column only).
    """
    span = polls.agg(F.coalesce(F.max("seq"), F.lit(0)) + 1).scalar()
    order = F.col("league_pos").cast("long") * span + F.col("poll_seq")
    return picks.select(
        "id", "home", "away", "outcome", "odds", F.col("stake").cast("double").alias("stake"), "sport", "time",
        order.alias("_order"),
    )


def append_coupons(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """The coupon table after a scan: existing rows, then the new picks."""
    inputs = load(spark, root)
    new = coupon_rows(picks_of(inputs, as_of), inputs.polls)
    out = append_with_seq(inputs.coupons, new, "_order").drop("_order")
    return out.select("seq", "id", "outcome", "odds", "stake", "sport", "time", "is_new")


def pick_alerts(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    inputs = load(spark, root)
    return alert_rows(picks_of(inputs, as_of), inputs.tracked)


@dataclass
class ScanResult:
    picks: int
    coupons_path: str | None
    outbox_path: str | None


def run_scan(
    spark: SparkSession,
    inputs: ScanInputs,
    out_dir: str,
    as_of: datetime,
    cfg: BettingConfig = DEFAULT,
) -> ScanResult:
    """Run one scan: write the appended coupon table and the alert outbox.

    Picks are materialised once as a Parquet table in ``out_dir`` so that the
    coupon append and the outbox read the same picks. With no picks nothing
    else is written.
    """
    picks_path = f"{out_dir}/picks"
    picks_of(inputs, as_of, cfg).write.mode("errorifexists").parquet(picks_path)
    picks = spark.read.parquet(picks_path)
    n = picks.count()
    if n == 0:
        return ScanResult(0, None, None)
    coupons_path, outbox_path = f"{out_dir}/coupons", f"{out_dir}/outbox"
    new = coupon_rows(picks, inputs.polls)
    appended = append_with_seq(inputs.coupons, new, "_order").drop("_order", "is_new")
    appended.write.mode("errorifexists").parquet(coupons_path)
    alert_rows(picks, inputs.tracked, cfg).write.mode("errorifexists").parquet(outbox_path)
    return ScanResult(n, coupons_path, outbox_path)


# Reference SQL (DuckDB) of the scan queries, over the landed tables by name.

TRACKED_EVENTS_SQL = """
SELECT p.seq, p.id, p.sport, t.league_pos
FROM odds_polls p JOIN tracked_leagues t ON t.league_key = p.sport"""

EVENTS_IN_HORIZON_SQL = f"""
SELECT seq, id, kickoff FROM (SELECT seq, id, {P.iso_utc('commence_time', True)} AS kickoff FROM odds_polls)
WHERE kickoff > {P.AS_OF} AND kickoff < {P.AS_OF} + INTERVAL 48 HOUR"""

_LATEST_POLLS_CTE = f"""
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, seq DESC) AS rn
                 FROM odds_polls WHERE polled_at <= {P.AS_OF_TZ}) WHERE rn = 1)"""

LATEST_ODDS_POLL_SQL = f"""
WITH {_LATEST_POLLS_CTE}
SELECT id, seq, polled_at, sport, commence_time FROM latest"""

FLATTEN_QUOTES_SQL = f"""
WITH {P.quotes_cte('odds_polls')}
SELECT seq, quote_pos, id, bookmaker, outcome, price FROM quotes"""

MARKET_CONSENSUS_SQL = f"""
WITH {_LATEST_POLLS_CTE}, {P.quotes_cte('latest')}
{P.CONSENSUS_SELECT}"""

LEAGUE_PROFIT_SQL = f"""
SELECT sport, {P.money_sum('profit')} AS profit FROM bet_ledger WHERE sport IS NOT NULL GROUP BY sport"""

LEAGUE_STAKE_POLICY_SQL = f"""
WITH {P.POLICY_CTE}
SELECT league_key, profit, stake, min_edge FROM policy"""

_CANDIDATES_CTE = f"""
{_LATEST_POLLS_CTE},
upcoming AS (
  SELECT l.*, t.league_pos FROM latest l JOIN tracked_leagues t ON t.league_key = l.sport
  WHERE {P.iso_utc('l.commence_time', True)} > {P.AS_OF}
    AND {P.iso_utc('l.commence_time', True)} < {P.AS_OF} + INTERVAL 48 HOUR
    AND NOT EXISTS (SELECT 1 FROM coupons c WHERE c.id = l.id)),
{P.quotes_cte('upcoming')},
consensus AS ({P.CONSENSUS_SELECT}),
{P.POLICY_CTE},
candidates AS (
  SELECT c.*, u.seq AS poll_seq, u.league_pos, u.sport, u.home_team, u.away_team, u.commence_time, p.stake, p.min_edge
  FROM consensus c JOIN upcoming u ON u.id = c.id JOIN policy p ON p.league_key = u.sport
  WHERE lower(c.outcome) <> 'draw' AND c.n_quotes >= 3 AND c.best_price BETWEEN 1.80 AND 4.50
    AND round(c.edge, 9) > CAST(p.min_edge AS DOUBLE)),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(edge, 9) DESC, first_pos) AS rk
                 FROM candidates) WHERE rk = 1)"""

VALUE_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT id, outcome, best_price, edge, stake FROM candidates"""

BEST_PICK_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT id, outcome, best_price AS odds, edge, stake FROM best"""

SCAN_VALUE_BETS_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT id, sport, home_team AS home, away_team AS away, outcome, best_price AS odds, stake, edge,
       commence_time AS time
FROM best"""

UNSEEN_EVENTS_SQL = """
SELECT seq, id FROM odds_polls p WHERE NOT EXISTS (SELECT 1 FROM coupons c WHERE c.id = p.id)"""

APPEND_COUPONS_SQL = f"""
WITH {_CANDIDATES_CTE},
span AS (SELECT coalesce(max(seq), 0) + 1 AS span FROM odds_polls)
SELECT seq, id, outcome, odds, stake, sport, time, false AS is_new FROM coupons
UNION ALL
SELECT (SELECT coalesce(max(seq), -1) + 1 FROM coupons) + league_pos * span + poll_seq, id,
       outcome, best_price, CAST(stake AS DOUBLE), sport, commence_time, true
FROM best, span"""
