"""Published snapshots: the dashboard and summary rows, their JSON export,
checks of published snapshots, the deposit credit and the dashboard view.

A snapshot is one row. Its bounded lists (the last 100 equity points, the
last 10 ledger rows) come from top-n selections, so the collect into a list
never spans more than n rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, EXAMPLE_AS_OF, LOSS, WIN
from edgebook.functions.money import MONEY, money_sum, ratio_pct
from edgebook.functions.times import sync_text, ts_literal
from edgebook.operators import maintenance as MT
from edgebook.operators import reporting as R
from edgebook.plans import sqlparts as P
from edgebook.session import new_work_dir
from edgebook.sources.tables import read_table

DASHBOARD_SCHEMA = (
    "bankroll double, zysk_total double, zysk_24h double, obrot double, yield double, last_sync string, "
    "upcoming_val bigint, history_graph array<double>"
)

SUMMARY_SCHEMA = (
    "bankroll decimal(18,2), total_profit decimal(18,2), last_24h decimal(18,2), accuracy double, yield double, "
    "total_matches bigint, last_update string, history_preview array<bigint>"
)


def _points_list(points: DataFrame, order_col: str, value_col: str):
    """A scalar subquery: the values of at most n rows as a list in order_col order."""
    return points.agg(
        F.transform(F.sort_array(F.collect_list(F.struct(order_col, value_col))), lambda s: s[value_col])
    ).scalar()


def build_dashboard_snapshot(ledger: DataFrame, coupons: DataFrame, as_of: datetime, cfg=DEFAULT) -> DataFrame:
    totals = R.bankroll_totals(ledger, cfg)
    last_24h = R.trailing_profit(ledger, as_of, cfg.trailing_hours).select("profit").scalar()
    upcoming = coupons.agg(F.count("*")).scalar()
    graph = _points_list(R.equity_tail(ledger, cfg.curve_points, cfg), "point_no", "bankroll")
    return totals.select(
        "bankroll",
        F.col("profit").alias("zysk_total"),
        last_24h.alias("zysk_24h"),
        F.col("turnover").alias("obrot"),
        "yield",
        sync_text(ts_literal(as_of)).alias("last_sync"),
        upcoming.alias("upcoming_val"),
        graph.alias("history_graph"),
    )


def dashboard_snapshot(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    return build_dashboard_snapshot(read_table(spark, root, "bet_ledger"), read_table(spark, root, "coupons"), as_of)


def build_summary_snapshot(ledger: DataFrame, as_of: datetime, cfg=DEFAULT) -> DataFrame:
    settled = F.col("status").isin(WIN, LOSS)
    agg = ledger.agg(
        money_sum("profit").alias("total_profit"),
        F.count_if(F.col("status") == WIN).alias("wins"),
        F.count_if(F.col("status") == LOSS).alias("losses"),
        money_sum(F.when(settled, F.col("stake"))).alias("staked"),
    )
    last_24h = R.trailing_profit(ledger, as_of, cfg.trailing_hours).select("profit").scalar()
    preview = R.ledger_tail(ledger, 10, newest_first=False)
    preview_list = preview.agg(F.sort_array(F.collect_list("seq"))).scalar()
    total = F.col("wins") + F.col("losses")
    return agg.select(
        (F.col("total_profit") + F.lit(cfg.capital)).cast(MONEY).alias("bankroll"),
        "total_profit",
        last_24h.alias("last_24h"),
        ratio_pct(F.col("wins"), total, 1).alias("accuracy"),
        ratio_pct(F.col("total_profit"), F.col("staked"), 2).alias("yield"),
        total.cast("long").alias("total_matches"),
        sync_text(ts_literal(as_of)).alias("last_update"),
        preview_list.alias("history_preview"),
    )


def summary_snapshot(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Publish the summary as a JSON document of its own and read it back."""
    path = new_work_dir(spark, "summary")
    publish_snapshot(build_summary_snapshot(read_table(spark, root, "bet_ledger"), as_of), path)
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def publish_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the one-row snapshot as a JSON document into a new folder."""
    graph = [F.col(c).cast("array<double>").alias(c) for c in snapshot.columns if c == "history_graph"]
    money_cols = ("bankroll", "zysk_total", "zysk_24h", "obrot", "total_profit", "last_24h")
    cols = [F.col(c).cast("double").alias(c) if c in money_cols else F.col(c) for c in snapshot.columns if c != "history_graph"]
    snapshot.select(*cols, *graph).coalesce(1).write.mode("errorifexists").json(path)


def read_published_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a published dashboard snapshot back (the deposit job's input)."""
    return spark.read.schema(DASHBOARD_SCHEMA).json(path)


def export_snapshot(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Publish the dashboard snapshot and read it back with the published field names."""
    path = new_work_dir(spark, "snapshot")
    publish_snapshot(dashboard_snapshot(spark, root, as_of), path)
    return read_published_snapshot(spark, path)


def snapshot_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Each published snapshot against its own invariants."""
    snaps = read_table(spark, root, "dashboard_snapshots")
    yield_expected = F.round(F.col("zysk_total") / F.col("obrot") * 100.0, 2)
    yield_ok = F.when(F.col("obrot") <= 0, F.col("yield") == 0).otherwise(
        F.abs(F.col("yield") - yield_expected) <= 0.01 + 1e-9
    )
    curve_ok = (
        F.col("history_graph").isNotNull()
        & (F.size("history_graph") <= DEFAULT.curve_points)
        & (F.size("history_graph") > 0)
        & (F.abs(F.try_element_at("history_graph", F.lit(-1)) - F.col("bankroll")) <= 0.01 + 1e-9)
    )
    return snaps.select(
        "seq",
        F.coalesce(F.abs(F.col("bankroll") - (F.lit(DEFAULT.capital) + F.col("zysk_total"))) <= 0.01 + 1e-9,
                   F.lit(False)).alias("bankroll_ok"),
        F.coalesce(yield_ok, F.lit(False)).alias("yield_ok"),
        F.coalesce(curve_ok, F.lit(False)).alias("curve_ok"),
        F.try_to_timestamp(F.col("last_sync"), F.lit("dd.MM.yyyy HH:mm")).alias("sync_time"),
    )


def credit_snapshot(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    return MT.credit_snapshot(
        read_table(spark, root, "dashboard_snapshots"), read_table(spark, root, "cash_movements"), as_of
    )


def dashboard_view(spark: SparkSession, root: str) -> DataFrame:
    """The whole dashboard as rows of (panel, position, label, value, code).

    It renders from the three published inputs: the latest dashboard
    snapshot (tiles and chart), the ledger (cash tile, counts, league table
    with flags, recent bets) and the coupon table (upcoming list).
    """
    ledger = read_table(spark, root, "bet_ledger")
    coupons = read_table(spark, root, "coupons")
    rules = read_table(spark, root, "country_rules")
    snap = MT.latest_snapshot(read_table(spark, root, "dashboard_snapshots"))

    def row(panel, position, label, value, code=None):
        return F.struct(
            F.lit(panel).alias("panel"), F.lit(position).cast("int").alias("position"), label.alias("label"),
            value.cast("string").alias("value"), (code if code is not None else F.lit(None)).cast("string").alias("code"),
        )

    tiles = snap.select(F.explode(F.array(
        row("tiles", 1, F.lit("bankroll"), F.format_number("bankroll", 2)),
        row("tiles", 2, F.lit("profit"), F.format_number("zysk_total", 2)),
        row("tiles", 3, F.lit("last_24h"), F.format_string("%+.2f", F.col("zysk_24h"))),
        row("tiles", 4, F.lit("turnover"), F.format_number("obrot", 0)),
        row("tiles", 5, F.lit("yield"), F.concat(F.col("yield").cast("string"), F.lit("%"))),
        row("tiles", 6, F.lit("sync"), F.col("last_sync")),
    )).alias("r")).select("r.*")
    cash = R.cash_moved(ledger).select(row("tiles", 7, F.lit("cash_moved"), F.col("cash_moved")).alias("r"))
    counts = R.dashboard_counts(ledger, coupons).select(F.explode(F.array(
        row("tiles", 8, F.lit("open_coupons"), F.col("open_coupons")),
        row("tiles", 9, F.lit("active_bets"), F.col("active_bets")),
    )).alias("r"))
    leagues = MT.with_country(R.league_breakdown(ledger), rules).select(
        F.struct(
            F.lit("leagues").alias("panel"), F.col("position"), F.replace(F.col("sport"), F.lit("_"), F.lit(" ")).alias(
                "label"
            ),
            F.concat(F.format_string("%+.2f", F.col("profit").cast("double")), F.lit(" PLN / "),
                     F.col("bets").cast("string")).alias("value"),
            F.col("code"),
        ).alias("r")
    )
    recent = MT.with_country(R.recent_bets(ledger, 10), rules).select(
        F.struct(
            F.lit("recent").alias("panel"), F.col("position"), F.concat_ws(" - ", "home", "away").alias("label"),
            F.concat(F.col("shown"), F.lit(" | "), F.format_string("%+.2f", F.col("profit"))).alias("value"),
            F.col("code"),
        ).alias("r")
    )
    upcoming = MT.with_country(R.first_coupons(coupons, 10), rules).select(
        F.struct(
            F.lit("upcoming").alias("panel"), F.col("position"), F.concat_ws(" - ", "home", "away").alias("label"),
            F.concat(F.lit("@"), R.odds_text("odds")).alias("value"), F.col("code"),
        ).alias("r")
    )
    points = snap.select(F.posexplode("history_graph").alias("point_no", "bankroll"))
    chart = R.downsample_curve(points.withColumn("event_time", F.lit(None).cast("timestamp")), 8).select(
        row("chart", 0, F.col("point_no").cast("string"), F.format_number("bankroll", 2)).alias("r")
    ).select(F.col("r").withField("position", F.col("r.label").cast("int")).alias("r"))
    parts = [cash, counts, leagues, recent, upcoming, chart]
    out = tiles
    for p in parts:
        out = out.unionByName(p.select("r.*"))
    return out


# Reference SQL (DuckDB) of the snapshot queries.

SNAPSHOT_HISTORY_CHECK_SQL = """
SELECT seq,
       coalesce(abs(bankroll - (5000 + zysk_total)) <= 0.01 + 1e-9, false) AS bankroll_ok,
       coalesce(CASE WHEN obrot <= 0 THEN yield = 0
                     ELSE abs(yield - round(zysk_total / obrot * 100, 2)) <= 0.01 + 1e-9 END, false) AS yield_ok,
       coalesce(history_graph IS NOT NULL AND len(history_graph) <= 100 AND len(history_graph) > 0
                AND abs(history_graph[-1] - bankroll) <= 0.01 + 1e-9, false) AS curve_ok,
       try_strptime(last_sync, '%d.%m.%Y %H:%M') AS sync_time
FROM dashboard_snapshots"""

CREDIT_SNAPSHOT_SQL = """
SELECT CAST(round(coalesce(s.bankroll, 0) + d.credit, 2) AS DECIMAL(18,2)) AS bankroll, s.zysk_total, s.zysk_24h,
       s.obrot, s.yield, '20.03.2026 12:00' AS last_sync, s.upcoming_val, s.history_graph
FROM (SELECT * FROM dashboard_snapshots ORDER BY seq DESC LIMIT 1) s,
     (SELECT CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS credit FROM cash_movements
      WHERE kind = 'deposit' AND amount IS NOT NULL AND moved_at <= TIMESTAMPTZ '2026-03-20 12:00:00+00') d"""

_TRAILING = f"""(SELECT {P.money_sum('profit')} FROM bet_ledger
                 WHERE {P.iso_utc('time', True)} > {P.AS_OF} - INTERVAL 24 HOUR)"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH {P.EQUITY_CURVE_CTE},
tot AS (SELECT {P.money_sum('profit')} AS s,
               CAST(coalesce(sum(coalesce(nullif(CAST(stake AS DECIMAL(18,2)), 0),
                    nullif(CAST(stawka AS DECIMAL(18,2)), 0), 250)), 0) AS DECIMAL(18,2)) AS t FROM bet_ledger),
tail AS (SELECT list(bankroll ORDER BY point_no) AS g FROM (SELECT * FROM curve ORDER BY point_no DESC LIMIT 100))
SELECT CAST(5000 + s AS DECIMAL(18,2)) AS bankroll, s AS zysk_total, {_TRAILING} AS zysk_24h, t AS obrot,
       CASE WHEN t > 0 THEN round(CAST(s AS DOUBLE) / CAST(t AS DOUBLE) * 100, 2) ELSE 0.0 END AS yield,
       '20.03.2026 12:00' AS last_sync, (SELECT count(*) FROM coupons) AS upcoming_val, g AS history_graph
FROM tot, tail"""

SUMMARY_SNAPSHOT_SQL = f"""
WITH a AS (
  SELECT {P.money_sum('profit')} AS s, count(*) FILTER (WHERE status = 'WIN') AS w,
         count(*) FILTER (WHERE status = 'LOSS') AS l,
         {P.money_sum("CASE WHEN status IN ('WIN', 'LOSS') THEN stake END")} AS st
  FROM bet_ledger),
p AS (SELECT coalesce(list(seq ORDER BY seq), []) AS preview FROM (SELECT seq FROM bet_ledger ORDER BY seq DESC LIMIT 10))
SELECT CAST(5000 + s AS DECIMAL(18,2)) AS bankroll, s AS total_profit, {_TRAILING} AS last_24h,
       CASE WHEN w + l > 0 THEN round(w / (w + l) * 100, 1) ELSE 0.0 END AS accuracy,
       CASE WHEN st > 0 THEN round(CAST(s AS DOUBLE) / CAST(st AS DOUBLE) * 100, 2) ELSE 0.0 END AS yield,
       w + l AS total_matches, '20.03.2026 12:00' AS last_update, preview AS history_preview
FROM a, p"""
