"""Worked cases: hand-derived expected values at the rule boundaries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from builders import AS_OF, country_rules, h2h_books, ledger_row, six_row_ledger, table, utc
from pyspark.sql import functions as F

from edgebook.operators import maintenance as MT
from edgebook.operators import market as M
from edgebook.operators import reporting as R
from edgebook.operators import settlement as S
from edgebook.plans.scan import ScanInputs, picks_of


def _poll(seq, sport, match, books, kick="2024-01-16T12:00:00Z"):
    return (seq, sport, utc(2024, 1, 15, 10), match, kick, "Home FC", "Away FC", books)


def _scan(spark, polls):
    tracked = table(spark, "tracked_leagues", [(1, "soccer_epl", "x"), (2, "icehockey_nhl", "y")])
    inputs = ScanInputs(
        polls=table(spark, "odds_polls", polls),
        coupons=table(spark, "coupons", []),
        ledger=table(spark, "bet_ledger", []),
        tracked=tracked,
    )
    return {r["id"]: r for r in picks_of(inputs, AS_OF).collect()}


def _three(team_prices, other=2.0, name="Home FC"):
    """Three bookmakers quoting `name` at the given prices and the away side at a flat price."""
    return h2h_books(*[[(name, p), ("Away FC", other)] for p in team_prices])


def test_picking_rules(spark):
    polls = [
        _poll(1, "soccer_epl", "clear", _three([2.00, 2.00, 2.50])),
        _poll(2, "soccer_epl", "thin_soccer", _three([2.00, 2.00, 2.10])),
        _poll(3, "icehockey_nhl", "thin_hockey", _three([2.00, 2.00, 2.10])),
        _poll(4, "soccer_epl", "low_bound", _three([1.60, 1.60, 1.80])),
        _poll(5, "soccer_epl", "high_bound", _three([4.00, 4.00, 4.50])),
        _poll(6, "soccer_epl", "outside", _three([4.00, 4.00, 4.51])),
        _poll(7, "soccer_epl", "two_quotes", h2h_books([("Home FC", 2.0)], [("Home FC", 2.5)])),
        _poll(8, "soccer_epl", "draw", h2h_books(*[[("DRAW", p), ("Away FC", 2.0)] for p in (3.0, 3.0, 4.0)])),
    ]
    picks = _scan(spark, polls)
    assert picks["clear"]["odds"] == 2.50
    assert picks["clear"]["edge"] == pytest.approx(0.166667, abs=1e-6)
    assert "thin_soccer" not in picks
    assert picks["thin_hockey"]["edge"] == pytest.approx(0.033333, abs=1e-6)
    assert picks["low_bound"]["odds"] == 1.80
    assert picks["high_bound"]["odds"] == 4.50
    for dropped in ("outside", "two_quotes", "draw"):
        assert dropped not in picks
    assert picks["clear"]["stake"] == Decimal("250.00")
    assert picks["thin_hockey"]["stake"] == Decimal("250.00")


def test_tie_goes_to_first_quoted_outcome(spark):
    books = h2h_books(*[[("Home FC", p), ("Away FC", p)] for p in (2.0, 2.0, 2.5)])
    picks = _scan(spark, [_poll(1, "soccer_epl", "tie", books)])
    assert picks["tie"]["outcome"] == "Home FC"


def test_horizon_bounds_are_strict(spark):
    end = AS_OF + timedelta(hours=48)
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    kicks = {
        "at_as_of": AS_OF.strftime(fmt),
        "at_end": end.strftime(fmt),
        "just_after": (AS_OF + timedelta(seconds=1)).strftime(fmt),
        "just_before_end": (end - timedelta(seconds=1)).strftime(fmt),
        "no_offset": "2024-01-16T12:00:00",
        "junk": "TBD",
    }
    polls = table(spark, "odds_polls", [_poll(i, "soccer_epl", k, None, v) for i, (k, v) in enumerate(kicks.items())])
    kept = {r["id"] for r in M.events_in_horizon(polls, AS_OF).collect()}
    assert kept == {"just_after", "just_before_end"}


@pytest.mark.parametrize(
    "profit, soccer, hockey",
    [
        (-700, ("125.00", "0.080"), ("125.00", "0.070")),
        (-699.99, ("250.00", "0.035"), ("250.00", "0.025")),
        (0, ("250.00", "0.035"), ("250.00", "0.025")),
        (0.01, ("250.00", "0.035"), ("312.50", "0.025")),
        (999.99, ("250.00", "0.035"), ("312.50", "0.025")),
        (1000, ("325.00", "0.035"), ("406.25", "0.025")),
        (2999.99, ("325.00", "0.035"), ("406.25", "0.025")),
        (3000, ("400.00", "0.035"), ("500.00", "0.025")),
    ],
)
def test_stake_policy_tiers(spark, profit, soccer, hockey):
    tracked = table(spark, "tracked_leagues", [(1, "soccer_x", "a"), (2, "icehockey_x", "b")])
    profits = spark.createDataFrame([("soccer_x", float(profit)), ("icehockey_x", float(profit))], "sport string, profit double")
    profits = profits.withColumn("profit", F.col("profit").cast("decimal(18,2)"))
    rows = {r["league_key"]: r for r in M.stake_policy(tracked, profits).collect()}
    assert (str(rows["soccer_x"]["stake"]), str(rows["soccer_x"]["min_edge"])) == soccer
    assert (str(rows["icehockey_x"]["stake"]), str(rows["icehockey_x"]["min_edge"])) == hockey


def test_grading_table(spark):
    coupons = table(spark, "coupons", [
        (0, "g1", "H", "A", "H", 2.15, 250.0, "soccer_epl", "t"),
        (1, "g2", "H", "A", "A", 3.00, 125.0, "soccer_epl", "t"),
        (2, "g3", "H", "A", "H", 1.85, 312.5, "soccer_epl", "t"),
        (3, "g4", "H", "A", "H", 2.00, 250.0, "soccer_epl", "t"),
        (4, "g5", "H", "A", "Someone", 2.00, 250.0, "soccer_epl", "t"),
        (5, "g6", "H", "A", "H", 2.00, 250.0, "soccer_epl", "t"),
        (6, "g7", "H", "A", "H", 2.00, 250.0, "soccer_epl", "t"),
    ])

    def res(seq, match, completed, scores):
        return (seq, "soccer_epl", utc(2024, 1, 2), match, "t", completed, "H", "A", scores, None)

    results = table(spark, "score_polls", [
        res(0, "g1", True, [("H", "2"), ("A", "1")]),
        res(1, "g2", True, [("A", "3"), ("H", "0")]),
        res(2, "g3", True, [("H", "1")]),
        res(3, "g4", True, [("H", "1"), ("A", "1")]),
        res(4, "g5", True, [("H", "2"), ("A", "0")]),
        res(5, "g6", True, []),
        res(6, "g7", False, [("H", "3"), ("A", "0")]),
    ])
    graded = {r["id"]: (r["status"], str(r["profit"]), r["score"]) for r in S.grade_coupons(coupons, results).collect()}
    assert graded == {
        "g1": ("WIN", "287.50", "2:1"),
        "g2": ("WIN", "250.00", "0:3"),
        "g3": ("WIN", "265.62", "1:0"),
        "g4": ("LOSS", "-250.00", "1:1"),
        "g5": ("LOSS", "-250.00", "2:0"),
        "g6": ("LOSS", "-250.00", "0:0"),
    }


def test_six_row_ledger_figures(spark):
    ledger = six_row_ledger(spark)
    profits = {r["sport"]: r["profit"] for r in M.league_profit(ledger).collect()}
    assert profits["soccer_epl"] == Decimal("200.00") and profits["icehockey_nhl"] == Decimal("125.00")
    tot = R.bankroll_totals(ledger).first()
    assert (tot["profit"], tot["bankroll"], tot["turnover"], tot["yield"]) == (
        Decimal("625.00"), Decimal("5625.00"), Decimal("1225.00"), 51.02)
    sy = R.settled_yield(ledger).first()
    assert (sy["turnover"], sy["yield"]) == (Decimal("375.00"), 166.67)
    hr = R.hit_rate(ledger).first()
    assert (hr["wins"], hr["wins"] + hr["losses"], hr["hit_rate"]) == (1, 3, 33.3)
    wr = R.win_rate(ledger).first()
    assert (wr["positive"], wr["rows"], wr["win_rate"]) == (3, 6, 50.0)
    assert R.trailing_profit(ledger, AS_OF).first()["profit"] == Decimal("-325.00")
    assert R.day_profit(ledger, date(2024, 1, 15)).first()["profit"] == Decimal("175.00")
    months = {r["month"]: r["profit"] for r in R.monthly_profit(ledger).collect()}
    assert months == {"2024-01": Decimal("75.00"), "2023-12": Decimal("550.00")}
    labels = [(r["label"], r["profit"]) for r in R.discipline_ranking(ledger).orderBy("position").collect()]
    assert labels == [("FINANCE", Decimal("300.00")), ("EPL", Decimal("200.00")), ("ICEHOCKEY NHL", Decimal("125.00"))]
    table_ = [(r["sport"], r["profit"], r["bets"]) for r in R.league_breakdown(ledger).orderBy("position").collect()]
    assert table_ == [("soccer_epl", Decimal("200.00"), 2), ("icehockey_nhl", Decimal("-125.00"), 1)]
    assert R.cash_moved(ledger).first()["cash_moved"] == Decimal("700.00")
    curve = [float(r["bankroll"]) for r in R.equity_curve(ledger).orderBy("point_no").collect()]
    assert curve == [5000, 5250, 5550, 5450, 5325, 5825, 5625]
    tail = [float(r["bankroll"]) for r in R.equity_tail(ledger, 100).orderBy("point_no").collect()]
    assert tail == curve
    assert [r["seq"] for r in R.ledger_tail(ledger, 5).orderBy("position").collect()] == [5, 4, 3, 2, 1]
    assert [r["seq"] for r in R.recent_bets(ledger).orderBy("position").collect()] == [2, 1, 0]


def test_equity_tail_drops_seed_beyond_n(spark):
    ledger = six_row_ledger(spark)
    tail = [(r["point_no"], float(r["bankroll"])) for r in R.equity_tail(ledger, 3).orderBy("point_no").collect()]
    assert tail == [(4, 5325.0), (5, 5825.0), (6, 5625.0)]


def test_dedupe_keeps_last_values_at_first_position(spark):
    coupons = table(spark, "coupons", [
        (0, "a", "H", "A", "H", 2.0, 250.0, "s", "t"),
        (1, "b", "H", "A", "H", 3.0, 250.0, "s", "t"),
        (2, "a", "H", "A", "H", 2.5, 250.0, "s", "t"),
    ])
    rows = [(r["id"], r["seq"], r["odds"]) for r in S.dedupe_coupons(coupons).orderBy("seq").collect()]
    assert rows == [("a", 0, 2.5), ("b", 1, 3.0)]


def test_purge_counts(spark):
    ledger = table(spark, "bet_ledger", [
        ledger_row(0, "basketball_NBA", 1.0, None, 1.0, "WIN", "t"),
        ledger_row(1, "soccer_epl", 1.0, None, 1.0, "WIN", "t"),
        ledger_row(2, None, 1.0, None, 1.0, "WIN", "t"),
    ])
    kept = MT.purge_sport(ledger).collect()
    assert sorted(r["seq"] for r in kept) == [1, 2]
    assert {(r["removed"], r["kept"]) for r in kept} == {(1, 2)}


def test_remap_is_single_step(spark):
    coupons = table(spark, "coupons", [
        (0, "a", "H", "A", "H", 2.0, 250.0, "icehockey_shl", "t"),
        (1, "b", "H", "A", "H", 2.0, 250.0, "soccer_epl", "t"),
        (2, "c", "H", "A", "H", 2.0, 250.0, "old_a", "t"),
    ])
    aliases = table(spark, "league_aliases", [
        ("icehockey_shl", "icehockey_sweden_hockey_league"), ("old_a", "old_b"), ("old_b", "new_c"),
    ])
    rows = {r["seq"]: (r["sport"], r["changed"], r["changes"]) for r in MT.remap_leagues(coupons, aliases).collect()}
    assert rows == {
        0: ("icehockey_sweden_hockey_league", True, 2), 1: ("soccer_epl", False, 2), 2: ("old_b", True, 2),
    }


def test_country_rules_first_keyword_wins(spark):
    codes = {"hockey_northland": "aa", "football_coast_cup": "aa", "football_coast": "bb", "eastland_league": "cc", "moon": "un", None: "un"}
    df = spark.createDataFrame([(k,) for k in codes], "sport string")
    assert {r["sport"]: r["code"] for r in MT.league_country(df, country_rules(spark)).collect()} == codes


def test_cash_rows(spark):
    ledger = table(spark, "bet_ledger", [])
    moves = table(spark, "cash_movements", [(7, "deposit", 500.0, None, AS_OF), (8, "withdraw", 200.0, None, AS_OF)])
    dep = MT.post_deposits(ledger, moves).filter("is_new").first()
    assert (dep["id"], dep["profit"], dep["home"], dep["away"], dep["time"]) == (
        "DEP-1705320000", 500.0, "📥 DEPOZYT", "Wpłata własna", "2024-01-15T12:00:00")
    wd = MT.post_withdrawals(ledger, moves).filter("is_new").first()
    assert (wd["id"], wd["profit"], wd["home"], wd["away"], wd["time"]) == (
        "wd-1705320000", -200.0, "🏦 WYPŁATA", "Wypłata", "2024-01-15T12:00:00+00:00")


def test_downsample_hundred_points(spark):
    curve = spark.range(100).select(
        F.col("id").alias("point_no"), F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(1).cast("decimal(18,2)").alias("bankroll"))
    kept = [r["point_no"] for r in R.downsample_curve(curve).orderBy("point_no").collect()]
    assert kept == [0, 13, 26, 39, 52, 65, 78, 91, 99]


def test_result_latency(spark):
    def res(seq, match, kick, polled, completed, scores):
        return (seq, "soccer_epl", polled, match, kick, completed, "H", "A", scores, None)

    results = table(spark, "score_polls", [
        res(0, "m1", "2024-01-10T12:00:00Z", utc(2024, 1, 10, 13), False, [("H", "1"), ("A", "0")]),
        res(1, "m1", "2024-01-10T12:00:00Z", utc(2024, 1, 10, 15), True, [("H", "2"), ("A", "0")]),
        res(2, "m1", "2024-01-10T12:00:00Z", utc(2024, 1, 12, 15), True, [("H", "2"), ("A", "0")]),
        # A completed poll with an unusable score does not count; the usable one lands after three days.
        res(3, "m2", "2024-01-10T12:00:00+00:00", utc(2024, 1, 11, 12), True, [("H", "N/A"), ("A", "0")]),
        res(4, "m2", "2024-01-10T12:00:00+00:00", utc(2024, 1, 13, 20), True, [("H", "1"), ("A", "0")]),
        # A junk kick-off leaves the match counted but untimed.
        res(5, "m3", "TBD", utc(2024, 1, 11, 12), True, [("H", "1"), ("A", "1")]),
    ])
    row = S.result_latency(results, 3).collect()[0]
    assert (row["sport"], row["matches"], row["timed"], row["late"]) == ("soccer_epl", 3, 2, 1)
    assert row["mean_lag_hours"] == pytest.approx((3 + 80) / 2)
    assert row["max_lag_hours"] == pytest.approx(80)


def test_league_exposure(spark):
    coupons = table(spark, "coupons", [
        (0, "m1", "H", "A", "H", 2.0, 250.0, "soccer_x", "t"),
        (1, "m1", "H", "A", "H", 2.1, 300.0, "soccer_x", "t"),
        # Already settled, so no longer open.
        (2, "m2", "H", "A", "H", 2.0, 125.0, "soccer_x", "t"),
        (3, "m3", "H", "A", "H", 2.0, 250.0, "old_key", "t"),
    ])
    ledger = table(spark, "bet_ledger", [
        ledger_row(10, "soccer_x", 125.0, None, 100.0, "WIN", "t", id_="m2"),
        ledger_row(11, "soccer_x", 250.0, None, -900.0, "LOSS", "t"),
    ])
    tracked = table(spark, "tracked_leagues", [(1, "soccer_x", "x")])
    profits = M.league_profit(ledger)
    rows = {r["sport"]: r for r in S.league_exposure(coupons, ledger, profits, M.stake_policy(tracked, profits)).collect()}
    x = rows["soccer_x"]
    assert (x["open_bets"], str(x["open_stake"]), str(x["league_profit"]), x["tracked"]) == (1, "300.00", "-800.00", True)
    assert (str(x["policy_stake"]), str(x["min_edge"])) == ("125.00", "0.080")
    old = rows["old_key"]
    assert (old["open_bets"], str(old["open_stake"]), str(old["league_profit"]), old["tracked"]) == (1, "250.00", "0.00", False)
    assert old["policy_stake"] is None
