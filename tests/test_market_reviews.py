"""Worked cases of the market reviews, the league drawdown, odds bands and the latest-poll consensus.

Every team, bookmaker, league and price below is made up for the tests.
"""

from decimal import Decimal

import pytest
from builders import h2h_books, ledger_row, table, utc

from edgebook.operators import closing as C
from edgebook.operators import market as M
from edgebook.operators import reporting as R

KICK = "2024-01-16T12:00:00Z"


def _poll(seq, match, polled_at, books, kick=KICK, sport="soccer_x"):
    return (seq, sport, polled_at, match, kick, "Home FC", "Away FC", books)


def _book(key, *quotes):
    return (key, None, [("h2h", [(name, price, None) for name, price in quotes])])


def test_closing_line_value(spark):
    polls = table(spark, "odds_polls", [
        _poll(1, "m1", utc(2024, 1, 15, 10), h2h_books(*[[("Home FC", p), ("Away FC", 2.0)] for p in (2.0, 2.1, 2.2)])),
        # The latest pre-kick-off poll quoting both sides; the away side is spelt differently.
        _poll(2, "m1", utc(2024, 1, 16, 11), h2h_books([("Home FC", 1.9), ("away fc ", 2.5)], [("Home FC", 1.95)])),
        # After kick-off, with a junk kick-off, and a later poll without quotes: none of them closes the market.
        _poll(3, "m1", utc(2024, 1, 16, 13), h2h_books([("Home FC", 5.0), ("Away FC", 5.0)])),
        _poll(4, "m1", utc(2024, 1, 16, 11, 30), h2h_books([("Home FC", 9.0)]), kick="TBD"),
        _poll(5, "m1", utc(2024, 1, 16, 11, 45), None),
    ])
    coupons = table(spark, "coupons", [
        (10, "m1", "Home FC", "Away FC", "Home FC", 2.0, 250.0, "soccer_x", KICK),
        (11, "never_polled", "H", "A", "H", 2.0, 250.0, "soccer_x", KICK),
    ])
    ledger = table(spark, "bet_ledger", [
        ledger_row(20, "soccer_x", 250.0, None, -250.0, "LOSS", KICK, id_="m1", outcome="Away FC", odds=2.4),
        ledger_row(21, "FINANCE", 0.0, None, 500.0, "DEPOSIT", "2024-01-15T08:00:00", outcome=None, odds=1.0),
    ])
    closing = C.closing_prices(polls)
    # A coupon whose match is in the ledger already counts once, as settled.
    assert {(r["state"], r["seq"]) for r in C.placed_picks(coupons, ledger).collect()} == {("open", 11), ("settled", 20)}
    picks = C.placed_picks(coupons, ledger.limit(0)).unionByName(C.placed_picks(coupons.limit(0), ledger))
    rows = {(r["state"], r["seq"]): r for r in C.closing_line_value(picks, closing).collect()}
    assert set(rows) == {("open", 10), ("open", 11), ("settled", 20)}

    home = rows[("open", 10)]
    assert (home["closing_price"], home["closing_quotes"], home["beat_close"]) == (1.95, 2, True)
    assert home["closing_polled_at"].replace(tzinfo=None) == utc(2024, 1, 16, 11).replace(tzinfo=None)
    assert home["clv"] == pytest.approx(2.0 / 1.95 - 1)
    assert home["closing_edge"] == pytest.approx(2.0 * (1 / 1.9 + 1 / 1.95) / 2 - 1)

    away = rows[("settled", 20)]
    assert (away["closing_price"], away["closing_quotes"], away["beat_close"]) == (2.5, 1, False)
    assert away["clv"] == pytest.approx(-0.04)

    unseen = rows[("open", 11)]
    assert unseen["closing_price"] is None and unseen["beat_close"] is None

    clv = C.closing_line_value(picks, closing)
    summary = {r["state"]: r for r in C.closing_line_by_league(clv).collect()}
    assert (summary["open"]["picks"], summary["open"]["priced"], summary["open"]["beat_close"]) == (2, 1, 1)
    assert (summary["open"]["beat_share"], summary["settled"]["beat_share"]) == (1.0, 0.0)
    assert summary["settled"]["mean_clv"] == pytest.approx(-0.04)

    # Both priced picks closed on Tuesday 16 January, in the week starting Monday 15 January.
    (week,) = C.closing_line_trend(clv).collect()
    assert (week["sport"], str(week["week"]), week["picks"], week["beat_close"]) == ("soccer_x", "2024-01-15", 2, 1)
    assert week["mean_clv"] == pytest.approx(((2.0 / 1.95 - 1) - 0.04) / 2)


def test_bookmaker_margin(spark):
    polls = table(spark, "odds_polls", [
        _poll(1, "m1", utc(2024, 1, 15, 10), [_book("bookA", ("H", 2.0), ("A", 2.0)), _book("bookB", ("H", 1.9), ("A", 1.9))]),
        # bookA is listed twice (the first listing counts); bookB's market has a missing price, so its
        # earlier market stays its closing one.
        _poll(2, "m1", utc(2024, 1, 16, 11), [
            _book("bookA", ("H", 1.8), ("A", 2.0)), _book("bookA", ("H", 3.0), ("A", 3.0)),
            _book("bookB", ("H", 1.9), ("A", None)),
        ]),
        _poll(3, "m1", utc(2024, 1, 16, 13), [_book("bookA", ("H", 1.5), ("A", 1.5))]),
        _poll(4, "m2", utc(2024, 1, 16, 9), [_book("bookA", ("H", 2.1), ("A", 1.8)), _book("bookC", ("H", 2.0))]),
    ])
    rows = {(r["bookmaker"], r["sport"]): r for r in C.bookmaker_margin(polls).collect()}
    assert set(rows) == {("bookA", "soccer_x"), ("bookB", "soccer_x")}
    a = rows[("bookA", "soccer_x")]
    m1, m2 = 1 / 1.8 + 1 / 2.0 - 1, 1 / 2.1 + 1 / 1.8 - 1
    assert a["matches"] == 2
    assert a["mean_overround"] == pytest.approx((m1 + m2) / 2)
    assert (a["min_overround"], a["max_overround"]) == (pytest.approx(m2), pytest.approx(m1))
    b = rows[("bookB", "soccer_x")]
    assert (b["matches"], b["mean_overround"]) == (1, pytest.approx(2 / 1.9 - 1))

    # Closing quotes: bookA m1 H 1.8 A 2.0 and m2 H 2.1 A 1.8; bookB m1 H 1.9 A 1.9.
    share = {r["bookmaker"]: (r["quotes"], r["best_quotes"], r["best_share"])
             for r in C.bookmaker_best_price_share(polls).collect()}
    assert share == {"bookA": (4, 3, 0.75), "bookB": (2, 1, 0.5)}


def test_closing_listings_are_compared_behind_the_shuffle(spark):
    """Unnested, a file's listings are many times its size: where it is read, no task may gather them."""
    polls = table(spark, "odds_polls", [_poll(1, "m1", utc(2024, 1, 15, 10), [_book("bookA", ("H", 2.0), ("A", 2.0))])])
    for review in (C.bookmaker_margin, C.bookmaker_best_price_share):
        plan = review(polls)._jdf.queryExecution().executedPlan().toString()
        where_read = plan[plan.rindex("Exchange "):]
        assert not any(step in where_read for step in ("Sort", "Aggregate", "Window", "Generate"))


def test_long_matches_close_like_short_ones(spark):
    polls = table(spark, "odds_polls", [
        _poll(10 * m + i, f"m{m}", utc(2024, 1, 15, 10, i // 2), [
            _book(f"book{b}", ("H", 1.5 + (i * b + m) % 7 / 10), ("A", 2.0 + i / 10)) for b in range(4) if i % (b + 2)
        ], sport=f"soccer_{i % 2}")
        for m in range(3) for i in range(9 if m else 3)
    ])
    for review in (C.bookmaker_margin, C.bookmaker_best_price_share):
        whole, split = (sorted(map(tuple, review(polls, long_match=n).collect())) for n in (100, 5))
        assert len(whole) > 4 and [r[:2] for r in split] == [r[:2] for r in whole]
        assert [r[2:] for r in split] == [pytest.approx(r[2:]) for r in whole]


def test_league_drawdown(spark):
    ledger = table(spark, "bet_ledger", [
        ledger_row(0, "soccer_x", 250.0, None, 100.0, "WIN", "2024-01-01T10:00:00Z"),
        ledger_row(1, "soccer_x", 250.0, None, -300.0, "LOSS", "2024-01-02T10:00:00Z"),
        ledger_row(2, "soccer_x", 250.0, None, 50.0, "WIN", "2024-01-03T10:00:00+00:00"),
        ledger_row(3, "soccer_x", 250.0, None, 400.0, "WIN", "2024-01-04T10:00:00Z"),
        ledger_row(4, "soccer_x", 250.0, None, -100.0, "LOSS", "2024-01-05T10:00:00Z"),
        # A row without a usable time comes first in curve order.
        ledger_row(5, "soccer_x", 250.0, None, -20.0, "LOSS", "TBD"),
        # Archived and cash rows are not league bets.
        ledger_row(6, "soccer_x", 250.0, None, -5000.0, "ARCHIVED", "2024-01-03T12:00:00Z"),
        ledger_row(7, "FINANCE", 0.0, None, 900.0, "DEPOSIT", "2024-01-03T12:00:00", odds=1.0, outcome=None),
        ledger_row(8, "icehockey_y", None, 125.0, -125.0, "LOSS", "2024-01-01T10:00:00Z"),
        ledger_row(9, "icehockey_y", 250.0, None, None, "LOSS", "2024-01-02T10:00:00Z"),
        ledger_row(10, "icehockey_y", 250.0, None, -250.0, "LOSS", "2024-01-03T10:00:00Z"),
    ])
    rows = {r["sport"]: r for r in R.league_drawdown(ledger).collect()}
    assert set(rows) == {"soccer_x", "icehockey_y"}
    x = rows["soccer_x"]
    # Curve -20, 80, -220, -170, 230, 130 with peaks 0, 80, 80, 80, 230, 230.
    assert (x["bets"], x["profit"], x["turnover"]) == (6, Decimal("130.00"), Decimal("1500.00"))
    assert (x["peak_profit"], x["max_drawdown"], x["yield"]) == (Decimal("230.00"), Decimal("300.00"), 8.67)
    y = rows["icehockey_y"]
    # A null profit counts as 0; the legacy stake counts as turnover; the peak stays at the start.
    assert (y["bets"], y["profit"], y["turnover"]) == (3, Decimal("-375.00"), Decimal("625.00"))
    assert (y["peak_profit"], y["max_drawdown"], y["yield"]) == (Decimal("0.00"), Decimal("375.00"), -60.0)


def test_odds_band_calibration(spark):
    ledger = table(spark, "bet_ledger", [
        ledger_row(0, "soccer_x", 250.0, None, 200.0, "WIN", "t", odds=1.80),
        ledger_row(1, "soccer_x", 250.0, None, -250.0, "LOSS", "t", odds=2.00),
        ledger_row(2, "soccer_x", 250.0, None, 310.0, "WIN", "t", odds=2.24),
        ledger_row(3, "soccer_x", None, 100.0, -100.0, "LOSS", "t", odds=2.25),
        # Archived bets, cash rows and bets without a usable price are not calibrated.
        ledger_row(4, "soccer_x", 250.0, None, 250.0, "ARCHIVED", "t", odds=2.00),
        ledger_row(5, "FINANCE", 0.0, None, 500.0, "DEPOSIT", "t", odds=1.0),
        ledger_row(6, "soccer_x", 250.0, None, -250.0, "LOSS", "t", odds=0.0),
    ])
    rows = {str(r["band_low"]): r for r in R.odds_band_calibration(ledger).collect()}
    assert set(rows) == {"1.75", "2.00", "2.25"}
    two = rows["2.00"]
    assert (str(two["band_high"]), two["bets"], two["wins"], two["hit_rate"]) == ("2.25", 2, 1, 0.5)
    assert two["implied_prob"] == pytest.approx((1 / 2.00 + 1 / 2.24) / 2)
    assert two["excess_hit_rate"] == pytest.approx(0.5 - (1 / 2.00 + 1 / 2.24) / 2)
    assert (two["profit"], two["turnover"], two["yield"]) == (Decimal("60.00"), Decimal("500.00"), 12.0)
    # The legacy stake counts as turnover when the stake is missing.
    assert (rows["2.25"]["turnover"], rows["2.25"]["yield"]) == (Decimal("100.00"), -100.0)
    assert (rows["1.75"]["wins"], rows["1.75"]["hit_rate"]) == (1, 1.0)


def test_latest_consensus_dense_first_position(spark):
    def book(key, *markets):
        return (key, None, [(mk, [(name, price, None) for name, price in quotes]) for mk, quotes in markets])

    polls = table(spark, "odds_polls", [
        _poll(1, "m1", utc(2024, 1, 15, 10), [
            # A totals market listed first does not count; a null price is listed but never valid.
            book("b0", ("totals", [("Over", 1.9), ("Under", 1.9)]), ("h2h", [("Home FC", 2.0), ("Away FC", None)])),
            # A second h2h market of one bookmaker counts after its first.
            book("b1", ("h2h", [("Home FC", 2.1)]), ("h2h", [("Draw", 3.0), ("Away FC", 3.2)])),
        ]),
        # An earlier poll of the same match is not the latest.
        _poll(0, "m1", utc(2024, 1, 15, 9), [book("b0", ("h2h", [("Away FC", 9.0)]))]),
    ])
    latest = spark.createDataFrame([("m1", 1)], "id string, seq long")
    rows = {r["outcome"]: r for r in M.latest_consensus(polls, latest).collect()}
    # Dense positions: Home FC 0, Away FC (null) 1, Home FC 2, Draw 3, Away FC 4.
    assert {k: (r["first_pos"], r["n_quotes"]) for k, r in rows.items()} == {
        "Home FC": (0, 2), "Draw": (3, 1), "Away FC": (4, 1),
    }
    assert rows["Home FC"]["edge"] == pytest.approx((1 / 2.0 + 1 / 2.1) / 2 * 2.1 - 1)
    flat = {(r["seq"], r["quote_pos"]): r["outcome"] for r in M.flatten_quotes(polls).collect()}
    assert {k: v for k, v in flat.items() if k[0] == 1} == {
        (1, 0): "Home FC", (1, 1): "Away FC", (1, 2): "Home FC", (1, 3): "Draw", (1, 4): "Away FC",
    }


def test_bookmaker_quote_age(spark):
    polled = utc(2024, 1, 16, 12)
    polls = table(spark, "odds_polls", [
        (1, "soccer_x", polled, "m1", KICK, "Home FC", "Away FC", [
            ("bookA", "2024-01-16T11:50:00Z", []),
            # Older than the stale bound, stamped after the poll, and unparseable.
            ("bookB", "2024-01-16T11:00:00+00:00", []),
            ("bookB", "2024-01-16T12:05:00Z", []),
            ("bookA", "soon", []),
        ]),
        (2, "soccer_x", polled, "m2", KICK, "Home FC", "Away FC", None),
    ])
    rows = {r["bookmaker"]: r for r in C.bookmaker_quote_age(polls, stale_minutes=30).collect()}
    a, b = rows["bookA"], rows["bookB"]
    assert (a["listings"], a["timed"], a["mean_age_minutes"], a["stale"], a["ahead"]) == (2, 1, 10.0, 0, 0)
    assert (b["listings"], b["timed"], b["max_age_minutes"], b["stale"], b["ahead"]) == (2, 2, 60.0, 1, 1)
    assert b["mean_age_minutes"] == pytest.approx((60 - 5) / 2)
