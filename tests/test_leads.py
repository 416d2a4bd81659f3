"""Who moves a price first. All prices are made up."""

import pytest
from builders import table, utc

from edgebook.operators.leads import answered_moves, bookmaker_leads, price_moves
from edgebook.operators.prices import price_histories

HISTORY = "id string, bookmaker string, outcome string, valid_from timestamp, valid_to timestamp, price double, polls bigint"


def history(spark, *series):
    """Each series: (id, bookmaker, [(hour, price), ...])."""
    rows = []
    for match, book, prices in series:
        ends = [hour for hour, _ in prices[1:]] + [None]
        at = lambda hour: None if hour is None else utc(2024, 1, 1 + hour // 24, hour % 24)
        rows += [(match, book, "A", at(hour), at(end), price, 1) for (hour, price), end in zip(prices, ends)]
    return spark.createDataFrame(rows, HISTORY)


def test_a_move_answers_the_latest_other_bookmaker(spark):
    runs = history(
        spark,
        ("m", "x", [(0, 2.0), (1, 2.1), (3, 2.2), (4, 2.3)]),
        ("m", "y", [(0, 2.0), (2, 2.1), (5, 2.2)]),
        ("m", "z", [(0, 2.0), (2, 2.1), (6, 2.0)]),      # down: nobody to answer
        ("n", "x", [(0, 2.0), (1, 2.1)]),
        ("n", "y", [(0, 2.0), (25, 2.1), (60, 2.2)]),    # 24 hours later, and too late
    )
    found = {(r.leader, r.follower): (r.answers, r.matches, r.mean_lag, r.answers_back) for r in bookmaker_leads(runs).collect()}
    assert found == {
        # At hour 2 y and z both answer x; at hours 3 and 4 x answers them both, passing over its own move.
        ("x", "y"): (3, 2, pytest.approx((60 + 60 + 1440) / 3), 2), ("x", "z"): (1, 1, 60.0, 2),
        ("y", "x"): (2, 1, 90.0, 3), ("z", "x"): (2, 1, 90.0, 1),
    }


def test_a_price_seen_once_never_moves(spark):
    runs = history(spark, ("m", "x", [(0, 2.0)]), ("m", "y", [(1, 2.0)]))
    assert price_moves(runs).count() == 0 and bookmaker_leads(runs).count() == 0


@pytest.mark.parametrize("spread", [True, False])
def test_long_histories_are_spread_over_spans(spark, spread):
    books = [("m", book, [(hour, 1 + hour / 100) for hour in range(start, 300, step)]) for book, start, step in (("x", 0, 3), ("y", 1, 5), ("z", 2, 50))]
    moves = [(book, hour) for _, book, prices in books for hour, _ in prices[1:]]
    wanted = []
    for follower, hour in moves:
        earlier = [t for book, t in moves if book != follower and hour - 24 <= t < hour]
        wanted += [(book, follower, hour - t) for book, t in moves if earlier and t == max(earlier) and book != follower]
    found = answered_moves(price_moves(history(spark, *books)), spread=spread).collect()
    assert sorted((r.leader, r.follower, r.lag / 3_600_000_000) for r in found) == sorted(wanted)


@pytest.mark.parametrize("spread", [True, False])
def test_moves_without_a_match_or_a_time(spark, spread):
    hour = lambda n: utc(2024, 1, 1, n)
    rows = [(None, "x", 1, True), (None, "y", 2, True), ("m", "x", None, True), ("m", "y", 3, True), ("m", "y", 3, True), ("m", "x", 4, True), ("m", "z", 4, False)]
    rows = [(match, book, "A", None if at is None else hour(at), up) for match, book, at, up in rows]
    moves = spark.createDataFrame(rows, "id string, bookmaker string, outcome string, at timestamp, up boolean")
    found = answered_moves(moves, spread=spread).collect()
    assert {(r.id, r.leader, r.follower, r.lag) for r in found} == {(None, "x", "y", 3_600_000_000), ("m", "y", "x", 3_600_000_000)}
    assert len(found) == 2


def test_moves_of_a_short_match_are_held_once(spark):
    """One sort brings them into the order that everything behind it needs, and no span repeats them."""
    moves = spark.createDataFrame([], "id string, bookmaker string, outcome string, at timestamp, up boolean").repartition("id")
    plan = answered_moves(moves, spread=False)._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("Initial Plan")[0]
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan and "array(own" not in plan


def test_prices_stay_where_their_match_lies(spark):
    """Only a match's polls are moved, then its counts per pair of bookmakers."""
    moves = answered_moves(price_moves(*price_histories(table(spark, "odds_polls", []))))
    assert moves._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
