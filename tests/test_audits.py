"""Audits, labels and inputs on hand-made rows; every row here is made up."""

import random

import pytest
from builders import h2h_books, ledger_row, table, utc
from pyspark.sql import functions as F

from edgebook.config import EXAMPLE_AS_OF
from edgebook.operators import audit as A
from edgebook.operators import market as M
from edgebook.operators import prices as PR
from edgebook.operators import reporting as R
from edgebook.plans import reports
from edgebook.streaming import settlement


def result(seq, id_, home, away, completed=True):
    scores = [("A", home), ("B", away)] if home is not None else None
    return (seq, "s", utc(2024, 1, 15), id_, "2024-01-14T12:00:00Z", completed, "A", "B", scores, None)


def test_settled_bets_are_checked_in_order_of_what_matters(spark):
    def bet(seq, id_, status, profit, score, stake=100.0, stawka=None, outcome="A"):
        return ledger_row(seq, "s", stake, stawka, profit, status, None, id_=id_, score=score, outcome=outcome)

    ledger = table(spark, "bet_ledger", [
        bet(1, "won", "WIN", 100.0, "2:1"), bet(2, "won", "LOSS", -100.0, "2:1"), bet(3, "won", "WIN", 90.0, "2:1"),
        bet(4, "won", "WIN", 100.0, None), bet(5, "gone", "WIN", 100.0, "1:0"), bet(6, "won", "WIN", 50.0, "2:1", None, 50.0),
        bet(7, "won", "LOSS", None, "2:1", 0.0, 0.0, None), bet(8, "won", "ARCHIVED", 1.0, "2:1"),
    ])
    found = A.settlement_audit(ledger, table(spark, "score_polls", [result(1, "won", "0", "3"), result(2, "won", " 2", "1")]))
    assert [tuple(r)[3:] for r in found.withColumn("c", F.col("correction").cast("double")).drop("correction")
            .withColumn("true_profit", F.col("true_profit").cast("double")).orderBy("seq").collect()] == [
        ("WIN", 100.0, "2:1", "ok", 0.0), ("WIN", 100.0, "2:1", "status", 200.0), ("WIN", 100.0, "2:1", "profit", 10.0),
        ("WIN", 100.0, "2:1", "score", 0.0), (None, None, None, "no_result", None), ("WIN", 50.0, "2:1", "ok", 0.0),
        ("LOSS", None, "2:1", "profit", None),
    ]


def test_sure_bets_pay_the_same_whatever_happens(spark):
    def poll(seq, id_, *books, home="A"):
        return (seq, "s", utc(2024, 1, 15, 10), id_, "2024-01-16T12:00:00Z", home, "B", h2h_books(*books))

    found = PR.sure_bets(table(spark, "odds_polls", [
        poll(1, "two", [("A", 2.2), ("B", 1.5)], [("A ", 1.9), ("B", 2.1)], [("A", 2.2)]),
        poll(2, "three", [("A", 2.2), ("B", 2.1), ("DRAW", 3.0)]),           # the draw costs too much
        poll(3, "unpriced", [("A", 2.2), ("B", 2.1), ("Draw", None)]),
        poll(4, "alike", [("B", 2.2), ("B ", 2.1)], home=" B"),
        poll(5, "one", [("A", 3.0)]),
    ]), utc(2024, 1, 15, 12)).collect()
    assert {(r.id, r.result, r.bookmaker, r.price, float(r.stake)) for r in found} == {("two", "home", "book0", 2.2, 122.09), ("two", "away", "book1", 2.1, 127.91)}


def test_a_pick_under_an_old_key_is_lost_once(spark):
    value = h2h_books([("A", 2.0), ("B", 1.8)], [("A", 2.0), ("B", 1.8)], [("A", 2.6), ("B", 1.5)])
    fair = h2h_books([("A", 2.0)], [("A", 2.0)], [("A", 2.0)])

    def poll(seq, day, id_, sport="old", books=value):
        return (seq, sport, utc(2024, 1, day, 10), id_, f"2024-01-{day + 1}T12:00:00Z", "A", "B", books)

    polls = table(spark, "odds_polls", [
        poll(1, 15, "m", books=fair), poll(2, 22, "m"), poll(3, 16, "m"), poll(4, 16, "held"), poll(5, 16, "n", "new"), poll(6, 16, "o", "other"),
    ])
    tracked = table(spark, "tracked_leagues", [(1, "new", "x")])
    aliases = table(spark, "league_aliases", [("old", "new"), ("other", "old")])
    coupons = table(spark, "coupons", [(1, "held", "A", "B", "A", 2.0, 250.0, "new", None)])
    policy = M.stake_policy(tracked, M.league_profit(table(spark, "bet_ledger", [])))
    found = A.alias_poll_gaps(polls, aliases, tracked, policy, coupons).orderBy("week").collect()
    assert [(str(r.week), r.polls, r.matches, r.lost_picks) for r in found] == [("2024-01-15", 3, 2, 0), ("2024-01-22", 1, 1, 1)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_a_planted_change_is_found(spark, partitions):
    random.seed(2)
    rows = [ledger_row(i, "hot", 100.0, None, random.choice([100.0, -100.0]) + (60 if i >= 130 else 0), "WIN", f"2024-01-01T{i // 60:02}:{i % 60:02}:00Z") for i in range(200)]
    rows += [ledger_row(300 + i, "even", 100.0, None, 10.0, "WIN", None) for i in range(40)] + [ledger_row(400 + i, "few", 1.0, None, i * 1.0, "WIN", None) for i in range(19)]
    found = A.league_change_points(table(spark, "bet_ledger", rows), partitions=partitions).collect()
    assert len(found) == 1 and found[0].sport == "hot" and found[0].bets == 200
    returns = [r[10] / 100 for r in rows[:200]]
    mean = lambda part: sum(part) / len(part)
    spread = (sum((x - mean(returns)) ** 2 for x in returns) / 200) ** 0.5
    strength = {k: abs(mean(returns[k:]) - mean(returns[:k])) * (k * (200 - k) / 200) ** 0.5 / spread for k in range(10, 191)}
    best = max(strength, key=lambda k: (round(strength[k], 9), -k))
    assert found[0].changed_seq == best and abs(best - 130) < 25 and found[0].strength == pytest.approx(strength[best])


def test_only_lower_case_prefixes_leave_a_report_label(spark, scratch):
    rows = [ledger_row(i, sport, 1.0, None, p, "WIN", "2026-03-20T10:00:00Z") for i, (sport, p) in enumerate(
        [("soccer_x", 5.0), ("Soccer_x", 4.0), ("icehockey_x", 3.0), ("X", 1.0), (None, -1.0), ("FINANCE", 0.0)])]
    ledger = table(spark, "bet_ledger", rows)
    assert [(r.label, float(r.profit)) for r in R.discipline_ranking(ledger).orderBy("position").collect()] == [
        ("X", 6.0), ("SOCCER X", 4.0), ("ICEHOCKEY X", 3.0), ("FINANCE", 0.0), ("INNE", -1.0)]
    ledger.write.parquet(f"{scratch}/bet_ledger.parquet")
    today = reports.full_report(spark, scratch, EXAMPLE_AS_OF).filter("section = 'today'").first()
    assert (today.label, float(today.profit), today.n) == ("20.03", 12.0, 6)


def test_a_later_usable_entry_settles_a_streamed_bet(spark):
    scores = [("A", "N/A"), ("B", "1"), ("A", "2")]
    batch = table(spark, "score_polls", [(*result(1, "m", None, None)[:8], scores, None), result(2, "n", "1", "N/A")])
    assert [r.id for r in settlement.first_usable_results(batch).collect()] == ["m"]
