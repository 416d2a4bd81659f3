"""Watching open bets. All polls and bets are made up."""

import pytest
from builders import table, utc

from edgebook.streaming.hedges import open_bets, start_hedges
from edgebook.streaming.sources import read_stream


def poll(seq, id_, home, away, draw=None, kick="2024-01-02T15:00:00Z", teams=("H", "A")):
    quotes = [("H ", home, None), ("A", away, None)] + ([("Draw", draw, None)] if draw is not None else [])
    return (seq, "soccer_epl", utc(2024, 1, 1, 12), id_, kick, *teams, [("x", None, [("h2h", quotes)])])


def test_each_bet_is_reported_once_over_batches_and_restarts(spark, scratch):
    coupon = lambda seq, id_, outcome: (seq, id_, "H", "A", outcome, 3.0, 100.0, "soccer_epl", None)
    bets = open_bets(table(spark, "coupons", [coupon(i, id_, o) for i, (id_, o) in enumerate(
        [("a", "H"), ("b", "A"), ("c", "H"), ("d", "h"), ("e", "H")])]), table(spark, "bet_ledger", []))

    def arrive(*polls):
        table(spark, "odds_polls", list(polls)).coalesce(1).write.mode("append").parquet(f"{scratch}/polls")
        stream = read_stream(spark, f"{scratch}/polls", "odds_polls", files_per_batch=1)
        start_hedges(spark, stream, bets, f"{scratch}/outbox", f"{scratch}/state").awaitTermination()
        return sorted((r.id, r.poll_seq, r.hedge_stake, r.locked_profit) for r in spark.read.parquet(f"{scratch}/outbox").collect())

    first = arrive(
        poll(1, "a", 2.0, 1.4), poll(3, "a", 2.0, 2.5), poll(2, "a", 2.0, 2.0),   # the second poll in landing order counts
        poll(4, "b", 4.0, 2.0, draw=0.0), poll(5, "c", 2.0, 9.0, kick="2024-01-01T11:00:00Z"), poll(6, "d", 9.0, 9.0),
        poll(7, "e", 9.0, 9.0, teams=("A", "A ")),
    )
    assert first == [("a", 2, 150.0, 50.0)]
    second = arrive(poll(8, "a", 2.0, 9.0), poll(9, "b", 4.0, 2.0, draw=6.0))
    assert second == [("a", 2, 150.0, 50.0), ("b", 9, pytest.approx(125.0), pytest.approx(75.0))]
    assert arrive(poll(10, "b", 9.0, 2.0, draw=9.0)) == second
