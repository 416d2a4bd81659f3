"""Repairing a book. All bets and results are made up."""

from builders import AS_OF, ledger_row, table, utc

from edgebook.plans.cycle import current_state, open_book
from edgebook.plans.repair import run_repair


def result(id_, home, away):
    scores = [("H", str(home)), ("A", str(away))]
    return (1, "soccer_epl", utc(2024, 1, 2), id_, "2024-01-01T15:00:00Z", True, "H", "A", scores, None)


def test_a_repair_is_whole_and_changes_nothing_twice(spark, scratch):
    bet = lambda seq, id_, profit, status, score, sport="soccer_epl": ledger_row(
        seq, sport, 100.0, None, profit, status, "2024-01-01T15:00:00Z", id_=id_, score=score)
    table(spark, "bet_ledger", [
        bet(1, "won", 100.0, "WIN", "2:1"), bet(2, "won", 100.0, "WIN", "2:1"),        # settled twice
        bet(3, "lost", 100.0, "WIN", "2:1"), bet(4, "unknown", -100.0, "LOSS", None),
        bet(5, "lost", 7.0, "ARCHIVED", None), bet(6, "cash", 500.0, "DEPOSIT", None, "FINANCE"),
        bet(7, "cash", 500.0, "DEPOSIT", None, "FINANCE"), bet(8, "won2", 100.0, "WIN", None, None),
    ]).write.parquet(f"{scratch}/ledger")
    coupon = lambda seq, id_: (seq, id_, "H", "A", "H", 2.0, 100.0, "soccer_epl", "2024-01-20T15:00:00Z")
    table(spark, "coupons", [coupon(1, "open"), coupon(2, "open"), coupon(3, "won"), coupon(4, "cash")]).write.parquet(f"{scratch}/coupons")
    results = table(spark, "score_polls", [result("won", 2, 1), result("lost", 0, 1), result("won2", 1, 0)])
    open_book(spark, f"{scratch}/book", f"{scratch}/ledger", f"{scratch}/coupons")

    done = run_repair(spark, f"{scratch}/book", results, AS_OF)
    rows = spark.read.parquet(*done.state.ledger).orderBy("seq").collect()
    assert [(r.seq, r.status, r.profit, r.score) for r in rows] == [
        (1, "WIN", 100.0, "2:1"), (3, "LOSS", -100.0, "0:1"), (4, "LOSS", -100.0, None),
        (6, "DEPOSIT", 500.0, None), (7, "DEPOSIT", 500.0, None), (8, "WIN", 100.0, "1:0"),
    ]
    assert sorted(r.seq for r in spark.read.parquet(done.state.coupons).collect()) == [2, 4]
    assert sorted(r.seq for r in spark.read.parquet(f"{done.removed}/ledger").collect()) == [2, 5]
    assert sorted(r.seq for r in spark.read.parquet(f"{done.removed}/coupons").collect()) == [1, 3]
    snapshot = spark.read.json(done.state.snapshot).first()
    assert snapshot.zysk_total == 1000.0 and snapshot.upcoming_val == 2

    again = run_repair(spark, f"{scratch}/book", results, AS_OF)
    assert again.removed is None and (again.state.ledger, again.state.coupons) == (done.state.ledger, done.state.coupons)
    assert current_state(spark, f"{scratch}/book") == again.state
