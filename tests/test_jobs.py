"""Jobs that write: they write new tables, skip no-op writes, and reruns add nothing."""

import os

from builders import ledger_row, table, utc
from pyspark.sql import functions as F

from edgebook.config import EXAMPLE_AS_OF
from edgebook.operators import reporting as R
from edgebook.plans import reports, scan
from edgebook.plans.snapshots import build_dashboard_snapshot, publish_snapshot, read_published_snapshot
from edgebook.operators import maintenance as MT
from edgebook.sources.tables import read_table


def test_scan_then_rescan_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    inputs = scan.load(spark, root)
    first = scan.run_scan(spark, inputs, f"{scratch}/one", EXAMPLE_AS_OF)
    assert first.picks > 0
    coupons = spark.read.parquet(first.coupons_path)
    assert coupons.count() == inputs.coupons.count() + first.picks
    assert spark.read.parquet(first.outbox_path).count() == first.picks
    # Picks are appended after every existing row.
    old_max = inputs.coupons.agg(F.max("seq")).first()[0]
    assert coupons.filter(F.col("seq") > old_max).count() == first.picks
    again = scan.run_scan(spark, scan.ScanInputs(inputs.polls, coupons, inputs.ledger, inputs.tracked),
                          f"{scratch}/two", EXAMPLE_AS_OF)
    assert again.picks == 0 and again.coupons_path is None
    assert not os.path.exists(f"{scratch}/two/coupons")


def test_backfill_takes_the_latest_result_in_list_order(spark):
    # Made-up bets and results: m0 was in play when first polled, m2 has a score already.
    ledger = table(spark, "bet_ledger", [
        ledger_row(0, "soccer_epl", 250.0, None, 250.0, "WIN", None),
        ledger_row(1, "soccer_epl", 250.0, None, -250.0, "LOSS", None, score="-:-"),
        ledger_row(2, "soccer_epl", 250.0, None, -250.0, "LOSS", None, score="0:1"),
        ledger_row(3, "soccer_epl", 250.0, None, -250.0, "LOSS", None),
    ])

    def result(seq, match, completed, scores):
        return (seq, "soccer_epl", utc(2024, 1, 1), match, "t", completed, "H", "A", scores, None)

    results = table(spark, "score_polls", [
        result(0, "m0", True, [("H", "1"), ("A", "0")]), result(1, "m0", True, [("A", "2"), ("H", "3")]),
        result(2, "m1", True, [("H", "1"), ("A", "1")]), result(3, "m1", False, None),
        result(4, "m2", True, [("H", "5"), ("A", "5")]),
    ])
    rows = {r["seq"]: (r["score"], r["filled"]) for r in MT.backfill_scores(ledger, results).collect()}
    assert rows == {0: ("2:3", True), 1: ("-:-", False), 2: ("0:1", False), 3: (None, False)}


def test_empty_ledger_gives_no_report_but_a_notice(spark, scratch, caplog):
    table(spark, "bet_ledger", []).write.parquet(f"{scratch}/bet_ledger.parquet")
    assert reports.full_report(spark, scratch).count() == 0
    assert "no bets" in caplog.text


def test_days_do_not_depend_on_the_callers_time_zone(spark, data_dir):
    want = reports.day_profit(spark, f"{data_dir}/sf0.01").collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert reports.day_profit(spark, f"{data_dir}/sf0.01").collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_round_trip_and_deposit_credit(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    ledger = read_table(spark, root, "bet_ledger")
    snap = build_dashboard_snapshot(ledger, read_table(spark, root, "coupons"), EXAMPLE_AS_OF)
    publish_snapshot(snap, f"{scratch}/snap")
    back = read_published_snapshot(spark, f"{scratch}/snap").first()
    row = snap.first()
    assert back["bankroll"] == float(row["bankroll"]) and back["upcoming_val"] == row["upcoming_val"]
    assert back["history_graph"][-1] == back["bankroll"] and len(back["history_graph"]) <= 100
    moves = read_table(spark, root, "cash_movements")
    credited = MT.credit_snapshot(read_published_snapshot(spark, f"{scratch}/snap").withColumn("seq", F.lit(0)),
                                  moves, EXAMPLE_AS_OF).first()
    deposits = moves.filter((F.col("kind") == "deposit") & F.col("amount").isNotNull()).agg(F.sum("amount")).first()[0]
    assert abs(float(credited["bankroll"]) - (back["bankroll"] + deposits)) < 0.005
    assert credited["zysk_total"] == back["zysk_total"]


def test_report_invariants(spark, data_dir):
    ledger = read_table(spark, f"{data_dir}/odd", "bet_ledger")
    total = R.win_rate(ledger).first()["profit"]
    assert R.monthly_profit(ledger).agg(F.sum("profit")).first()[0] == total
    assert R.discipline_ranking(ledger).agg(F.sum("profit")).first()[0] == total
    tot = R.bankroll_totals(ledger).first()
    last = R.equity_curve(ledger).orderBy(F.col("point_no").desc()).first()
    assert last["bankroll"] == tot["bankroll"]
    assert R.equity_tail(ledger).orderBy(F.col("point_no").desc()).first()["bankroll"] == tot["bankroll"]
