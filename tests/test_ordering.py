"""Global running totals without a single-partition window, and the stake replay."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edgebook.operators.ordered import running_peak, running_totals
from edgebook.operators.replay import replay_stakes
from edgebook.sources.tables import read_table


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_totals_equal_global_window(spark, partitions):
    # Made-up rows: a third share one timestamp, some have none, one group is hot.
    rnd = random.Random(7)
    rows = []
    for seq in range(3000):
        t = None if seq % 17 == 0 else (5 if seq % 3 == 0 else rnd.randint(0, 400))
        rows.append((seq, t, "hot" if seq % 2 else rnd.choice(["a", "b", None]), rnd.randint(-500, 500)))
    df = spark.createDataFrame(rows, "seq long, t long, g string, v long")
    order = [F.col("t").asc_nulls_first(), F.col("seq").asc()]
    got = running_totals(df, order, {"cum": F.col("v")}, count_as="n", partitions=partitions)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(w).alias("cum"), F.count("*").over(w).alias("n"))
    assert sorted((r["seq"], r["cum"], r["n"]) for r in got.collect()) == sorted(tuple(r) for r in want.collect())

    got_g = running_totals(df, [F.col("seq").desc()], {}, group=["g"], count_as="rank", partitions=partitions)
    wg = Window.partitionBy("g").orderBy(F.col("seq").desc())
    want_g = df.select("seq", F.row_number().over(wg).alias("rank"))
    assert sorted((r["seq"], r["rank"]) for r in got_g.collect()) == sorted(tuple(r) for r in want_g.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_peak_equals_group_windows(spark, partitions):
    # Made-up rows: one hot group, a null group, tied and missing times.
    rnd = random.Random(11)
    rows = []
    for seq in range(2500):
        t = None if seq % 13 == 0 else (9 if seq % 4 == 0 else rnd.randint(0, 300))
        g = "hot" if seq % 3 else rnd.choice(["a", None])
        rows.append((seq, t, g, rnd.randint(-400, 300)))
    df = spark.createDataFrame(rows, "seq long, t long, g string, v long")
    order = [F.col("t").asc_nulls_first(), F.col("seq").asc()]
    got = running_peak(df, order, F.col("v"), group=["g"], partitions=partitions)
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cum = df.select("seq", F.sum("v").over(w).alias("cum"), "g", "t")
    want = cum.select("seq", "cum", F.greatest(F.lit(0), F.max("cum").over(w)).alias("peak"))
    assert sorted((r["seq"], r["cum"], r["peak"]) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_running_peak_by_hand(spark):
    df = spark.createDataFrame([(1, -50), (2, 100), (3, -30), (4, 80), (5, -200)], "seq long, v long")
    got = {r["seq"]: (r["cum"], r["peak"]) for r in running_peak(df, [F.col("seq")], F.col("v"), partitions=2).collect()}
    # The fall below 0 at seq 1 counts from the starting level 0.
    assert got == {1: (-50, 0), 2: (50, 50), 3: (20, 50), 4: (100, 100), 5: (-100, 100)}


def _replay_by_hand(rows):
    """The stake recurrence written out row by row, for comparison."""
    league, cum, out = {}, 0, {}
    for seq, sport, status, odds in rows:
        p = league.get(sport, 0)
        hockey = sport is not None and "icehockey" in sport.lower()
        if p <= -70000:
            stake = 12500
        elif p >= 300000:
            stake = 40000
        elif p >= 100000:
            stake = 32500
        else:
            stake = 25000
        if hockey and p > 0:
            stake = stake * 125 // 100
        profit = round(round(stake / 100 * odds - stake / 100, 2) * 100) if status == "WIN" else -stake
        league[sport] = p + profit
        cum += profit
        out[seq] = (stake, profit, 500000 + cum)
    return out


def test_bankroll_replay_matches_recurrence(spark, data_dir):
    ledger = read_table(spark, f"{data_dir}/sf0.01", "bet_ledger")
    from edgebook.functions.times import parse_iso_utc

    bets = (ledger.filter(F.col("status").isin("WIN", "LOSS"))
            .select("seq", "sport", "status", "odds", parse_iso_utc("time").alias("t"))
            .orderBy(F.col("t").asc_nulls_first(), "seq").collect())
    want = _replay_by_hand([(r["seq"], r["sport"], r["status"], r["odds"]) for r in bets])
    got = {r["seq"]: (round(float(r["stake"]) * 100), round(float(r["profit"]) * 100), round(float(r["bankroll"]) * 100))
           for r in replay_stakes(ledger).collect()}
    assert got == want


def test_stake_tier_history_matches_recurrence(spark, data_dir):
    from edgebook.functions.times import parse_iso_utc
    from edgebook.operators.replay import stake_tier_history

    ledger = read_table(spark, f"{data_dir}/odd", "bet_ledger")
    bets = (ledger.filter(F.col("status").isin("WIN", "LOSS"))
            .select("seq", "sport", "status", "odds", parse_iso_utc("time").alias("t"))
            .orderBy(F.col("t").asc_nulls_first(), "seq").collect())
    by_hand = _replay_by_hand([(r["seq"], r["sport"], r["status"], r["odds"]) for r in bets])
    league, want = {}, {}
    for r in bets:
        p = league.get(r["sport"], 0)
        tier = "loss" if p <= -70000 else "level_2" if p >= 300000 else "level_1" if p >= 100000 else "base"
        stake, profit, _ = by_hand[r["seq"]]
        league[r["sport"]] = p + profit
        key = (r["sport"], r["t"].strftime("%Y-%m") if r["t"] else None, tier)
        n, wins, staked, total = want.get(key, (0, 0, 0, 0))
        want[key] = (n + 1, wins + (profit > 0), staked + stake, total + profit)
    got = {(r["sport"], r["month"], r["tier"]): (r["bets"], r["wins"], round(float(r["staked"]) * 100),
                                                 round(float(r["profit"]) * 100))
           for r in stake_tier_history(replay_stakes(ledger)).collect()}
    assert got == want
