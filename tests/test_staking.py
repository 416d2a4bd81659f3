"""Sharing limited money among picks. All picks are made up."""

import math
import random

import pytest
from builders import ledger_row, table

from edgebook.operators.staking import budget_stakes, free_money


def staked(spark, picks, free):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(picks)], "i int, odds double, edge double")
    money = spark.createDataFrame([(free,)], "free double").selectExpr("cast(free as decimal(18,2)) as free")
    return [r.stake for r in budget_stakes(rows, money).orderBy("i").collect()]


def growth(picks, parts):
    chances = [(1 + edge) / odds for odds, edge in picks]
    return sum(p * math.log1p((odds - 1) * f) + (1 - p) * math.log1p(-f) for p, (odds, _), f in zip(chances, picks, parts))


def test_no_other_split_makes_the_money_grow_faster(spark):
    rng = random.Random(7)
    picks = [(rng.uniform(1.8, 4.5), rng.uniform(0.03, 0.3)) for _ in range(60)]
    parts = [s / 1000 for s in staked(spark, picks, 1000.0)]
    assert 1 - 1e-9 < sum(parts) <= 1 + 1e-12 and min(parts) == 0 and max(parts) > 0
    best = growth(picks, parts)
    for _ in range(2000):
        a, b = rng.sample(range(60), 2)
        moved = min(parts[a], rng.choice([1e-4, 1e-3, 1e-2]))
        other = list(parts)
        other[a], other[b] = other[a] - moved, other[b] + moved
        assert growth(picks, other) <= best + 1e-12


def test_enough_money_stakes_each_pick_for_itself(spark):
    assert staked(spark, [(2.0, 0.1), (3.0, 0.1), (2.0, 0.0), (2.0, -0.1), (2.0, 1.2)], 100.0) == pytest.approx([10, 5, 0, 0, 0])


def test_no_money_or_no_picks(spark):
    assert staked(spark, [(2.0, 0.1)], -5.0) == [0.0]
    assert staked(spark, [], 100.0) == []


def test_open_coupons_tie_up_money(spark):
    coupon = lambda seq, id_, stake: (seq, id_, "H", "A", "H", 2.0, stake, "soccer_epl", None)
    coupons = table(spark, "coupons", [coupon(1, "a", 100.0), coupon(2, "a", 150.0), coupon(3, "settled", 999.0)])
    ledger = table(spark, "bet_ledger", [ledger_row(1, "soccer_epl", 50.0, None, -50.0, "LOSS", None, id_="settled")])
    assert float(free_money(ledger, coupons).first().free) == 5000 - 50 - 150
