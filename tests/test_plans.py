"""Plan checks: no row-at-a-time Python, nothing unbounded funnelled into one task,
and results that do not depend on the number of shuffle partitions."""

import pytest
from compare import diff
from pyspark.sql import Window
from pyspark.sql import functions as F

from edgebook.plans import backtest, reports, review, scan, snapshots
from edgebook.sources.tables import read_table

# Batch queries over a folder of landed tables (streams run on call and are checked elsewhere).
QUERIES = {
    scan: [
        "tracked_events", "events_in_horizon", "latest_odds_poll", "flatten_quotes", "market_consensus",
        "league_profit", "league_stake_policy", "value_candidates", "best_pick", "scan_value_bets",
        "unseen_events", "append_coupons", "pick_alerts",
    ],
    reports: [
        "active_bets", "bankroll_totals", "settled_yield", "hit_rate", "win_rate", "trailing_profit", "day_profit",
        "monthly_profit", "discipline_ranking", "league_breakdown", "cash_moved", "dashboard_counts",
        "equity_curve", "equity_tail", "downsample_curve", "ledger_tail", "recent_bets", "first_coupons",
        "league_history", "dashboard_tiles", "full_report", "league_labels", "league_country",
        "league_table_flags", "country_profit", "alias_league_profit", "ledger_lines", "league_drawdown",
        "odds_band_calibration",
    ],
    snapshots: ["snapshot_history_check", "credit_snapshot", "dashboard_snapshot", "summary_snapshot",
                "dashboard_view"],
    backtest: ["pick_backtest", "backtest_by_edge", "bankroll_replay", "stake_tier_history"],
    review: ["closing_line_value", "closing_line_by_league", "closing_line_trend", "bookmaker_margin", "bookmaker_best_price_share",
             "bookmaker_quote_age"],
}
CASES = [(m, n) for m, names in QUERIES.items() for n in names]

# The stake replay is a recurrence within a league: its one Arrow-batched
# Python step is deliberate (see edgebook.operators.replay).
PYTHON_ALLOWED = {"bankroll_replay", "stake_tier_history"}

# Operators that bound what reaches a single task: an aggregation (partial
# results per partition) or a top-k.
BOUNDING = ("Aggregate", "TakeOrderedAndProject", "Limit")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().treeString()


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _unbounded_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges whose input reaches a scan without an aggregation or limit."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = []
        for nxt in lines[i + 1:]:
            if _depth(nxt) <= _depth(line):
                break
            below.append(nxt)
        first_scan = next((j for j, b in enumerate(below) if "Scan" in b), len(below))
        if not any(word in b for b in below[:first_scan] for word in BOUNDING):
            bad.append(line.strip())
    return bad


@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_plan_keeps_work_distributed(spark, data_dir, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    assert _unbounded_single_partition(plan) == []


@pytest.mark.parametrize("module, name", [
    (scan, "scan_value_bets"), (scan, "market_consensus"),
    (reports, "equity_curve"), (reports, "league_history"), (reports, "league_drawdown"),
    (backtest, "pick_backtest"), (backtest, "bankroll_replay"), (review, "closing_line_value"),
    (review, "bookmaker_margin"),
])
def test_results_do_not_depend_on_partition_count(spark, data_dir, module, name):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in getattr(module, name)(spark, root).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(results[0], results[1]) == []
    assert diff(results[0], results[2]) == []


def test_detector_flags_a_global_window_over_a_scan(spark, data_dir):
    ledger = read_table(spark, f"{data_dir}/sf0.001", "bet_ledger")
    ranked = ledger.withColumn("n", F.row_number().over(Window.orderBy("seq")))
    assert _unbounded_single_partition(_plan(ranked))
    top = ledger.orderBy(F.col("seq").desc()).limit(5).withColumn("n", F.row_number().over(Window.orderBy("seq")))
    assert _unbounded_single_partition(_plan(top)) == []
