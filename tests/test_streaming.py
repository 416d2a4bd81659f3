"""Streams equal their batch replay, across several micro-batches and a restart."""

import os

from builders import table, utc
from compare import diff
from pyspark.sql import functions as F

from edgebook.operators import market as M
from edgebook.operators.replay import poll_picks
from edgebook.sources.tables import read_table
from edgebook.streaming import dashboard, landing, picks, settlement
from edgebook.streaming.sources import read_stream


def _split_by_seq(spark, df, folder, parts):
    """Write a table as `parts` files in landing (seq) order, one file per future micro-batch."""
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1, *bounds, float("inf")]
    for i in range(parts):
        chunk = df.filter((F.col("seq") > edges[i]) & (F.col("seq") <= edges[i + 1]))
        chunk.coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def _drain(query):
    query.awaitTermination()


def test_stream_picks_equal_batch_replay_across_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    polls = read_table(spark, root, "odds_polls")
    src = _split_by_seq(spark, polls, f"{scratch}/src", 4)
    tracked = read_table(spark, root, "tracked_leagues")
    ledger = read_table(spark, root, "bet_ledger")
    coupons = read_table(spark, root, "coupons")
    state, ck = f"{scratch}/state", f"{scratch}/ck"

    def run():
        stream = read_stream(spark, f"{src}/*", "odds_polls", files_per_batch=1)
        _drain(picks.start_picks(spark, stream, tracked, ledger, coupons, state, ck))

    run()
    run()  # a restart from the checkpoint finds nothing new and emits nothing twice
    got = picks.read_picks(spark, state)
    assert got.select("batch_id").distinct().count() == 4
    assert got.groupBy("id").count().filter("count > 1").count() == 0
    policy = M.stake_policy(tracked, M.league_profit(ledger))
    batch = poll_picks(polls, tracked, policy).join(coupons.select("id"), "id", "left_anti")
    want = batch.select("id", F.col("seq").alias("poll_seq"), "outcome", F.col("best_price").alias("odds"), "stake", "edge")
    assert not diff(got.select(*want.columns).collect(), want.collect())
    table = picks.coupons_with_picks(coupons, got)
    assert table.count() == table.select("seq").distinct().count() == coupons.count() + got.count()
    assert got.agg(F.min("seq")).first()[0] > coupons.agg(F.max("seq")).first()[0]


def test_stream_settlement_settles_once(spark, scratch):
    # Made-up matches m1, m2: m1 completes twice (1 and 2 January, then again on the 11th).
    from builders import table, utc

    coupons = table(spark, "coupons", [
        (0, "m1", "H", "A", "H", 2.0, 250.0, "soccer_epl", "2024-01-01T12:00:00Z"),
        (1, "m2", "H", "A", "A", 3.0, 125.0, "soccer_epl", "2024-01-10T12:00:00Z"),
    ])
    ledger = table(spark, "bet_ledger", [])

    def res(seq, match, day, scores):
        return (seq, "soccer_epl", utc(2024, 1, day), match, "t", True, "H", "A", scores, None)

    batches = [
        [res(0, "m1", 1, [("H", "2"), ("A", "0")]), res(1, "m1", 2, [("H", "2"), ("A", "0")])],
        [res(2, "m2", 10, [("H", "1"), ("A", "1")])],
        [res(3, "m1", 11, [("H", "0"), ("A", "5")])],
    ]
    src = f"{scratch}/results"
    for i, rows in enumerate(batches):
        table(spark, "score_polls", rows).coalesce(1).write.parquet(f"{src}/part={i:03d}")
    state, ck = f"{scratch}/state", f"{scratch}/ck"
    stream = read_stream(spark, f"{src}/*", "score_polls", files_per_batch=1)
    _drain(settlement.start_settlement(spark, stream, coupons, ledger, state, ck))
    rows = {r["id"]: (r["batch_id"], r["result_seq"], r["status"], str(r["profit"]))
            for r in settlement.read_settlements(spark, state).collect()}
    assert rows == {"m1": (0, 0, "WIN", "250.00"), "m2": (1, 2, "LOSS", "-125.00")}
    seqs = [r["seq"] for r in settlement.read_settlements(spark, state).orderBy("batch_id").collect()]
    assert seqs == sorted(set(seqs))
    # A retried batch overwrites its own folder and still settles m1 once.
    from edgebook.streaming.batches import write_batch

    again = settlement.settlements_of_batch(spark, table(spark, "score_polls", batches[0]), 0, coupons, ledger, state)
    write_batch(again, state, 0)
    assert settlement.read_settlements(spark, state).groupBy("id").count().filter("count > 1").count() == 0


def test_landing_restart_keeps_each_row_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    scores = read_table(spark, root, "score_polls")
    src = _split_by_seq(spark, scores, f"{scratch}/src", 3)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for _ in range(2):
        stream = read_stream(spark, f"{src}/*", "score_polls", files_per_batch=1)
        _drain(landing.land_scores(spark, stream, out, ck))
    landed = spark.read.parquet(out)
    assert landed.count() == scores.count()
    assert landed.select("seq").distinct().count() == scores.count()
    assert os.path.isdir(out)


def test_stream_dashboard_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    ledger = read_table(spark, root, "bet_ledger")
    src = _split_by_seq(spark, ledger, f"{scratch}/src", 3)
    stream = read_stream(spark, f"{src}/*", "bet_ledger", files_per_batch=1)
    _drain(dashboard.start_dashboard(spark, stream, f"{scratch}/out", f"{scratch}/ck", None))
    got = dashboard.read_latest(spark, f"{scratch}/out")
    want = dashboard.league_totals(ledger)
    assert not diff(got.collect(), want.select(*got.columns).collect())
    # After a rewrite, a stream with a new checkpoint starts at epoch 0 again.
    kept = ledger.filter("seq % 2 = 0")
    kept.write.parquet(f"{scratch}/rewritten")
    stream = read_stream(spark, f"{scratch}/rewritten", "bet_ledger")
    _drain(dashboard.start_dashboard(spark, stream, f"{scratch}/out", f"{scratch}/ck2", None))
    got = dashboard.read_latest(spark, f"{scratch}/out")
    assert not diff(got.collect(), dashboard.league_totals(kept).select(*got.columns).collect())


def test_streamed_settlements_append_after_the_ledger(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    ledger = read_table(spark, root, "bet_ledger")
    state, ck = f"{scratch}/state", f"{scratch}/ck"
    stream = read_stream(spark, root, "score_polls", file_glob="score_polls.parquet")
    _drain(settlement.start_settlement(spark, stream, read_table(spark, root, "coupons"), ledger, state, ck))
    settled = settlement.read_settlements(spark, state)
    out = settlement.ledger_with_settlements(ledger, settled)
    top = ledger.agg(F.max("seq")).first()[0]
    new = out.filter("is_new")
    assert new.count() == settled.count() > 0
    assert new.agg(F.min("seq")).first()[0] > top


def test_landing_keeps_files_open_instead_of_sorting_polls(spark, scratch):
    option = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.unset(option)
    leagues = [(i, f"league{i % 41:02}", utc(2024, 1, 1), f"m{i}", "TBD", "A", "B", []) for i in range(82)]
    table(spark, "odds_polls", leagues).coalesce(1).write.parquet(f"{scratch}/polls")
    _drain(landing.land_odds(spark, read_stream(spark, f"{scratch}/polls", "odds_polls"), f"{scratch}/out", f"{scratch}/state"))
    landed = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.seq, r.sport) for r in landed.select("seq", "sport").collect()) == [row[:2] for row in leagues]
    assert int(spark.conf.get(option)) >= 41
