"""Streaming picks: each match is emitted once, at the first poll that qualifies.

Odds polls arrive in landing order. Every poll is judged alone at its own poll
time (see :func:`edgebook.operators.replay.poll_picks`); a match already on
a coupon, or picked by an earlier micro-batch, is skipped, and within a
batch the lowest-seq qualifying poll wins. A poll that fails leaves its match
open for the next one. The appended coupon rows (one folder per batch, with
seq values above all earlier coupons) are the stream's state, so the result
equals a batch replay in seq order and a restart from the checkpoint emits
nothing twice. :func:`coupons_with_picks` is the coupon table as it now stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, BettingConfig
from edgebook.operators import market as M
from edgebook.operators.replay import poll_picks
from edgebook.operators.settlement import next_seq_base
from edgebook.plans.backtest import FIRST_POLL_PICKS_CTE
from edgebook.session import new_work_dir
from edgebook.sources.tables import read_table
from edgebook.streaming.batches import earlier_batches, read_all, write_batch
from edgebook.streaming.sources import table_stream, trigger_options

PICK_SCHEMA = (
    "id string, poll_seq bigint, sport string, home string, away string, outcome string, odds double, "
    "stake decimal(18,2), edge double, time string, seq bigint"
)


def picks_of_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, tracked: DataFrame, policy: DataFrame,
    coupons: DataFrame, state: str, cfg: BettingConfig = DEFAULT,
) -> DataFrame:
    """New picks of one micro-batch: first qualifying poll per match, unseen matches only.

    The coupon table is cut down to the batch's match ids (a light distinct,
    joined as a broadcast filter on the coupon scan) before the anti join,
    so a trigger's work follows the batch rather than the coupon table.
    """
    picks = poll_picks(batch, tracked, policy, cfg)
    on_coupon = coupons.select("id").join(batch.select("id").distinct(), "id", "left_semi")
    seen = earlier_batches(spark, state, PICK_SCHEMA, batch_id)
    fresh = picks.join(on_coupon, "id", "left_anti").join(seen.select("id"), "id", "left_anti")
    base = F.greatest(next_seq_base(coupons), next_seq_base(seen))
    return fresh.select(
        "id", F.col("seq").alias("poll_seq"), "sport", F.col("home_team").alias("home"),
        F.col("away_team").alias("away"), "outcome", F.col("best_price").alias("odds"), "stake", "edge",
        F.col("commence_time").alias("time"), (base + F.col("seq")).alias("seq"),
    )


def start_picks(
    spark: SparkSession, polls: DataFrame, tracked: DataFrame, ledger: DataFrame, coupons: DataFrame,
    state: str, checkpoint: str, processing_time: str | None = None, cfg: BettingConfig = DEFAULT,
):
    """Start the streaming scan; picks land in ``state`` one folder per micro-batch."""
    policy = M.stake_policy(tracked, M.league_profit(ledger), cfg)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(picks_of_batch(spark, batch, batch_id, tracked, policy, coupons, state, cfg), state, batch_id)

    return (
        polls.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def read_picks(spark: SparkSession, state: str) -> DataFrame:
    return read_all(spark, state, PICK_SCHEMA)


def coupons_with_picks(coupons: DataFrame, picks: DataFrame) -> DataFrame:
    """The coupon table followed by the streamed picks, in batch then poll order."""
    new = picks.select(
        "seq", "id", "home", "away", "outcome", "odds", F.col("stake").cast("double").alias("stake"), "sport", "time"
    )
    return coupons.unionByName(new)


def stream_picks(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming scan over the landed odds polls and return its picks."""
    work = new_work_dir(spark, "stream-picks")
    q = start_picks(
        spark, table_stream(spark, root, "odds_polls"), read_table(spark, root, "tracked_leagues"),
        read_table(spark, root, "bet_ledger"), read_table(spark, root, "coupons"),
        f"{work}/state", f"{work}/checkpoint",
    )
    q.awaitTermination()
    return read_picks(spark, f"{work}/state").select("id", "poll_seq", "outcome", "odds", "stake", "edge")


# Reference SQL (DuckDB): the batch replay the stream must equal.
STREAM_PICKS_SQL = f"""
WITH {FIRST_POLL_PICKS_CTE}
SELECT id, seq AS poll_seq, outcome, best_price AS odds, stake, edge FROM first_pick f
WHERE NOT EXISTS (SELECT 1 FROM coupons c WHERE c.id = f.id)"""
