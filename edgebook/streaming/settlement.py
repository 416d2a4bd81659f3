"""Streaming settlement: each open coupon settles once, when its result arrives.

Result polls arrive in landing order. Within a micro-batch, the lowest-seq
poll of each match that is completed with usable scores grades the match's
coupon (deduplicated, and never one already in the ledger). Matches settled
by earlier batches are skipped, so a result polled again days later adds
nothing. Each batch appends its settlements to the ledger: they get seq values
above all earlier rows and land in the batch's own folder, which a retried
batch overwrites. :func:`ledger_with_settlements` is the ledger as it now stands.

No watermark is needed: settling once is guaranteed by the anti join against
the ledger and earlier batches, and the only state kept is the settled rows
themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.functions.scores import is_completed, used_scores_usable
from edgebook.operators import settlement as S
from edgebook.plans import sqlparts as P
from edgebook.session import new_work_dir
from edgebook.sources.tables import read_table
from edgebook.streaming.batches import earlier_batches, read_all, write_batch
from edgebook.streaming.sources import table_stream, trigger_options

SETTLED_SCHEMA = (
    "id string, result_seq bigint, home string, away string, outcome string, odds double, stake double, "
    "sport string, time string, status string, profit decimal(18,2), score string, coupon_seq bigint, seq bigint"
)


def first_usable_results(batch: DataFrame) -> DataFrame:
    """Per match, the lowest-seq poll of the batch that is completed with usable scores."""
    usable = batch.filter(is_completed("completed") & used_scores_usable("scores", "home_team", "away_team"))
    cols = [c for c in usable.columns if c != "id"]
    return usable.groupBy("id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r")).select("id", "r.*")


def settlements_of_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, coupons: DataFrame, ledger: DataFrame, state: str
) -> DataFrame:
    """Settlements of one micro-batch.

    Only the batch's newly completed matches can settle, so the coupons and
    the ledger are first cut down to those match ids (a small set, joined as
    a broadcast filter on their scans); a trigger's work follows the batch,
    not the size of the ledger.
    """
    scores = S.match_scores(first_usable_results(batch))
    ids = scores.select("id")
    coupons_hit = S.dedupe_coupons(coupons.join(ids, "id", "left_semi"))
    in_ledger = ledger.select("id").join(ids, "id", "left_semi")
    done = earlier_batches(spark, state, SETTLED_SCHEMA, batch_id)
    todo = coupons_hit.join(in_ledger, "id", "left_anti").join(done.select("id"), "id", "left_anti")
    graded = S.grade(todo, scores)
    base = F.greatest(S.next_seq_base(ledger), S.next_seq_base(done))
    return graded.select(
        "id", "result_seq", "home", "away", "outcome", "odds", "stake", "sport", "time", "status", "profit", "score",
        F.col("seq").alias("coupon_seq"), (base + F.col("seq")).alias("seq"),
    )


def start_settlement(
    spark: SparkSession, results: DataFrame, coupons: DataFrame, ledger: DataFrame, state: str, checkpoint: str,
    processing_time: str | None = None,
):
    """Start streaming settlement; settled rows land in ``state`` one folder per batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(settlements_of_batch(spark, batch, batch_id, coupons, ledger, state), state, batch_id)

    return (
        results.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def read_settlements(spark: SparkSession, state: str) -> DataFrame:
    return read_all(spark, state, SETTLED_SCHEMA)


def ledger_with_settlements(ledger: DataFrame, settled: DataFrame) -> DataFrame:
    """The ledger followed by the streamed settlements, in batch then coupon order."""
    new = settled.select(
        "seq", "id", "home", "away", "outcome", "odds", "stake", "sport", "time",
        F.col("profit").cast("double").alias("profit"), "status", "score", F.lit(True).alias("is_new"),
    )
    return ledger.withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def stream_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Run streaming settlement over the landed result polls and return the settled rows."""
    work = new_work_dir(spark, "stream-settlement")
    q = start_settlement(
        spark, table_stream(spark, root, "score_polls"), read_table(spark, root, "coupons"),
        read_table(spark, root, "bet_ledger"), f"{work}/state", f"{work}/checkpoint",
    )
    q.awaitTermination()
    return read_settlements(spark, f"{work}/state").select("id", "result_seq", "status", "profit", "score")


# Reference SQL (DuckDB): the batch result the stream must equal.
STREAM_SETTLEMENT_SQL = f"""
WITH {P.DEDUPED_COUPONS_CTE},
open_coupons AS (SELECT * FROM deduped d WHERE NOT EXISTS (SELECT 1 FROM bet_ledger l WHERE l.id = d.id)),
first_usable AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM score_polls
                 WHERE coalesce(completed, false) AND {P.USED_SCORES_USABLE}) WHERE rn = 1),
match_scores AS (
  SELECT id, seq AS result_seq, home_team, away_team, {P.goals('home_team')} AS home_goals,
         {P.goals('away_team')} AS away_goals FROM first_usable),
graded AS ({P.graded_select('open_coupons')})
SELECT id, result_seq, status, profit, score FROM graded"""
