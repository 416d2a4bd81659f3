"""Streaming dashboard totals: league profit and bet counts kept current.

Ledger rows stream in; active rows (not cash, not archived) are counted per
exact league key and in one overall total row. Each row is expanded into its
league group and the total group before a single streaming aggregation, so
both kinds of figures come from one stateful operator. Every trigger
publishes the complete current table into its own epoch folder below that of
the run; readers take the newest run's newest epoch. After a ledger rewrite
(purge, reset, backfill) the stream is restarted from a new checkpoint, since
its state described the old rows; epochs then count from 0 in a new run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.functions.money import MONEY
from edgebook.operators.reporting import is_active
from edgebook.plans import sqlparts as P
from edgebook.session import new_work_dir
from edgebook.streaming.sources import table_stream, trigger_options

TOTALS_SCHEMA = "kind string, sport string, profit decimal(28,2), bets bigint"


def league_totals(ledger_stream: DataFrame) -> DataFrame:
    active = ledger_stream.filter(is_active()).select(
        "sport", F.coalesce(F.col("profit").cast(MONEY), F.lit(0).cast(MONEY)).alias("p")
    )
    groups = F.array(
        F.struct(F.lit("league").alias("kind"), F.col("sport").alias("sport")),
        F.struct(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("sport")),
    )
    expanded = active.select(F.explode(groups).alias("g"), "p").select("g.kind", "g.sport", "p")
    return expanded.groupBy("kind", "sport").agg(F.sum("p").alias("profit"), F.count("*").alias("bets"))


def start_dashboard(
    spark: SparkSession, ledger_stream: DataFrame, out: str, checkpoint: str, processing_time: str | None = "120 seconds"
):
    run = time.time_ns()

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/run={run}/epoch={epoch}")

    return (
        league_totals(ledger_stream).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published complete table."""
    rows = spark.read.schema(f"{TOTALS_SCHEMA}, run bigint, epoch bigint").parquet(out)
    last = rows.agg(F.max(F.struct("run", "epoch"))).scalar()
    return rows.filter(F.struct("run", "epoch") == last).drop("run", "epoch")


def stream_dashboard(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-dashboard")
    q = start_dashboard(spark, table_stream(spark, root, "bet_ledger"), f"{work}/tables", f"{work}/checkpoint", None)
    q.awaitTermination()
    return read_latest(spark, f"{work}/tables").select(
        "kind", "sport", F.col("profit").cast(MONEY).alias("profit"), "bets"
    )


# Reference SQL (DuckDB): the batch result the stream must equal.
STREAM_DASHBOARD_SQL = f"""
SELECT 'league' AS kind, sport, {P.money_sum('profit')} AS profit, count(*) AS bets
FROM bet_ledger WHERE {P.ACTIVE} GROUP BY sport
UNION ALL
SELECT 'total', NULL, {P.money_sum('profit')}, count(*) FROM bet_ledger WHERE {P.ACTIVE}"""
