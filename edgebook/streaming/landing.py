"""Continuous landing of odds and result polls into typed tables.

The Parquet file sink records every committed micro-batch in its metadata
log and the checkpoint records the consumed source files, so a restart from
the same checkpoint resumes without losing or repeating rows. Late polls
are kept: landing never drops or merges rows, whatever their poll time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgebook.plans import sqlparts as P
from edgebook.session import new_work_dir
from edgebook.sources.feeds import typed_odds, typed_scores
from edgebook.streaming.sources import table_stream, trigger_options


#: A task keeps files open for this many leagues. Only with more would it sort its polls, nested lists and all, by league.
OPEN_LEAGUES = 100


def land(
    stream: DataFrame, out_path: str, checkpoint: str, partition_by: str | None = "sport",
    processing_time: str | None = None,
):
    """Start a landing query; returns the StreamingQuery."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    # The sink looks this up with every batch, so it stays set.
    stream.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_LEAGUES)
    return writer.trigger(**trigger_options(processing_time)).start(out_path)


def land_odds(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str, processing_time: str | None = None):
    return land(typed_odds(source), out_path, checkpoint, "sport", processing_time)


def land_scores(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str, processing_time: str | None = None):
    return land(typed_scores(source), out_path, checkpoint, "sport", processing_time)


def stream_odds_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every odds poll once into a league-partitioned table, then read it back."""
    work = new_work_dir(spark, "odds-landing")
    q = land_odds(spark, table_stream(spark, root, "odds_polls"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/table").select("seq", "sport", "polled_at", "id", "kickoff")


def stream_scores_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every result poll once into a league-partitioned table, then read it back."""
    work = new_work_dir(spark, "scores-landing")
    q = land_scores(spark, table_stream(spark, root, "score_polls"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/table").select("seq", "id", "polled_at", "completed")


# Reference SQL (DuckDB): every landed row exactly once.
STREAM_ODDS_LANDING_SQL = f"""
SELECT seq, sport, polled_at, id, {P.iso_utc('commence_time', True)} AS kickoff FROM odds_polls"""

STREAM_SCORES_LANDING_SQL = "SELECT seq, id, polled_at, completed FROM score_polls"
