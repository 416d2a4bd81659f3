"""Landed odds and score feeds.

A feed response is a JSON array of match objects fetched for one league. The
landing folder keeps one file per response below ``sport=<league key>/``, so
league filters prune whole folders. Each landed row carries the poll time and
a landing number ``seq`` (unique and increasing in landing order); rows are
never merged, even when a poll repeats.

Readers always declare the nested schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.functions.times import parse_iso_utc
from edgebook.sources.jsonarrays import read_json_arrays
from edgebook.sources.tables import BOOKMAKER, SCORE

ODDS_EVENT = (
    f"id string, commence_time string, home_team string, away_team string, bookmakers array<{BOOKMAKER}>"
)
SCORE_EVENT = (
    f"id string, commence_time string, completed boolean, home_team string, away_team string, "
    f"scores array<{SCORE}>, last_update string"
)


def typed_odds(polls: DataFrame) -> DataFrame:
    """The typed odds table: parsed kick-off (Z or +00:00 text only) and list size."""
    return polls.select(
        "seq",
        "sport",
        "polled_at",
        "id",
        parse_iso_utc("commence_time", require_offset=True).alias("kickoff"),
        "commence_time",
        "home_team",
        "away_team",
        F.size("bookmakers").alias("n_bookmakers"),
        "bookmakers",
    ).withColumn("n_bookmakers", F.when(F.col("bookmakers").isNotNull(), F.col("n_bookmakers")))


def typed_scores(polls: DataFrame) -> DataFrame:
    """The typed scores table: score texts uncast, null completion kept."""
    n = F.when(F.col("scores").isNotNull(), F.size("scores"))
    return polls.select(
        "seq",
        "id",
        "sport",
        "polled_at",
        "completed",
        n.alias("n_scores"),
        "commence_time",
        "home_team",
        "away_team",
        "scores",
    )


def write_by_league(df: DataFrame, path: str) -> None:
    """Store a typed feed table partitioned by league key, into a new location."""
    df.write.mode("errorifexists").partitionBy("sport").parquet(path)


def read_responses(spark: SparkSession, path: str, event_ddl: str, polled_at: str) -> DataFrame:
    """Read landed JSON responses (arrays of events) below ``sport=<key>/`` folders.

    Corrupt files raise. ``seq`` numbers the rows by file name, then list
    position; ``polled_at`` is the poll time of this landing.
    """
    rows = read_json_arrays(spark, path, event_ddl)
    return rows.withColumn("polled_at", F.lit(polled_at).cast("timestamp"))
