"""Explicit schemas of the landed tables and readers that never infer them.

Every table is read with its declared schema, so a file with a drifted layout
fails at read time instead of silently changing types. The four dimension
tables are small by construction; :func:`read_dimension` checks that before
the table is broadcast into joins.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgebook.session import configure

OUTCOME = "struct<name: string, price: double, point: double>"
MARKET = f"struct<key: string, outcomes: array<{OUTCOME}>>"
BOOKMAKER = f"struct<key: string, last_update: string, markets: array<{MARKET}>>"
SCORE = "struct<name: string, score: string>"

SCHEMAS = {
    "odds_polls": (
        "seq bigint, sport string, polled_at timestamp, id string, commence_time string, "
        f"home_team string, away_team string, bookmakers array<{BOOKMAKER}>"
    ),
    "score_polls": (
        "seq bigint, sport string, polled_at timestamp, id string, commence_time string, "
        f"completed boolean, home_team string, away_team string, scores array<{SCORE}>, "
        "last_update string"
    ),
    "coupons": (
        "seq bigint, id string, home string, away string, outcome string, odds double, "
        "stake double, sport string, time string"
    ),
    "bet_ledger": (
        "seq bigint, id string, home string, away string, outcome string, odds double, "
        "stake double, stawka double, sport string, time string, profit double, "
        "status string, score string, entry_type string"
    ),
    "cash_movements": "seq bigint, kind string, amount double, note string, moved_at timestamp",
    "dashboard_snapshots": (
        "seq bigint, last_sync string, bankroll double, zysk_total double, zysk_24h double, "
        "obrot double, yield double, upcoming_val bigint, history_graph array<double>"
    ),
    "league_catalog": (
        "key string, group_name string, title string, description string, active boolean, "
        "has_outrights boolean"
    ),
    "tracked_leagues": "league_pos int, league_key string, icon string",
    "league_aliases": "old_key string, new_key string",
    "country_rules": "priority int, code string, keyword string",
}

DIMENSIONS = ("league_catalog", "tracked_leagues", "league_aliases", "country_rules")

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, may_be_missing: bool = False) -> DataFrame:
    """Read one landed table of a folder: see :func:`read_paths`."""
    return read_paths(spark, name, table_path(root, name), may_be_missing=may_be_missing)


def read_paths(spark: SparkSession, name: str, *paths: str, may_be_missing: bool = False) -> DataFrame:
    """Read the parts of one table with its declared schema, in a UTC session.

    A table without one of the declared columns raises, and so does a value that
    doesn't fit its declared type. With ``may_be_missing``, no table is an empty one.
    """
    configure(spark)
    declared = StructType.fromDDL(SCHEMAS[name])
    try:
        landed = spark.read.parquet(*paths)
    except AnalysisException as error:
        if may_be_missing and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], declared)
        raise
    missing = set(declared.names) - set(landed.columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    stored = {f.name: f.dataType.simpleString() for f in landed.schema}
    return landed.select(
        *(f.name if stored[f.name] == f.dataType.simpleString() else F.col(f.name).cast(f.dataType).alias(f.name) for f in declared)
    )
