"""Small hand-made tables for worked cases.

All rows built here are made up for the tests: teams, leagues, bookmakers
and amounts are invented, chosen only to hit the rule boundaries.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from edgebook.sources.tables import SCHEMAS

AS_OF = datetime(2024, 1, 15, 12, 0, 0, tzinfo=timezone.utc)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def h2h_books(*quotes_per_book: list[tuple[str, float]]) -> list:
    """Bookmakers each quoting one h2h market: [(name, price), ...] per bookmaker."""
    return [
        (f"book{i}", None, [("h2h", [(name, price, None) for name, price in quotes])])
        for i, quotes in enumerate(quotes_per_book)
    ]


def ledger_row(seq, sport, stake, stawka, profit, status, time, id_=None, home="H", away="A", score=None,
               entry_type=None, odds=2.0, outcome="H"):
    return (seq, id_ or f"m{seq}", home, away, outcome, odds, stake, stawka, sport, time, profit, status, score,
            entry_type)


def six_row_ledger(spark: SparkSession) -> DataFrame:
    """The six-row ledger of the worked cases: bets, a legacy stake, cash rows and an archived row."""
    return table(spark, "bet_ledger", [
        ledger_row(0, "soccer_epl", 250.0, None, 300.0, "WIN", "2023-12-30T15:00:00Z"),
        ledger_row(1, "icehockey_nhl", 125.0, None, -125.0, "LOSS", "2024-01-15T01:00:00Z"),
        ledger_row(2, "soccer_epl", None, 100.0, -100.0, "LOSS", "2024-01-14T12:00:00Z"),
        ledger_row(3, "FINANCE", 0.0, None, 500.0, "DEPOSIT", "2024-01-15T08:00:00.000001", odds=1.0, outcome=None),
        ledger_row(4, "FINANCE", 0.0, None, -200.0, "WITHDRAW", "2024-01-15T09:00:00.000001+00:00", odds=1.0,
                   outcome="CASH_OUT", score="0:0"),
        ledger_row(5, "icehockey_nhl", 250.0, None, 250.0, "ARCHIVED", "2023-12-01T00:00:00Z"),
    ])


# Made-up country rules, lowest priority first; "cup" belongs to two of them.
COUNTRY_RULES = [
    ("aa", ["northland", "cup"]),
    ("bb", ["southland", "coast"]),
    ("cc", ["eastland", "cup"]),
]


def country_rules(spark: SparkSession) -> DataFrame:
    rows, priority = [], 0
    for code, words in COUNTRY_RULES:
        for w in words:
            priority += 1
            rows.append((priority, code, w))
    return table(spark, "country_rules", rows)
