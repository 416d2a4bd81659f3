"""Readers and writers: corrupt input fails, missing coupons are empty, round trips keep values."""

import json

import pytest
from compare import diff
from pyspark.sql import functions as F


def test_landed_responses_by_league(spark, data_dir, scratch):
    from edgebook.sources import feeds

    # Made-up provider responses: one JSON array of matches per file, one folder per league.
    first = [{"id": "m1", "commence_time": "2024-01-16T12:00:00Z", "home_team": "Home FC", "away_team": "Away FC",
              "bookmakers": [{"key": "b1", "markets": [{"key": "h2h", "outcomes": [{"name": "Home FC", "price": 2.1}]}]}]},
             {"id": "m2", "commence_time": "TBD", "home_team": "X", "away_team": "Y", "bookmakers": []}]
    for league, rows in (("soccer_epl", first), ("icehockey_nhl", first[:1])):
        import os

        os.makedirs(f"{scratch}/landed/sport={league}", exist_ok=True)
        with open(f"{scratch}/landed/sport={league}/0001.json", "w") as f:
            json.dump(rows, f)
    polls = feeds.read_responses(spark, f"{scratch}/landed", feeds.ODDS_EVENT, "2024-01-15T10:00:00Z")
    rows = polls.orderBy("seq").collect()
    assert [(r["sport"], r["id"]) for r in rows] == [("icehockey_nhl", "m1"), ("soccer_epl", "m1"), ("soccer_epl", "m2")]
    typed = feeds.typed_odds(polls)
    feeds.write_by_league(typed, f"{scratch}/typed")
    back = spark.read.parquet(f"{scratch}/typed")
    assert sorted(r["n_bookmakers"] for r in back.collect()) == [0, 1, 1]
    assert back.filter(F.col("kickoff").isNull()).count() == 1
