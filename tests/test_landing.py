"""Landing raw responses behind landed rows."""

import json
import os

import pytest
from builders import h2h_books, table, utc

from edgebook.sources import landing


def response(folder, sport, minute, matches, name="a.json"):
    """A made-up provider response in the folder of its league and poll time."""
    path = f"{folder}/sport={sport}/polled_at=2024-01-02T10%3A{minute:02}%3A00Z"
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}", "w") as file:
        file.write(matches if isinstance(matches, str) else json.dumps(matches))


def match(id_, time="2024-01-03T12:00:00Z"):
    quotes = {"key": "h2h", "outcomes": [{"name": "A", "price": 2.5}, {"name": "B"}]}
    return {"id": id_, "commence_time": time, "home_team": "A", "away_team": "B", "bookmakers": [{"key": "x", "markets": [quotes]}]}


@pytest.fixture
def feed(spark, scratch):
    row = (41, "s1", utc(2024, 1, 1), "old", "TBD", "A", "B", h2h_books([("A", 2.0)]))
    table(spark, "odds_polls", [row]).write.parquet(f"{scratch}/landed")
    landing.start_feed(spark, f"{scratch}/feed", f"{scratch}/landed")
    return f"{scratch}/feed"


def rows(spark, feed):
    return landing.feed_table(spark, "odds_polls", landing.current_feed(spark, feed)).orderBy("seq").collect()


def test_responses_land_once_in_order_of_poll_time(spark, scratch, feed):
    arriving = f"{scratch}/arriving"
    response(arriving, "s2", 5, [match("c"), match("d", None), match("c")])
    response(arriving, "s1", 5, [match("b", "")])
    response(arriving, "s3", 1, [match("a")])
    response(arriving, "s3", 9, [])
    state = landing.land_responses(spark, feed, "odds_polls", arriving)
    found = rows(spark, feed)
    assert [(r.id, r.sport, r.commence_time) for r in found] == [
        ("old", "s1", "TBD"), ("a", "s3", "2024-01-03T12:00:00Z"), ("b", "s1", ""), ("c", "s2", "2024-01-03T12:00:00Z"),
        ("d", "s2", None), ("c", "s2", "2024-01-03T12:00:00Z"),
    ]
    assert [r.seq for r in found] == sorted({r.seq for r in found}) and found[0].seq == 41
    assert [r.polled_at.minute for r in found[1:]] == [1, 5, 5, 5, 5]
    outcomes = found[1].bookmakers[0].markets[0].outcomes
    assert [(o.name, o.price) for o in outcomes] == [("A", 2.5), ("B", None)]

    # The same responses, one of them under another name, beside a new one.
    response(arriving, "s3", 1, [match("a")], "again.json")
    assert landing.land_responses(spark, feed, "odds_polls", arriving) == state
    response(arriving, "s0", 0, [match("late")])
    landing.land_responses(spark, feed, "odds_polls", arriving)
    assert rows(spark, feed)[:-1] == found and rows(spark, feed)[-1].id == "late"


@pytest.mark.parametrize("broken", ['[{"id": "a"}, {"id": "b', "", " \n", "no JSON"])
def test_a_broken_response_fails_and_lands_nothing(spark, scratch, feed, broken):
    response(f"{scratch}/arriving", "s1", 1, [match("a")])
    response(f"{scratch}/arriving", "s2", 2, broken)
    with pytest.raises(Exception):
        landing.land_responses(spark, feed, "odds_polls", f"{scratch}/arriving")
    assert [r.id for r in rows(spark, feed)] == ["old"]


def test_long_responses_are_written_in_order_and_landed(spark, scratch, feed):
    matches = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 's1', 's2') AS sport", "timestamp'2024-01-02 10:00:00' AS polled_at", "2999 - id AS place",
        "named_struct('id', string(2999 - id), 'home_team', 'A\n]') AS event",
    )
    landing.write_responses(matches.repartition(7), f"{scratch}/arriving")
    landing.land_responses(spark, feed, "odds_polls", f"{scratch}/arriving")
    found = rows(spark, feed)[1:]
    assert [(r.sport, int(r.id)) for r in found] == sorted(("s1" if (2999 - i) % 3 == 0 else "s2", i) for i in range(3000))
    assert [r.seq for r in found] == list(range(42, 3042)) and {r.home_team for r in found} == {"A\n]"}


def test_nothing_arriving_changes_nothing(spark, scratch, feed):
    before = landing.current_feed(spark, feed)
    landing.write_responses(spark.createDataFrame([], "sport string, polled_at timestamp, place int, event struct<id: string>"), f"{scratch}/none")
    assert landing.land_responses(spark, feed, "odds_polls", f"{scratch}/none") == before
