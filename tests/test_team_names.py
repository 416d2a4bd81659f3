"""Matching bets with results that spell teams differently. All teams are made up."""

import math

from builders import utc

from edgebook.operators.team_names import alike_names, match_results, name_pieces

EARLY, LATE = utc(2024, 1, 1, 15), utc(2024, 1, 1, 18)


def matched(spark, bets, results):
    bets = spark.createDataFrame(bets, "id string, kickoff timestamp, home string, away string")
    results = spark.createDataFrame(results, "kickoff timestamp, home string, away string, score string")
    return sorted((r.id, r.score) for r in match_results(bets, results).collect())


def test_bets_find_their_results(spark):
    assert matched(spark, [
        ("a", EARLY, "FC Norwick", "Rövers Łodale"), ("b", EARLY, "Eastmoor United", "Vale City"),
        ("c", LATE, "FC Norwick", "Vale City"), ("d", EARLY, "Quarrytown", "Vale City"), ("e", None, "FC Norwick", "Vale City"),
    ], [
        (EARLY, "norwick", "lodale rovers", "1:0"), (EARLY, "UTD Eastmoor", "C. Vale", "2:0"),
        (LATE, "norw fc", "vale", "3:0"), (EARLY, "Westbrook United", "Ashford City", "4:0"), (LATE, None, "vale", "5:0"),
    ]) == [("a", "1:0"), ("b", "2:0"), ("c", "3:0")]


def test_no_result_is_used_twice(spark):
    twins = [(f"t{i}", EARLY, "Norwick", "Lodale") for i in range(30)]
    results = [(EARLY, "norw", "loda", f"{i}:0") for i in range(20)]
    found = matched(spark, [*twins, ("near", EARLY, "Norwich", "Lodale")], results)
    assert len(found) == 20 and len({id_ for id_, _ in found}) == len({score for _, score in found}) == 20
    assert "near" not in dict(found) or len(found) == 1


def test_every_pair_of_alike_names_is_found(spark):
    words = ["nor", "wick", "vale", "moor", "east", "united", "city", "fc"]
    left = [f"{a}{b} {c}" for a in words for b in words[:4] for c in words[4:]]
    right = [f"{c} {(a + b)[:5]}" for a in words[::2] for b in words for c in words[3:]]
    names = [spark.createDataFrame([(n,) for n in side], "name string") for side in (left, right)]
    pieces = {r.name: set(r.p) for side in names for r in side.select("name", name_pieces("name").alias("p")).collect()}
    entries = [pieces[n] for n in set(left)] + [pieces[n] for n in set(right)]
    weigh = lambda found: sum(1 / math.log1p(sum(p in e for e in entries)) for p in found)
    wanted = {(a, b) for a in left for b in right
              if weigh(pieces[a] & pieces[b]) >= 0.6 * min(weigh(pieces[a]), weigh(pieces[b])) - 1e-9}
    assert {(r.left, r.right) for r in alike_names(*names).collect()} == wanted


def test_empty_tables(spark):
    assert matched(spark, [], [(EARLY, "a", "b", "1:0")]) == [] and matched(spark, [("a", EARLY, "", "b")], []) == []
