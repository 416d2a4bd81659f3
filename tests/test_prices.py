"""Price series and chances to win."""

import math

import pytest
from builders import table, utc

from edgebook.operators import prices as PR
from edgebook.operators import settlement as S
from edgebook.operators import winning
from edgebook.plans import prices
from edgebook.sources.tables import read_table


def poll(seq, minute, *quotes, id_="m1"):
    """A made-up poll: quotes are (bookmaker, outcome, price)."""
    books = [(book, None, [("h2h", [(name, price, None)])]) for book, name, price in quotes]
    return (seq, "soccer_epl", utc(2024, 1, 1, 12, minute), id_, "2024-01-01T15:00:00Z", "A", "B", books)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_prices_run_until_another_price_is_quoted(spark, partitions):
    polls = table(spark, "odds_polls", [
        poll(1, 0, ("x", "A", 2.0), ("y", "A", 3.0)),
        poll(2, 10, ("x", "A", 2.0), ("x", "A ", 9.0)),
        poll(9, 20, ("x", "A", 2.5)),              # lands last, counts by its time
        poll(3, 30, ("y", "A", 3.0)),              # lacks x: neither ends nor extends its run
        poll(4, 40, ("x", "A", 2.1), ("x", "A", 2.5)),  # the last listed counts
        poll(5, 50, ("x", "A", 7.0)),              # replaced by the next, of the same moment
        poll(6, 50, ("x", "A", 2.0), ("x", "A", 0.0), (None, "A", 2.0)),
        poll(7, 5, ("x", "A", 2.0), id_="m2"),
    ])
    at = lambda minute: None if minute is None else utc(2024, 1, 1, 12, minute).replace(tzinfo=None)
    found = PR.price_history(polls, partitions=partitions).collect()
    assert sorted((r.id, r.bookmaker, r.outcome, r.valid_from, r.valid_to, r.price, r.polls) for r in found) == [
        ("m1", "x", "A", at(0), at(20), 2.0, 2), ("m1", "x", "A", at(20), at(50), 2.5, 2), ("m1", "x", "A", at(50), None, 2.0, 1),
        ("m1", "x", "A ", at(10), None, 9.0, 1), ("m1", "y", "A", at(0), None, 3.0, 2), ("m2", "x", "A", at(5), None, 2.0, 1),
    ]


def test_a_hot_series_is_put_together_across_partitions(spark):
    rows = [poll(i, 0, ("x", "A", 2.0 + (i // 50 % 2))) for i in range(400)]
    rows = [(*r[:2], utc(2024, 1, 1 + i // 1440, i // 60 % 24, i % 60), *r[3:]) for i, r in enumerate(rows)]
    found = PR.price_history(table(spark, "odds_polls", rows), partitions=23).collect()
    assert sorted((r.valid_from, r.polls) for r in found) == [(rows[i][2].replace(tzinfo=None), 50) for i in range(0, 400, 50)]
    assert sum(r.valid_to is None for r in found) == 1


@pytest.mark.parametrize("partitions", [1, 3, 23])
def test_long_matches_run_like_short_ones(spark, partitions):
    rows = []
    for i in range(240):
        quotes = [("x", "A", 2.0 + i // 7 % 2), ("y", "A", 3.0)] if i % 5 else [("y", "A", 3.0 + i % 2)]
        rows += [(*(r := poll(i, 0, *quotes, id_="long" if i % 6 else "short"))[:2], utc(2024, 1, 1, i // 60, i % 60), *r[3:])]
    polls = table(spark, "odds_polls", rows)
    whole = sorted(map(tuple, PR.price_history(polls).select("id", "bookmaker", "valid_from", "price", "polls").collect()))
    parts = PR.price_histories(polls, partitions=partitions, long_match=50)
    assert [{r.id for r in part.select("id").distinct().collect()} for part in parts] == [{"short"}, {"long"}]
    split = PR.price_history(polls, partitions=partitions, long_match=50)
    assert sorted(map(tuple, split.select("id", "bookmaker", "valid_from", "price", "polls").collect())) == whole


def test_short_matches_are_shuffled_once(spark):
    """Quotes are many times the size of the polls they come in."""
    polls = table(spark, "odds_polls", [poll(1, 0, ("x", "A", 2.0)), poll(2, 10, ("x", "A", 2.5))])
    plan = PR.price_history(polls)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_chances_are_better_than_the_average(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = {(r.id, r.team): r for r in prices.win_probabilities(spark, root).collect()}
    per_match = {}
    for (match, _), r in found.items():
        assert 0 < r.win_prob < 1 and r.edge == pytest.approx(r.win_prob * r.best_price - 1)
        per_match[match] = per_match.get(match, 0) + r.win_prob
    assert max(per_match.values()) <= 1
    polls, results = read_table(spark, root, "odds_polls"), read_table(spark, root, "score_polls")
    goals = {r.id: r for r in S.match_scores(S.latest_results(results)).collect()}

    def outcomes(rows):
        for match, team in rows:
            if match in goals:
                g = goals[match]
                yield (match, team), g.home_goals > g.away_goals if team == g.home_team else g.away_goals > g.home_goals

    earlier = winning.implied_chances(polls).where("kickoff < '2026-03-14'").collect()
    learnt = [won for _, won in outcomes((r.id, r.team) for r in earlier)]
    share = sum(learnt) / len(learnt)
    won = dict(outcomes(found))
    loss = -sum(math.log(found[k].win_prob if w else 1 - found[k].win_prob) for k, w in won.items()) / len(won)
    plain = -sum(math.log(share if w else 1 - share) for w in won.values()) / len(won)
    assert len(won) > 400 and loss < plain - 0.05
    assert sum(found[k].win_prob for k in won) / len(won) == pytest.approx(sum(won.values()) / len(won), abs=0.05)


def test_later_results_change_no_chance(spark, data_dir):
    root = f"{data_dir}/odd"
    polls, scores = read_table(spark, root, "odds_polls"), S.match_scores(S.latest_results(read_table(spark, root, "score_polls")))
    later = winning.implied_chances(polls).where("kickoff >= '2026-03-14'").select("id").distinct()
    known = winning.win_probabilities(polls, scores, prices.LEARN_UNTIL)
    unknown = winning.win_probabilities(polls, scores.join(later, "id", "left_anti"), prices.LEARN_UNTIL)
    assert known.count() > 0 and sorted(map(tuple, known.collect())) == sorted(map(tuple, unknown.collect()))
