"""Reading goals out of a result's score list.

A result lists ``{name, score}`` entries in any order. Goals are looked up by
exact team name; when a team is listed twice the last entry wins, and a team
without an entry has 0 goals. Scores are text: a team's entries are usable
only when each is an integer after trimming spaces (``""``, ``N/A``, ``1.0``
and null are not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*[0-9]+\s*$"


def _is_goals(score: Column) -> Column:
    """Whether a score text is an integer that fits."""
    return F.coalesce(score.rlike(_INTEGER_TEXT) & F.trim(score).try_cast("int").isNotNull(), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def team_goals(scores: Column | str, team: Column | str) -> Column:
    """Goals of one team: the last entry with its exact name, else 0."""
    t = _col(team)
    last = F.try_element_at(F.filter(_col(scores), lambda s: s["name"] == t), F.lit(-1))
    return F.coalesce(F.trim(last["score"]).try_cast("int"), F.lit(0))


def scores_usable(scores: Column | str, home: Column | str, away: Column | str) -> Column:
    """True when the list is present and every entry of the two teams is integer text."""
    sc, h, a = _col(scores), _col(home), _col(away)
    entries = F.filter(sc, lambda s: (s["name"] == h) | (s["name"] == a))
    return sc.isNotNull() & F.coalesce(F.forall(entries, lambda s: _is_goals(s["score"])), F.lit(False))


def used_scores_usable(scores: Column | str, home: Column | str, away: Column | str) -> Column:
    """True when the list is present and the entry that counts for each team is integer text."""
    sc = _col(scores)

    def last_is_goals(team: Column) -> Column:
        entries = F.filter(sc, lambda s: s["name"] == team)
        return (F.size(entries) == 0) | _is_goals(F.try_element_at(entries, F.lit(-1))["score"])

    return sc.isNotNull() & F.coalesce(last_is_goals(_col(home)) & last_is_goals(_col(away)), F.lit(False))


def is_completed(completed: Column | str) -> Column:
    """A null completion flag reads as false."""
    return F.coalesce(_col(completed), F.lit(False))
