"""Display labels of league keys.

A league key such as ``soccer_epl`` is shown three ways: in pick alerts (no
sport prefix, upper case), in the profit report (only the soccer prefix
dropped, upper case, ``INNE`` when the row has no league) and on the
dashboard (underscores as spaces, case kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of ledger rows without a league in the profit report ("other").
NO_LEAGUE_LABEL = "INNE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_label(sport: Column | str) -> Column:
    up = F.upper(_col(sport))
    return F.replace(F.replace(F.replace(up, F.lit("SOCCER_"), F.lit("")), F.lit("ICEHOCKEY_"), F.lit("")), F.lit("_"), F.lit(" "))


def report_label(sport: Column | str) -> Column:
    up = F.upper(_col(sport))
    label = F.replace(F.replace(up, F.lit("SOCCER_"), F.lit("")), F.lit("_"), F.lit(" "))
    return F.coalesce(label, F.lit(NO_LEAGUE_LABEL))


def discipline_label(sport: Column | str) -> Column:
    """The report's group: lower-case soccer_ dropped, then upper case, so Soccer_x is SOCCER X."""
    label = F.upper(F.replace(F.replace(_col(sport), F.lit("soccer_"), F.lit("")), F.lit("_"), F.lit(" ")))
    return F.coalesce(label, F.lit(NO_LEAGUE_LABEL))


def dashboard_label(sport: Column | str) -> Column:
    return F.replace(_col(sport), F.lit("_"), F.lit(" "))


def is_hockey(sport: Column | str) -> Column:
    """Ice-hockey keys contain icehockey in any letter case."""
    return F.coalesce(F.lower(_col(sport)).contains("icehockey"), F.lit(False))
