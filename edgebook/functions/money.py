"""Money arithmetic.

Amounts land as binary doubles with two decimals. Sums are taken in
``decimal(18,2)`` so that totals do not depend on partition order. Winning
profit is rounded half-even on the exact binary double value, which is how
the ledger's writer rounds (312.5 x 1.85 - 312.5 = 265.625 gives 265.62).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
ODDS = "decimal(8,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum as decimal(18,2); null amounts count as 0 and no rows give 0."""
    return F.coalesce(F.sum(F.coalesce(money(c), F.lit(0).cast(MONEY))), F.lit(0)).cast(MONEY)


def win_profit(stake: Column | str, odds: Column | str) -> Column:
    """stake x odds - stake, rounded to cents half-even on the double value."""
    s = _col(stake).cast("double")
    return F.bround(s * _col(odds).cast("double") - s, 2).cast(MONEY)


def bet_profit(won: Column, stake: Column | str, odds: Column | str) -> Column:
    """Profit of a graded bet: the rounded winnings, or minus the stake."""
    return F.when(won, win_profit(stake, odds)).otherwise((-_col(stake).cast("double")).cast(MONEY))


def ratio_pct(num: Column, den: Column, places: int) -> Column:
    """num / den x 100 rounded to places; 0 unless den > 0."""
    return F.when(
        den > 0, F.round(num.cast("double") / den.cast("double") * 100.0, places)
    ).otherwise(F.lit(0.0))


def signed_text(c: Column | str) -> Column:
    """Profit with an explicit sign and two decimals (+12.50, -250.00)."""
    d = F.bround(_col(c).cast("double"), 2)
    return F.when(d.isNotNull(), F.format_string("%+.2f", d))
