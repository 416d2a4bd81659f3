"""edgebook: betting-market and bet-ledger analytics on Spark.

The package turns landed bookmaker odds into staked value bets, settles open
bets against final scores, keeps the bet ledger and its cash movements, and
reports bankroll, yield, hit rate, equity curve and league, month and country
breakdowns. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's native expressions; the jobs in :mod:`edgebook.plans` and
:mod:`edgebook.streaming` wire them to tables.
"""

__all__ = ["config"]
