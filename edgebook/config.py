"""Constants of the betting model, gathered in one frozen dataclass.

Operators take these values as parameters with the defaults below, so a caller
can change the policy without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class StakeTier:
    """One tier of the league stake policy, chosen by the league's past profit."""

    multiplier: float
    min_edge: float


@dataclass(frozen=True)
class BettingConfig:
    # Starting capital of the bankroll (PLN) and the base stake of one bet.
    capital: float = 5000.0
    base_stake: float = 250.0
    # A scan looks this many hours ahead of as_of for kick-offs.
    horizon_hours: int = 48
    # The dashboard's "last 24 hours" profit window.
    trailing_hours: int = 24
    # The settlement job's result look-back, in days.
    lookback_days: int = 3
    # Inclusive band for the best price of a pick, and the minimum quote count.
    min_price: float = 1.80
    max_price: float = 4.50
    min_quotes: int = 3
    # The odds market the scan reads.
    market: str = "h2h"
    # League profit thresholds of the stake policy (PLN): at or below the loss
    # limit the stake halves; from the two profit levels it grows.
    loss_limit: float = -700.0
    profit_level_1: float = 1000.0
    profit_level_2: float = 3000.0
    # Stake multipliers and required edges of the policy tiers.
    loss_tier: StakeTier = field(default_factory=lambda: StakeTier(0.5, 0.08))
    base_tier: StakeTier = field(default_factory=lambda: StakeTier(1.0, 0.035))
    level_1_multiplier: float = 1.3
    level_2_multiplier: float = 1.6
    # Ice-hockey leagues need a lower edge, and their stake grows by this
    # factor while the league is in profit.
    hockey_edge_discount: float = 0.01
    hockey_profit_multiplier: float = 1.25
    # Turnover assumed for a row without a usable stake.
    default_turnover_stake: float = 250.0
    # Equity-curve points kept in the published dashboard snapshot.
    curve_points: int = 100
    # Balance written by the reset job.
    reset_balance: float = 1000.0
    # Kick-off times in alerts are shown at this fixed offset (no summer time).
    alert_offset: str = "+01:00"


DEFAULT = BettingConfig()

# The reference instant used by the packaged example queries.
EXAMPLE_AS_OF = datetime(2026, 3, 20, 12, 0, 0, tzinfo=timezone.utc)

# Outcome name that never becomes a pick (compared in lower case).
DRAW = "draw"

# Ledger vocabulary.
WIN = "WIN"
LOSS = "LOSS"
DEPOSIT = "DEPOSIT"
WITHDRAW = "WITHDRAW"
ARCHIVED = "ARCHIVED"
FINANCE = "FINANCE"
