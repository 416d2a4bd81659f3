"""The season replay step by step, over plain rows: what the Spark form must equal."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, time, timedelta, timezone
from decimal import ROUND_HALF_EVEN, Decimal

ISO = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|\+00:00)")


def kickoff(text):
    return datetime.fromisoformat(text.replace("Z", "+00:00")) if text and ISO.fullmatch(text) else None


def cents(amount: float) -> int:
    return int(Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_EVEN) * 100)


def policy(league: str, profit: int) -> tuple[float, float]:
    """(stake, required edge) of a league whose bets made ``profit`` cents."""
    hockey = "icehockey" in league.lower()
    stake = 125 if profit <= -70_000 else 400 if profit >= 300_000 else 325 if profit >= 100_000 else 250
    edge = 0.08 if profit <= -70_000 else 0.035
    return stake * (1.25 if hockey and profit > 0 else 1), round(edge - 0.01 * hockey, 3)


def best_outcome(poll):
    prices, first = defaultdict(list), {}
    for book in poll["bookmakers"] or []:
        for market in book["markets"] or []:
            for quote in (market["outcomes"] or []) if market["key"] == "h2h" else []:
                if quote["price"] is not None and quote["price"] > 0:
                    prices[quote["name"]].append(quote["price"])
                    first.setdefault(quote["name"], len(first))
    ranked = []
    for name, own in prices.items():
        edge = round(sum(1 / p for p in own) / len(own) * max(own) - 1, 9)
        if name is not None and name.lower() != "draw" and len(own) >= 3 and 1.8 <= max(own) <= 4.5:
            ranked.append((-edge, first[name], name, max(own)))
    return min(ranked, default=None)


def goals(result):
    """Goals by team, if the result is final and every entry of its teams is a number."""
    if not result["completed"] or result["scores"] is None:
        return None
    found = {result["home_team"]: 0, result["away_team"]: 0}
    for entry in result["scores"]:
        if entry["name"] in found:
            if entry["score"] is None or not re.fullmatch(r"\s*[0-9]+\s*", entry["score"]):
                return None
            found[entry["name"]] = int(entry["score"])
    return found


def replay(polls, results, leagues):
    league, open_bets, seen, bankroll, rows = defaultdict(int), {}, set(), 500_000, []
    for day in sorted({p["polled_at"].astimezone(timezone.utc).date() for p in polls}):
        now = datetime.combine(day, time(12), timezone.utc)
        latest_result, latest_poll = {}, {}
        for r in sorted((r for r in results if r["polled_at"] <= now), key=lambda r: r["seq"]):
            latest_result[r["id"]] = r
        for p in sorted((p for p in polls if p["polled_at"] <= now), key=lambda p: (p["polled_at"], p["seq"])):
            latest_poll[p["id"]] = p
        settled = wins = profit = placed = staked = 0
        for match in [m for m in open_bets if m in latest_result and goals(latest_result[m])]:
            sport, outcome, stake, odds = open_bets.pop(match)
            result = latest_result[match]
            scored = goals(result)
            home, away = scored[result["home_team"]], scored[result["away_team"]]
            won = outcome == result["home_team"] and home > away or outcome == result["away_team"] and away > home
            earned = cents(stake * odds - stake) if won else -cents(stake)
            settled, wins, profit = settled + 1, wins + won, profit + earned
            league[sport] += earned
        bankroll += profit
        for match, poll in latest_poll.items():
            kick = kickoff(poll["commence_time"])
            if match in seen or poll["sport"] not in leagues or not kick or not now < kick < now + timedelta(hours=48):
                continue
            best = best_outcome(poll)
            stake, edge = policy(poll["sport"], league[poll["sport"]])
            if best and -best[0] > edge:
                seen.add(match)
                open_bets[match] = (poll["sport"], best[2], stake, best[3])
                placed, staked = placed + 1, staked + cents(stake)
        rows.append((day, settled, wins, profit / 100, placed, staked / 100, len(open_bets), bankroll / 100))
    return rows
