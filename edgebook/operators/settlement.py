"""Settlement operators: open coupons against landed results.

Coupons are deduplicated per match id (the last placed values at the first
placement's position), results are merged so that the last landed poll per id
wins, and a coupon is graded only when that poll is completed and its scores
are usable. Everything else stays pending; coupons never expire.

All per-id choices are ``max_by``/``min`` aggregations, which combine
map-side, so a match polled very often never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgebook.config import LOSS, WIN
from edgebook.functions.money import bet_profit
from edgebook.functions.scores import is_completed, scores_usable, team_goals, used_scores_usable
from edgebook.functions.times import parse_iso_utc

COUPON_VALUES = ("home", "away", "outcome", "odds", "stake", "sport", "time")


def dedupe_coupons(coupons: DataFrame) -> DataFrame:
    """One row per coupon id: values of its highest-seq row, seq of its lowest."""
    values = [c for c in COUPON_VALUES if c in coupons.columns]
    return coupons.groupBy("id").agg(
        F.min("seq").alias("seq"),
        F.max_by(F.struct(*values), F.col("seq")).alias("v"),
    ).select("id", "seq", "v.*")


def latest_results(results: DataFrame) -> DataFrame:
    """One row per match id: the result poll that landed last (highest seq)."""
    cols = [c for c in results.columns if c != "id"]
    return results.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("r")).select("id", "r.*")


def open_leagues(coupons: DataFrame) -> DataFrame:
    """Distinct non-null leagues that have open coupons."""
    return coupons.select("sport").filter(F.col("sport").isNotNull()).distinct()


def match_scores(latest: DataFrame, every_entry: bool = False) -> DataFrame:
    """Goals per match whose latest result is completed with usable scores.

    With ``every_entry``, an entry of a team that a later one replaces must be
    usable too, as settling asks.
    """
    judge = scores_usable if every_entry else used_scores_usable
    usable = latest.filter(is_completed("completed") & judge("scores", "home_team", "away_team"))
    home = team_goals("scores", "home_team")
    away = team_goals("scores", "away_team")
    return usable.select(
        "id",
        "seq",
        "home_team",
        "away_team",
        home.alias("home_goals"),
        away.alias("away_goals"),
    ).withColumn("score", F.concat_ws(":", F.col("home_goals").cast("string"), F.col("away_goals").cast("string")))


def grade(coupons: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Grade coupons against match scores (matched on id only).

    A pick wins only when it names the home or away team of the result
    exactly and that team scored strictly more; draws and picks naming
    neither team lose. There are no voids. With ``how="left"`` every coupon
    is kept, and those without a score have null status, profit and score,
    so callers that need both graded and open coupons read them once.
    """
    s = scores.select(
        "id",
        F.col("seq").alias("result_seq"),
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "score",
    )
    j = coupons.join(s, "id", how)
    won = (
        ((F.col("outcome") == F.col("home_team")) & (F.col("home_goals") > F.col("away_goals")))
        | ((F.col("outcome") == F.col("away_team")) & (F.col("away_goals") > F.col("home_goals")))
    )
    won = F.coalesce(won, F.lit(False))
    matched = F.col("result_seq").isNotNull()
    return j.withColumn("status", F.when(matched, F.when(won, F.lit(WIN)).otherwise(F.lit(LOSS)))).withColumn(
        "profit", F.when(matched, bet_profit(won, "stake", "odds"))
    )


def result_latency(results: DataFrame, lookback_days: int) -> DataFrame:
    """Per league: how long after kick-off each match's first usable completed result landed.

    A match counts once, at its earliest completed poll with usable scores;
    its kick-off is that poll's own kick-off text (Z or +00:00 form). The lag
    is in hours; ``late`` counts matches whose result landed after the
    settlement job's look-back of ``lookback_days``, which that job would
    never read.
    """
    usable = results.filter(is_completed("completed") & scores_usable("scores", "home_team", "away_team"))
    first = usable.groupBy("id").agg(
        F.min_by(F.struct("sport", "commence_time", "polled_at"), F.struct("polled_at", "seq")).alias("r")
    )
    kick = parse_iso_utc(F.col("r.commence_time"), require_offset=True)
    lag = (F.unix_micros(F.col("r.polled_at")) - F.unix_micros(kick)) / F.lit(3_600_000_000.0)
    timed = first.select(F.col("r.sport").alias("sport"), lag.alias("lag_hours"))
    return timed.groupBy("sport").agg(
        F.count("*").alias("matches"),
        F.count("lag_hours").alias("timed"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > lookback_days * 24).alias("late"),
    )


def league_exposure(coupons: DataFrame, ledger: DataFrame, profits: DataFrame, policy: DataFrame) -> DataFrame:
    """Per league key of the open coupons: open bets and stake beside the league's
    ledger profit and, for tracked leagues, the stake and required edge in force.

    Open coupons are counted as settlement sees them: one per match id (last
    values) and none already in the ledger. ``profits`` is the ledger profit
    per exact league key; ``policy`` the stake policy per tracked league.
    """
    open_ = dedupe_coupons(coupons).join(ledger.select("id"), "id", "left_anti")
    per_league = open_.groupBy("sport").agg(
        F.count("*").alias("open_bets"),
        F.sum(F.coalesce(F.col("stake").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")))
        .cast("decimal(18,2)").alias("open_stake"),
    )
    rules = policy.select(
        F.col("league_key").alias("sport"), F.lit(True).alias("tracked"), F.col("stake").alias("policy_stake"),
        "min_edge",
    )
    out = per_league.join(profits.withColumnRenamed("profit", "league_profit"), "sport", "left").join(
        rules, "sport", "left"
    )
    return out.select(
        "sport", "open_bets", "open_stake",
        F.coalesce(F.col("league_profit"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("league_profit"),
        F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"), "policy_stake", "min_edge",
    )


def grade_coupons(coupons: DataFrame, results: DataFrame) -> DataFrame:
    """Deduplicated coupons graded against the latest usable completed results."""
    needed = results.join(coupons.select("id").distinct(), "id", "left_semi")
    return grade(dedupe_coupons(coupons), match_scores(latest_results(needed)))


def pending_coupons(deduped: DataFrame, scores: DataFrame) -> DataFrame:
    """Deduplicated coupons without a grade: no result, not completed, or unusable scores.

    ``scores`` are the usable completed results (:func:`match_scores`); the
    coupons are read once, through an anti join on id.
    """
    return deduped.join(scores.select("id"), "id", "left_anti")


def next_seq_base(table: DataFrame):
    """The first free seq above a table's maximum (0 when empty), as a scalar subquery."""
    return table.agg((F.coalesce(F.max("seq"), F.lit(-1)) + 1).alias("seq_base")).scalar()


def append_with_seq(base: DataFrame, new_rows: DataFrame, order_seq: str) -> DataFrame:
    """Append rows after a table, giving them seq values above its maximum.

    New seq values are ``base maximum + 1 + order_seq``: unique, increasing in
    the new rows' own order and above every existing seq, without a global
    row numbering (seq is not required to be dense). ``order_seq`` must be a
    non-negative, unique, ordered long column of ``new_rows``.
    """
    added = new_rows.withColumn("seq", next_seq_base(base) + F.col(order_seq))
    old = base.withColumn("is_new", F.lit(False))
    return old.unionByName(added.withColumn("is_new", F.lit(True)), allowMissingColumns=True)


def settle_rows(coupons: DataFrame, results: DataFrame, ledger: DataFrame) -> DataFrame:
    """One settlement cycle's grading, one row per distinct coupon id.

    Coupons already in the ledger are dropped before grading, so a replay or a
    duplicated coupon never settles a bet twice. ``state`` is SETTLED or
    PENDING; pending rows carry null status, profit and score.
    """
    deduped = dedupe_coupons(coupons).join(ledger.select("id"), "id", "left_anti")
    # Only results of open coupons can settle one: the others go before any aggregation.
    needed = results.select("seq", "id", "completed", "home_team", "away_team", "scores").join(coupons.select("id").distinct(), "id", "left_semi")
    scores = match_scores(latest_results(needed), every_entry=True)
    graded = grade(deduped, scores, how="left")
    out = graded.select(*deduped.columns, "status", "profit", "score", "result_seq")
    return out.withColumn(
        "state", F.when(F.col("status").isNotNull(), F.lit("SETTLED")).otherwise(F.lit("PENDING"))
    )
