"""Table maintenance: cash movements, reset, purge, key remap, score backfill,
catalogue listing and the country lookup.

Each rewrite is a new version of a table (the input is never overwritten);
the jobs in :mod:`edgebook.plans.maintenance` decide whether to write it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgebook.config import ARCHIVED, DEFAULT, DEPOSIT, FINANCE, WITHDRAW
from edgebook.functions.money import MONEY, money_sum
from edgebook.functions.scores import is_completed
from edgebook.functions.times import iso_offsetless, iso_utc_offset, sync_text, ts_literal
from edgebook.operators.settlement import append_with_seq, latest_results

# Ledger text of cash rows, as the dashboard shows them: deposit home and
# away, withdrawal home and the default withdrawal note.
DEPOSIT_HOME = "📥 DEPOZYT"
DEPOSIT_AWAY = "Wpłata własna"
WITHDRAW_HOME = "🏦 WYPŁATA"
WITHDRAW_NOTE = "Wypłata"
CASH_OUT = "CASH_OUT"
# Score placeholder of a bet whose result was never fetched.
NO_SCORE = "-:-"
# Country code for league keys that match no rule.
NO_COUNTRY = "un"


def _movements(movements: DataFrame, kind: str) -> DataFrame:
    return movements.filter((F.col("kind") == kind) & F.col("amount").isNotNull())


def _epoch_id(prefix: str) -> F.Column:
    return F.concat(F.lit(prefix), F.unix_seconds(F.col("moved_at")).cast("string"))


def post_deposits(ledger: DataFrame, movements: DataFrame) -> DataFrame:
    """Append requested deposits as cash rows after the ledger, in movement order.

    Ids are ``DEP-<epoch seconds>`` and may repeat within one second; the
    ledger's key is seq. The amount's sign is not checked.
    """
    rows = _movements(movements, "deposit").select(
        F.col("seq").alias("movement_seq"),
        _epoch_id("DEP-").alias("id"),
        F.lit(DEPOSIT_HOME).alias("home"),
        F.lit(DEPOSIT_AWAY).alias("away"),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(1.0).alias("odds"),
        F.lit(0.0).alias("stake"),
        F.lit(FINANCE).alias("sport"),
        iso_offsetless(F.col("moved_at")).alias("time"),
        F.col("amount").alias("profit"),
        F.lit(DEPOSIT).alias("status"),
        F.lit(None).cast("string").alias("score"),
    )
    return append_with_seq(ledger, rows, "movement_seq").drop("movement_seq")


def post_withdrawals(ledger: DataFrame, movements: DataFrame) -> DataFrame:
    """Append requested withdrawals as negative cash rows; no balance or sign check."""
    rows = _movements(movements, "withdraw").select(
        F.col("seq").alias("movement_seq"),
        _epoch_id("wd-").alias("id"),
        F.lit(WITHDRAW_HOME).alias("home"),
        F.coalesce(F.col("note"), F.lit(WITHDRAW_NOTE)).alias("away"),
        F.lit(CASH_OUT).alias("outcome"),
        F.lit(1.0).alias("odds"),
        F.lit(0.0).alias("stake"),
        F.lit(FINANCE).alias("sport"),
        iso_utc_offset(F.col("moved_at")).alias("time"),
        (-F.col("amount")).alias("profit"),
        F.lit(WITHDRAW).alias("status"),
        F.lit("0:0").alias("score"),
    )
    return append_with_seq(ledger, rows, "movement_seq").drop("movement_seq")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The published snapshot with the highest seq (no row when there is none)."""
    cols = [c for c in snapshots.columns if c != "seq"]
    return snapshots.agg(F.max_by(F.struct(*cols), F.col("seq")).alias("s"), F.max("seq").alias("seq")).filter(
        F.col("seq").isNotNull()
    ).select("seq", "s.*")


def credit_snapshot(snapshots: DataFrame, movements: DataFrame, as_of: datetime) -> DataFrame:
    """Add deposits made up to as_of to the latest snapshot's bankroll and restamp it."""
    deposits = _movements(movements, "deposit").filter(F.col("moved_at") <= ts_literal(as_of))
    credit = deposits.agg(money_sum("amount")).scalar()
    snap = latest_snapshot(snapshots)
    bankroll = (F.coalesce(F.col("bankroll").cast(MONEY), F.lit(0).cast(MONEY)) + credit).cast(MONEY)
    return snap.select(
        bankroll.alias("bankroll"),
        "zysk_total",
        "zysk_24h",
        "obrot",
        "yield",
        sync_text(ts_literal(as_of)).alias("last_sync"),
        "upcoming_val",
        "history_graph",
    )


def archive_ledger(ledger: DataFrame) -> DataFrame:
    """Every row, cash included, with status ARCHIVED; other columns unchanged."""
    return ledger.withColumn("status", F.lit(ARCHIVED))


def zeroed_snapshot(spark, as_of: datetime, cfg=DEFAULT) -> DataFrame:
    """The snapshot a reset publishes: the reset balance and nothing else."""
    bal = F.lit(cfg.reset_balance).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    return spark.range(1).select(
        bal.alias("bankroll"),
        zero.alias("zysk_total"),
        zero.alias("zysk_24h"),
        zero.alias("obrot"),
        F.lit(0.0).alias("yield"),
        sync_text(ts_literal(as_of)).alias("last_sync"),
        F.lit(0).cast("long").alias("upcoming_val"),
        F.array(bal).alias("history_graph"),
    )


def purge_sport(ledger: DataFrame, needle: str = "nba") -> DataFrame:
    """Rows kept after removing league keys that contain the needle in any case.

    Rows without a league stay. ``removed`` and ``kept`` are the counts, the
    same on every row, taken as scalar subqueries over the same scan.
    """
    hit = F.coalesce(F.lower(F.col("sport")).contains(needle.lower()), F.lit(False))
    removed = ledger.agg(F.count_if(hit)).scalar()
    kept = ledger.agg(F.count_if(~hit)).scalar()
    return ledger.filter(~hit).withColumn("removed", removed).withColumn("kept", kept)


def map_aliases(table: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace old league keys by their new keys, exactly and in one step.

    A new key that is itself an old key is not replaced again. The original
    value is kept as ``old_sport``. The alias table is a small dimension.
    """
    mapping = aliases.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    j = table.join(mapping, table["sport"] == mapping["_old"], "left")
    j = j.withColumn("old_sport", F.col("sport")).withColumn("sport", F.coalesce(F.col("_new"), F.col("sport")))
    return j.drop("_old", "_new")


def remap_leagues(table: DataFrame, aliases: DataFrame) -> DataFrame:
    """:func:`map_aliases` with a ``changed`` flag and the ``changes`` count on every row."""
    j = map_aliases(table, aliases)
    j = j.withColumn("changed", ~F.col("sport").eqNullSafe(F.col("old_sport")))
    changes = j.agg(F.count_if("changed")).scalar()
    return j.withColumn("changes", changes)


def missing_scores(ledger: DataFrame) -> DataFrame:
    """Rows with no score or the -:- placeholder, cash rows included."""
    return ledger.filter(F.col("score").isNull() | (F.col("score") == NO_SCORE))


def backfill_scores(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Fill missing scores from the id's latest landed result, by list position.

    The result must be completed with at least two score entries; the first
    two entries' texts are copied uncast, in list order (not by team name).
    Status and profit are never regraded. ``filled`` flags changed rows. Only
    rows without a score, and the results of their ids, are joined.
    """
    missing = missing_scores(ledger)
    scored = ledger.filter(F.col("score").isNotNull() & (F.col("score") != NO_SCORE))
    needed = results.select("seq", "id", "completed", "scores").join(missing.select("id").distinct(), "id", "left_semi")
    latest = latest_results(needed).filter(
        is_completed("completed") & (F.size("scores") >= 2)
    )
    fill = latest.select(
        F.col("id").alias("_rid"),
        F.concat(
            F.get(F.col("scores"), 0)["score"], F.lit(":"), F.get(F.col("scores"), 1)["score"]
        ).alias("_fill"),
    )
    j = missing.join(fill, missing["id"] == fill["_rid"], "left")
    done = j.withColumn("filled", F.col("_fill").isNotNull()).withColumn("score", F.coalesce("_fill", "score"))
    return scored.withColumn("filled", F.lit(False)).unionByName(done.drop("_rid", "_fill"))


def check_league_catalog(catalog: DataFrame, families: tuple[str, ...] = ("soccer", "icehockey")) -> DataFrame:
    """Catalogue leagues whose key contains any family name, case-sensitive."""
    cond = F.lit(False)
    for fam in families:
        cond = cond | F.coalesce(F.col("key").contains(fam), F.lit(False))
    return catalog.filter(cond).select("key", "title")


def league_country(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Country code per distinct league key: the lowest-priority rule whose keyword
    occurs in the lower-cased key, else ``un``.

    The keys are made distinct first, so the keyword match is a join of the
    (small) set of league keys with the rule dimension, not of every row.
    """
    distinct = keys.select("sport").distinct()
    r = rules.select("priority", "code", "keyword")
    hits = distinct.join(r, F.lower(distinct["sport"]).contains(r["keyword"]), "left")
    first = hits.groupBy("sport").agg(F.min_by("code", "priority").alias("code"))
    return first.select("sport", F.coalesce(F.col("code"), F.lit(NO_COUNTRY)).alias("code"))


def with_country(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the league's country code to every row (null league keys get ``un``)."""
    codes = league_country(df, rules).withColumnRenamed("sport", "_csport")
    j = df.join(codes, df["sport"].eqNullSafe(codes["_csport"]), "left").drop("_csport")
    return j.withColumn("code", F.coalesce(F.col("code"), F.lit(NO_COUNTRY)))


def alias_league_profit(ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """League profit after mapping old keys to new keys (one step)."""
    mapped = map_aliases(ledger.select("sport", "profit"), aliases)
    return (
        mapped.filter(F.col("sport").isNotNull())
        .groupBy("sport")
        .agg(money_sum("profit").alias("profit"), F.count("*").alias("rows"))
    )
