"""Reporting operators over the bet ledger.

The ledger mixes graded bets with cash rows (deposits and withdrawals, sport
``FINANCE``) and rows archived by a reset. Different figures deliberately use
different row sets, as the published dashboard and reports do:

* dashboard totals and the equity curve use every row, cash included, and
  count 250 of turnover for a row without a usable stake;
* the summary's yield counts only the stakes of WIN and LOSS rows;
* the dashboard's league table, tiles and recent list use *active* rows:
  neither sport FINANCE nor status ARCHIVED.

Every figure is a single aggregation pass (partial, then final); orderings of
small results (one row per league, label or month) are ranked with a window
over that small aggregated table only.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgebook.config import ARCHIVED, DEFAULT, FINANCE, LOSS, WIN, WITHDRAW
from edgebook.functions.labels import discipline_label
from edgebook.functions.money import MONEY, money, money_sum, ratio_pct
from edgebook.functions.times import has_utc_offset, parse_iso_utc, ts_literal
from edgebook.operators.ordered import running_peak, running_totals


def is_active(sport: Column | str = "sport", status: Column | str = "status") -> Column:
    """Not a cash row and not archived; rows lacking sport or status stay."""
    s = F.col(sport) if isinstance(sport, str) else sport
    st = F.col(status) if isinstance(status, str) else status
    return ~s.eqNullSafe(F.lit(FINANCE)) & ~st.eqNullSafe(F.lit(ARCHIVED))


def active_bets(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_active())


def turnover_stake(cfg=DEFAULT) -> Column:
    """Stake if non-zero, else the legacy stawka if non-zero, else the default."""
    return F.coalesce(
        F.nullif(money("stake"), F.lit(0).cast(MONEY)),
        F.nullif(money("stawka"), F.lit(0).cast(MONEY)),
        F.lit(cfg.default_turnover_stake).cast(MONEY),
    )


def bankroll_totals(ledger: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Profit, bankroll, turnover and yield over every ledger row."""
    agg = ledger.agg(
        money_sum("profit").alias("profit"),
        F.coalesce(F.sum(turnover_stake(cfg)), F.lit(0)).cast(MONEY).alias("turnover"),
    )
    return agg.select(
        "profit",
        (F.col("profit") + F.lit(cfg.capital)).cast(MONEY).alias("bankroll"),
        "turnover",
        ratio_pct(F.col("profit"), F.col("turnover"), 2).alias("yield"),
    )


def settled_yield(ledger: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Profit over all rows, turnover over the stakes of WIN and LOSS rows only."""
    settled = F.col("status").isin(WIN, LOSS)
    agg = ledger.agg(
        money_sum("profit").alias("profit"),
        money_sum(F.when(settled, F.col("stake"))).alias("turnover"),
    )
    return agg.select(
        "profit",
        (F.col("profit") + F.lit(cfg.capital)).cast(MONEY).alias("bankroll"),
        "turnover",
        ratio_pct(F.col("profit"), F.col("turnover"), 2).alias("yield"),
    )


def hit_rate(ledger: DataFrame) -> DataFrame:
    agg = ledger.agg(
        F.count_if(F.col("status") == WIN).alias("wins"),
        F.count_if(F.col("status") == LOSS).alias("losses"),
    )
    return agg.select("wins", "losses", ratio_pct(F.col("wins"), F.col("wins") + F.col("losses"), 1).alias("hit_rate"))


def win_rate(ledger: DataFrame) -> DataFrame:
    """Share of all rows with positive profit (deposits count)."""
    agg = ledger.agg(
        money_sum("profit").alias("profit"),
        F.count("*").alias("rows"),
        F.count_if(F.col("profit") > 0).alias("positive"),
    )
    return agg.select("profit", "rows", "positive", ratio_pct(F.col("positive"), F.col("rows"), 1).alias("win_rate"))


def trailing_window(as_of: datetime, hours: int) -> Column:
    """Rows whose offset-carrying time is later than as_of - hours (no upper bound)."""
    t = parse_iso_utc("time", require_offset=True)
    return has_utc_offset("time") & (t > ts_literal(as_of - timedelta(hours=hours)))


def trailing_profit(ledger: DataFrame, as_of: datetime, hours: int = DEFAULT.trailing_hours) -> DataFrame:
    inside = ledger.filter(trailing_window(as_of, hours))
    return inside.agg(money_sum("profit").alias("profit"), F.count("*").alias("rows"))


def day_profit(ledger: DataFrame, day: date) -> DataFrame:
    """Profit and row count on one UTC calendar day, cash rows included."""
    t = parse_iso_utc("time")
    inside = ledger.filter(F.to_date(t) == F.lit(day))
    return inside.agg(money_sum("profit").alias("profit"), F.count("*").alias("rows")).select(
        F.lit(day).alias("day"), "profit", "rows"
    )


def _rank(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small aggregated table (one row per league, label or month)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def monthly_profit(ledger: DataFrame) -> DataFrame:
    """Profit per UTC yyyy-MM, newest first; the null-time month is last."""
    month = F.date_format(parse_iso_utc("time"), "yyyy-MM")
    agg = ledger.groupBy(month.alias("month")).agg(money_sum("profit").alias("profit"), F.count("*").alias("rows"))
    return _rank(agg, [F.col("month").desc_nulls_last()])


def discipline_ranking(ledger: DataFrame) -> DataFrame:
    """Profit per report label, highest first, ties by the group's first row."""
    agg = ledger.groupBy(discipline_label("sport").alias("label")).agg(
        money_sum("profit").alias("profit"), F.count("*").alias("rows"), F.min("seq").alias("first_seq")
    )
    return _rank(agg, [F.col("profit").desc(), F.col("first_seq").asc()]).drop("first_seq")


def league_breakdown(ledger: DataFrame) -> DataFrame:
    """Profit and bet count per raw league key over active rows, highest profit first."""
    agg = active_bets(ledger).groupBy("sport").agg(
        money_sum("profit").alias("profit"), F.count("*").alias("bets"), F.min("seq").alias("first_seq")
    )
    return _rank(agg, [F.col("profit").desc(), F.col("first_seq").asc()]).drop("first_seq")


def league_drawdown(ledger: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Per league over active rows: bets, profit, turnover, yield and the deepest drawdown.

    A league's profit runs in equity-curve order (parsed time, null first,
    then append order) from 0; the drawdown at a row is the fall from the
    highest level reached so far (0 included, so early losses count), and the
    league's figure is the largest such fall. Running sums are range
    partitioned (see :mod:`edgebook.operators.ordered`), so a league holding
    most of the rows is still spread over many tasks.
    """
    rows = active_bets(ledger).select(
        "seq", "sport", parse_iso_utc("time").alias("event_time"),
        F.coalesce(money("profit"), F.lit(0).cast(MONEY)).alias("p"), turnover_stake(cfg).alias("turnover_stake"),
    )
    run = running_peak(rows, curve_order(), F.col("p"), group=["sport"])
    agg = run.groupBy("sport").agg(
        F.count("*").alias("bets"),
        money_sum("p").alias("profit"),
        money_sum("turnover_stake").alias("turnover"),
        F.max("peak").cast(MONEY).alias("peak_profit"),
        F.max(F.col("peak") - F.col("cum")).cast(MONEY).alias("max_drawdown"),
    )
    return agg.withColumn("yield", ratio_pct(F.col("profit"), F.col("turnover"), 2))


def odds_band_calibration(ledger: DataFrame, band_width: float = 0.25, cfg=DEFAULT) -> DataFrame:
    """Per odds band of the settled WIN and LOSS bets: hit rate against the odds' implied chance.

    A bet at odds o falls into the band [w x floor(o / w), + w). The band's
    implied probability is the mean of 1 / o; a hit rate above it means the
    picks won more often than their prices said. Profit, turnover (stake
    rule of the dashboard) and yield show what that was worth. Bets with
    non-positive odds have no implied chance and are left out.
    """
    bets = ledger.filter(F.col("status").isin(WIN, LOSS) & (F.col("odds") > 0))
    low = F.floor(F.col("odds") / F.lit(band_width)) * F.lit(band_width)
    agg = bets.groupBy(low.cast("decimal(10,2)").alias("band_low")).agg(
        F.count("*").alias("bets"),
        F.count_if(F.col("status") == WIN).alias("wins"),
        F.avg(1.0 / F.col("odds")).alias("implied_prob"),
        money_sum("profit").alias("profit"),
        money_sum(turnover_stake(cfg)).alias("turnover"),
    )
    return agg.select(
        "band_low",
        (F.col("band_low") + F.lit(band_width)).cast("decimal(10,2)").alias("band_high"),
        "bets", "wins",
        (F.col("wins") / F.col("bets")).alias("hit_rate"),
        "implied_prob",
        (F.col("wins") / F.col("bets") - F.col("implied_prob")).alias("excess_hit_rate"),
        "profit", "turnover",
        ratio_pct(F.col("profit"), F.col("turnover"), 2).alias("yield"),
    )


def cash_moved(ledger: DataFrame) -> DataFrame:
    """Sum of |profit| over unarchived cash rows (sport FINANCE or entry_type WITHDRAW)."""
    cash = (F.col("sport").eqNullSafe(F.lit(FINANCE)) | F.col("entry_type").eqNullSafe(F.lit(WITHDRAW))) & ~F.col(
        "status"
    ).eqNullSafe(F.lit(ARCHIVED))
    return ledger.filter(cash).agg(money_sum(F.abs(money("profit"))).alias("cash_moved"))


def dashboard_counts(ledger: DataFrame, coupons: DataFrame) -> DataFrame:
    """Open coupon rows and active ledger rows, as two scalar subqueries in one row."""
    n_open = coupons.agg(F.count("*")).scalar()
    n_active = ledger.agg(F.count_if(is_active())).scalar()
    return ledger.sparkSession.range(1).select(n_open.alias("open_coupons"), n_active.alias("active_bets"))


def curve_order() -> list[Column]:
    """Equity-curve order: parsed time (null first), then append order."""
    return [F.col("event_time").asc_nulls_first(), F.col("seq").asc()]


def equity_curve(ledger: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Seed point 0 at capital, then capital plus running profit per row in time order."""
    rows = ledger.select(
        "seq",
        parse_iso_utc("time").alias("event_time"),
        F.coalesce(money("profit"), F.lit(0).cast(MONEY)).alias("p"),
    )
    run = running_totals(rows, curve_order(), {"cum": F.col("p")}, count_as="point_no")
    points = run.select(
        F.col("point_no").cast("long"),
        "seq",
        "event_time",
        (F.col("cum") + F.lit(cfg.capital)).cast(MONEY).alias("bankroll"),
    )
    seed = ledger.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("point_no"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(cfg.capital).cast(MONEY).alias("bankroll"),
    )
    return seed.unionByName(points)


def equity_tail(ledger: DataFrame, n: int = DEFAULT.curve_points, cfg=DEFAULT) -> DataFrame:
    """The last n curve points, from the grand total and the last n rows only.

    A point's bankroll is capital + total profit minus the profit of the rows
    after it, so only a top-n of the ledger and one global aggregate are
    needed, never the whole running curve.
    """
    rows = ledger.select(
        "seq",
        parse_iso_utc("time").alias("event_time"),
        F.coalesce(money("profit"), F.lit(0).cast(MONEY)).alias("p"),
    )
    n_rows = rows.agg(F.count("*")).scalar()
    total = rows.agg(F.coalesce(F.sum("p"), F.lit(0))).scalar()
    newest = [F.col("event_time").desc_nulls_last(), F.col("seq").desc()]
    last = rows.orderBy(*newest).limit(n)
    # Windows over the n kept rows only.
    last = last.withColumn("from_end", F.row_number().over(Window.orderBy(*newest)))
    after = Window.orderBy("from_end").rowsBetween(Window.unboundedPreceding, -1)
    pts = last.withColumn("later", F.coalesce(F.sum("p").over(after), F.lit(0))).select(
        (n_rows - F.col("from_end") + 1).cast("long").alias("point_no"),
        (F.lit(cfg.capital) + total - F.col("later")).cast(MONEY).alias("bankroll"),
    )
    seed = ledger.sparkSession.range(1).filter(n_rows < n).select(
        F.lit(0).cast("long").alias("point_no"), F.lit(cfg.capital).cast(MONEY).alias("bankroll")
    )
    return seed.unionByName(pts)


def downsample_curve(curve: DataFrame, buckets: int = 8) -> DataFrame:
    """Keep point i of n when i mod ceil(n / buckets) = 0 or i is the last point."""
    n = curve.agg(F.count("*")).scalar()
    step = F.ceil(n / F.lit(buckets))
    keep = (F.pmod(F.col("point_no"), step) == 0) | (F.col("point_no") == n - 1)
    return curve.filter(keep).select("point_no", "event_time", "bankroll")


def ledger_tail(ledger: DataFrame, n: int = 5, newest_first: bool = True) -> DataFrame:
    """The n rows with the highest seq; position 1 is the newest (or the oldest of them)."""
    last = ledger.orderBy(F.col("seq").desc()).limit(n)
    order = F.col("seq").desc() if newest_first else F.col("seq").asc()
    return last.withColumn("position", F.row_number().over(Window.orderBy(order)).cast("int"))


def recent_bets(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The last n active rows, newest first, showing the score or else @odds."""
    last = active_bets(ledger).orderBy(F.col("seq").desc()).limit(n)
    shown = F.coalesce(F.nullif(F.col("score"), F.lit("")), F.concat(F.lit("@"), odds_text("odds")))
    return last.withColumn("position", F.row_number().over(Window.orderBy(F.col("seq").desc())).cast("int")).withColumn(
        "shown", shown
    )


def odds_text(c: str) -> Column:
    """Odds as a short decimal text (2.5 -> 2.5, 2.0 -> 2)."""
    d = F.col(c).cast("decimal(18,6)")
    txt = F.regexp_replace(F.regexp_replace(d.cast("string"), r"0+$", ""), r"\.$", "")
    return txt


def first_coupons(coupons: DataFrame, n: int = 10) -> DataFrame:
    """The n coupons with the lowest seq, duplicates included; position 1 is the first placed."""
    first = coupons.orderBy(F.col("seq").asc()).limit(n)
    return first.withColumn("position", F.row_number().over(Window.orderBy("seq")).cast("int"))


def league_history(ledger: DataFrame) -> DataFrame:
    """Each active row with its rank in its league (newest appended first) and the league total."""
    active = active_bets(ledger).select("seq", "sport", "profit")
    ranked = running_totals(active, [F.col("seq").desc()], {}, group=["sport"], count_as="rank")
    totals = active.groupBy("sport").agg(money_sum("profit").alias("league_profit"), F.count("*").alias("league_bets"))
    joined = ranked.join(totals, ranked["sport"].eqNullSafe(totals["sport"]), "left").drop(totals["sport"])
    return joined.withColumn("rank", F.col("rank").cast("int"))
