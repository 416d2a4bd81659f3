"""Running totals in a global order without a single-partition window.

A window over the whole table (``orderBy`` with no ``partitionBy``) moves
every row into one task. Instead the rows are range-partitioned on the full
sort key, which splits even one hot timestamp or league across tasks because
``seq`` breaks ties. Each range partition's totals (a table with one row per
partition and group) are turned into offsets with a small window, and each
row adds its partition's offset to a running sum inside its own partition.

The range partitioner samples its boundaries with a seed taken from its RDD,
so two plannings of the same exchange may cut the rows differently. The
range-partitioned rows (only the sort key and the summed values) are
therefore materialised once with a reliable checkpoint into the shared
checkpoint folder; both the partition totals and the per-row sums read those
same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgebook.session import checkpoint_root

PART = "_range_part"


def _ranged(df: DataFrame, order: Sequence[Column], group: list[str], partitions: int | None) -> DataFrame:
    """Range-partition on (group, order), tag each row with its partition and
    materialise the result once, so every later read sees the same cut."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order)
    return ranged.withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def _join_offsets(ranged: DataFrame, offsets: DataFrame, group: list[str]) -> DataFrame:
    """Attach each partition's offsets (keyed by ``_g_part`` and ``_g_<group>``).

    Group values may be null, so the offsets are joined null-safely.
    """
    cond = [ranged[PART] == offsets["_g_part"]] + [ranged[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group]
    return ranged.join(offsets, cond, "left").drop("_g_part", *[f"_g_{g}" for g in group])


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    group: Sequence[str] = (),
    count_as: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add running sums (and optionally a running row count) in the given order.

    ``order`` must be a total order of the rows (end it with a unique column);
    ``sums`` maps output names to the numeric expressions to accumulate.
    Sums restart for each ``group`` value. The result is unordered.
    """
    values = {f"_v_{name}": expr for name, expr in sums.items()}
    if count_as:
        values["_v_count"] = F.lit(1).cast("long")
    ranged = _ranged(df.select("*", *[e.alias(k) for k, e in values.items()]), order, list(group), partitions)
    group = list(group)

    totals = ranged.groupBy(*group, PART).agg(*[F.sum(k).alias(k) for k in values])
    before = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in group],
        F.col(PART).alias("_g_part"),
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_off{k}") for k in values],
    )

    within = Window.partitionBy(PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = _join_offsets(ranged, offsets, group)
    for name in sums:
        k = f"_v_{name}"
        out = out.withColumn(name, F.sum(k).over(within) + F.col(f"_off{k}"))
    if count_as:
        out = out.withColumn(count_as, F.sum("_v_count").over(within) + F.col("_off_v_count"))
    drop = [PART, *values.keys(), *[f"_off{k}" for k in values]]
    return out.drop(*drop)


def running_peak(
    df: DataFrame,
    order: Sequence[Column],
    value: Column,
    group: Sequence[str] = (),
    floor: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` (``cum``) and its running maximum (``peak``).

    ``peak`` is the largest ``cum`` so far, never below ``floor`` (the level
    before the first row, 0 by default), so ``peak - cum`` is the fall from
    the running peak at that row. Both restart for each ``group`` value.

    Each range partition is summarised by its total and the largest of its
    own running sums; a row's peak is the greatest of the floor, the best
    level reached in earlier partitions (their offset plus their largest
    running sum) and the best level reached so far in its own partition.
    """
    group = list(group)
    floor = F.lit(0) if floor is None else floor
    ranged = _ranged(df.select("*", value.alias("_v")), order, group, partitions)
    within = Window.partitionBy(PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_lcum", F.sum("_v").over(within))

    totals = local.groupBy(*group, PART).agg(F.sum("_v").alias("_psum"), F.max("_lcum").alias("_pmax"))
    before = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    with_sum = totals.withColumn("_osum", F.coalesce(F.sum("_psum").over(before), F.lit(0)))
    offsets = with_sum.select(
        *[F.col(g).alias(f"_g_{g}") for g in group],
        F.col(PART).alias("_g_part"),
        "_osum",
        F.max(F.col("_osum") + F.col("_pmax")).over(before).alias("_opeak"),
    )

    out = _join_offsets(local, offsets, group)
    cum = F.col("_osum") + F.col("_lcum")
    # greatest() skips nulls: the first partition of a group has no earlier peak.
    peak = F.greatest(floor, F.col("_opeak"), F.col("_osum") + F.max("_lcum").over(within))
    return out.withColumn("cum", cum).withColumn("peak", peak).drop(PART, "_v", "_lcum", "_osum", "_opeak")


def value_runs(
    df: DataFrame, group: Sequence[str], at: str, value: str, partitions: int | None = None
) -> DataFrame:
    """Runs of equal values in series ordered by time: one row per run.

    ``group`` names a series and ``at`` is unique within it. A run has its
    ``value``, ``valid_from``, its number of rows (``n``) and ``valid_to``,
    when the series' next value starts (null for the last run).

    A series may span many range partitions. Each partition learns from the
    one before which series and value that ended with and since when; this
    table has one row per partition. A row that starts a run also ends the
    one before, so runs are put together by one aggregation and no series is
    gathered in a task.
    """
    group = list(group)
    ranged = _ranged(df.select(*group, at, value), [F.col(at)], group, partitions)
    series, here = F.struct(*group), Window.partitionBy(PART, *group).orderBy(at)
    by_part = Window.orderBy(PART)
    in_order = F.struct(*group, at)
    ends = ranged.groupBy(PART).agg(F.max_by(F.struct(series.alias("s"), F.col(value).alias("v")), in_order).alias("end"))
    ends = ends.select(PART, F.lag("end").over(by_part).alias("_end"))

    goes_on = F.col("_end.s") == series
    rows = ranged.join(F.broadcast(ends), PART)
    before = F.coalesce(F.lag(value).over(here), F.when(goes_on, F.col("_end.v")))
    marked = rows.withColumn("_start", F.when(before.isNull() | (before != F.col(value)), F.col(at)))
    # When a run started that goes on in later partitions: the last start so far in its series.
    starts = marked.groupBy(PART).agg(
        F.max(F.when(F.col("_start").isNotNull(), F.struct(*group, "_start"))).alias("last"),
    )
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(PART, F.max("last").over(earlier)["_start"].alias("_carried"))

    since = F.coalesce(F.last("_start", ignorenulls=True).over(here), F.col("_carried"))
    known = marked.join(F.broadcast(starts), PART).withColumn("valid_from", since)
    last_since = F.coalesce(F.lag("valid_from").over(here), F.when(goes_on, F.col("_carried")))
    known = known.withColumn("_ended", F.when(F.col("_start").isNotNull(), last_since))

    def part(valid_from: str, held: Column, n: int, valid_to: Column) -> Column:
        return F.struct(F.col(valid_from).alias("valid_from"), held.alias("value"), F.lit(n).alias("n"), valid_to.alias("valid_to"))

    own = part("valid_from", F.col(value), 1, F.lit(None).cast(df.schema[at].dataType))
    ended = part("_ended", F.lit(None).cast(df.schema[value].dataType), 0, F.col(at))
    parts = known.select(*group, F.explode(F.when(F.col("_ended").isNull(), F.array(own)).otherwise(F.array(own, ended))).alias("r"))
    return parts.groupBy(*group, F.col("r.valid_from").alias("valid_from")).agg(
        F.max("r.valid_to").alias("valid_to"), F.max("r.value").alias(value), F.sum("r.n").cast("bigint").alias("n")
    )
