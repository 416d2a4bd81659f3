"""Which bookmaker moves a price first, and who follows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgebook.operators.prices import SERIES

#: A move answers an earlier one if that is at most this old.
REACTION_HOURS = 24
_HOUR = 3_600_000_000


def price_moves(history: DataFrame) -> DataFrame:
    """Every change of a series' price: when it happened (``at``) and whether it went ``up``.

    A change starts a run and goes by the run before it, so the runs of one
    series meet. A history that lies by match already isn't moved for that.
    """
    before = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("valid_from"))
    return history.select(*SERIES, F.col("valid_from").alias("at"), (F.col("price") > before).alias("up")).filter("up is not null")


def answered_moves(moves: DataFrame, hours: int = REACTION_HOURS, spread: bool = True) -> DataFrame:
    """Each move with the move of another bookmaker that it answers: ``leader``, ``follower``, ``id``, ``lag`` in microseconds.

    That is the latest earlier one in the same direction, if it isn't too old;
    of several bookmakers at that moment, each is answered.

    Moves are first put together by moment. With ``spread``, each span of
    ``hours`` then looks at its own moments and those of the span before, so a
    match with a long history is spread over many tasks. Without, a match's moves
    are sorted once and each is held once, which suits matches that fit into a task.
    """
    series = ["id", "outcome", "up"]
    at_once = Window.partitionBy(*series, "at").orderBy("bookmaker")
    books = F.collect_set("bookmaker").over(at_once.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    moment = moves.filter("at is not null").select(*series, "at", F.sort_array(books).alias("books"), F.row_number().over(at_once).alias("nth"))
    seen = moment.filter("nth = 1").drop("nth")
    if spread:
        seen = seen.withColumn("own", F.floor(F.unix_micros("at") / F.lit(hours * _HOUR)))
        seen = seen.withColumn("span", F.explode(F.array("own", F.col("own") + 1)))
        series.append("span")
    order = Window.partitionBy(*series).orderBy("at")
    # A bookmaker who moved alone can't answer that moment, nor those just before at which it moved alone as well.
    alone = F.when(F.size("books") == 1, F.col("books")[0])
    seen = seen.withColumn("alone", alone).withColumn("before", F.lag(F.struct("at", "books", "alone")).over(order))
    other = F.when(F.col("alone").isNull() | ~F.col("before.alone").eqNullSafe(F.col("alone")), F.col("before"))
    seen = seen.withColumn("other", F.last(other, ignorenulls=True).over(order))
    seen = seen.withColumn("before_other", F.lag("other").over(order))
    if spread:
        seen = seen.filter("own = span")

    follower = seen.select("id", "at", "before", "before_other", F.explode("books").alias("follower"))
    answered = F.when(F.col("before.alone") == F.col("follower"), F.col("before_other")).otherwise(F.col("before"))
    pairs = follower.select("id", "follower", "at", answered.alias("a")).select(
        "id", "follower", (F.unix_micros("at") - F.unix_micros("a.at")).alias("lag"), F.explode("a.books").alias("leader")
    )
    return pairs.filter((F.col("leader") != F.col("follower")) & (F.col("lag") <= hours * _HOUR))


def bookmaker_leads(*histories: DataFrame, hours: int = REACTION_HOURS) -> DataFrame:
    """Per leader and follower: how often, in how many matches and how fast the one answers the other.

    ``answers_back`` counts the opposite direction: a true leader has few.
    A history may come in parts that each hold whole matches. Those of the first
    part must fit into a task each; the others are spread over many.
    """
    answered = [answered_moves(price_moves(part), hours, spread=k > 0) for k, part in enumerate(histories)]
    pairs = reduce(DataFrame.unionByName, answered)
    by_match = pairs.groupBy("leader", "follower", "id").agg(F.count("*").alias("n"), F.sum("lag").alias("lag"))
    found = by_match.groupBy("leader", "follower").agg(
        F.sum("n").alias("answers"), F.count("*").alias("matches"), (F.sum("lag") / F.sum("n") / 60_000_000).alias("mean_lag")
    )
    both = Window.partitionBy(F.least("leader", "follower"), F.greatest("leader", "follower"))
    return found.withColumn("answers_back", F.sum("answers").over(both) - F.col("answers"))
