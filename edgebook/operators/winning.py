"""How often teams at given odds really win.

Bookmakers' prices add up to more than certainty, and they flatter outsiders:
long odds win even less often than they say, short ones more. The chance that
closing prices imply is therefore corrected by what past matches with such
prices came to. Results are counted per step of the implied chance, so what the
curve is fitted to stays small however many matches there were; the fit is
isotonic, which asks only that better prices never mean a smaller chance.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, DRAW
from edgebook.functions.times import ts_literal
from edgebook.operators.market import kickoff, quote_rows

#: Steps of the implied chance, and how many imagined matches that turned out as
#: priced stand at each one, so that a few early surprises don't bend the curve.
STEPS = 100
IMAGINED = 2.0


def closing_polls(polls: DataFrame) -> DataFrame:
    """Per match, its last poll before kick-off: id, kickoff, seq and the teams.

    Kick-offs move; the last landed poll says when the match took place.
    """
    light = polls.select("id", "seq", "polled_at", "commence_time", "home_team", "away_team")
    moved = light.groupBy("id").agg(F.max_by("commence_time", "seq").alias("commence_time"))
    before = light.drop("commence_time").join(moved.select("id", kickoff("commence_time").alias("kickoff")), "id")
    last = F.max_by(F.struct("seq", "home_team", "away_team"), F.struct("polled_at", "seq"))
    return before.filter(F.col("polled_at") < F.col("kickoff")).groupBy("id", "kickoff").agg(last.alias("p")).select("id", "kickoff", "p.*")


def implied_chances(polls: DataFrame, market: str = DEFAULT.market) -> DataFrame:
    """Per match and team priced at closing: ``best_price`` and ``implied``, the chance without the margin.

    A team needs a price under its exact name. The margin is what all
    results of the match add up to, whatever spaces or case they are spelt with.
    """
    quotes = quote_rows(polls, ["seq"], market).filter(F.col("price") > 0)
    priced = quotes.groupBy("seq", "outcome").agg(
        F.max("price").alias("price"), F.sum(1.0 / F.col("price")).alias("inverse"), F.count("*").alias("n")
    )
    name = F.trim("outcome")
    result = F.when(name == F.trim("home_team"), "home").when(name == F.trim("away_team"), "away").when(F.lower(name) == DRAW, DRAW)
    known = closing_polls(polls).join(priced, "seq").withColumn("result", result).filter(F.col("result").isNotNull())

    def chance(of: str):
        own = F.col("result") == of
        return F.coalesce(F.sum(F.when(own, F.col("inverse"))) / F.sum(F.when(own, F.col("n"))), F.lit(0.0))

    def best(team: str):
        return F.max(F.when(F.col("outcome") == F.col(team), F.col("price")))

    sides = known.groupBy("id", "kickoff", "home_team", "away_team").agg(
        best("home_team").alias("home_price"), best("away_team").alias("away_price"),
        chance("home").alias("home"), chance("away").alias("away"), chance(DRAW).alias("draw"),
    )
    whole = F.col("home") + F.col("away") + F.col("draw")
    teams = [
        F.struct(F.col(f"{side}_team").alias("team"), F.col(f"{side}_price").alias("best_price"), (F.col(side) / whole).alias("implied"))
        for side in ("home", "away")
    ]
    return sides.select("id", "kickoff", F.explode(F.array(*teams)).alias("t")).select("id", "kickoff", "t.*").filter("best_price > 0")


def learn_curve(chances: DataFrame, scores: DataFrame) -> IsotonicRegressionModel:
    """The isotonic curve from implied chances to shares of won matches."""
    won = F.when(F.col("team") == F.col("home_team"), F.col("home_goals") > F.col("away_goals")).otherwise(
        (F.col("team") == F.col("away_team")) & (F.col("away_goals") > F.col("home_goals"))
    )
    step = F.least(F.greatest(F.round(F.col("implied") * STEPS), F.lit(1)), F.lit(STEPS - 1)).cast("bigint")
    counted = chances.join(scores, "id").groupBy(step.alias("id")).agg(F.count("*").alias("n"), F.count_if(won).alias("wins"))
    priced = F.col("id") / STEPS
    n, wins = (F.coalesce(c, F.lit(0)) for c in ("n", "wins"))
    steps = chances.sparkSession.range(1, STEPS).join(counted, "id", "left").select(
        priced.alias("implied"), ((wins + IMAGINED * priced) / (n + IMAGINED)).alias("share"), (n + IMAGINED).alias("weight")
    )
    return IsotonicRegression(featuresCol="implied", labelCol="share", weightCol="weight", predictionCol="win_prob").fit(steps)


def win_probabilities(polls: DataFrame, scores: DataFrame, learn_until: datetime) -> DataFrame:
    """Per match from ``learn_until`` on and team: best closing price, chance to win and edge.

    Only earlier matches teach the curve. A match's two chances add up to 1 at most.
    """
    chances = implied_chances(polls)
    earlier = F.col("kickoff") < ts_literal(learn_until)
    curve = learn_curve(chances.filter(earlier), scores)
    both = F.sum("win_prob").over(Window.partitionBy("id"))
    # A hair below 1, as the two are rounded one by one.
    shared = curve.transform(chances.filter(~earlier)).withColumn("win_prob", F.col("win_prob") / F.greatest(both * (1 + 1e-12), F.lit(1.0)))
    return shared.select("id", "team", "best_price", "win_prob", (F.col("win_prob") * F.col("best_price") - 1).alias("edge"))
