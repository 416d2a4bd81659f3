"""Finding a match in a source that spells teams differently and has no match ids.

Names count as alike by the three-letter pieces of their words, rare pieces
more than common ones ("United"). The shorter name decides, so shortened,
reordered or incomplete names stay alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgebook.operators.ordered import running_totals
from edgebook.session import checkpoint_root

#: The share of the shorter name's weight that two names of one team have in common.
ALIKE = 0.6
FIXTURE = ("kickoff", "home", "away")

# Accented letters and their plain forms.
ACCENTED = "àáâãäåąçćčďèéêëęěìíîïłñńňòóôõöøőřśšťùúûüůűýźżž"
PLAIN = "aaaaaaacccdeeeeeeiiiilnnnooooooorsstuuuuuuyzzz"


def plain_name(name: Column | str) -> Column:
    """A name in lower case, without accents."""
    return F.translate(F.lower(name), ACCENTED, PLAIN)


def name_pieces(name: Column | str) -> Column:
    """The distinct three-letter pieces of a name's words; the start of a word is marked and counts as a letter.

    Single letters are initials and tell too little to count.
    """
    words = F.filter(F.split(plain_name(name), r"[^\p{L}\p{N}]+"), lambda word: F.length(word) > 1)

    def pieces(word: Column) -> Column:
        marked = F.concat(F.lit("^"), word)
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - 2, F.lit(1))), lambda i: F.substring(marked, i, 3))

    return F.array_distinct(F.flatten(F.transform(words, pieces)))


def alike_names(left: DataFrame, right: DataFrame, alike: float = ALIKE) -> DataFrame:
    """Pairs of names (``left``, ``right``) that may mean the same team, with their ``likeness`` up to 1.

    Two alike names share one of the shorter one's rarest pieces: those that
    weigh more than what may be missing. Names meet by these pieces alone, so
    common words bring none together. No pair of alike names is lost.
    """
    names = left.select("name", F.lit(True).alias("l")).unionByName(right.select("name", F.lit(False).alias("l"))).distinct()
    pieces = names.select("l", "name", F.explode(name_pieces("name")).alias("piece"))
    weights = pieces.groupBy("piece").agg(F.count("*").alias("n")).select("piece", (1 / F.log1p("n")).alias("weight"))
    rarest_first = F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("order"), "piece")))
    known = pieces.join(weights, "piece").groupBy("l", "name").agg(rarest_first.alias("p"), F.sum("weight").alias("whole"))

    # What the pieces before each one weigh tells whether it is still needed.
    before = lambda i: F.aggregate(F.slice("p", 1, i), F.lit(0.0), lambda total, x: total - x["order"])
    telling = F.filter("p", lambda x, i: before(i) <= (1 - alike) * F.col("whole") + 1e-9)
    sides = {side: known.filter(F.col("l") == (side == "left")).select(
        F.col("name").alias(side), F.col("p").alias(f"{side}_p"), F.col("whole").alias(f"{side}_whole"), telling.alias(f"{side}_t")
    ) for side in ("left", "right")}

    def by(side: str, column: str) -> DataFrame:
        return sides[side].select(side, F.explode(f"{side}_{column}.piece").alias("piece"))

    meeting = by("left", "t").join(by("right", "p"), "piece").unionByName(by("left", "p").join(by("right", "t"), "piece"))
    pairs = meeting.select("left", "right").distinct().join(sides["left"], "left").join(sides["right"], "right")
    common = F.aggregate(F.array_intersect("left_p", "right_p"), F.lit(0.0), lambda total, x: total - x["order"])
    pairs = pairs.withColumn("common", common).filter(F.col("common") >= alike * F.least("left_whole", "right_whole") - 1e-9)
    return pairs.select("left", "right", (F.col("common") / F.sqrt(F.col("left_whole") * F.col("right_whole"))).alias("likeness"))


def _mutual_choices(pairs: DataFrame) -> DataFrame:
    """Pairs (``bet``, ``result``, ``likeness``) such that none is used twice, the likeliest first.

    A pair is taken when each side likes the other best. Both then leave, and
    the others choose again. Equal likeness is settled by a hash, so even many
    equal fixtures are settled in few steps.
    """
    checkpoint_root(pairs.sparkSession)
    rank = F.struct(F.round("likeness", 9), F.xxhash64("bet", "result"), "bet", "result")
    left, taken = pairs.withColumn("rank", rank).checkpoint(), []
    while not left.isEmpty():
        best = {side: left.groupBy(side).agg(F.max("rank").alias("rank")) for side in ("bet", "result")}
        chosen = best["bet"].join(best["result"].drop("result"), "rank").select("rank.bet", "rank.result").checkpoint()
        taken.append(chosen)
        left = left.join(chosen.select("bet"), "bet", "left_anti").join(chosen.select("result"), "result", "left_anti").checkpoint()
    chosen = pairs.select("bet", "result").limit(0)
    for part in taken:
        chosen = chosen.unionByName(part)
    return chosen


def match_results(bets: DataFrame, results: DataFrame, alike: float = ALIKE) -> DataFrame:
    """Each bet (``id``, ``kickoff``, ``home``, ``away``) with the result of its match, if one is found.

    ``results`` has the same columns but for ``id``, and others that are passed
    on. Both teams must be alike and the kick-off equal. Fixtures are matched
    one to one. If several bets or results tell the same fixture, the first
    belong together, then the second, and so on.
    """
    fixture = F.struct(*FIXTURE)
    whole = F.col("kickoff").isNotNull() & F.col("home").isNotNull() & F.col("away").isNotNull()
    bets, results = bets.filter(whole), results.filter(whole)
    fixtures = {"bet": bets.select(*FIXTURE).distinct(), "result": results.select(*FIXTURE).distinct()}
    names = {side: f.select(F.explode(F.array("home", "away")).alias("name")).distinct() for side, f in fixtures.items()}
    links = alike_names(names["bet"], names["result"], alike)
    home = links.select(F.col("left").alias("home"), F.col("right").alias("home2"), F.col("likeness").alias("l1"))
    away = links.select(F.col("left").alias("away"), F.col("right").alias("away2"), F.col("likeness").alias("l2"))
    other = fixtures["result"].select("kickoff", F.col("home").alias("home2"), F.col("away").alias("away2"))
    pairs = fixtures["bet"].join(home, "home").join(other, ["kickoff", "home2"]).join(away, ["away", "away2"]).select(
        fixture.alias("bet"), F.struct("kickoff", F.col("home2").alias("home"), F.col("away2").alias("away")).alias("result"),
        (F.col("l1") + F.col("l2")).alias("likeness"),
    )
    chosen = _mutual_choices(pairs)
    tell = [c for c in results.columns if c not in FIXTURE]
    placed = {
        "bet": running_totals(bets.select("id", *FIXTURE), [F.col("id").asc()], {}, FIXTURE, count_as="place"),
        "result": running_totals(results, [F.col(c).asc() for c in tell], {}, FIXTURE, count_as="place"),
    }
    bet = placed["bet"].select("id", fixture.alias("bet"), "place")
    return bet.join(chosen, "bet").join(placed["result"].select(*tell, fixture.alias("result"), "place"), ["result", "place"]).select("id", *tell)


def waiting_bets(coupons: DataFrame, unscored: DataFrame, kickoff: Column) -> DataFrame:
    """One row per bet that waits for its result: open coupons, then settled bets without a score.

    ``kickoff`` reads a row's ``time``. Of repeated ids the last row counts, a coupon's before a settled one's.
    """
    rows = [t.select("id", F.struct(F.lit(first).alias("first"), "seq").alias("rank"), "home", "away", kickoff.alias("kickoff"))
            for t, first in ((coupons, True), (unscored, False))]
    last = F.max_by(F.struct("home", "away", "kickoff"), "rank").alias("b")
    return rows[0].unionByName(rows[1]).groupBy("id").agg(last).select("id", "b.*")
