"""Landing raw feed responses behind the rows that have landed already.

A response is a file with one JSON array of matches, in a folder that names its
league and poll time: ``sport=<key>/polled_at=<time>/``. A feed keeps its typed
rows and a manifest of the responses they came from. A response is known by
league, poll time and content, so landing it again adds nothing, whatever its
file is called. New rows are numbered above all landed ones, by poll time, then
league, then place in the response.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgebook.operators.ordered import running_totals
from edgebook.operators.settlement import next_seq_base
from edgebook.sources.feeds import ODDS_EVENT, SCORE_EVENT
from edgebook.sources.states import commit_state, last_state
from edgebook.sources.tables import read_paths

EVENTS = {"odds_polls": ODDS_EVENT, "score_polls": SCORE_EVENT}
MANIFEST = "sport string, polled_at timestamp, content string"
_STATE = "version bigint, rows array<string>, manifests array<string>"
_KEY = ["sport", "polled_at", "content"]


@dataclass(frozen=True)
class Feed:
    """The landed state of one feed: the parts of its table and of its manifest."""

    version: int
    rows: tuple[str, ...]
    manifests: tuple[str, ...]


def current_feed(spark: SparkSession, folder: str) -> Feed | None:
    state = last_state(spark, folder, _STATE)
    return state and Feed(state["version"], tuple(state["rows"]), tuple(state["manifests"]))


def _commit(spark: SparkSession, folder: str, feed: Feed) -> Feed:
    commit_state(spark, folder, _STATE, feed.version, list(feed.rows), list(feed.manifests))
    return feed


def start_feed(spark: SparkSession, folder: str, *tables: str) -> Feed:
    """Start a feed from landed tables, which are read where they lie."""
    return _commit(spark, folder, Feed(0, tables, ()))


def write_responses(matches: DataFrame, path: str) -> None:
    """Write responses as files, one for each ``sport`` and ``polled_at``.

    Each row is a match: its ``event`` and its ``place`` in the response. A
    match is a line of the array, so a long response is never held as a whole.
    """
    moment = F.date_format(F.to_utc_timestamp("polled_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    lines = matches.select("sport", moment.alias("polled_at"), "place", F.to_json("event").alias("text"))
    order = Window.partitionBy("sport", "polled_at").orderBy("place")
    opening = F.when(F.lag("place").over(order).isNull(), "[").otherwise(",")
    closing = F.when(F.lead("place").over(order).isNull(), "]").otherwise("")
    text = lines.select("sport", "polled_at", "place", F.concat(opening, "text", closing).alias("value"))
    text = text.sortWithinPartitions("sport", "polled_at", "place").drop("place")
    text.write.mode("errorifexists").partitionBy("sport", "polled_at").text(path, compression="gzip")


def read_new_responses(spark: SparkSession, path: str) -> DataFrame:
    """One row per response: its key and its ``file``. Empty files raise."""
    raw = spark.read.schema("value string, sport string, polled_at string").text(path, wholetext=True)
    # A scan passes over files without a byte, which a crashed writer leaves.
    if len(raw.inputFiles()) > raw.count():
        raise ValueError(f"empty response in {path}")
    # A blank text would read as a response without matches.
    nothing = F.raise_error(F.concat(F.lit("no JSON array in a response of "), "sport")).cast("string")
    content = F.when(F.col("value").rlike(r"\S"), F.sha2("value", 256)).otherwise(nothing)
    return raw.select(
        "sport", F.col("polled_at").cast("timestamp").alias("polled_at"), content.alias("content"), F.col("_metadata.file_path").alias("file")
    )


def read_matches(spark: SparkSession, path: str, event_ddl: str) -> DataFrame:
    """One row per match of the responses, with its ``file``; ``line`` counts up within a file. Unreadable or cut files raise."""
    found = spark.read.schema(event_ddl).json(path, multiLine=True, mode="FAILFAST")
    events = StructType.fromDDL(event_ddl).names
    return found.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), *events)


def land_responses(spark: SparkSession, folder: str, table: str, path: str) -> Feed:
    """Append the responses below ``path`` that haven't landed yet to a feed's table.

    Rows and manifest are committed together; a landing that fails leaves the feed as it was.
    """
    feed = current_feed(spark, folder)
    if not spark.read.text(path).inputFiles():
        return feed
    part = f"{folder}/landings/{feed.version + 1:012d}-{uuid.uuid4().hex}"
    found = read_new_responses(spark, path).groupBy(*_KEY).agg(F.min("file").alias("file"))
    if feed.manifests:
        found = found.join(spark.read.schema(MANIFEST).parquet(*feed.manifests), _KEY, "left_anti")
    found.write.parquet(f"{part}/responses")
    new = spark.read.parquet(f"{part}/responses")
    if new.isEmpty():
        return feed
    # The matches are kept as first read, since their lines number them. Only rows per response are joined to them.
    read_matches(spark, path, EVENTS[table]).join(F.broadcast(new.select("file")), "file").write.parquet(f"{part}/matches")
    matches = spark.read.parquet(f"{part}/matches")
    sizes = matches.groupBy("file").agg(F.min("line").alias("start"), F.count("*").alias("n")).join(new, "file")
    placed = running_totals(sizes, [F.col(c) for c in ("polled_at", "sport", "content")], {"through": F.col("n")})
    landed = read_paths(spark, table, *feed.rows)
    first = next_seq_base(landed) + F.col("through") - F.col("n")
    rows = matches.join(F.broadcast(placed.select("file", "sport", "polled_at", "start", first.alias("first"))), "file")
    typed = rows.withColumn("seq", F.col("first") + F.col("line") - F.col("start"))
    typed.select(*landed.columns).write.parquet(f"{part}/rows")
    new.select(*_KEY).write.parquet(f"{part}/manifest")
    return _commit(spark, folder, Feed(feed.version + 1, (*feed.rows, f"{part}/rows"), (*feed.manifests, f"{part}/manifest")))


def feed_table(spark: SparkSession, table: str, feed: Feed) -> DataFrame:
    return read_paths(spark, table, *feed.rows)
