"""The whole settlement run: one step from one state of the book to the next.

A book is a folder. Each run writes what changed into new folders and then one
small record that names all parts of the new state: the ledger's folders, the
coupon table and the published snapshot. That record is the only commit. A run
that crashes before it leaves the old state in force, and the next run starts
from there. Settled bets are appended as a new part of the ledger; earlier
parts are never written again, until many of them are merged into one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgebook.config import DEFAULT, EXAMPLE_AS_OF, LOSS, WIN
from edgebook.functions.money import ratio_pct
from edgebook.operators import reporting as R
from edgebook.operators import settlement as S
from edgebook.plans.settle import ledger_rows
from edgebook.plans.snapshots import build_dashboard_snapshot, publish_snapshot
from edgebook.session import new_work_dir
from edgebook.sources.states import commit_state, last_state
from edgebook.sources.tables import read_paths, read_table, table_path

#: Parts of the ledger that are merged once there are as many.
MERGE_PARTS = 100
LATEST_IDS = 5

STATE_SCHEMA = "version bigint, ledger array<string>, coupons string, snapshot string"
SNAPSHOT_SCHEMA = (
    "settled bigint, bankroll decimal(18,2), zysk_total decimal(18,2), zysk_24h decimal(18,2), obrot decimal(18,2), "
    "yield double, last_sync string, upcoming_val bigint, history_graph array<decimal(18,2)>, accuracy double, "
    "latest_ids array<string>"
)


@dataclass(frozen=True)
class BookState:
    """Where the tables of one version of the book lie."""

    version: int
    ledger: tuple[str, ...]
    coupons: str
    snapshot: str | None = None


def current_state(spark: SparkSession, book: str) -> BookState | None:
    """The last committed state, or None for a book that was never opened."""
    row = last_state(spark, book, STATE_SCHEMA)
    return row and BookState(row["version"], tuple(row["ledger"]), row["coupons"], row["snapshot"])


def commit(spark: SparkSession, book: str, state: BookState) -> BookState:
    """Make a state the current one."""
    commit_state(spark, book, STATE_SCHEMA, state.version, list(state.ledger), state.coupons, state.snapshot)
    return state


def open_book(spark: SparkSession, book: str, ledger: str, coupons: str) -> BookState:
    """Start a book from tables that exist; they are read where they lie."""
    return commit(spark, book, BookState(0, (ledger,), coupons))


def _snapshot(ledger: DataFrame, open_ids: DataFrame, settled: int, as_of: datetime) -> DataFrame:
    wins, losses = F.count_if(F.col("status") == WIN), F.count_if(F.col("status") == LOSS)
    accuracy = ledger.agg(ratio_pct(wins, wins + losses, 1)).scalar()
    newest = F.sort_array(F.collect_list(F.struct("seq", "id")), asc=False)
    latest = R.ledger_tail(ledger, LATEST_IDS).agg(F.transform(newest, lambda row: row["id"])).scalar()
    return build_dashboard_snapshot(ledger, open_ids, as_of).select(
        F.lit(settled).cast("bigint").alias("settled"), "*", accuracy.alias("accuracy"), latest.alias("latest_ids")
    )


def run_settlement_cycle(
    spark: SparkSession, book: str, results: DataFrame, as_of: datetime, merge_parts: int = MERGE_PARTS
) -> BookState | None:
    """Settle open coupons, bring ledger and coupons up to date and publish the new snapshot.

    Neither table is written if nothing settles; the snapshot is published all
    the same. Without coupons there is nothing to do, and None is returned.
    """
    state = current_state(spark, book)
    coupons = read_paths(spark, "coupons", state.coupons)
    if coupons.isEmpty():
        return None
    folder = f"{book}/runs/{state.version + 1:012d}-{uuid.uuid4().hex}"
    ledger = read_paths(spark, "bet_ledger", *state.ledger)
    S.settle_rows(coupons, results, ledger).write.parquet(f"{folder}/graded")
    graded = spark.read.parquet(f"{folder}/graded")
    settled, waiting = graded.filter("state = 'SETTLED'"), graded.filter("state = 'PENDING'").select("id")
    count = settled.count()
    after = replace(state, version=state.version + 1, snapshot=f"{folder}/snapshot")
    if count:
        new = ledger_rows(settled).withColumn("seq", S.next_seq_base(ledger) + F.col("_order")).drop("_order")
        ledger.limit(0).unionByName(new, allowMissingColumns=True).write.parquet(f"{folder}/ledger")
        coupons.join(waiting, "id", "left_semi").write.parquet(f"{folder}/coupons")
        after = replace(after, ledger=(*state.ledger, f"{folder}/ledger"), coupons=f"{folder}/coupons")
        if len(after.ledger) >= merge_parts:
            read_paths(spark, "bet_ledger", *after.ledger).write.parquet(f"{folder}/merged")
            after = replace(after, ledger=(f"{folder}/merged",))
        ledger = read_paths(spark, "bet_ledger", *after.ledger)
    publish_snapshot(_snapshot(ledger, waiting, count, as_of), after.snapshot)
    return commit(spark, book, after)


def published(spark: SparkSession, state: BookState | None) -> DataFrame:
    """The snapshot of a state, or no row if its run had nothing to do."""
    if state is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).json(state.snapshot)


def settlement_cycle(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """One settlement run over the landed tables, and the snapshot that it publishes."""
    book = new_work_dir(spark, "book")
    open_book(spark, book, table_path(root, "bet_ledger"), table_path(root, "coupons"))
    return published(spark, run_settlement_cycle(spark, book, read_table(spark, root, "score_polls"), as_of))
