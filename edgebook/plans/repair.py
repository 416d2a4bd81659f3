"""Repairing the book after crashed or repeated runs.

The repair is a step from one state of the book to the next, committed like a
settlement run: the judged rows are written first, the repaired tables and the
removed rows come from them, and one small record makes all of it current.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgebook.config import EXAMPLE_AS_OF
from edgebook.operators import repair as RP
from edgebook.plans.audit import SETTLEMENT_AUDIT_SQL
from edgebook.plans.cycle import BookState, commit, current_state, open_book
from edgebook.plans.snapshots import build_dashboard_snapshot, publish_snapshot
from edgebook.session import new_work_dir
from edgebook.sources.tables import read_paths, read_table, table_path


@dataclass(frozen=True)
class Repair:
    """What a repair left: the new state and the folders of judged and removed rows (``<folder>/ledger``, ``<folder>/coupons``)."""

    state: BookState
    judged: str
    removed: str | None


def run_repair(spark: SparkSession, book: str, results: DataFrame, as_of: datetime) -> Repair:
    """Bring ledger and coupons back to one consistent state and publish the corrected figures.

    Neither table is written if nothing has to change. Removed rows are set
    apart, never lost. A second repair changes nothing.
    """
    state = current_state(spark, book)
    folder = f"{book}/runs/{state.version + 1:012d}-{uuid.uuid4().hex}"
    ledger, coupons = read_paths(spark, "bet_ledger", *state.ledger), read_paths(spark, "coupons", state.coupons)
    judged = f"{folder}/judged"
    RP.judged_ledger(ledger, results).write.parquet(f"{judged}/ledger")
    RP.judged_coupons(coupons, ledger).write.parquet(f"{judged}/coupons")
    bets, waiting = (spark.read.parquet(f"{judged}/{table}") for table in ("ledger", "coupons"))
    after, removed = replace(state, version=state.version + 1, snapshot=f"{folder}/snapshot"), None
    changed = lambda rows: not rows.filter(rows["action"] != RP.KEPT).isEmpty()
    if changed(bets) or changed(waiting):
        removed = f"{folder}/removed"
        for table, rows in (("ledger", bets), ("coupons", waiting)):
            rows.filter(rows["action"] == RP.REMOVED).select(*rows.columns[: rows.columns.index("action")]).write.parquet(f"{removed}/{table}")
        RP.repaired_ledger(bets).write.parquet(f"{folder}/ledger")
        waiting.filter(waiting["action"] == RP.KEPT).drop("action").write.parquet(f"{folder}/coupons")
        after = replace(after, ledger=(f"{folder}/ledger",), coupons=f"{folder}/coupons")
        ledger, coupons = read_paths(spark, "bet_ledger", *after.ledger), read_paths(spark, "coupons", after.coupons)
    publish_snapshot(build_dashboard_snapshot(ledger, coupons, as_of), after.snapshot)
    return Repair(commit(spark, book, after), judged, removed)


def repair_book(spark: SparkSession, root: str, as_of: datetime = EXAMPLE_AS_OF) -> DataFrame:
    """What a repair of the landed ledger and coupon table does to each row."""
    book = new_work_dir(spark, "repair")
    open_book(spark, book, table_path(root, "bet_ledger"), table_path(root, "coupons"))
    done = run_repair(spark, book, read_table(spark, root, "score_polls"), as_of)
    return RP.repair_report(*(spark.read.parquet(f"{done.judged}/{table}") for table in ("ledger", "coupons")))


# Reference SQL (DuckDB).

REPAIR_BOOK_SQL = f"""
WITH audit AS ({SETTLEMENT_AUDIT_SQL}),
bets AS (SELECT * FROM bet_ledger WHERE status IN ('WIN', 'LOSS', 'ARCHIVED') AND sport IS DISTINCT FROM 'FINANCE'),
judged AS (
  SELECT l.*, true_status, true_profit, true_score,
         CASE WHEN b.seq IS NOT NULL AND EXISTS (SELECT 1 FROM bets o WHERE o.id = l.id AND o.seq < l.seq) THEN 'removed'
              WHEN b.seq IS NOT NULL AND finding IN ('status', 'profit', 'score') AND true_profit IS NOT NULL THEN 'corrected'
              ELSE 'kept' END AS action
  FROM bet_ledger l LEFT JOIN bets b ON b.seq = l.seq LEFT JOIN audit a ON a.seq = l.seq)
SELECT 'ledger' AS source, seq, id, action,
       CASE action WHEN 'corrected' THEN true_status WHEN 'kept' THEN status END AS status,
       CASE action WHEN 'corrected' THEN true_profit WHEN 'kept' THEN CAST(profit AS DECIMAL(18,2)) END AS profit,
       CASE action WHEN 'corrected' THEN true_score WHEN 'kept' THEN score END AS score
FROM judged
UNION ALL
SELECT 'coupon', seq, id,
       CASE WHEN id IN (SELECT id FROM bets) OR EXISTS (SELECT 1 FROM coupons o WHERE o.id = c.id AND o.seq > c.seq)
            THEN 'removed' ELSE 'kept' END, NULL, NULL, NULL
FROM coupons c"""
