"""Repairing the structure of chat conversations with the cheapest edits.

A conversation is sound if its roles read as an optional system turn followed by
pairs of a user and an assistant turn, none blank, repeated or cut off. Keeping
a turn is free; giving it another role, deleting it, inserting an empty turn and
keeping one that was cut off cost points. The edits form a lattice of turns
consumed and roles spoken; a Dijkstra search from each end meets in between, all
equally cheap meetings are finished, and the alphabetically least list of edits wins.

A missing role or text counts as one space. Turns are taken by number, those
without one first, and within one number by role and text. Rows without a
conversation id form one conversation. A conversation may be of any length: Spark
sorts its turns, the search takes one letter per turn, in blocks, and texts pass
through the workers turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgebook.llm.storage import keep

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs, and what an undeleted turn that was cut off adds.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3

#: Who has spoken last, and who may speak next: nobody, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The one role, of user and assistant, that may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FINAL = (START, ASSISTANT)
#: How a turn that must go is written; others by their role's initial, in capitals if cut off.
FAULTY = "-"
BLOCK_TURNS = 512


def _edges(turn: str) -> list[tuple[str, int, int, int]]:
    """(edit, cost, state before, state after) of all edits that consume a turn."""
    edges = [(DELETE, COSTS[DELETE], state, state) for state in range(4)]
    if turn != FAULTY:
        extra = CUT_OFF if turn.isupper() else 0
        edges += [(REROLE, COSTS[REROLE] + extra, state, NEXT[state]) for state in range(4)]
        edges += [(KEEP, extra, state, to) for (state, role), to in SPEAKS.items() if role == turn.lower()]
    return edges


_FORWARD = {turn: [[(e, c, b) for e, c, a, b in _edges(turn) if a == s] for s in range(4)] for turn in "suaxSUAX-"}
_REVERSE = {turn: [[(e, c, a) for e, c, a, b in _edges(turn) if b == s] for s in range(4)] for turn in "suaxSUAX-"}
_INSERT_REVERSE = [[state for state in range(4) if NEXT[state] == to] for to in range(4)]


def search(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """(cost, edits) of the cheapest way through some turns, from one state to others.

    Of equal costs at a place, fewer consumed turns come first: only keeping is
    free, and it consumes one, so a place's least list of edits is known when
    the search takes it.
    """
    size = len(turns)
    heaps = [[(0, 0, "", start)], [(0, 0, "", end) for end in ends]]
    heapify(heaps[1])
    settled: tuple[dict, dict] = ({}, {})
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, done, edits, state = heappop(heaps[back])
        if (done, state) in settled[back]:
            continue
        settled[back][done, state] = cost, edits
        if back:
            steps = [(INSERT, COSTS[INSERT], to, done) for to in _INSERT_REVERSE[state]]
            if done < size:
                steps += [(*edge, done + 1) for edge in _REVERSE[turns[size - done - 1]][state]]
        else:
            steps = [(INSERT, COSTS[INSERT], NEXT[state], done)]
            if done < size:
                steps += [(*edge, done + 1) for edge in _FORWARD[turns[done]][state]]
        for edit, price, to, reached in steps:
            longer = edit + edits if back else edits + edit
            if met := settled[not back].get((size - reached, to)):
                whole = cost + price + met[0], met[1] + longer if back else longer + met[1]
                best = whole if best is None else min(best, whole)
            if (reached, to) not in settled[back]:
                heappush(heaps[back], (cost + price, reached, longer, to))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) that make a conversation sound; of equal costs, the least edits."""
    if not turns:
        return 0, ""
    reached = {START: (0, "")}
    for at in range(0, len(turns), BLOCK_TURNS):
        block = turns[at : at + BLOCK_TURNS]
        last = at + BLOCK_TURNS >= len(turns)
        further: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in reached.items():
            for ends in [FINAL] if last else [(end,) for end in range(4)]:
                if found := search(block, state, ends):
                    whole = cost + found[0], edits + found[1]
                    further[ends[0]] = min(further.get(ends[0], whole), whole)
        reached = further
    return reached[FINAL[0]]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(turns) for turns in batch.column("turns").to_pylist()]
        others = {name: batch.column(name) for name in batch.schema.names if name != "turns"}
        yield pa.RecordBatch.from_pydict(
            others | {"cost": pa.array([c for c, _ in found], pa.int64()), "audit": pa.array([e for _, e in found], pa.string())}
        )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation with a turn: its faults, and the ``cost`` and ``audit`` of its edits.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other. A turn's first fault counts: ``blank``, ``duplicate``
    (role and text seen before) or ``truncated`` (no closing mark at its end).
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    blank, again = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("copy") > 1
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    judged = (
        _turns(turns).repartition("conv_id").withColumn("copy", F.row_number().over(same))
        .withColumn("initial", initial)
        .withColumn("fault", F.when(blank, "blank").when(again, "duplicate").when(cut_off, "truncated").otherwise(""))
        .withColumn("pair", F.concat(F.lag("initial").over(by_turn), "initial"))
        .withColumn("new_number", F.coalesce(F.col("turn") != F.lag("turn").over(by_turn), F.col("turn").isNotNull()))
        .withColumn("place", F.row_number().over(by_turn))
    )
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), FAULTY)
        .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    )
    counted = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))).alias("letters"),
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    schema = "conv_id bigint, " + ", ".join(f"{c} bigint" for c in counts) + ", cost bigint, audit string"
    return counted.select("conv_id", *counts, F.array_join(F.col("letters.letter"), "").alias("turns")).mapInArrow(_plan, schema)


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role, text)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of sorted rows, where each conversation begins with its audit."""
    conv, audit, at, state, place = None, "", 0, START, 0
    for batch in batches:
        made = []

        def insert() -> None:
            nonlocal at, state, place
            while audit[at : at + 1] == INSERT:
                state, at, place = NEXT[state], at + 1, place + 1
                made.append((conv, place, ROLES[state], ""))

        for row_conv, row_audit, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if row_audit is not None:
                conv, audit, at, state, place = row_conv, row_audit, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = SPEAKS[state, role[0]] if edit == KEEP else NEXT[state]
                    place += 1
                    made.append((conv, place, role if edit == KEEP else ROLES[state], text))
            insert()
        columns = zip(*made, strict=True) if made else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "place", "role", "text"]
        )


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    Each partition holds whole conversations, their turns in order.
    """
    rows = plans.select("conv_id", "audit").unionByName(_turns(turns), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        F.asc_nulls_first("conv_id"), F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text"
    )
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edit, "conv_id bigint, place bigint, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's turns as lines, read turn by turn."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for row_conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 1:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = row_conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digests(done)
    if digest:
        yield _digests([(conv, digest.hexdigest())])


def _digests(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"]
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per id in ``conversations``: its faults, its cheapest edits and a digest of the repaired turns.

    One without turns, or without any left after the repair, has an empty text.
    """
    plans = keep(plan_repairs(turns))
    digests = repair(turns, plans).mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("bigint"))
    found = ids.unionByName(plans, allowMissingColumns=True).unionByName(digests, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
