"""Mixing, hard negatives and conversation repair against plain versions of the same rules."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from edgebook.llm import conversation_repair as cr
from edgebook.llm import hard_negatives, source_mixing


def mixed(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, extra string")
    return source_mixing.mix_sources(frame, **options).collect()


def test_a_mix_takes_whole_documents_near_every_target(spark, monkeypatch):
    random.seed(1)
    # Small nodes, so that documents meet on several levels.
    monkeypatch.setattr(source_mixing, "NODE_ROWS", 64)
    monkeypatch.setattr(source_mixing, "NODE_LEAVES", 16)
    sources = ["a", "b", "c", None]
    rows = [(i, sources[min(3, int(random.expovariate(1)))], "w " * int(random.lognormvariate(3, 1.5)), "x") for i in range(3000)]
    rows += [(0, "a", None, None), (None, "b", "", None), (1, "only blank", " \n", None), (7, None, "\tone  word", None)]
    found = mixed(spark, rows)
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    size, taken, target = Counter(), Counter(), {}
    for _, source, text, _ in rows:
        size[source] += len((text or "").split())
    for r in found:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies in (0, 1, 2) and r.source_size == size[r.source]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(t <= 2 * size[s] + 1e-6 and abs(taken[s] - t) <= 3 for s, t in target.items())
    uncapped = {s: t / w for (s, t), w in zip(sorted(target.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5, 2), strict=True) if t < 2 * size[s] - 1e-6}
    assert max(uncapped.values()) == pytest.approx(min(uncapped.values()))
    assert sorted(map(str, mixed(spark, rows[::-1]))) == sorted(map(str, found))


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mixed(spark, []) == []
    assert [r.copies for r in mixed(spark, [(1, "a", None, None)])] == [0]


def test_expected_copies_do_not_change_by_pairing():
    size, left, gained = np.array([9.0, 5, 4, 2]), np.array([0.3, 0.6, 0.5, 0.2]), np.zeros(4)
    draws = np.random.default_rng(2)
    source_mixing_leaves, source_mixing.NODE_LEAVES = source_mixing.NODE_LEAVES, 1
    try:
        for _ in range(20_000):
            whole, rest = source_mixing._pair_off(size, left, draws.random(4))
            assert (whole + rest) @ size == pytest.approx(left @ size)
            gained += whole + rest
    finally:
        source_mixing.NODE_LEAVES = source_mixing_leaves
    assert gained / 20_000 == pytest.approx(left, abs=0.02)


def plain_negatives(rows):
    kept = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, vector) in kept.items():
        if anchor % 5:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, (other, v) in kept.items() if i != anchor and len(v) == len(vector))
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, i) for n, i, other in scored if other != label and 50 * -positive <= 100 * -n <= 95 * -positive][:3]
            found |= {(anchor, p, k, i, -positive, -n) for k, (n, i) in enumerate(fit, 1)}
    return found


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 20)
    draws = np.random.default_rng(4)
    base = draws.normal(size=(12, 70))
    rows = [(i, (base[draws.integers(12)] + draws.normal(size=70)).tolist(), int(draws.integers(4))) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(30)]  # repeated vectors, so scores tie
    rows += [(500, None, 1), (505, [1.0] * 70, None), (510, [None] + [1.0] * 69, 1), (515, [float("nan")] * 70, 2), (520, [], 1)]
    rows += [(525, [1.0, 2.0], 1), (526, [1.0, 1.5], 1), (527, [1.0, 0.4], 3), (530, [0.0] * 70, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in hard_negatives.mine_negatives(frame, "vec_id % 5 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows)
    assert hard_negatives.mine_negatives(frame.limit(0), "vec_id % 5 = 0").collect() == []


def plain_repair(turns):
    """The cheapest and then least edits among all there are, for very short conversations."""
    best = None
    for edits in product("KRD", repeat=len(turns)):
        cost, kept = 0, []
        for turn, edit in zip(turns, edits, strict=True):
            if edit != "D" and turn == "-":
                break
            cost += {"K": 0, "R": 3, "D": 4}[edit] + (3 if edit != "D" and turn.isupper() else 0)
            kept.append({"K": turn.lower(), "R": "?", "D": ""}[edit])
        else:
            # Between two turns, at most two inserted ones are of use.
            for inserted in product(range(3), repeat=len(turns) + 1):
                roles = "?" * inserted[0] + "".join(k + "?" * n for k, n in zip(kept, inserted[1:], strict=True))
                body = roles[1:] if roles.startswith("s") else roles
                fits = len(body) % 2 == 0 and (body or not roles) and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body))
                if fits:
                    audit = "I" * inserted[0] + "".join(e + "I" * n for e, n in zip(edits, inserted[1:], strict=True))
                    whole = cost + 3 * sum(inserted), audit
                    best = whole if best is None else min(best, whole)
    return best


def test_edits_are_the_cheapest_and_least(monkeypatch):
    random.seed(9)
    cases = ["".join(random.choices("suaxSUAX-", k=random.randint(1, 4))) for _ in range(150)]
    for block in (512, 1, 2):
        monkeypatch.setattr(cr, "BLOCK_TURNS", block)
        assert [cr.cheapest_edits(c) for c in cases] == [plain_repair(c) for c in cases]
    assert cr.cheapest_edits("") == (0, "")


def test_blocks_of_a_long_conversation_change_nothing(monkeypatch):
    random.seed(10)
    turns = "".join(random.choices("suaUA-", weights=[1, 9, 9, 1, 1, 1], k=700))
    whole = cr.cheapest_edits(turns)
    monkeypatch.setattr(cr, "BLOCK_TURNS", 50)
    assert cr.cheapest_edits(turns) == whole


def test_faults_are_counted_and_repaired(spark):
    # Made-up turns: a gap, a repeated turn, a blank one, one cut off, missing values and an unknown role.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello!"),
        (2, 0, "user", "A question?"), (2, 1, "assistant", " \n"), (2, None, "user", "First."),
        (3, 5, None, "Who speaks."), (3, 6, "assistant", "cut off"), (4, 1, "user", None), (None, 1, "assistant", "No id."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (5,), (1,)], "conv_id long")
    found = {r.conv_id: r for r in cr.repair_report(turns, ids).collect()}
    faults = {c: tuple(found[c])[1:8] for c in found}
    assert faults == {
        1: (2, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 1, 7, "KRD"), 3: (0, 0, 0, 1, 1, 6, "RK"),
        4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    repaired = cr.repair(turns, cr.plan_repairs(turns)).collect()
    assert [(r.role, r.text) for r in repaired if r.conv_id == 2] == [("user", "First."), ("assistant", "A question?")]
    assert cr.repair_report(turns.limit(0), ids.limit(0)).collect() == []
