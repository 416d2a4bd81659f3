"""The settlement run as one step: its snapshot, repeated and crashed runs."""

import pytest
from builders import ledger_row, table, utc

from edgebook.config import EXAMPLE_AS_OF
from edgebook.plans import cycle
from edgebook.sources.tables import read_paths


def tables_of(spark, state):
    return read_paths(spark, "bet_ledger", *state.ledger), read_paths(spark, "coupons", state.coupons)


def small_book(spark, scratch, coupons):
    """A made-up book of one old bet and the given open ones."""
    table(spark, "bet_ledger", [ledger_row(5, "soccer_epl", 250.0, None, 100.0, "WIN", "2024-01-01T00:00:00Z")]).write.parquet(f"{scratch}/l")
    table(spark, "coupons", coupons).write.parquet(f"{scratch}/c")
    cycle.open_book(spark, f"{scratch}/book", f"{scratch}/l", f"{scratch}/c")
    return f"{scratch}/book"


def final(spark, *ids):
    return table(spark, "score_polls", [
        (i, "soccer_epl", utc(2024, 1, 15), id_, "2024-01-14T12:00:00Z", True, "A", "B", [("A", "2"), ("B", "1")], None)
        for i, id_ in enumerate(ids)
    ])


def coupon(seq, id_):
    return (seq, id_, "A", "B", "A", 2.0, 250.0, "soccer_epl", "2024-01-14T12:00:00Z")


def test_a_crash_before_the_commit_leaves_the_old_state(spark, scratch, monkeypatch):
    book = small_book(spark, scratch, [coupon(1, "a"), coupon(2, "b")])
    with monkeypatch.context() as broken:
        # Made up: the run dies after it has written both tables.
        broken.setattr(cycle, "publish_snapshot", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cycle.run_settlement_cycle(spark, book, final(spark, "a"), EXAMPLE_AS_OF)
    assert cycle.current_state(spark, book).version == 0
    state = cycle.run_settlement_cycle(spark, book, final(spark, "a"), EXAMPLE_AS_OF)
    assert cycle.published(spark, state).first().settled == 1
    assert [r.id for r in tables_of(spark, state)[0].orderBy("seq").collect()] == ["m5", "a"]
    with pytest.raises(Exception, match="exist"):
        cycle.commit(spark, book, state)


def test_parts_are_merged_and_a_book_without_coupons_rests(spark, scratch):
    book = small_book(spark, scratch, [coupon(1, "a"), coupon(2, "b")])
    cycle.run_settlement_cycle(spark, book, final(spark, "a"), EXAMPLE_AS_OF)
    state = cycle.run_settlement_cycle(spark, book, final(spark, "a", "b"), EXAMPLE_AS_OF, merge_parts=3)
    assert len(state.ledger) == 1
    assert [r.id for r in tables_of(spark, state)[0].orderBy("seq").collect()] == ["m5", "a", "b"]
    assert cycle.run_settlement_cycle(spark, book, final(spark, "a"), EXAMPLE_AS_OF) is None
    assert cycle.published(spark, None).collect() == [] and cycle.current_state(spark, book) == state
    assert cycle.current_state(spark, f"{scratch}/other") is None
