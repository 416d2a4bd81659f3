"""Keyed state for streams that report each key once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout


def first_of_each(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The first row of each key, ever: the lowest ``order`` in the trigger that brings the key.

    The state is one flag per reported key. Rows of a key come in bounded
    pieces, of which only the best row so far is kept. ``key`` is a string.
    """

    def first(_, pieces, state):
        if state.exists:
            return
        best = None
        for piece in pieces:
            row = piece.nsmallest(1, order)
            if best is None or row[order].iloc[0] < best[order].iloc[0]:
                best = row
        state.update((True,))
        yield best

    return rows.groupBy(key).applyInPandasWithState(first, rows.schema, "reported boolean", "append", GroupStateTimeout.NoTimeout)
