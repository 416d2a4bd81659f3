"""Readers and streams that must not lose rows, and the rules for score texts."""

import os

import pytest
from builders import AS_OF, table

from edgebook.operators import settlement as S
from edgebook.sources.tables import read_table
from edgebook.streaming.sources import table_stream

ROWS = '[{"id": "a", "profit": "1.5"}, {"id": "b", "profit": null}]'


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_renamed_column_raises(spark, scratch):
    table(spark, "bet_ledger", []).withColumnRenamed("profit", "gain").write.parquet(f"{scratch}/bet_ledger.parquet")
    with pytest.raises(ValueError, match="profit"):
        read_table(spark, scratch, "bet_ledger")


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, scratch, parts):
    coupons = table(spark, "coupons", [(i, str(i), "h", "a", "h", 2.0, 250.0, "s", None) for i in range(9)])
    coupons.repartition(parts).write.parquet(f"{scratch}/coupons.parquet")
    stream = table_stream(spark, scratch, "coupons").writeStream.format("memory").queryName(f"coupons_{parts}")
    stream.trigger(availableNow=True).start().awaitTermination()
    assert spark.table(f"coupons_{parts}").count() == 9


def test_only_the_used_score_entry_must_be_an_integer(spark):
    def poll(seq, *scores):
        return (seq, "s", AS_OF, str(seq), None, True, "H", "A", [*scores], None)

    polls = table(spark, "score_polls", [
        poll(1, ("H", "N/A"), ("H", "2"), ("A", " 1")), poll(2, ("H", "2"), ("H", "N/A")), poll(3, ("H", "99999999999")), poll(4, ("A", "1")),
    ])
    assert {r.id: r.score for r in S.match_scores(polls).collect()} == {"1": "2:1", "4": "0:1"}
    assert {r.id for r in S.match_scores(polls, every_entry=True).collect()} == {"4"}
