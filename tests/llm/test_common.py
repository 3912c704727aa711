"""Tables written between steps."""

from __future__ import annotations

from conftest import shuffle_files

from quarry.llm.common import written


def test_written_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = written(spark.range(1_000).repartition(3, "id"), "numbers")
    assert not shuffle_files(spark) - before
    assert table.count() == 1_000
