"""Loads of several files compare only the keys that may repeat."""

from __future__ import annotations

from farebox.sinks.merge import first_file_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_one_file_is_loaded_without_comparing_it_with_itself(spark):
    rows = spark.createDataFrame([("a", "1", 1), ("a", "1", 2), ("b", "1", 3)], "key string, file string, n int")
    first = first_file_rows(rows, "key", "file")
    assert "Join" not in _plan(first)
    assert sorted(row["n"] for row in first.collect()) == [1, 2, 3]


def test_the_earliest_file_keeps_a_key_of_several_files(spark):
    rows = [("a", "2", 1), ("a", "1", 2), ("a", "1", 3), ("b", "2", 4), ("b", "2", 5), ("c", "1", 6), (None, "1", 7), ("d", None, 8)]
    first = first_file_rows(spark.createDataFrame(rows, "key string, file string, n int"), "key", "file")
    assert sorted(row["n"] for row in first.collect()) == [2, 3, 4, 5, 6]
