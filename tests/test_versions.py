"""Stored tables are replaced as a whole, and a run that stops leaves the earlier version."""

from __future__ import annotations

import pytest

from hexgrowth.sources.versions import current_version, publish, replace_table


def test_last_run_is_current_and_a_stopped_one_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        current_version(spark, folder)
    first = replace_table(spark.range(3), folder)
    second = replace_table(spark.range(5), folder)
    assert spark.read.parquet(current_version(spark, folder)).count() == 5
    assert (first.count(), second.count()) == (3, 5)  # readers of the earlier version can go on

    def stops(path: str) -> None:
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, folder, stops)
    assert spark.read.parquet(current_version(spark, folder)).count() == 5
