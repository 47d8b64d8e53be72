"""Tests that bronze compaction rewrites files without changing the data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake.plans.compaction import Compaction, write_daily_files
from meterlake.sources.tables import MonthlyTable
from tests.builders import bronze, make_month_of_trips, trip
from tests.comparing import assert_same_rows

ROWS = [
    *make_month_of_trips("2023-01", 11),
    trip() | {"tpep_pickup_datetime": None},
    *[trip("2023-02-01")] * 10,
    *[trip("2023-03-01")] * 11,
]


@pytest.fixture
def compaction(spark, warehouse) -> Compaction:
    write_daily_files(warehouse.bronze_trips, bronze(spark, ROWS))
    return Compaction(warehouse, target_rows=5)


def get_file_row_counts(warehouse, month: str = "*") -> dict[Path, int]:
    paths = Path(warehouse.bronze_trips.path).glob(f"year_month={month}/*.parquet")
    return {path: pq.read_metadata(path).num_rows for path in paths}


def test_merges_small_files_splits_large_files_and_skips_others(
    spark, warehouse, compaction
):
    february_files = get_file_row_counts(warehouse, "2023-02")
    assert sorted(compaction.run().collect()) == [
        ("2023-01", 12, 3, True, 12, 12 * 1550),
        ("2023-02", 1, 1, False, 10, 10 * 1550),
        ("2023-03", 1, 3, True, 11, 11 * 1550),
    ]
    assert get_file_row_counts(warehouse, "2023-02") == february_files
    assert sorted(get_file_row_counts(warehouse, "2023-03").values()) == [1, 5, 5]
    assert_same_rows(warehouse.bronze_trips.read(), bronze(spark, ROWS))

    compacted_files = get_file_row_counts(warehouse)
    assert compaction.run().filter("rewritten").isEmpty()
    assert get_file_row_counts(warehouse) == compacted_files


def test_restores_partition_after_failed_swap_unless_reloaded(
    spark, tmp_path, warehouse, compaction, monkeypatch
):
    table = warehouse.bronze_trips
    original_replace = MonthlyTable.replace_months

    def fail_during_swap(target, rows, months):
        if target != table:
            return original_replace(target, rows, months)
        Path(table.path, "year_month=2023-01").rename(tmp_path / "set aside")
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(MonthlyTable, "replace_months", fail_during_swap)
        compaction.run()
    reloaded_rows = make_month_of_trips("2023-03", 2)
    table.replace_months(bronze(spark, reloaded_rows), ["2023-03"])
    assert [row.files_after for row in sorted(compaction.run().collect())] == [3, 1, 1]
    assert_same_rows(table.read(), bronze(spark, ROWS[:22] + reloaded_rows))
