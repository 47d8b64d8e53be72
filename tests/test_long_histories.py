"""Tests that per-task memory stays bounded as the number of months and redeliveries grows."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from meterlake import session
from meterlake.catalog import all_queries
from meterlake.layers.from_dataset import read_locations
from meterlake.plans import redelivery
from meterlake.streaming import inbox, ingest
from tests import builders

QUERIES = all_queries()
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_FILES = 3
MONTHS = [f"2023-{number:02d}" for number in range(1, 2 * OPEN_FILES + 1)]


def make_redelivery_tables(months: list[str], day_counts: list[int]) -> dict[str, list]:
    """Build tables for one redelivery per `months[n]`, with a trip on `day_counts[n]` days."""
    return {
        "deliveries": [
            (n, month, "file", datetime(2024, 1, 1)) for n, month in enumerate(months)
        ],
        "trip_redeliveries": [
            row | {"delivery_id": n, "passenger_count": 1, "ratecodeid": 1}
            for n, month in enumerate(months)
            for row in builders.make_month_of_trips(month, day_counts[n])
        ],
    }


def test_month_is_grouped_once_across_redeliveries(spark, tmp_path, monkeypatch):
    day_counts = list(range(12))
    grouped_row_counts = []

    def spy_bounded_tasks(spark, rows):
        grouped_row_counts.append(rows)
        return session.bounded_tasks(spark, rows)

    monkeypatch.setattr(redelivery, "bounded_tasks", spy_bounded_tasks)
    initial_trips = builders.make_month_of_trips("2023-01", 8)
    redeliveries = make_redelivery_tables(["2023-01"] * 12, day_counts)
    dataset_dir = builders.write_dataset(
        tmp_path, trip_records=initial_trips, **redeliveries
    )
    assert sorted(QUERIES["redelivery_diff"](spark, dataset_dir).collect()) == [
        (n, "2023-01", min(n, 8), max(8 - n, 0), max(n - 8, 0), 1550 * (n - 8))
        for n in day_counts
    ]
    assert grouped_row_counts == [len(initial_trips) + sum(day_counts)]


@pytest.fixture
def mixed_dir(tmp_path) -> str:
    """Write a dataset with mixed-month files, all months redelivered and the first half complete."""
    trips = [row for month in MONTHS for row in builders.make_month_of_trips(month)]
    trips += [builders.trip(f"{month}-09", seconds=0) for month in MONTHS]
    success = {"task_name": "test_models", "try_number": 1, "task_state": "success"}
    attempts = [
        success | {"attempt_id": n, "year_month": MONTHS[n]} for n in range(OPEN_FILES)
    ]
    redeliveries = make_redelivery_tables(MONTHS, [3] * len(MONTHS))
    return builders.write_dataset(
        tmp_path, trip_records=trips, task_attempts=attempts, **redeliveries
    )


@pytest.fixture
def most_months(spark, mixed_dir, monkeypatch):
    """Return a function that runs a query with a low open-file limit.

    It returns the maximum number of month partitions that one task wrote to any given table.
    """
    partition_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        existing_files = set(Path(path).glob("*/part-*"))
        partitions_by_task = defaultdict(set)
        original_write(writer, path)
        for file in set(Path(path).glob("*/part-*")) - existing_files:
            partitions_by_task[file.name.split("-")[1]].add(file.parent)
        partition_counts[Path(path).name].extend(map(len, partitions_by_task.values()))

    def run(query: str, *tables: str) -> int:
        # Stop AQE from coalescing the tiny test months; real months are too large to coalesce.
        settings = {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
        with session.overridden(spark, settings):
            QUERIES[query](spark, mixed_dir)
        return max(max(partition_counts[table]) for table in tables)

    monkeypatch.setattr(session, "MAX_OPEN_FILES", OPEN_FILES)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return run


def test_mart_export_stays_below_open_file_limit(most_months):
    assert most_months("export_trip_mart", "trip_mart") < OPEN_FILES


def test_fact_write_stays_below_open_file_limit(most_months):
    assert most_months("fact_trips", "fact_trips") < OPEN_FILES


def test_quarantine_write_stays_below_open_file_limit(most_months):
    assert most_months("quarantine_rejected_trips", "quarantine") < OPEN_FILES


def test_incremental_fact_refresh_stays_below_open_file_limit(most_months):
    assert most_months("incremental_fact_refresh", "fact_trips") < OPEN_FILES


def count_tasks_for_small_files(job, inbox_dir: Path, split_size: str) -> int:
    """Count a stream's write tasks for eight input files with a 16 MB open cost, on one core."""
    spark = job.spark
    trips = builders.bronze(spark, builders.make_month_of_trips("2023-01", 8))
    trips.write.option("maxRecordsPerFile", 1).parquet(str(inbox_dir))
    settings = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session.overridden(spark, settings | {MAX_PARTITION_BYTES_KEY: split_size}):
        job.catch_up(inbox.read_inbox_stream(spark, str(inbox_dir)))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == split_size
    assert job.result().count() == 8
    return len(job.result().inputFiles())


@pytest.mark.parametrize(("split", "tasks"), [("1g", 4), ("16m", 8)])
def test_stream_writes_bronze_in_bounded_tasks(spark, tmp_path, split, tasks):
    job = ingest.BronzeIngest(spark, str(tmp_path / "job"))
    assert count_tasks_for_small_files(job, tmp_path / "inbox", split) == tasks


@pytest.mark.parametrize(("split", "tasks"), [("1g", 4), ("16m", 8)])
def test_stream_writes_silver_in_bounded_tasks(
    spark, mixed_dir, tmp_path, split, tasks
):
    job = ingest.SilverFeed(
        spark, str(tmp_path / "job"), read_locations(spark, mixed_dir)
    )
    assert count_tasks_for_small_files(job, tmp_path / "inbox", split) == tasks


def test_bronze_load_stays_below_open_file_limit(most_months):
    assert most_months("load_bronze_trips", "trips") < OPEN_FILES


def test_backfill_stays_below_open_file_limit(most_months):
    assert most_months("backfill_months", "trips") < OPEN_FILES


@pytest.mark.parametrize(
    "query",
    ["reload_bronze_months", "latest_bronze_snapshot", "gated_redelivery_publish"],
)
def test_redelivery_load_stays_below_open_file_limit(most_months, query):
    assert most_months(query, "trips") < OPEN_FILES


def test_monthly_run_stays_below_open_file_limit(most_months):
    assert most_months("monthly_run", "trips", "fact_trips") < OPEN_FILES


def test_star_schema_build_stays_below_open_file_limit(most_months):
    assert most_months("build_star_schema", "trips", "fact_trips") < OPEN_FILES
