"""Tests that task sizes and shuffle and write volumes stay small as tables grow."""

import re
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from meterlake import schemas, session
from meterlake.catalog import all_queries
from meterlake.functions import keys
from meterlake.layers import gold, time_dimension
from meterlake.layers.from_dataset import read_locations, read_trips
from meterlake.network import chains
from meterlake.operators import timeline
from meterlake.quality import gate, integrity
from meterlake.streaming import inbox, ingest
from tests import builders
from tests.comparing import assert_same_rows

QUERIES = all_queries()
PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"
TINY_TASK_BYTES = 2**14


@pytest.fixture
def most_tasks(spark, monkeypatch, request):
    """Run a job with a tiny task size limit; return its result and the max tasks in any stage."""

    def run(job):
        context = spark.sparkContext
        job_group = request.node.nodeid
        monkeypatch.setattr(session, "MAX_TASK_BYTES", TINY_TASK_BYTES)
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = job()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return result, max(stage.numTasks for stage in stages if stage)

    return run


def estimate_tiny_task_count(data_dir: str) -> int:
    return Path(data_dir, "trip_records.parquet").stat().st_size // TINY_TASK_BYTES


def test_redelivery_diff_uses_bounded_tasks(spark, sample_dir, most_tasks):
    def collect_diff():
        return sorted(QUERIES["redelivery_diff"](spark, sample_dir).collect())

    expected = collect_diff()
    actual, max_tasks = most_tasks(collect_diff)
    assert actual == expected
    assert max_tasks >= estimate_tiny_task_count(sample_dir)


def test_bounded_tasks_scales_partitions_and_keeps_smaller_split_size(spark):
    with session.overridden(spark, {SPLIT: "2MB", PARTITIONS: "7"}):
        for row_count, expected_partitions in [
            (0, "7"),
            (50 * session.MAX_TASK_ROWS + 1, "51"),
        ]:
            with session.bounded_tasks(spark, row_count):
                assert spark.conf.get(PARTITIONS) == expected_partitions
                assert spark.conf.get(SPLIT) == str(2 * 2**20)
        assert (spark.conf.get(SPLIT), spark.conf.get(PARTITIONS)) == ("2MB", "7")


def test_overlapping_conf_overrides_can_exit_in_any_order(spark):
    original_partitions = spark.conf.get(PARTITIONS)
    first, second = (
        session.overridden(spark, {PARTITIONS: value}) for value in ("11", "12")
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(PARTITIONS) == "12"
    assert spark.conf.get(PARTITIONS) == original_partitions


@pytest.fixture
def is_sorted(spark, monkeypatch) -> list[bool]:
    """Record whether each partitioned batch write required a sort."""
    sort_flags = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_write(writer, path)
        if any(Path(path).glob("*=*")):
            sort_flags.append(max_writers == 0)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return sort_flags


def block_until_write_starts(df: DataFrame, output_dir: str) -> DataFrame:
    """Pass all rows through, then block until a Parquet file appears in `output_dir`.

    A sort before the write would buffer the rows and cause a timeout.
    """

    def yield_then_wait(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not any(Path(output_dir).rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the writer holds its rows back")
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(yield_then_wait, df.schema)


def test_partitioned_write_starts_before_input_ends(spark, sample_dir, warehouse):
    trips = read_trips(spark, sample_dir)
    table = warehouse.silver_trips
    table.replace(block_until_write_starts(trips, table.path))
    assert table.read().count() == trips.count()


def test_write_handles_more_partitions_than_max_open_files(spark, warehouse):
    months = [f"{1950 + offset}-01" for offset in range(session.MAX_OPEN_FILES + 5)]
    df = builders.bronze(spark, [builders.trip(f"{month}-01") for month in months] * 3)
    warehouse.bronze_trips.replace(df)
    assert warehouse.bronze_trips.rows_by_month() == dict.fromkeys(months, 3)
    assert len(warehouse.bronze_trips.read().inputFiles()) == len(months)


def test_mart_export_avoids_sort(spark, small_dir, is_sorted):
    QUERIES["export_trip_mart"](spark, small_dir)
    assert is_sorted == [False]


def test_fact_write_avoids_sort(spark, small_dir, is_sorted):
    QUERIES["fact_trips"](spark, small_dir)
    assert is_sorted == [False]


def test_fact_refresh_avoids_sort(spark, small_dir, is_sorted):
    QUERIES["incremental_fact_refresh"](spark, small_dir)
    assert is_sorted == [False, False]


def make_blocking_source(spark, data_dir: str, output_dir: Path) -> DataFrame:
    reader = spark.readStream.schema(schemas.BRONZE_TRIPS)
    stream_df = reader.option("pathGlobFilter", "trip_records.parquet").parquet(
        data_dir
    )
    return block_until_write_starts(stream_df, str(output_dir))


def test_bronze_stream_write_starts_before_input_ends(spark, sample_dir, tmp_path):
    job = ingest.BronzeIngest(spark, str(tmp_path))
    job.catch_up(make_blocking_source(spark, sample_dir, tmp_path))
    assert (
        job.result().count()
        == pq.read_metadata(f"{sample_dir}/trip_records.parquet").num_rows
    )


def test_replay_staging_avoids_sort(spark, tmp_path, is_sorted):
    history = builders.bronze(spark, builders.make_month_of_trips("2023-01"))
    inbox.replay(
        history, str(tmp_path / "inbox"), ingest.BronzeIngest(spark, str(tmp_path))
    )
    assert is_sorted == [False]


def test_silver_stream_write_starts_before_input_ends(spark, sample_dir, tmp_path):
    job = ingest.SilverFeed(spark, str(tmp_path), read_locations(spark, sample_dir))
    job.catch_up(make_blocking_source(spark, sample_dir, tmp_path / "clean"))
    assert job.result().count() == read_trips(spark, sample_dir).count()


def test_trip_key_compresses_to_under_20_bytes_per_row(spark, sample_dir, warehouse):
    warehouse.fact_trips.replace(gold.fact_rows(read_trips(spark, sample_dir)))
    fact_files = Path(warehouse.fact_trips.path).rglob("*.parquet")
    chunks = [pq.read_metadata(file).row_group(0).column(0) for file in fact_files]
    assert {chunk.path_in_schema for chunk in chunks} == {"trip_key"}
    assert sum(c.total_compressed_size for c in chunks) < 20 * sum(
        c.num_values for c in chunks
    )


def test_pack_key_halves_size_without_collisions(spark):
    # A synthetic key and deliberately malformed variants of it.
    key = "0a" + "6b" * 15
    variants = [
        key,
        key.upper(),
        key[1:],
        f"{key} ",
        bytes.fromhex(key).decode(),
        "z" * 32,
        "",
        None,
    ]
    df = spark.range(1).select(F.explode(F.lit(variants)).alias("key"))
    packed = [row[0] for row in df.select(F.hex(keys.pack_key("key"))).collect()]
    assert (packed[0], packed[-1]) == (key.upper(), None)
    assert len(set(packed)) == len(variants)


@pytest.fixture
def two_months_dir(tmp_path) -> str:
    trips = builders.make_month_of_trips("2023-01") + builders.make_month_of_trips(
        "2023-02"
    )
    return builders.write_dataset(tmp_path / "dataset", trip_records=trips)


def test_backfill_writes_avoid_sort(spark, two_months_dir, is_sorted):
    QUERIES["backfill_months"](spark, two_months_dir)
    assert set(is_sorted) == {False}


def test_landing_and_bronze_load_avoid_sort(spark, two_months_dir, is_sorted):
    QUERIES["load_bronze_trips"](spark, two_months_dir)
    assert is_sorted == [False, False, False]


def test_bronze_reload_avoids_sort(spark, small_dir, is_sorted):
    QUERIES["reload_bronze_months"](spark, small_dir)
    assert set(is_sorted) == {False}


def test_monthly_run_writes_avoid_sort(spark, two_months_dir, is_sorted):
    QUERIES["monthly_run"](spark, two_months_dir)
    assert set(is_sorted) == {False}


def test_time_dim_merge_uses_bounded_tasks(spark, sample_dir, warehouse, most_tasks):
    trips = read_trips(spark, sample_dir)
    months = [f"2023-{n:02d}" for n in range(1, 13)]
    read_months = warehouse.silver_trips.read_months
    changes, max_tasks = most_tasks(
        lambda: time_dimension.merge(warehouse, months, trips, read_months)
    )
    assert changes.count() == time_dimension.get_distinct_timestamps(trips).count()
    assert max_tasks >= estimate_tiny_task_count(sample_dir)


def test_chain_lengths_materializes_each_trip_once(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = chains.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(chains, "materialize", spy_materialize)
    trips = [
        builders.trip(datetime(2023, 1, 1) + timedelta(hours=hour))
        for hour in range(50)
    ]
    assert chains.chain_lengths(builders.make_valid_trips(spark, trips)).collect() == [
        (1, 1, 50, 10.0)
    ]
    assert sum(df.count() for df in materialized_dfs) == len(trips)


def make_consecutive_trips(
    start: datetime, count: int, first_zone: int = 0
) -> list[dict]:
    return [
        builders.trip(
            start + timedelta(minutes=12 * n), pulocationid=zone, dolocationid=zone + 1
        )
        for n, zone in enumerate(range(first_zone, first_zone + count))
    ]


def test_same_day_links_are_not_rewritten_each_iteration(spark, monkeypatch):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        original_write(writer, path)
        written_row_counts.extend(
            pq.read_metadata(file).num_rows for file in Path(path).glob("*.parquet")
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    trips = make_consecutive_trips(datetime(2023, 1, 1), 100)
    assert chains.chain_lengths(builders.make_valid_trips(spark, trips)).collect() == [
        (1, 100, 1, 1198.0)
    ]
    assert sum(written_row_counts) < 2.1 * len(trips)


def test_chains_are_merged_across_day_boundaries(spark):
    starts = [
        datetime(2023, 1, 1, 22) + timedelta(minutes=minute) for minute in range(180)
    ]
    trips = [
        trip
        for n, start in enumerate(starts)
        for trip in make_consecutive_trips(start, 4, 10 * n)
    ]
    assert chains.chain_lengths(builders.make_valid_trips(spark, trips)).collect() == [
        (1, 4, 180, 46.0)
    ]


def test_splitting_skewed_days_preserves_chain_lengths(spark, awkward_dir, monkeypatch):
    expected = chains.chain_lengths(read_trips(spark, awkward_dir))
    monkeypatch.setattr(timeline, "MAX_SLICE_ROWS", 8)
    assert_same_rows(chains.chain_lengths(read_trips(spark, awkward_dir)), expected)


def test_drop_inner_ties_keeps_first_and_last_row_of_skewed_timestamp(
    spark, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_SLICE_ROWS", 8)
    df = spark.range(100).select(
        (F.col("id") < 3).alias("key"), F.lit(0).alias("time"), "id"
    )
    result = timeline.drop_inner_ties(df, ["key"], "time", "id")
    assert sorted(row.id for row in result.collect()) == [0, 1, 2, 3, 99]


def test_time_dim_rebuild_uses_bounded_tasks(spark, sample_dir, warehouse, most_tasks):
    trips = read_trips(spark, sample_dir)
    _, max_tasks = most_tasks(lambda: time_dimension.rebuild(warehouse, trips))
    assert (
        warehouse.dim_datetime.read().count()
        == time_dimension.get_distinct_timestamps(trips).count()
    )
    assert max_tasks >= estimate_tiny_task_count(sample_dir)


def test_distinct_key_count_uses_bounded_tasks(
    spark, sample_dir, warehouse, most_tasks
):
    facts = gold.fact_rows(read_trips(spark, sample_dir))
    warehouse.fact_trips.replace(facts)
    counts, max_tasks = most_tasks(
        lambda: gold.count_gold_rows_and_keys(warehouse).collect()
    )
    assert (
        "fact_trips",
        facts.count(),
        facts.select("trip_key").distinct().count(),
    ) in counts
    assert max_tasks >= estimate_tiny_task_count(sample_dir)


@pytest.fixture
def shuffled_rows(spark, monkeypatch, capsys) -> list[float]:
    """Record the row count of each shuffle stage in the plan of every collected DataFrame."""
    df_class = type(spark.range(0))
    row_counts = []
    original_collect = df_class.collect

    def spy_collect(df):
        result = original_collect(df)
        df.explain("formatted")
        plan = capsys.readouterr().out
        row_counts.extend(
            map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan))
        )
        return result

    monkeypatch.setattr(df_class, "collect", spy_collect)
    return row_counts


def get_time_key_errors(warehouse) -> list[tuple]:
    errors = integrity.check_warehouse(warehouse).errors
    return sorted(
        error[1:] for error in errors if error.column_name in integrity.TIME_KEYS
    )


def test_integrity_check_avoids_large_shuffle_on_skewed_time_key(
    spark, warehouse, shuffled_rows
):
    repeated_trip = builders.trip("2023-01-31 23:50")
    trips = builders.make_valid_trips(
        spark, [repeated_trip] * 2000 + [builders.trip("2023-02-01")]
    )
    timestamps = time_dimension.get_distinct_timestamps(trips).filter(
        "minute(full_datetime) != 0"
    )
    warehouse.fact_trips.replace(gold.fact_rows(trips))
    warehouse.dim_datetime.replace(time_dimension.build_time_dim(timestamps))
    with session.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_time_key_errors(warehouse) == [
            ("dropoff_datetime_key", "relationships", "2023-01", 2000),
            ("pickup_datetime_key", "relationships", "2023-02", 1),
        ]
    assert max(shuffled_rows) < 100


def test_null_time_key_fails_even_if_dimension_has_null_key(spark, warehouse):
    trips = builders.make_valid_trips(spark, [builders.trip()])
    null_key = F.lit(None).cast("string")
    time_dim = time_dimension.build_time_dim(
        time_dimension.get_distinct_timestamps(trips)
    )
    warehouse.fact_trips.replace(
        gold.fact_rows(trips).withColumn("pickup_datetime_key", null_key)
    )
    warehouse.dim_datetime.replace(
        time_dim.union(time_dim.withColumn("datetime_key", null_key))
    )
    assert get_time_key_errors(warehouse) == [
        ("pickup_datetime_key", "not_null", "2023-01", 1)
    ]


def test_gate_uses_bounded_tasks_for_high_cardinality(
    spark, warehouse, most_tasks, monkeypatch
):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 100)
    raw_trips = builders.bronze(
        spark, [builders.trip(trip_distance=1 + n / 1024) for n in range(2049)]
    )
    with session.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report, max_tasks = most_tasks(
            lambda: gate.validate_months(warehouse, raw_trips)
        )
    assert report.passed
    assert (
        report.results.filter("check_name = 'quantile'").first().observed_value == 2.0
    )
    assert max_tasks >= raw_trips.count() / session.MAX_TASK_ROWS
