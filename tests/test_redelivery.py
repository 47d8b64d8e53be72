"""Tests for applying redelivered files to warehouse tables."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.layers import gold, marts, silver, time_dimension
from meterlake.plans import queries, redelivery
from meterlake.quality import integrity
from meterlake.sources.dataset import Dataset
from meterlake.sources.warehouse import Warehouse
from tests.builders import make_month_of_trips, trip, make_valid_trips, write_dataset
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def later(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    return redelivery.Redeliveries(dataset.deliveries(), dataset.redeliveries())


@pytest.fixture(scope="module")
def current_bronze(spark, awkward_dir, later):
    return later.applied_to(Dataset(spark, awkward_dir).trips())


def make_month_reader(trips):
    return lambda months: trips.where(trips.year_month.isin(months))


def test_incremental_bronze_reload_matches_snapshot(
    spark, awkward_dir, warehouse, current_bronze
):
    queries.reload_bronze_months(spark, awkward_dir, warehouse.root)
    assert_same_rows(warehouse.bronze_trips.read(), current_bronze)


def test_fact_refresh_matches_full_rebuild(
    spark, awkward_dir, warehouse, later, current_bronze
):
    queries.incremental_fact_refresh(spark, awkward_dir, warehouse.root)
    january_files = warehouse.fact_trips.read_months(["2023-01"]).inputFiles()
    rerun_counts = redelivery.refresh_facts(warehouse, later, [])
    assert rerun_counts.where("rows_before <> rows_after").isEmpty()
    assert warehouse.fact_trips.read_months(["2023-01"]).inputFiles() == january_files
    rebuilt = gold.fact_rows(silver.valid_trips(current_bronze))
    assert_same_rows(warehouse.fact_trips.read(), rebuilt)


def test_time_dim_merge_matches_full_rebuild(
    spark, awkward_dir, warehouse, later, current_bronze
):
    queries.merge_dim_datetime(spark, awkward_dir, warehouse.root)
    rebuilt = Warehouse(spark)
    trips = silver.valid_trips(current_bronze)
    time_dimension.rebuild(rebuilt, trips)
    assert_same_rows(warehouse.dim_datetime.read(), rebuilt.dim_datetime.read())
    new_trips = silver.valid_trips(later.latest_rows())
    assert time_dimension.merge(
        warehouse, later.months, new_trips, make_month_reader(trips)
    ).isEmpty()


def test_time_dim_merge_is_append_only_for_new_month(spark, warehouse):
    time_dimension.rebuild(
        warehouse,
        make_valid_trips(spark, [trip("2023-01-31 23:55"), trip("2023-03-01")]),
    )
    files_before = set(warehouse.dim_datetime.read().inputFiles())
    february = make_valid_trips(
        spark, [trip("2023-02-01 00:05"), trip("2023-02-28 23:55")]
    )
    changes = time_dimension.merge(warehouse, ["2023-02"], february, pytest.fail)
    assert [row.change for row in changes.collect()] == ["inserted"] * 3
    assert files_before < set(warehouse.dim_datetime.read().inputFiles())


def test_rejected_deliveries_are_recorded_with_failed_checks(
    spark, awkward_dir, warehouse
):
    queries.gated_redelivery_publish(spark, awkward_dir, warehouse.root)
    failed_checks = (
        warehouse.refused_versions.read().toPandas().groupby("delivery_id").check_name
    )
    assert set(failed_checks.get_group(14)) == {"mean", "median"}
    assert len(failed_checks.get_group(12)) == 5
    assert not {13, 15, 16} & failed_checks.groups.keys()
    assert warehouse.bronze_trips.rows_by_month()["2023-03"] == 4


@pytest.mark.parametrize(
    ("job", "table", "is_change"),
    [
        (queries.incremental_fact_refresh, "fact_trips", "rows_before <> rows_after"),
        (queries.merge_dim_datetime, "dim_datetime", "true"),
        (queries.merge_daily_zone_summary, "daily_zones", "change <> 'unchanged'"),
    ],
)
def test_incremental_jobs_are_idempotent(
    spark, awkward_dir, warehouse, job, table, is_change
):
    def get_unaffected_files() -> set[str]:
        return set(
            getattr(warehouse, table).read_months(["2022-12", "2023-11"]).inputFiles()
        )

    assert not job(spark, awkward_dir, warehouse.root).where(is_change).isEmpty()
    files_before = get_unaffected_files()
    assert job(spark, awkward_dir, warehouse.root).where(is_change).isEmpty()
    assert get_unaffected_files() == files_before


def test_time_dim_merge_keeps_timestamps_referenced_by_later_month(spark, warehouse):
    cross_month_trips = [trip("2023-01-31 23:55"), trip("2023-01-31 23:56")]
    trips = make_valid_trips(spark, [*cross_month_trips, trip("2023-02-01 00:05")])
    time_dimension.rebuild(warehouse, trips)
    changes = time_dimension.merge(
        warehouse, ["2023-01"], make_valid_trips(spark, []), make_month_reader(trips)
    )
    deleted = [f"{row.full_datetime:%H:%M}" for row in changes.collect()]
    assert sorted(deleted) == ["00:06", "23:55", "23:56"]


def test_fact_refresh_keeps_existing_dimensions_in_sync(
    spark, awkward_dir, warehouse, current_bronze
):
    rebuilt = Warehouse(spark)
    gold.rebuild(rebuilt, current_bronze)
    gold.rebuild(warehouse, Dataset(spark, awkward_dir).trips())
    queries.incremental_fact_refresh(spark, awkward_dir, warehouse.root)
    for name, table in warehouse.star_schema().items():
        assert_same_rows(table.read(), rebuilt.star_schema()[name].read())


def test_redeliveries_apply_exactly_once_after_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    redeliveries = {
        (1, "2023-01"): make_month_of_trips("2023-01", 6, vendorid=2),
        (2, "2023-01"): make_month_of_trips("2023-01", 9, fare_amount=900.0),
        (3, "2023-03"): [],
    }
    data_dir = write_dataset(
        tmp_path / "data",
        trip_records=make_month_of_trips("2023-01")
        + make_month_of_trips("2023-02") * 2,
        trip_redeliveries=[
            row | {"delivery_id": key[0]}
            for key in redeliveries
            for row in redeliveries[key]
        ],
        deliveries=[
            (n, month, "file", datetime(2024, 1, n)) for n, month in redeliveries
        ],
    )
    drifted = pq.read_table(f"{data_dir}/trip_redeliveries.parquet")
    drifted = drifted.append_column("new_fee", pa.repeat(1.0, len(drifted)))
    pq.write_table(drifted, f"{data_dir}/trip_redeliveries.parquet")

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(time_dimension, "_apply", fail)
        queries.apply_later_files(spark, data_dir, warehouse.root)
    february_files = warehouse.fact_trips.read_months(["2023-02"]).inputFiles()
    expected = [
        ("2023-01", 1, 6, 6, 93.0, 6, 12),
        ("2023-02", None, 8, 8, 124.0, 4, 8),
        ("2023-03", None, 0, 0, 0.0, 0, 0),
    ]
    assert (
        sorted(queries.apply_later_files(spark, data_dir, warehouse.root).collect())
        == expected
    )
    paths_before = set(Path(warehouse.root).rglob("*"))
    assert (
        sorted(queries.apply_later_files(spark, data_dir, warehouse.root).collect())
        == expected
    )
    assert set(Path(warehouse.root).rglob("*")) == paths_before

    assert warehouse.fact_trips.read_months(["2023-02"]).inputFiles() == february_files
    assert {row.dropped_columns for row in warehouse.load_audit.read().collect()} == {
        "new_fee"
    }
    assert {row.delivery_id for row in warehouse.refused_versions.read().collect()} == {
        2,
        3,
    }
    trips = gold.read_published_trips(warehouse)
    results = warehouse.test_results.read().toArrow()
    assert_same_rows(
        warehouse.daily_zones.read(), marts.build_daily_zone_summary(trips)
    )
    assert set(results["status"].to_pylist()) == {"pass", "warn"}
    assert_same_rows(results, integrity.check_warehouse(warehouse).results)
