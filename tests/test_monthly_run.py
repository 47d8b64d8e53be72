"""Tests for the monthly pipeline and its recovery, using a warehouse that persists across runs."""

from pathlib import Path

import pytest

from meterlake.layers import bronze, gold
from meterlake.plans import monthly, queries, recovery
from meterlake.plans.task_log import TASKS
from meterlake.quality import gate, integrity
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import MonthlyTable, Table
from meterlake.sources.warehouse import Warehouse
from tests import builders
from tests.builders import write_landing_files, make_month_of_trips, trip
from tests.comparing import assert_same_rows


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def stop(*_):
    raise SimulatedCrash


def get_run_statuses(warehouse: Warehouse) -> dict[str, tuple]:
    return {
        row.year_month: row[1:] for row in monthly.get_run_status(warehouse).collect()
    }


def test_status_is_tracked_per_month_and_rerun_is_idempotent(
    spark, tmp_path, warehouse
):
    files = {
        "2023-01": make_month_of_trips("2023-01") * 2,
        "2023-02": make_month_of_trips("2023-02", fare_amount=80.0, vendorid=None),
        "2023-04": make_month_of_trips("2023-04"),
        "2023-06": make_month_of_trips("2023-06", payment_type=9),
        "2023-07": make_month_of_trips("2023-07"),
    }
    landing = write_landing_files(spark, tmp_path / "landing", files)
    # A deliberately corrupt file.
    Path(landing.folder, "cab_trips_2023-05.parquet").write_text("not Parquet")
    months = [f"2023-0{number}" for number in range(1, 8)]
    for _ in range(2):
        failures = monthly.run_months(landing, warehouse, months)
        assert get_run_statuses(warehouse) == {
            "2023-01": ("success", 8, 8),
            "2023-02": ("gate_failed", 4, 0),
            "2023-03": ("input_missing", 0, 0),
            "2023-04": ("success", 4, 4),
            "2023-05": ("load_failed", 0, 0),
            "2023-06": ("tests_failed", 4, 4),
            "2023-07": ("tests_failed", 4, 4),
        }
        assert warehouse.dim_datetime.read().count() == 32
    assert failures["2023-02"].reason == "failed checks: mean, median"
    assert (
        failures["2023-07"].reason
        == "failed tests: relationships(fact_trips.payment_type)"
    )

    # June is already published, so its integrity violation also fails a rerun of an earlier month.
    assert (
        monthly.run_months(landing, warehouse, ["2023-01"])["2023-01"].task
        == "test_models"
    )


def test_incremental_publish_matches_full_rebuild(spark, tmp_path, warehouse):
    ends_in_february = trip("2023-01-31 23:50", 600 + 8 * 3600, vendorid=3)
    ends_in_december = trip("2023-01-05", 340 * 86_400)
    batches = [
        {
            "2023-01": [
                *make_month_of_trips("2023-01"),
                ends_in_february,
                ends_in_december,
            ]
        },
        {"2023-02": make_month_of_trips("2023-02", vendorid=2)},
        {"2023-02": make_month_of_trips("2023-02")[1:]},
        {"2023-02": make_month_of_trips("2023-02")},
        {"2023-01": make_month_of_trips("2023-01", 2)},
    ]
    rebuilt = Warehouse(spark)
    for files in batches:
        landing = write_landing_files(spark, tmp_path / "landing", files)
        assert monthly.run_months(landing, warehouse, files) == {}
        bronze.load_lookups(landing, rebuilt)
        gold.rebuild(rebuilt, warehouse.bronze_trips.read())
        for name, table in warehouse.star_schema().items():
            assert_same_rows(table.read(), rebuilt.star_schema()[name].read())
        assert_same_rows(
            warehouse.test_results.read(), integrity.check_warehouse(rebuilt).results
        )


def test_invalid_file_does_not_overwrite_published_month(spark, tmp_path, warehouse):
    for rows in (
        make_month_of_trips("2023-01"),
        make_month_of_trips("2023-01", 9, fare_amount=None),
    ):
        landing = write_landing_files(spark, tmp_path, {"2023-01": rows})
        report = monthly.run_single_month(landing, warehouse, "2023-01")
    assert report.halt.task == "validate_bronze"
    assert report.profile.row_count == 9
    assert report.top_zones.collect() == []
    assert get_run_statuses(warehouse) == {"2023-01": ("gate_failed", 9, 4)}


def test_interrupted_run_resumes_without_repeating_tasks(
    spark, tmp_path, warehouse, monkeypatch
):
    landing = write_landing_files(
        spark, tmp_path, {"2023-01": make_month_of_trips("2023-01")}
    )
    monthly.run_months(landing, warehouse, ["2023-01"])
    write_landing_files(spark, tmp_path, {"2023-01": make_month_of_trips("2023-01", 6)})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, "publish_months", stop)
        monthly.run_months(landing, warehouse, ["2023-01"])
    assert get_run_statuses(warehouse) == {"2023-01": ("unfinished", 6, 4)}

    monkeypatch.setattr(bronze, "load_months", stop)
    monkeypatch.setattr(gate, "validate_months", stop)
    report = recovery.resume(landing, warehouse).first()
    assert (report.action, report.open_task, report.halted_at) == (
        "resumed",
        "build_models",
        None,
    )
    assert get_run_statuses(warehouse) == {"2023-01": ("success", 6, 6)}
    assert recovery.resume(landing, warehouse).first().action == "complete"

    attempts = warehouse.task_attempts.read().collect()
    assert len({attempt.attempt_id for attempt in attempts}) == len(attempts)
    succeeded = [
        attempt.task_name for attempt in attempts if attempt.task_state == "success"
    ]
    assert sorted(succeeded) == sorted(TASKS * 2)


def test_resume_is_blocked_by_failed_task(spark, tmp_path, warehouse):
    landing = write_landing_files(
        spark,
        tmp_path,
        {"2023-01": make_month_of_trips("2023-01", trip_distance=200.0)},
    )
    monthly.run_months(landing, warehouse, ["2023-01"])
    report = recovery.resume(landing, warehouse).first()
    assert (report.action, report.halted_at) == ("blocked", "validate_bronze")
    assert not warehouse.fact_trips.exists()


def test_interrupted_backfill_loads_only_remaining_months(
    spark, tmp_path, warehouse, monkeypatch
):
    months = ["2023-01", "2023-03", "2023-04"]
    landing = write_landing_files(
        spark, tmp_path, {month: make_month_of_trips(month) for month in months}
    )
    original_load = bronze.load_months

    def crash_on_april(landing, warehouse, batch_months, job):
        return (
            stop()
            if "2023-04" in batch_months
            else original_load(landing, warehouse, batch_months, job)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(bronze, "load_months", crash_on_april)
        recovery.backfill(landing, warehouse, months)
    files = set(warehouse.bronze_trips.read().inputFiles())
    assert sorted(recovery.backfill(landing, warehouse, months).collect()) == [
        ("2023-01", "skipped", 0, 4),
        ("2023-02", "missing", 0, 0),
        ("2023-03", "skipped", 0, 4),
        ("2023-04", "loaded", 4, 4),
    ]
    assert files < set(warehouse.bronze_trips.read().inputFiles())


@pytest.mark.parametrize(
    ("too_long", "failed"), [(5, {}), (6, {"2023-01": ["between"]})]
)
def test_quality_gate_requires_95_percent_of_distances_in_range(
    spark, warehouse, too_long, failed
):
    distances = [0.0, 100.0, None, *[100.5] * too_long, *[2.0] * (98 - too_long)]
    bronze_df = builders.bronze(
        spark, [trip(trip_distance=distance) for distance in distances]
    )
    assert gate.validate_months(warehouse, bronze_df).failed_checks == failed


def test_revalidating_month_updates_history(spark, warehouse):
    bronze_df = builders.bronze(
        spark, make_month_of_trips("2023-01") + make_month_of_trips("2023-02")
    )
    report = gate.validate_months(
        warehouse, bronze_df, ["2023-01", "2023-02", "2023-03"]
    )
    assert {month: len(names) for month, names in report.failed_checks.items()} == {
        "2023-03": 5
    }
    doubled_fares_df = builders.bronze(
        spark, make_month_of_trips("2023-01", fare_amount=31.0)
    )
    assert not gate.validate_months(warehouse, doubled_fares_df, ["2023-01"]).passed
    history = gate.update_history(warehouse).select(
        "year_month", "fare_mean_ratio", "passed"
    )
    assert sorted(history.collect()) == [
        ("2023-01", None, False),
        ("2023-02", 0.5, True),
        ("2023-03", None, False),
    ]


@pytest.mark.parametrize("check", [integrity.check_warehouse, integrity.check_changes])
def test_integrity_checks_read_stored_tables(spark, tmp_path, warehouse, check):
    landing = write_landing_files(
        spark, tmp_path, {"2023-01": make_month_of_trips("2023-01")}
    )
    monthly.run_months(landing, warehouse, ["2023-01"])
    # Inject integrity violations into the stored dimension tables.
    pickups = materialize(
        warehouse.dim_datetime.read().filter("minute(full_datetime) = 0")
    )
    warehouse.dim_datetime.replace(pickups.union(pickups.filter("day = 1")))
    codes = [(1, "a"), (7, "b"), (7, "c"), (None, "d")]
    warehouse.dim_payment.replace(
        spark.createDataFrame(codes, warehouse.dim_payment.schema)
    )

    report = check(warehouse)
    errors = report.results.filter("status = 'error'").collect()
    assert (report.results.count(), report.passed) == (28, False)
    assert {
        (e.column_name, e.test_name, e.failures, e.first_month) for e in errors
    } == {
        ("datetime_key", "unique", 1, "2023-01"),
        ("dropoff_datetime_key", "relationships", 4, "2023-01"),
        ("payment_type", "not_null", 1, None),
        ("payment_type", "unique", 1, None),
        ("payment_type", "accepted_values", 1, None),
    }


def test_incremental_run_reports_earlier_violations_without_scanning_old_partitions(
    spark, tmp_path, warehouse, monkeypatch
):
    january = make_month_of_trips("2023-01") * 2
    january.append(trip("2023-01-31 23:55", vendorid=3, dolocationid=77))
    landing = write_landing_files(
        spark, tmp_path, {"2023-01": january, "2023-02": make_month_of_trips("2023-02")}
    )
    monthly.run_months(landing, warehouse, ["2023-01"])
    scanned_folders = set()
    original_scan = Table._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "_scan",
            lambda t, folders: scanned_folders.update(folders)
            or original_scan(t, folders),
        )
        monthly.run_months(landing, warehouse, ["2023-02"])
    for table in (warehouse.fact_trips, warehouse.silver_trips, warehouse.dim_datetime):
        table_folders = {
            folder for folder in scanned_folders if folder.startswith(table.path)
        }
        assert table_folders == set(table.folders(["2023-02"]).values())

    stored = warehouse.test_results.read().toArrow()
    assert sorted(stored["failures"].to_pylist())[-3:] == [0, 1, 4]
    assert_same_rows(stored, integrity.check_warehouse(warehouse).results)
    assert sorted(row.vendor_id for row in warehouse.dim_vendor.read().collect()) == [
        1,
        3,
    ]


def test_backfill_and_resume_publish_to_gold_despite_corrupt_file(
    spark, tmp_path, warehouse, monkeypatch
):
    months = ["2023-01", "2023-02", "2023-03"]
    landing = write_landing_files(
        spark, tmp_path, {month: make_month_of_trips(month) for month in months}
    )
    # Corrupt the Parquet pages but leave the footer intact.
    corrupt_file = Path(landing.folder, "cab_trips_2023-02.parquet")
    corrupt_file.write_bytes(b"PAR1" + bytes(300) + corrupt_file.read_bytes()[304:])
    report = sorted(recovery.backfill(landing, warehouse, months).collect())
    assert [row.action for row in report] == ["loaded", "unreadable", "loaded"]

    monkeypatch.setattr(bronze, "load_months", stop)
    assert recovery.resume(landing, warehouse, ["2023-03"]).count() == 1
    assert warehouse.fact_trips.months() == ["2023-03"]
    recovery.resume(landing, warehouse)
    assert get_run_statuses(warehouse) == {
        "2023-01": ("success", 4, 4),
        "2023-02": ("load_failed", 0, 0),
        "2023-03": ("success", 4, 4),
    }
    with pytest.raises(ValueError, match="no run to resume"):
        recovery.resume(landing, warehouse, ["2023-09"])


def test_missing_lookups_fall_back_to_stored_or_default_values(
    spark, tmp_path, warehouse
):
    landing = write_landing_files(
        spark, tmp_path, {"2023-01": make_month_of_trips("2023-01")}
    )
    bronze.load_lookup(landing, warehouse, "vendor_lookup")
    landing.lookup_names.update(vendor_lookup="absent.csv", payment_lookup="absent.csv")
    assert monthly.run_months(landing, warehouse, ["2023-01"]) == {}
    assert warehouse.dim_vendor.read().collect() == [(1, "Acme")]
    assert (
        dict(warehouse.dim_payment.read().collect())
        == bronze.DEFAULT_LOOKUPS["payment_lookup"]
    )


def test_run_level_error_is_raised_once_without_marking_months_failed(
    spark, tmp_path, warehouse, monkeypatch
):
    months, write_calls = ["2023-01", "2023-02"], []
    landing = write_landing_files(
        spark, tmp_path, {month: make_month_of_trips(month) for month in months}
    )

    def fail_write(*args):
        write_calls.append(args)
        raise OSError("made-up storage failure")

    monkeypatch.setattr(MonthlyTable, "replace_months", fail_write)
    with pytest.raises(OSError, match="made-up"):
        monthly.run_months(landing, warehouse, months)
    landing.lookup_names["zone_lookup"] = "absent.csv"
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        monthly.run_months(landing, warehouse, months)
    assert len(write_calls) == 1
    assert set(get_run_statuses(warehouse).values()) == {("unfinished", 0, 0)}


def test_interrupted_catch_up_resumes_selected_or_all_months(
    spark, tmp_path, warehouse, monkeypatch
):
    trips = [
        row
        for month in ("2023-01", "2023-02", "2023-04")
        for row in make_month_of_trips(month)
    ]
    attempts = [(1, "2023-01", "test_models", 1, "success")]
    attempts.append((2, "2023-02", "load_bronze", 1, "failed"))
    data_dir = builders.write_dataset(
        tmp_path / "data", trip_records=trips, task_attempts=attempts
    )

    def catch_up(months=None) -> list[tuple]:
        report = queries.catch_up_to_gold(spark, data_dir, warehouse.root, months)
        return [(row.status, row.fact_rows) for row in sorted(report.collect())]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, "publish_months", stop)
        catch_up()
    january_files = warehouse.fact_trips.read().inputFiles()
    monkeypatch.setattr(bronze, "load_months", stop)
    monkeypatch.setattr(gate, "validate_months", stop)
    skipped = ("skipped", 4)
    missing = ("missing", 0)
    success = ("success", 4)
    assert catch_up(["2023-04"]) == [skipped, ("unfinished", 0), missing, success]
    assert catch_up() == [skipped, success, missing, success]
    assert warehouse.fact_trips.read_months(["2023-01"]).inputFiles() == january_files
