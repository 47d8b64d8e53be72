"""End-to-end CLI tests, from landing files to charts."""

import pytest

from meterlake.catalog import all_queries
from meterlake.cli import main
from meterlake.layers.from_dataset import build_warehouse
from meterlake.reports.dashboard import CHARTS
from meterlake.sources.dataset import Dataset
from tests.builders import bronze, write_landing_files, make_month_of_trips, trip
from tests.comparing import assert_same_rows


@pytest.fixture
def folders(spark, tmp_path, warehouse):
    """Land one valid and one invalid month, and return the landing and warehouse CLI options."""
    months = {
        "2023-01": [*make_month_of_trips("2023-01"), trip(seconds=0)],
        "2023-02": make_month_of_trips("2023-02", fare_amount=99.0, pulocationid=77),
    }
    landing = write_landing_files(spark, tmp_path / "landing", months)
    return ["--landing", landing.folder], ["--warehouse", warehouse.root]


def test_individual_step_commands(folders, tmp_path, capsys):
    landing, warehouse = folders
    for args, exit_code, expected_output in [
        (["test", *warehouse], 2, ""),
        (["load", *landing, *warehouse, "2023-09"], 2, ""),
        (["load", *landing, *warehouse, "January"], 2, ""),
        (["profile", *landing, "2023-01"], 0, "vendorid bigint"),
        (["load", *landing, *warehouse, "2023-01"], 0, ""),
        (["validate", *warehouse, "2023-01"], 0, "not_null"),
        (["quarantine", *warehouse, "2023-01"], 0, "duration"),
        (["rebuild", *warehouse], 0, "dim_datetime"),
        (["test", *warehouse], 0, "relationships"),
        (["chart", *warehouse, "vendor_revenue"], 0, "Acme"),
        (["sql", *warehouse, "SELECT sum(fare_amount) FROM stg_trips"], 0, "62.0"),
        (
            ["export", *warehouse, "--export-dir", str(tmp_path / "export")],
            0,
            "trip_mart",
        ),
        (["backfill", *landing, *warehouse, "2023-02", "2023-03"], 1, "missing"),
        (["validate", *warehouse, "2023-02"], 1, "false"),
        (["rebuild", *warehouse], 0, "fact_trips"),
        (["test", *warehouse], 1, "error"),
    ]:
        assert main(args) == exit_code, args
        assert expected_output in capsys.readouterr().out, args


def test_full_pipeline_commands(folders, empty_dir, capsys):
    landing, warehouse = folders
    for args, exit_code, expected_output in [
        (["tour", *landing, *warehouse, "2023-01"], 0, "Market"),
        (["resume", *landing, *warehouse], 0, "complete"),
        (["tour", *landing, *warehouse, "2023-03"], 1, "stopped at download"),
        (["run", *landing, *warehouse, "2023-02"], 1, "gate_failed"),
        (["resume", *landing, *warehouse], 1, "blocked"),
        (["resume", *landing, *warehouse, "2023-01"], 0, "complete"),
        (["catch-up", *landing, *warehouse, "2023-01", "2023-03"], 1, "missing"),
        (["compact", *warehouse, "--target-rows", "2"], 0, "true"),
        (["apply", *warehouse, "--data", empty_dir], 0, "62.0"),
        (["status", *warehouse], 0, "success"),
        (["sql", *warehouse, "SELECT max(fare_mean) FROM quality_history"], 0, "99.0"),
    ]:
        assert main(args) == exit_code, args
        assert expected_output in capsys.readouterr().out, args


def test_rows_failing_quality_gate_are_not_published(spark, tmp_path, warehouse):
    path_args = ["--landing", str(tmp_path / "landing"), "--warehouse", warehouse.root]
    invalid_rows = make_month_of_trips("2023-01", 9, fare_amount=900.0)
    for exit_code, rows in enumerate([make_month_of_trips("2023-01", 8), invalid_rows]):
        write_landing_files(spark, tmp_path / "landing", {"2023-01": rows})
        assert main(["run", *path_args, "2023-01"]) == exit_code
    assert main(["export", *path_args[2:], "--export-dir", str(tmp_path)]) == 0
    for name in ("stg_trips", "fact_trips"):
        assert (
            main(
                [
                    "--output",
                    str(tmp_path / name),
                    "sql",
                    *path_args[2:],
                    f"TABLE {name}",
                ]
            )
            == 0
        )
    for name in ("trip_mart", "stg_trips", "fact_trips"):
        rows = spark.read.parquet(str(tmp_path / name)).collect()
        assert [row.fare_amount for row in rows] == [15.5] * 8, name


def test_stream_ingests_bronze_for_validation(spark, folders, tmp_path):
    _, warehouse = folders
    bronze(spark, make_month_of_trips("2023-05")).write.parquet(str(tmp_path / "inbox"))
    assert (
        main(
            ["stream", *warehouse, "--inbox", str(tmp_path / "inbox"), "bronze_ingest"]
        )
        == 0
    )
    assert main(["validate", *warehouse, "2023-05"]) == 0


def test_query_writes_to_output_path(spark, small_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["--output", output, "query", "--data", small_dir, "monthly_trend"]) == 0
    )
    assert_same_rows(
        spark.read.parquet(output), all_queries()["monthly_trend"](spark, small_dir)
    )


def test_gold_charts_match_report_queries(spark, awkward_dir):
    warehouse = build_warehouse(Dataset(spark, awkward_dir), None)
    for name, chart in CHARTS.items():
        assert_same_rows(chart(warehouse), all_queries()[name](spark, awkward_dir))
