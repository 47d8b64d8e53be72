"""Tests for landing files, bronze loads and on-disk state after failures."""

import random
from dataclasses import astuple
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake import schemas
from meterlake.layers import bronze, marts, silver
from meterlake.layers.queries import build_star_schema, dim_location, export_trip_mart
from meterlake.sources import files, scratch
from meterlake.sources.drift import SchemaMismatchError
from tests import builders
from tests.builders import write_landing_files, make_month_of_trips, trip
from tests.comparing import assert_same_rows

JANUARY = make_month_of_trips("2023-01", 3)
FEBRUARY = make_month_of_trips("2023-02", 2)


@pytest.fixture
def landing(spark, tmp_path, warehouse):
    """Return a landing zone with January and February already loaded into bronze."""
    landing = write_landing_files(
        spark, tmp_path / "landing", {"2023-01": JANUARY, "2023-02": FEBRUARY}
    )
    bronze.load_months(landing, warehouse, ["2023-02", "2023-01"])
    return landing


def test_reload_overwrites_only_target_partition(spark, landing, warehouse):
    february_files = warehouse.bronze_trips.read_months(["2023-02"]).inputFiles()
    (load,) = bronze.load_months(landing, warehouse, ["2023-01"])
    assert astuple(load) == ("2023-01", 3, 3, 5, None, None)
    assert (
        warehouse.bronze_trips.read_months(["2023-02"]).inputFiles() == february_files
    )
    assert_same_rows(
        warehouse.bronze_trips.read(), builders.bronze(spark, JANUARY + FEBRUARY)
    )
    assert warehouse.load_audit.read().count() == 3


def test_empty_file_clears_partition(spark, landing, warehouse):
    write_landing_files(spark, Path(landing.folder), {"2023-01": []})
    (load,) = bronze.load_months(landing, warehouse, ["2023-01"])
    assert astuple(load) == ("2023-01", 3, 0, 2, None, None)
    assert warehouse.bronze_trips.rows_by_month() == {"2023-02": 2}


def test_missing_file_leaves_bronze_unchanged(landing, warehouse):
    files_before = sorted(warehouse.bronze_trips.read().inputFiles())
    with pytest.raises(FileNotFoundError, match="2023-03"):
        bronze.load_months(landing, warehouse, ["2023-01", "2023-03"])
    assert sorted(warehouse.bronze_trips.read().inputFiles()) == files_before


def test_failed_write_preserves_existing_rows(landing, warehouse):
    df = landing.read_month("2023-01")
    failing_expr = F.when(
        F.day("tpep_pickup_datetime") == 3, F.raise_error("made-up failure")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        warehouse.bronze_trips.replace(
            df.withColumn("extra", failing_expr.otherwise(0.0))
        )
    assert warehouse.bronze_trips.rows_by_month() == {"2023-01": 3, "2023-02": 2}


def test_schema_drift_is_resolved_by_column_name(spark, landing, warehouse):
    table = builders.arrow(JANUARY, schemas.RAW_TRIPS).drop_columns("airport_fee")
    columns = {name.upper(): table[name] for name in reversed(table.column_names)}
    columns["VENDORID"] = table["vendorid"].cast(pa.int32())
    columns["PASSENGER_COUNT"] = table["passenger_count"].cast(pa.int64())
    columns["TPEP_PICKUP_DATETIME"] = table["tpep_pickup_datetime"].cast(
        pa.timestamp("ms", "UTC")
    )
    columns["new_fee"] = table["extra"]
    pq.write_table(pa.table(columns), Path(landing.folder, "cab_trips_2023-01.parquet"))
    loads = bronze.load_months(landing, warehouse, ["2023-01", "2023-02"])
    assert [load.dropped_columns for load in loads] == ["new_fee", None]
    expected = [row | {"airport_fee": None} for row in JANUARY] + FEBRUARY
    assert_same_rows(warehouse.bronze_trips.read(), builders.bronze(spark, expected))


def test_rejects_file_missing_required_columns(landing):
    pq.write_table(
        pa.table({"vendorid": [1]}), Path(landing.folder, "cab_trips_2023-01.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="fare_amount"):
        landing.read_month("2023-01")


def test_lookup_load_preserves_exact_strings(landing, warehouse):
    counts = bronze.load_lookups(landing, warehouse)
    for name, rows in builders.LOOKUPS.items():
        assert counts[name] == len(rows)
        assert sorted(map(tuple, warehouse.lookups[name].read().collect())) == rows


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    # Generate random strings from characters that CSV parsers often mishandle.
    rng, tokens = random.Random(1), [*'",\\\n\r \t#\0é😀\ufeff', "null", "\\N", ""]
    strings = [
        None,
        *["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(500)],
    ]
    zones = [(zone_id, *rng.choices(strings, k=3)) for zone_id in range(1000)]
    loaded = dim_location(spark, builders.write_dataset(tmp_path, zone_lookup=zones))
    assert sorted(loaded.collect()) == zones


def test_lookup_load_accepts_crlf_and_mixed_case_headers(landing, warehouse):
    text = '"LocationID","Borough","Zone","service_zone"\r\n7,"East","Dock",N/A\r\n'
    Path(landing.folder, "zone_lookup.csv").write_bytes(text.encode())
    bronze.load_lookup(landing, warehouse, "zone_lookup")
    assert warehouse.lookups["zone_lookup"].read().collect() == [
        (7, "East", "Dock", "N/A")
    ]


# These files are deliberately malformed.
@pytest.mark.parametrize(
    "text", ["vendor_id,vendor_name\nx,Acme\n", "id,name\n1,Acme\n", None]
)
def test_malformed_or_missing_lookup_leaves_table_unchanged(landing, warehouse, text):
    bronze.load_lookup(landing, warehouse, "vendor_lookup")
    landing.lookup_names["vendor_lookup"] = "newer.csv"
    if text:
        Path(landing.folder, "newer.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError, FileNotFoundError)):
        bronze.load_lookup(landing, warehouse, "vendor_lookup")
    assert warehouse.lookups["vendor_lookup"].read().count() == 4


def test_quarantine_is_cleared_for_corrected_month(spark, warehouse):
    invalid_trips = [trip(fare_amount=0.0), trip("2023-02-01", fare_amount=0.0)]
    silver.quarantine(warehouse, builders.bronze(spark, invalid_trips))
    silver.quarantine(warehouse, builders.bronze(spark, JANUARY), ["2023-01"])
    assert warehouse.quarantine.rows_by_month() == {"2023-02": 1}


def test_rebuild_and_export_fully_overwrite_previous_output(
    spark, tmp_path, awkward_dir
):
    smaller_dir = builders.write_dataset(tmp_path / "smaller", trip_records=FEBRUARY)
    unrelated_file = tmp_path / "out" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not ours")
    for job in (build_star_schema, export_trip_mart):
        job(spark, awkward_dir, str(unrelated_file.parent))
        assert_same_rows(
            job(spark, smaller_dir, str(unrelated_file.parent)), job(spark, smaller_dir)
        )
    assert unrelated_file.exists()


def test_daily_summary_merge_is_idempotent(spark, warehouse):
    warehouse.daily_zones.replace(
        marts.build_daily_zone_summary(
            builders.make_valid_trips(spark, JANUARY + FEBRUARY)
        )
    )
    corrected = [JANUARY[0], JANUARY[1], JANUARY[1], trip(pulocationid=None)]
    trips = builders.make_valid_trips(spark, corrected)
    changes = (
        marts.merge_daily_zones(warehouse, ["2023-01"], trips).groupBy("change").count()
    )
    assert dict(changes.collect()) == {
        "unchanged": 3,
        "updated": 1,
        "deleted": 1,
        "inserted": 1,
    }
    rebuilt = marts.build_daily_zone_summary(
        builders.make_valid_trips(spark, corrected + FEBRUARY)
    )
    assert_same_rows(warehouse.daily_zones.read(), rebuilt)

    files_before = sorted(warehouse.daily_zones.read().inputFiles())
    rerun_changes = marts.merge_daily_zones(warehouse, ["2023-01"], trips)
    assert {row.change for row in rerun_changes.collect()} == {"unchanged"}
    assert sorted(warehouse.daily_zones.read().inputFiles()) == files_before


def test_materialize_writes_to_checkpoint_dir(spark):
    for file in scratch.materialize(spark.range(3)).inputFiles():
        assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(files.exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first = checkpointer.materialize(spark.range(3))
    second = checkpointer.materialize(first.union(first))
    assert not any(files.exists(spark, file) for file in first.inputFiles())
    assert second.count() == 6


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
