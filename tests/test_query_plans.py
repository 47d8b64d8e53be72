"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from meterlake.catalog import all_queries
from meterlake.layers import gold
from meterlake.layers.from_dataset import read_trips
from meterlake.reports import fleet
from tests.builders import bronze, make_month_of_trips

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["tip_by_hour"](spark, small_dir))
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema.*", plan)
    assert "GreaterThan(fare_amount,0.0)" in pushed_filters
    assert "EqualTo(payment_type,1)" in pushed_filters
    assert "total_amount" not in read_schema


def test_facts_are_built_without_a_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(gold.fact_rows(read_trips(spark, small_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "top_pickup_zones",
        "vendor_revenue",
        "revenue_cube",
        "zone_rank_changes",
        "borough_flow_matrix",
        "shareable_trips",
        "cleaning_rule_impact",
        "layer_reconciliation",
        "orphan_foreign_keys",
        "refund_matching",
        "approx_monthly_quantiles",
        "approx_distinct_keys",
        "approx_heavy_routes",
    ],
)
def test_trips_are_scanned_once(spark, small_dir, plan_of, monkeypatch, name):
    # Disable materialization so the plan shows the query's full lineage back to the scan.
    monkeypatch.setattr(fleet, "materialize", lambda df: df)
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert len(re.findall("Location: .*trip_records", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_read_months_scans_only_requested_partitions(spark, warehouse):
    bronze_df = bronze(
        spark, make_month_of_trips("2023-01") + make_month_of_trips("2023-02")
    )
    warehouse.bronze_trips.replace(bronze_df)
    (file,) = warehouse.bronze_trips.read_months(["2023-02", "2023-03"]).inputFiles()
    assert "year_month=2023-02" in file
