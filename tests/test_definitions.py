"""Tests for each query against its reference SQL on typical, edge-case and empty datasets."""

import pytest

from meterlake.catalog import all_queries
from meterlake.definitions import load_all_definitions
from meterlake.operators import joins, quantiles, reshape, timeline
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
DEFINITIONS = load_all_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    expected = run_sql(data_dir, DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_dataset(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in DEFINITIONS:
        assert_same_rows(result, run_sql(empty_dir, DEFINITIONS[name]))
    else:
        assert result.collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_trip_keys",
        "out_of_month_pickups",
        "refund_matching",
        "fare_outliers_by_route",
        "impute_missing_metadata",
        "distribution_drift",
        "gate_by_vendor",
        "stream_refund_alerts",
        "dropoff_to_next_pickup",
        "shareable_trips",
        "back_to_back_trip_chains",
    ],
)
def test_query_matches_sql_definition_above_size_thresholds(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    monkeypatch.setattr(timeline, "MAX_SLICE_ROWS", 5)
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_SORT", 0)
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 2)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, DEFINITIONS[name])
    )
