"""Tests for sketch and sample estimates against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from meterlake.layers.from_dataset import read_trips
from meterlake.reports import estimates, queries
from tests.comparing import query_pandas, assert_same_rows


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    raw = query_pandas(
        data_dir, "SELECT year_month, fare_amount, trip_distance FROM trip_records"
    )
    groups = {**dict(list(raw.groupby("year_month"))), "all": raw}
    values = {
        (month, column): rows[column].dropna().to_numpy()
        for month, rows in groups.items()
        for column in ("fare_amount", "trip_distance")
        if rows[column].notna().any()
    }
    result = queries.approx_monthly_quantiles(spark, data_dir).toPandas()
    assert len(result) == 7 * len(values)
    for key, rows in result.sort_values("percent_level").groupby(
        ["year_month", "column_name"]
    ):
        exact = values[key]
        assert tuple(rows.percent_level) == (1, 5, 25, 50, 75, 95, 99)
        assert rows.estimate.is_monotonic_increasing
        for row in rows.itertuples():
            rank = len(exact) * row.percent_level / 100
            tolerance = 0.001 * len(exact) + 1
            assert row.value_count == len(exact)
            assert (exact < row.estimate).sum() <= rank + tolerance
            assert (exact <= row.estimate).sum() >= rank - tolerance


def test_quantiles_are_accurate_when_all_values_are_distinct(spark):
    count = 2_000_000
    raw = spark.range(count, numPartitions=16).selectExpr(
        "if(id % 3 = 0, '2023-01', '2023-02') year_month",
        "double(id) fare_amount",
        "double(id * 7 % 2000000) trip_distance",
    )
    for row in estimates.monthly_quantiles(raw).collect():
        assert row.estimate == pytest.approx(
            count * row.percent_level / 100, abs=0.001 * count
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_pandas(
        data_dir,
        """
        SELECT year_month, unnest(['timestamps', 'timestamps', 'routes', 'trip_keys']) AS key_name,
            unnest([pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR,
                (pulocationid, dolocationid)::VARCHAR,
                (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)::VARCHAR
            ]) AS key
        FROM valid_trips
        """,
    )
    result = queries.approx_distinct_keys(spark, data_dir).collect()
    assert len(result) == 3 * exact.year_month.nunique()
    for row in result:
        keys = exact[exact.key_name == row.key_name]
        month_count = keys.key[keys.year_month == row.year_month].nunique()
        running_count = keys.key[keys.year_month <= row.year_month].nunique()
        assert row.month_estimate == pytest.approx(month_count, rel=0.05, abs=2)
        assert row.running_estimate == pytest.approx(running_count, rel=0.05, abs=2)


def assert_heavy_hitters_within_bounds(result, exact: Counter) -> None:
    total = exact.total()
    reported = {
        (row.pickup_location_id, row.dropoff_location_id): row
        for row in result.collect()
    }
    assert {
        route for route, count in exact.items() if count >= 0.002 * total
    } <= reported.keys()
    for route, row in reported.items():
        assert exact[route] >= 0.0015 * total
        assert abs(row.estimated_trips - exact[route]) <= 0.0005 * total
        assert row.total_trips == total


def test_finds_all_heavy_hitter_routes(spark, data_dir):
    routes = query_pandas(
        data_dir, "SELECT pulocationid, dolocationid FROM valid_trips"
    ).dropna()
    exact = Counter(map(tuple, routes.to_numpy()))
    assert_heavy_hitters_within_bounds(
        queries.approx_heavy_routes(spark, data_dir), exact
    )


def test_finds_heavy_hitters_when_routes_exceed_sketch_capacity(spark):
    trips = spark.range(400_000, numPartitions=3).selectExpr(
        "'2023-01' year_month",
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 700 = 1 THEN -2 ELSE id END pickup_location_id",
        "5L dropoff_location_id",
    )
    exact = Counter((zone, 5) for zone in trips.toPandas().pickup_location_id)
    assert_heavy_hitters_within_bounds(estimates.find_heavy_hitter_routes(trips), exact)


def test_sample_has_exact_size_and_weight_per_stratum(spark, data_dir):
    sample = queries.stratified_trip_sample(spark, data_dir)
    columns = sample.columns[:-1]
    population = Counter(
        map(tuple, read_trips(spark, data_dir).select(*columns).collect())
    )
    sampled = sample.collect()
    assert Counter(row[:-1] for row in sampled) <= population
    sizes = Counter(row[:2] for row in population.elements())
    assert Counter(row[:2] for row in sampled) == {
        s: math.ceil(n / 100) for s, n in sizes.items()
    }
    for row in sampled:
        assert row.weight == sizes[row[:2]] / math.ceil(sizes[row[:2]] / 100)


def test_sample_is_representative_and_ignores_row_order(spark, sample_dir):
    trips = read_trips(spark, sample_dir)
    sample = estimates.draw_stratified_sample(trips)
    assert_same_rows(
        sample, estimates.draw_stratified_sample(trips.repartition(5, "fare_amount"))
    )
    sampled = sample.toPandas()
    population = trips.toPandas()
    for predicate in (
        lambda t: t.pickup_datetime.dt.day <= 15,
        lambda t: t.fare_amount > 15,
    ):
        share = np.average(predicate(sampled), weights=sampled.weight)
        assert share == pytest.approx(
            predicate(population).mean(), abs=25 / len(population) ** 0.5
        )
