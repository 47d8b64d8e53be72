"""Tests for model accuracy on held-out trips and for target leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake.layers.from_dataset import read_trips
from meterlake.models import anomalies, forecast, queries, trip_models, zone_kinds
from meterlake.models.features import split_by_day
from tests.builders import make_month_of_trips, trip, make_valid_trips
from tests.comparing import query_pandas


@pytest.fixture(params=["small_dir", "sample_dir"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_training_metric(
    data_dir: str, metric_expr: str, condition: str = "true"
) -> float:
    query = f"SELECT {metric_expr} FROM valid_trips WHERE day(pickup_date) < 25 AND {condition}"
    return query_pandas(data_dir, query).iloc[0, 0]


def test_fare_model_halves_median_baseline_error(spark, realistic_dir):
    result = queries.fare_model(spark, realistic_dir).toPandas()
    baseline = (
        (
            result.fare_amount
            - query_training_metric(realistic_dir, "median(fare_amount)")
        )
        .abs()
        .mean()
    )
    assert (result.fare_amount - result.predicted_fare).abs().mean() <= 0.5 * baseline


def test_duration_model_beats_median_baseline(spark, realistic_dir):
    result = queries.duration_model(spark, realistic_dir).toPandas()
    median_minutes = query_training_metric(realistic_dir, "median(micros / 6e7)")
    error = (result.elapsed_minutes - result.predicted_minutes).abs().median()
    assert error <= 0.7 * (result.elapsed_minutes - median_minutes).abs().median()


def test_tip_model_beats_base_rate(spark, realistic_dir):
    result = queries.generous_tip_model(spark, realistic_dir).toPandas()
    metric_expr = "avg((4 * tip_amount >= fare_amount)::INT)"
    base_rate = query_training_metric(realistic_dir, metric_expr, "payment_type = 1")
    baseline = ((result.generous - base_rate) ** 2).mean()
    assert ((result.generous - result.probability) ** 2).mean() <= 0.96 * baseline


@pytest.mark.parametrize(
    ("query", "condition", "highest"),
    [
        (queries.fare_model, "true", 600),
        (queries.duration_model, "true", 1e6),
        (queries.generous_tip_model, "payment_type = 1 AND tip_amount IS NOT NULL", 1),
    ],
)
def test_every_held_out_trip_gets_a_prediction(
    spark, awkward_dir, query, condition, highest
):
    held_out = query_pandas(
        awkward_dir, f"FROM valid_trips WHERE day(pickup_date) >= 25 AND {condition}"
    )
    predictions = query(spark, awkward_dir).toPandas().iloc[:, -1]
    assert len(predictions) == len(held_out) > 0
    assert predictions.between(0, highest, inclusive="right").all()


@pytest.mark.parametrize(
    ("predict", "changed"),
    [
        (
            trip_models.held_out_fares,
            ["fare_amount", "total_amount", "tip_amount", "tolls_amount"],
        ),
        (
            trip_models.held_out_durations,
            ["dropoff_datetime", "fare_amount", "ratecode_id"],
        ),
        (trip_models.held_out_tips, ["tip_amount", "total_amount"]),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, small_dir, predict, changed
):
    trips = read_trips(spark, small_dir)
    is_held_out = F.day("pickup_datetime") >= 25
    offsets = {
        name: F.expr("INTERVAL 1 HOUR" if "time" in name else "3") for name in changed
    }
    perturbed = trips.withColumns(
        {
            c: F.when(is_held_out, F.col(c) + offset).otherwise(F.col(c))
            for c, offset in offsets.items()
        }
    )
    before, after = (
        np.sort(predict(df).toPandas().iloc[:, -1]) for df in (trips, perturbed)
    )
    np.testing.assert_allclose(before, after, rtol=1e-6)


@pytest.mark.parametrize(
    ("predict", "only_answer"),
    [
        (trip_models.held_out_fares, 15.5),
        (trip_models.held_out_durations, 10),
        (trip_models.held_out_tips, 0),
    ],
)
def test_models_handle_empty_and_single_row_training_sets(spark, predict, only_answer):
    held_out = trip("2023-01-25 00:00", 99, pulocationid=None, vendorid=8)
    assert predict(make_valid_trips(spark, [held_out])).collect() == []
    (row,) = predict(
        make_valid_trips(spark, [trip("2023-01-24 23:59"), held_out])
    ).collect()
    assert row[-1] == pytest.approx(only_answer)


def test_durations_are_predicted_even_if_no_training_trip_is_plausible(spark):
    rows = [trip(seconds=3), trip(seconds=6), trip("2023-01-26 08:00")]
    (row,) = trip_models.held_out_durations(make_valid_trips(spark, rows)).collect()
    assert row.predicted_minutes > 0


def test_card_probabilities_beat_base_rate_on_held_out_trips(spark, sample_dir):
    training, held_out = split_by_day(
        read_trips(spark, sample_dir).where("payment_type IN (1, 2)")
    )
    scored = (
        trip_models.fit_card_payments(training).predict(held_out, "chance").toPandas()
    )
    is_card = scored.payment_type == 1
    assert ((is_card - scored.chance) ** 2).mean() < is_card.var(ddof=0)
    assert scored.chance.mean() == pytest.approx(is_card.mean(), abs=0.02)


def test_unrecorded_payments_are_inferred_from_zone_unless_tipped(spark):
    recorded = [trip(payment_type=1), trip(payment_type=2, pulocationid=3)] * 100
    unrecorded = [
        trip(payment_type=0, pulocationid=zone, tip_amount=tip)
        for zone, tip in [(1, 0.0), (3, None), (3, 2.0)]
    ]
    inferred = trip_models.infer_payments(
        make_valid_trips(spark, recorded + unrecorded)
    )
    predictions = inferred.select(
        "pickup_location_id", "basis", "inferred_payment_type"
    ).collect()
    assert sorted(map(tuple, predictions)) == [
        (1, "model", 1),
        (3, "model", 2),
        (3, "tip", 1),
    ]
    without_training = trip_models.infer_payments(
        make_valid_trips(spark, unrecorded)
    ).collect()
    assert sorted(row.basis for row in without_training) == ["none", "none", "tip"]


def test_every_unrecorded_payment_gets_a_card_probability(spark, awkward_dir):
    probabilities = (
        queries.infer_unrecorded_payment(spark, awkward_dir).toPandas().card_probability
    )
    assert len(probabilities) == len(
        query_pandas(awkward_dir, "FROM valid_trips WHERE payment_type = 0")
    )
    assert probabilities.between(0, 1).all()


def test_card_share_weights_unrecorded_payments_by_probability(spark):
    rows = [trip(payment_type=code) for code in (1, 1, 1, 2, 0, 0, 3)]
    rows += [trip(payment_type=0, tip_amount=1.0)] * 2 + [
        trip("2023-02-01", payment_type=None)
    ]
    january, february = sorted(
        trip_models.card_share_by_month(make_valid_trips(spark, rows)).collect()
    )
    assert january[1:] == pytest.approx((3, 1, 4, 0.75, (3 + 2 * 0.75 + 2) / 8))
    assert february[1:] == (0, 0, 0, None, None)


@pytest.mark.parametrize("tips", ["tip_amount", "0.0d", "NULL"])
def test_card_share_of_masked_payments_is_accurate_with_and_without_tips(
    spark, sample_dir, tips
):
    training, held_out = split_by_day(
        read_trips(spark, sample_dir).where("payment_type IN (1, 2)")
    )
    masked = held_out.withColumns(
        {"payment_type": F.lit(0), "tip_amount": F.expr(tips)}
    )
    inferred = trip_models.infer_payments(training.unionByName(masked)).toPandas()
    actual_share = (held_out.toPandas().payment_type == 1).mean()
    assert inferred.card_probability.mean() == pytest.approx(actual_share, abs=0.02)
    if tips == "tip_amount":
        assert (inferred.inferred_payment_type == 1).mean() == pytest.approx(
            actual_share, abs=0.08
        )


def test_forecast_beats_seasonal_naive_baseline(spark, realistic_dir):
    pickups = query_pandas(
        realistic_dir, "SELECT pickup_location_id AS zone, pickup_date FROM valid_trips"
    )
    dates = pd.date_range(pickups.pickup_date.min(), pickups.pickup_date.max()).date
    counts = pd.crosstab(pickups.zone, pickups.pickup_date).reindex(
        columns=dates, fill_value=0
    )
    counts = counts[counts.iloc[:, :-28].any(axis=1)].to_numpy()
    actual = counts[:, -28:].ravel()
    baseline = np.tile(counts[:, -35:-28], 4).ravel()

    result = queries.zone_demand_forecast(spark, realistic_dir).toPandas()
    result = result.sort_values(["pickup_location_id", "trip_date"])
    assert list(result.actual_trips) == list(actual)
    assert (result.forecast_trips >= 0).all()
    assert np.mean((result.forecast_trips - actual) ** 2) < np.mean(
        (baseline - actual) ** 2
    )


def test_forecast_covers_every_known_zone_despite_months_without_trips(
    spark, awkward_dir
):
    result = queries.zone_demand_forecast(spark, awkward_dir).toPandas()
    assert dict(result.pickup_location_id.value_counts()) == dict.fromkeys(
        [*range(1, 7), 77], 28
    )
    assert result.forecast_trips.between(0, np.inf, inclusive="left").all()


def test_forecast_preserves_weekly_seasonality_despite_missing_day(spark):
    days = [datetime(2023, 1, 2, 12) + timedelta(days=offset) for offset in range(112)]
    rows = [
        trip(day)
        for day in days
        if day != days[81]
        for _ in range(10 + 5 * day.weekday())
    ]
    result = forecast.backtest_demand(make_valid_trips(spark, rows)).toPandas()
    np.testing.assert_allclose(result.forecast_trips, result.actual_trips, rtol=0.1)


@pytest.mark.parametrize(("days", "rows"), [(28, 0), (29, 28)])
def test_forecast_handles_minimal_history(spark, days, rows):
    result = forecast.backtest_demand(
        make_valid_trips(spark, make_month_of_trips("2023-01", days))
    ).collect()
    assert [row.forecast_trips for row in result] == [1] * rows


def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    pickups = query_pandas(
        data_dir, "SELECT pickup_location_id AS zone, pickup_hour FROM valid_trips"
    )
    counts = pd.crosstab(pickups.zone, pickups.pickup_hour)
    result = (
        queries.zone_profile_clusters(spark, data_dir)
        .toPandas()
        .sort_values("location_id")
    )
    assert list(result.location_id) == list(counts.index)
    assert list(result.trips) == list(counts.sum(axis=1))
    assert result.cluster_id.nunique() == 4
    assert result.cluster_id.equals(
        result.groupby("cluster_id").location_id.transform("min")
    )

    cluster_counts = counts.groupby(result.cluster_id.to_numpy()).sum()
    profiles, centroids = (
        c.div(c.sum(axis=1), axis=0).to_numpy() for c in (counts, cluster_counts)
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assigned_distances = distances[
        np.arange(len(result)), cluster_counts.index.get_indexer(result.cluster_id)
    ]
    np.testing.assert_allclose(result.centre_distance, assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-6)


def test_fewer_profiles_than_clusters(spark):
    rows = [trip(pulocationid=zone) for zone in (5, 5, 6)] + [trip("2023-01-01 03:00")]
    result = zone_kinds.cluster_zones(make_valid_trips(spark, rows)).collect()
    assert sorted(map(tuple, result)) == [(1, 1, 1, 0), (5, 2, 5, 0), (6, 1, 5, 0)]


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(1)

    def make_trip(
        miles: float,
        minutes: float | None = None,
        fare: float | None = None,
        **overrides,
    ):
        fare = fare or 3 + 3 * miles
        amounts = {
            "fare_amount": fare,
            "total_amount": fare + overrides.get("tip_amount", 0),
        }
        route = {"trip_distance": miles, "dolocationid": int(miles)}
        return trip(
            seconds=60 * (minutes or miles * rng.uniform(4, 6)),
            **amounts | route | overrides,
        )

    # Each of these trips contains one deliberate anomaly.
    anomalous_trips = {
        "time_for_distance": make_trip(2, minutes=900, pulocationid=11),
        "fare_for_distance": make_trip(2, fare=400, pulocationid=12),
        "tip_for_fare": make_trip(2, tip_amount=200, pulocationid=13),
        "total_for_charges": make_trip(2, total_amount=1, pulocationid=14),
        "distance_for_route": make_trip(8, dolocationid=1),
    }
    normal_trips = [make_trip(rng.randint(1, 8)) for _ in range(3000)]
    scored = anomalies.score_trips(
        make_valid_trips(spark, [*normal_trips, *anomalous_trips.values()])
    ).toPandas()
    top = scored.nlargest(len(anomalous_trips), "anomaly_score")
    assert dict(zip(top.main_reason, top.pickup_location_id, strict=True)) == {
        reason: row["pulocationid"] for reason, row in anomalous_trips.items()
    }


def test_obvious_anomalies_in_sample_data_rank_near_the_top(spark, sample_dir):
    scored = queries.trip_anomaly_scores(spark, sample_dir).toPandas()
    hours = (scored.dropoff_datetime - scored.pickup_datetime).dt.total_seconds() / 3600
    percentile_rank = scored.anomaly_score.rank(pct=True)
    for is_anomalous in (
        hours > 10,
        scored.trip_distance > 200 * hours,
        scored.fare_amount < 1,
    ):
        assert percentile_rank[is_anomalous].median() > 0.98


def test_every_valid_trip_gets_an_anomaly_score(spark, awkward_dir):
    scores = queries.trip_anomaly_scores(spark, awkward_dir).toPandas().anomaly_score
    assert len(scores) == read_trips(spark, awkward_dir).count()
    assert (scores >= 0).all()
