"""Tests for column expressions and cleaning rules on hand-picked values."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.functions import wallclock
from meterlake.functions.keys import NULL_KEY_PLACEHOLDER
from meterlake.functions.money import cents
from meterlake.functions.months import checked_months, month_range
from meterlake.layers import gold, silver
from meterlake.session import overridden
from tests.builders import bronze, trip, make_valid_trips


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
@pytest.mark.parametrize(
    ("pickup", "seconds", "minutes"),
    [
        ("2023-01-10 10:00:59", 2, 1),
        ("2023-01-10 10:00:01", 58, 0),
        ("2023-03-12 02:30:00", 3600, 60),
        ("2023-11-05 00:30:00", 7200, 120),
        ("1969-12-31 23:59:59.5", 1, 1),
    ],
)
def test_duration_counts_minute_boundaries_in_any_timezone(
    spark, zone, pickup, seconds, minutes
):
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        round_trip = wallclock.from_event_time(
            wallclock.to_event_time("pickup_datetime")
        )
        row = (
            make_valid_trips(spark, [trip(pickup, seconds)])
            .withColumn("again", round_trip)
            .first()
        )
    assert row.trip_duration_minutes == minutes
    assert row.again == datetime.fromisoformat(pickup)
    assert row.pickup_hour == row.again.hour


def test_cents_rounds_half_away_from_zero(spark):
    amounts = {
        0.125: 13,
        -0.125: -13,
        0.29: 29,
        -1.15: -115,
        0.004: 0,
        -0.0: 0,
        None: 0,
    }
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    assert dict(df.select("amount", cents("amount")).collect()) == amounts


def test_surrogate_key_hashes_concatenated_values(spark):
    fact = gold.fact_rows(
        make_valid_trips(spark, [trip("2023-01-02 03:04:05.120", 0.88, vendorid=None)])
    )
    hash_input = (
        f"{NULL_KEY_PLACEHOLDER}-2023-01-02 03:04:05.12-2023-01-02 03:04:06-1-2"
    )
    assert fact.first().trip_key == hashlib.md5(hash_input.encode()).hexdigest()


@pytest.mark.parametrize(
    ("row", "reasons"),
    [
        (trip("2023-01-01 00:00"), None),
        (trip(payment_type=0, passenger_count=None, vendorid=None), None),
        (trip("2023-02-01 00:00", year_month="2023-01"), "month"),
        (trip(seconds=0), "duration"),
        (trip(trip_distance=100.0, fare_amount=0.0), "fare,distance"),
        (trip(tpep_pickup_datetime=None, trip_distance=0.0), "duration,month,distance"),
    ],
)
def test_row_is_valid_or_rejected_with_reasons(spark, row, reasons):
    raw = bronze(spark, [row])
    rejected = [row.reasons for row in silver.get_rejected_rows(raw).collect()]
    assert rejected == ([reasons] if reasons else [])
    silver.register_silver_view(raw)
    assert spark.table("stg_trips").agg(F.count("*")).first()[0] == 1 - len(rejected)


@pytest.mark.parametrize("text", ["2023-13", "2023-1", "2023-01/..", "2023-01\n", "*"])
def test_rejects_invalid_months(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        checked_months([text])


def test_month_range_crosses_year_boundary():
    assert month_range(["2024-01", "2023-11"]) == ["2023-11", "2023-12", "2024-01"]
