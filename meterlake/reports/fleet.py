"""Fleet utilization reports, inferred from overlapping and consecutive trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.months import first_day
from meterlake.functions.wallclock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    date_of,
    from_micros,
    hour_of,
    time_bucket,
    to_micros,
)
from meterlake.operators import timeline
from meterlake.operators.reshape import explode_records
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import materialize


def _with_epoch_micros(trips: DataFrame) -> DataFrame:
    epoch_cols = {
        "start": to_micros("pickup_datetime"),
        "end": to_micros("dropoff_datetime"),
    }
    return trips.withColumns(epoch_cols)


def _get_distinct_months(rows: DataFrame) -> DataFrame:
    return rows.select(first_day("year_month").alias("month")).distinct()


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the daily peak of concurrent trips and the time it was first reached.

    Only months with trips are included. Uses a sweep line (+1 per pickup, -1 per dropoff), seeding
    each day with the trips in progress at midnight. The sweep is partitioned by minute, so no sort
    covers more than a minute of events.
    """
    intervals = _with_epoch_micros(trips)
    day_spans = materialize(
        intervals.groupBy(
            "year_month",
            (time_bucket("start", DAY) + 1).alias("first_slot"),
            time_bucket("end", DAY).alias("last_slot"),
        ).agg(F.count("*").alias("change"))
    )
    months = _get_distinct_months(day_spans)
    carryover = timeline.spread_over_slots(
        day_spans.drop("year_month"), months, DAY
    ).select((F.col("slot") * DAY).alias("time"), "change")
    events = [
        {"time": F.col("start"), "change": 1},
        {"time": F.col("end"), "change": -1},
    ]
    deltas = (
        intervals.select(explode_records(events))
        .union(carryover)
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", time_bucket("time", MINUTE))
    )

    earliest_peak = F.max_by("time", F.struct("level", -F.col("time")))
    minute_running_sum = F.sum("change").over(
        Window.partitionBy("minute").orderBy("time")
    )
    minute_peaks = (
        deltas.withColumn("level", minute_running_sum)
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            earliest_peak.alias("time"),
        )
        .withColumn("trip_date", date_of(from_micros("time")))
    )
    # Levels are relative to the start of each minute, so add the day's net change up to that point.
    day_running_sum = F.sum("change").over(
        Window.partitionBy("trip_date").orderBy("minute")
    )
    return (
        minute_peaks.withColumn(
            "level", F.col("level") + day_running_sum - F.col("change")
        )
        .groupBy("trip_date")
        .agg(
            F.max("level").alias("peak_trips"),
            from_micros(earliest_peak).alias("peak_time"),
        )
        .filter(F.col("peak_trips") > 0)
        .join(months, F.trunc("trip_date", "month") == F.col("month"), "left_semi")
    )


def occupied_time(trips: DataFrame) -> DataFrame:
    """Return active trips, occupied time and prorated fares per clock hour in months with trips.

    Each trip is split into a first-hour segment, a last-hour segment and the full hours in between.
    Trips are pre-aggregated by first and last hour before the segments are allocated to hours.
    """
    start, end = F.col("start"), F.col("end")
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    # Each segment is (first hour, last hour, microseconds occupied per hour).
    segments = {
        "head": (first_hour, first_hour, F.least(end, (first_hour + 1) * HOUR) - start),
        "middle": (first_hour + 1, last_hour - 1, F.lit(HOUR)),
        "tail": (
            F.greatest(last_hour, first_hour + 1),
            last_hour,
            end - last_hour * HOUR,
        ),
    }
    aggs, spans = [], []
    for name, (first_slot, last_slot, micros) in segments.items():
        aggs.append(F.sum(micros / SECOND).alias(f"{name}_seconds"))
        aggs.append(
            F.sum(F.col("fare_amount") * (micros / (end - start))).alias(f"{name}_fare")
        )
        spans.append(
            {
                "first_slot": first_slot,
                "last_slot": last_slot,
                "occupied_seconds": F.col(f"{name}_seconds"),
                "fare_earned": F.col(f"{name}_fare"),
            }
        )
    span_totals = materialize(
        _with_epoch_micros(trips)
        .withColumns(
            {
                "first_hour": time_bucket(start, HOUR),
                "last_hour": time_bucket(end - 1, HOUR),
            }
        )
        .groupBy("year_month", "first_hour", "last_hour")
        .agg(F.count("*").alias("trips"), *aggs)
    )
    hourly_totals = timeline.spread_over_slots(
        span_totals.select("trips", explode_records(spans)),
        _get_distinct_months(span_totals),
        HOUR,
    )
    hour_start = from_micros(F.col("slot") * HOUR).alias("hour_start")
    return hourly_totals.select(hour_start, "trips", "occupied_seconds", "fare_earned")


def next_pickup_wait_times(trips: DataFrame) -> DataFrame:
    """Summarize the wait from a dropoff to the zone's next pickup, by zone and hour of day."""
    events = [
        {
            "location_id": F.col("pickup_location_id"),
            "time": F.col("start"),
            "is_pickup": True,
        },
        {
            "location_id": F.col("dropoff_location_id"),
            "time": F.col("end"),
            "is_pickup": False,
        },
    ]
    zone_events = materialize(
        _with_epoch_micros(trips)
        .select(explode_records(events))
        .dropna(subset="location_id")
        .groupBy("location_id", "time")
        .agg(
            F.max("is_pickup").alias("has_pickup"),
            F.count_if(~F.col("is_pickup")).alias("cabs"),
        )
    )
    cab_count = F.col("cabs")
    wait = F.col("next_time") - F.col("time")
    matched_count = F.sum(F.when(wait.isNotNull(), cab_count).otherwise(0))
    return (
        timeline.with_next_occurrence(
            zone_events, "location_id", "time", F.col("has_pickup")
        )
        .filter(cab_count > 0)
        .groupBy("location_id", hour_of(from_micros("time")).alias("dropoff_hour"))
        .agg(
            F.sum(cab_count).alias("dropoffs"),
            matched_count.alias("matched"),
            F.sum(F.when(wait <= 10 * MINUTE, cab_count).otherwise(0)).alias(
                "within_10_minutes"
            ),
            F.try_divide(F.sum(cab_count * (wait / SECOND)), matched_count).alias(
                "avg_wait_seconds"
            ),
        )
    )


def pooling_potential(trips: DataFrame, max_gap_micros: int = 5 * MINUTE) -> DataFrame:
    """Count shareable trips and trip pairs per pickup zone.

    Trips are shareable if they have the same route and start within `max_gap_micros` of each other.
    Pairs are counted without being enumerated, which avoids quadratic cost on busy routes.
    """
    pickup_counts = materialize(
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS, to_micros("pickup_datetime").alias("time"))
        .agg(F.count("*").alias("starting"))
    )
    trip_count = F.col("starting")
    match_count = F.col("nearby") - 1
    return (
        timeline.with_range_sum(
            pickup_counts, ROUTE_COLUMNS, "time", "starting", max_gap_micros
        )
        .groupBy("pickup_location_id")
        .agg(
            F.sum(trip_count).alias("trips"),
            F.sum(F.when(match_count > 0, trip_count).otherwise(0)).alias(
                "shareable_trips"
            ),
            F.call_function("div", F.sum(trip_count * match_count), F.lit(2)).alias(
                "pairs"
            ),
        )
    )
