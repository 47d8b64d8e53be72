"""Pickup demand reports by location and time."""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.months import next_month
from meterlake.functions.wallclock import date_of, day_of_week
from meterlake.layers.labels import with_borough
from meterlake.operators.reshape import fill_gaps
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import materialize_with

ZONE_COLUMN = "pickup_location_id"


@dataclass(frozen=True)
class DailyPickups:
    """`trips` per `pickup_location_id` and `trip_date`, and the first and last date of them all."""

    counts: DataFrame
    first: Column
    last: Column

    def calendar(self) -> Column:
        return F.sequence(self.first, self.last)


def count_daily_pickups(trips: DataFrame) -> DailyPickups:
    """Materialize pickup counts by zone and date for reports that need a gap-free series."""
    trip_date = date_of("pickup_datetime").alias("trip_date")
    counts, date_range = materialize_with(
        trips.groupBy(ZONE_COLUMN, trip_date).agg(F.count("*").alias("trips")),
        first=F.min("trip_date"),
        last=F.max("trip_date"),
    )
    return DailyPickups(
        counts,
        F.lit(date_range["first"]).cast("date"),
        F.lit(date_range["last"]).cast("date"),
    )


def top_pickup_zones(
    trips: DataFrame, locations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` zones by pickups. Ids that share a borough and name count as one zone."""
    # Sort by trip count descending, then by borough and zone name with nulls last.
    sort_key = F.struct(
        -F.col("trips"),
        F.isnull("borough"),
        "borough",
        F.isnull("zone"),
        "zone",
        "trips",
    )
    return (
        trips.groupBy(F.col(ZONE_COLUMN).alias("location_id"))
        .count()
        .join(locations, "location_id")
        .groupBy("borough", "zone")
        .agg(F.sum("count").alias("trips"))
        .orderBy(sort_key)
        .limit(top_n)
        .select(
            F.posexplode(F.sort_array(F.collect_list(sort_key))).alias("ahead", "entry")
        )
        .select((F.col("ahead") + 1).cast("long").alias("place"), "entry.*")
        .select("place", "borough", "zone", "trips")
    )


def top_routes(trips: DataFrame, locations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` routes by trip count per month and pickup borough."""
    routes = (
        trips.dropna(subset=ROUTE_COLUMNS).groupBy("year_month", *ROUTE_COLUMNS).count()
    )
    rank_window = Window.partitionBy("year_month", "borough").orderBy(
        F.desc("count"), *ROUTE_COLUMNS
    )
    return (
        with_borough(routes, locations)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "year_month",
            "borough",
            F.col("place").cast("long"),
            *ROUTE_COLUMNS,
            F.col("count").alias("trips"),
        )
    )


def zone_ranks(trips: DataFrame) -> DataFrame:
    """Rank zones by monthly pickups, with the previous calendar month's rank and a growth ratio."""
    rank_window = Window.partitionBy("year_month").orderBy(F.desc("trips"))
    zone_window = Window.partitionBy(ZONE_COLUMN).orderBy("year_month")
    is_consecutive = next_month(F.lag("year_month").over(zone_window)) == F.col(
        "year_month"
    )

    def lag_one_month(column: str) -> Column:
        return F.when(is_consecutive, F.lag(column).over(zone_window))

    return (
        trips.dropna(subset=ZONE_COLUMN)
        .groupBy("year_month", ZONE_COLUMN)
        .agg(F.count("*").alias("trips"))
        .withColumn("zone_rank", F.rank().over(rank_window).cast("long"))
        .select(
            "*",
            lag_one_month("zone_rank").alias("previous_rank"),
            (F.col("trips") / lag_one_month("trips")).alias("growth_ratio"),
        )
    )


def heatmap(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return total pickups and the mean per date for each borough and all 168 hours of the week."""
    trip_date = date_of("pickup_datetime")
    hour_of_week = (24 * day_of_week(trip_date) + F.col("pickup_hour")).alias(
        "hour_of_week"
    )
    zone_counts, date_range = materialize_with(
        trips.groupBy(ZONE_COLUMN, hour_of_week).agg(
            F.count("*").alias("trips"),
            F.min(trip_date).alias("first"),
            F.max(trip_date).alias("last"),
        ),
        first=F.min("first"),
        last=F.max("last"),
    )
    counts = (
        with_borough(zone_counts, locations)
        .groupBy("borough", "hour_of_week")
        .agg(F.sum("trips").alias("trips"))
    )
    weekday = F.floor(F.col("hour_of_week") / 24)
    date_count = F.lit(
        _count_dates_per_weekday(date_range["first"], date_range["last"])
    )[weekday]
    return fill_gaps(
        counts, "borough", "hour_of_week", F.sequence(F.lit(0), F.lit(167))
    ).select(
        "borough",
        weekday.alias("day_of_week"),
        (F.col("hour_of_week") - 24 * weekday).alias("pickup_hour"),
        "trips",
        F.try_divide("trips", date_count).alias("avg_trips"),
    )


def _count_dates_per_weekday(start: date | None, end: date | None) -> list[int]:
    """Count the occurrences of each weekday, Sunday first, from `start` to `end` inclusive."""
    days = range(start.toordinal(), end.toordinal() + 1) if start and end else ()
    counts = Counter(day % 7 for day in days)
    return [counts[weekday] for weekday in range(7)]


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return gap-free daily pickups per zone with a 7-day mean, 7-day lag and month-to-date sum."""
    daily = count_daily_pickups(trips)
    zone_window = Window.partitionBy(ZONE_COLUMN).orderBy("trip_date")
    month_window = Window.partitionBy(
        ZONE_COLUMN, F.trunc("trip_date", "month")
    ).orderBy("trip_date")
    return fill_gaps(
        daily.counts.dropna(subset=ZONE_COLUMN),
        ZONE_COLUMN,
        "trip_date",
        daily.calendar(),
    ).select(
        "*",
        F.avg("trips").over(zone_window.rowsBetween(-6, 0)).alias("avg_7d"),
        F.lag("trips", 7).over(zone_window).alias("trips_week_before"),
        F.sum("trips").over(month_window).alias("month_to_date"),
    )


def find_demand_anomalies(
    trips: DataFrame,
    locations: DataFrame,
    lookback_weeks: int = 4,
    tolerance: float = 0.5,
    min_baseline: float = 5,
) -> DataFrame:
    """Find days when a borough's pickups deviate from baseline beyond the relative `tolerance`.

    The baseline is the mean for the same weekday over the previous `lookback_weeks`. Days with a
    baseline below `min_baseline` are not flagged, as random noise alone would cross the thresholds.
    """
    daily = count_daily_pickups(trips)
    counts = (
        with_borough(daily.counts, locations)
        .groupBy("borough", "trip_date")
        .agg(F.sum("trips").alias("trips"))
    )
    borough_window = Window.partitionBy("borough").orderBy("trip_date")
    lagged_counts = [
        F.lag("trips", 7 * week).over(borough_window)
        for week in range(1, lookback_weeks + 1)
    ]
    trip_count = F.col("trips")
    baseline = F.col("baseline")
    is_high = trip_count > (1 + tolerance) * baseline
    is_low = trip_count < (1 - tolerance) * baseline
    return (
        fill_gaps(counts, "borough", "trip_date", daily.calendar())
        .withColumn("baseline", sum(lagged_counts) / lookback_weeks)
        .filter((baseline >= min_baseline) & (is_high | is_low))
        .withColumn("direction", F.when(is_high, "high").otherwise("low"))
    )
