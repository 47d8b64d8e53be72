"""Daily pickup forecasts per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.wallclock import day_of_week
from meterlake.operators.reshape import fill_gaps
from meterlake.reports.demand import ZONE_COLUMN, count_daily_pickups
from meterlake.sources.scratch import materialize

RECENT_DAYS = 28
# Smoothing prior: the trip count at which a zone's history and the citywide pattern weigh equally.
PRIOR_TRIPS = 100.0


def backtest_demand(trips: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last `horizon` days from earlier data and return forecasts with actuals."""
    daily = count_daily_pickups(trips)
    counts = daily.counts.dropna(subset=ZONE_COLUMN)
    cutoff = F.date_sub(daily.last, horizon)
    history = counts.filter(F.col("trip_date") <= cutoff)
    return (
        forecast_demand(history, daily.first, cutoff, horizon)
        .join(counts, [ZONE_COLUMN, "trip_date"], "left")
        .select(
            ZONE_COLUMN,
            "trip_date",
            F.zeroifnull("trips").alias("actual_trips"),
            "forecast_trips",
        )
    )


def forecast_demand(
    counts: DataFrame, start_date: Column, end_date: Column, horizon: int
) -> DataFrame:
    """Compute `forecast_trips` per zone for the `horizon` days after `end_date` from daily `trips`.

    The forecast is the product of the zone's day-of-week baseline, last week's citywide level
    relative to baseline, and the zone's recent drift relative to the city. The citywide level is a
    median, so a holiday or a day of missing data does not skew the forecast.
    """
    history = materialize(
        fill_gaps(
            counts, ZONE_COLUMN, "trip_date", F.sequence(start_date, end_date)
        ).withColumns(
            {
                "weekday": day_of_week("trip_date"),
                "age": F.datediff(end_date, "trip_date"),
            }
        )
    )
    baseline = materialize(_compute_weekday_baseline(history))

    recent = history.filter(F.col("age") < RECENT_DAYS).join(
        baseline, [ZONE_COLUMN, "weekday"]
    )
    city_levels = recent.groupBy("age").agg(
        F.try_divide(F.sum("trips"), F.sum("usual")).alias("level")
    )
    last_week_level = (
        city_levels.filter(F.col("age") < 7).agg(F.median("level")).scalar()
    )
    expected = F.zeroifnull(F.sum(F.col("usual") * F.col("level")))
    drift = (
        recent.join(city_levels, "age")
        .groupBy(ZONE_COLUMN)
        .agg(_smoothed_ratio(F.sum("trips"), expected).alias("drift"))
    )

    forecast_dates = F.sequence(F.date_add(end_date, 1), F.date_add(end_date, horizon))
    forecast = F.col("usual") * F.coalesce(last_week_level, F.lit(1.0)) * F.col("drift")
    return (
        drift.withColumn("trip_date", F.explode(forecast_dates))
        .withColumn("weekday", day_of_week("trip_date"))
        .join(baseline, [ZONE_COLUMN, "weekday"])
        .select(ZONE_COLUMN, "trip_date", forecast.alias("forecast_trips"))
    )


def _compute_weekday_baseline(history: DataFrame) -> DataFrame:
    """Compute each zone's baseline pickups (`usual`) for all seven days of the week.

    Low-volume zones are shrunk towards the citywide weekly pattern.
    """
    observed = history.groupBy(ZONE_COLUMN, "weekday").agg(
        F.sum("trips").alias("trips"), F.count("*").alias("days")
    )

    def daily_mean(*partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns)
        return F.try_divide(F.sum("trips").over(window), F.sum("days").over(window))

    overall_mean = history.agg(F.avg("trips")).scalar()
    city_factor = F.coalesce(
        F.try_divide(daily_mean("weekday"), overall_mean), F.lit(1.0)
    )
    prior_mean = F.col("like_city")
    baseline = prior_mean * _smoothed_ratio(F.col("trips"), prior_mean * F.col("days"))
    return (
        fill_gaps(observed, ZONE_COLUMN, "weekday", F.sequence(F.lit(0), F.lit(6)))
        .withColumn("like_city", daily_mean(ZONE_COLUMN) * city_factor)
        .select(ZONE_COLUMN, "weekday", baseline.alias("usual"))
    )


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    """Return the ratio of observed to expected trips, shrunk towards 1 for small counts."""
    return (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
