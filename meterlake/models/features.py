"""Shared trip features and the training/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import MINUTE, date_of, is_weekend
from meterlake.layers.silver import elapsed_micros

FIRST_HOLDOUT_DAY = 25
# Average speed bounds in mph. Outside this range, the distance or a timestamp must be wrong.
SLOWEST_PLAUSIBLE, FASTEST_PLAUSIBLE = 1, 70
TOO_SLOW, PLAUSIBLE, TOO_FAST = PACES = range(3)
# Separately priced rate codes: metered, flat airport fare, distant airport, out of town, negotiated.
TARIFFS = range(1, 6)


def split_by_day(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and holdout sets, holding out the last days of each month."""
    is_holdout = F.day(date_of("pickup_datetime")) >= FIRST_HOLDOUT_DAY
    return trips.filter(~is_holdout), trips.filter(is_holdout)


def minutes() -> Column:
    """Return the unrounded trip duration in minutes."""
    return elapsed_micros() / MINUTE


def classify_speed() -> Column:
    """Classify the trip's average speed as TOO_SLOW, PLAUSIBLE or TOO_FAST."""
    mph = 60 * F.col("trip_distance") / minutes()
    return (mph >= SLOWEST_PLAUSIBLE).cast("int") + (mph > FASTEST_PLAUSIBLE).cast(
        "int"
    )


def tariff() -> Column:
    """Return the rate code, defaulting null and unrecognized codes to the metered rate."""
    rate_code = F.col("ratecode_id")
    return (
        F.when(rate_code.isin(*TARIFFS), rate_code).otherwise(TARIFFS.start).cast("int")
    )


def hour_of_day_type() -> Column:
    """Return the pickup hour, offset by 24 on weekends because their hourly pattern differs."""
    return F.col("pickup_hour") + 24 * is_weekend("pickup_datetime").cast("int")
