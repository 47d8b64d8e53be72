"""Silver layer: bronze trips with standardized column names and invalid rows removed.

Only physically impossible trips are filtered out. Trips with an unrecorded payment, no passengers
or unknown ids are real revenue with poor metadata, so they are kept.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import (
    hour_of,
    micros_between,
    minute_boundaries_between,
)
from meterlake.schemas import STANDARD_NAMES
from meterlake.sources.warehouse import Warehouse

SILVER_VIEW = "stg_trips"


@dataclass(frozen=True)
class CleaningRule:
    """A SQL predicate on bronze columns. A row fails if it evaluates to false or null."""

    name: str
    condition: str
    reads: tuple[str, ...]

    def fails(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")

    def lacks_input(self) -> Column:
        return F.expr(" OR ".join(f"{column} IS NULL" for column in self.reads))


CLEANING_RULES = (
    CleaningRule(
        "duration",
        "tpep_dropoff_datetime > tpep_pickup_datetime",
        ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ),
    CleaningRule(
        "month",
        "trunc(CAST(tpep_pickup_datetime AS DATE), 'month') = CAST(year_month AS DATE)",
        ("tpep_pickup_datetime",),
    ),
    CleaningRule("fare", "fare_amount > 0", ("fare_amount",)),
    CleaningRule(
        "distance", "trip_distance > 0 AND trip_distance < 100", ("trip_distance",)
    ),
)
CLEANING_INPUT_COLUMNS = (
    "year_month",
    *dict.fromkeys(column for rule in CLEANING_RULES for column in rule.reads),
)


def is_valid() -> Column:
    """Return whether a bronze row passes every cleaning rule. A null result means invalid."""
    return F.expr(" AND ".join(f"({rule.condition})" for rule in CLEANING_RULES))


def standardize_column_names(bronze: DataFrame) -> DataFrame:
    """Rename the source columns to their standard names."""
    return bronze.withColumnsRenamed(STANDARD_NAMES)


def valid_trips(bronze: DataFrame) -> DataFrame:
    """Return one silver row per valid bronze row, adding trip duration and pickup hour."""
    return standardize_column_names(bronze.filter(is_valid())).withColumns(
        {
            "trip_duration_minutes": minute_boundaries_between(
                "pickup_datetime", "dropoff_datetime"
            ),
            "pickup_hour": hour_of("pickup_datetime"),
        }
    )


def elapsed_micros() -> Column:
    """Return a silver trip's exact duration; `trip_duration_minutes` counts minute boundaries."""
    return micros_between("pickup_datetime", "dropoff_datetime")


def register_silver_view(bronze: DataFrame) -> DataFrame:
    """Register the valid trips as the temp view `stg_trips` and return them."""
    trips = valid_trips(bronze)
    trips.createOrReplaceTempView(SILVER_VIEW)
    return trips


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that `valid_trips` drops, with the failed rules in `reasons`."""
    failed_rules = [F.when(rule.fails(), rule.name) for rule in CLEANING_RULES]
    return bronze.filter(~is_valid().eqNullSafe(True)).withColumn(
        "reasons", F.concat_ws(",", *failed_rules)
    )


def quarantine(
    warehouse: Warehouse, bronze: DataFrame, months: Iterable[str] | None = None
) -> None:
    """Write rejected rows to the quarantine table, overwriting `months` (all by default)."""
    if months is None:
        warehouse.quarantine.replace(get_rejected_rows(bronze))
    else:
        months = list(months)
        selected_rows = bronze.filter(F.col("year_month").isin(months))
        warehouse.quarantine.replace_months(get_rejected_rows(selected_rows), months)
