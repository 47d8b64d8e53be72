"""Fare outlier detection and metadata imputation based on per-route statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.money import cents
from meterlake.operators import quantiles
from meterlake.operators.joins import MaterializedLookup
from meterlake.operators.reshape import explode_records
from meterlake.schemas import ROUTE_COLUMNS, TRIP_KEY_COLUMNS, UNRECORDED
from meterlake.sources.scratch import materialize

# Columns that are null on trips with an unrecorded payment, mapped to their imputation flags.
IMPUTATION_FLAG_COLUMNS = {
    "passenger_count": "passengers_imputed",
    "ratecode_id": "ratecode_imputed",
}


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find trips whose fare is more than `iqr_multiplier` IQRs outside the route's quartiles.

    Routes with fewer than `min_trips` trips are skipped because the sample is too small.
    """
    fares = trips.dropna(subset=ROUTE_COLUMNS).withColumn(
        "fare_cents", cents("fare_amount")
    )
    quartiles = MaterializedLookup(
        quantiles.rank_values(fares, ROUTE_COLUMNS, F.col("fare_cents"))
        .filter(F.col("total_values") >= min_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            quantiles.nearest_rank(0.25).alias("q1_cents"),
            quantiles.nearest_rank(0.75).alias("q3_cents"),
        )
    )
    fare = F.col("fare_cents")
    q1 = F.col("q1_cents")
    q3 = F.col("q3_cents")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    return (
        quartiles.attach_to(fares, ROUTE_COLUMNS, "inner")
        .select(*TRIP_KEY_COLUMNS, fare, q1, q3, side.alias("side"))
        .dropna(subset="side")
    )


def impute_metadata(trips: DataFrame) -> DataFrame:
    """Return trips with an unrecorded payment, imputing null passenger counts and rate codes.

    Nulls are filled with the mode for the trip's route, falling back to the global mode.
    """
    field_records = [
        {"field": name, "value": F.col(name)} for name in IMPUTATION_FLAG_COLUMNS
    ]
    counts = materialize(
        trips.groupBy(*ROUTE_COLUMNS, *IMPUTATION_FLAG_COLUMNS)
        .count()
        .select(*ROUTE_COLUMNS, "count", explode_records(field_records))
        .dropna(subset="value")
    )
    global_modes = _compute_modes(counts, []).first()
    route_modes = MaterializedLookup(_compute_modes(counts, ROUTE_COLUMNS))

    imputed, flags = [], []
    for name, flag in IMPUTATION_FLAG_COLUMNS.items():
        value = F.coalesce(name, f"usual_{name}", F.lit(global_modes[f"usual_{name}"]))
        imputed.append(value.alias(name))
        flags.append((F.isnull(name) & value.isNotNull()).alias(flag))
    unrecorded_payments = trips.filter(F.col("payment_type") == UNRECORDED)
    return route_modes.attach_to(unrecorded_payments, ROUTE_COLUMNS).select(
        *TRIP_KEY_COLUMNS, *imputed, *flags
    )


def _compute_modes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mode of each field per group, breaking ties by the smallest value."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), "value")
    modes = [
        F.min(F.when(F.col("field") == name, sort_key))["value"].alias(f"usual_{name}")
        for name in IMPUTATION_FLAG_COLUMNS
    ]
    totals = counts.groupBy(*keys, "field", "value").agg(F.sum("count").alias("count"))
    return totals.groupBy(*keys).agg(*modes)
