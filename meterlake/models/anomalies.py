"""Anomaly scoring for trips based on distance, duration, charges and zones.

Each feature is a binned measure conditioned on a context, such as the fare among trips with a
similar distance and the same tariff. Its surprisal grows with the rarity of the trip's bin relative
to the context's modal bin, and with the distance between the two bins. A typical trip scores 0.
There are no manual thresholds, and a context with few trips cannot produce a high surprisal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.bins import log_bin
from meterlake.functions.money import unexplained_cents
from meterlake.models import features as known
from meterlake.operators.joins import MaterializedLookup
from meterlake.operators.reshape import explode_records
from meterlake.schemas import ROUTE_COLUMNS, TRIP_KEY_COLUMNS

# Bin assigned to null measures. No double maps to a bin this high.
MISSING_SENTINEL = 1_000_000


def _anomaly_features() -> dict[str, tuple[Column, list[Column]]]:
    """Map each feature name to its binned measure and the context columns it is conditioned on."""
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    payment = F.col("payment_type")
    distance_bin = log_bin(miles, 3)
    return {
        "distance_for_route": (
            log_bin(miles, 2),
            [F.col(name) for name in ROUTE_COLUMNS],
        ),
        "distance_for_fare": (log_bin(miles, 2), [log_bin(fare, 3), known.tariff()]),
        "time_for_distance": (log_bin(known.minutes(), 2), [distance_bin]),
        "fare_for_distance": (log_bin(fare, 3), [distance_bin, known.tariff()]),
        "tip_for_fare": (log_bin(4 * F.col("tip_amount") / fare, 1), [payment]),
        "tolls_for_distance": (log_bin(F.col("tolls_amount") / 10, 1), [distance_bin]),
        "total_for_charges": (
            log_bin(unexplained_cents() / 100, 1),
            [F.col("vendor_id"), payment],
        ),
    }


def score_trips(trips: DataFrame) -> DataFrame:
    """Return each trip with its `anomaly_score` (sum of feature surprisals) and `main_reason`."""
    features = _anomaly_features()
    key_columns = {}
    for name, (measure_bin, context) in features.items():
        key_columns[f"{name}_context"] = F.xxhash64(
            F.lit(name), *context, *map(F.isnull, context)
        )
        key_columns[f"{name}_bin"] = F.coalesce(measure_bin, F.lit(MISSING_SENTINEL))
    binned = trips.withColumns(key_columns)

    records = [
        {key: F.col(f"{name}_{key}") for key in ("context", "bin")} for name in features
    ]
    surprisals = MaterializedLookup(
        _compute_surprisal(binned.select(explode_records(records)))
    )
    for name in features:
        keyed = binned.withColumnsRenamed(
            {f"{name}_context": "context", f"{name}_bin": "bin"}
        )
        joined = surprisals.attach_to(keyed, ["context", "bin"])
        binned = joined.withColumnRenamed("surprise", name).drop("context", "bin")

    max_surprisal = F.greatest(*features)
    reason = F.coalesce(
        *[F.when(F.col(name) == max_surprisal, name) for name in features]
    )
    return binned.select(
        "year_month",
        *TRIP_KEY_COLUMNS,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        sum(F.col(name) for name in features).alias("anomaly_score"),
        F.when(max_surprisal > 0, reason).alias("main_reason"),
    )


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    """Compute the `surprise` score for each observed (`context`, `bin`) pair."""
    mode = F.max(F.struct("trips", "bin")).over(Window.partitionBy("context"))
    row_bin = F.col("bin")
    modal_bin = F.col("commonest.bin")
    rarity = F.log2(F.col("commonest.trips") / F.col("trips"))
    bin_distance = F.when(
        F.greatest(row_bin, modal_bin) == MISSING_SENTINEL, 1
    ).otherwise(F.abs(row_bin - modal_bin))
    return (
        observations.groupBy("context", "bin")
        .agg(F.count("*").alias("trips"))
        .withColumn("commonest", mode)
        .select("context", "bin", (rarity * F.log2(1 + bin_distance)).alias("surprise"))
    )
