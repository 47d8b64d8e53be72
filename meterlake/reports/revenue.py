"""Fare, tip and payment type reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.wallclock import is_weekend
from meterlake.layers.gold import with_vendor_name
from meterlake.layers.labels import AIRPORT, with_borough, with_location
from meterlake.operators import quantiles
from meterlake.schemas import CARD, CASH, UNRECORDED


def _tip_percent() -> Column:
    return 100 * F.col("tip_amount") / F.col("fare_amount")


def monthly_trend(trips: DataFrame) -> DataFrame:
    """Return the trip count and mean fare per month."""
    return trips.groupBy("year_month").agg(
        F.count("*").alias("trip_count"), F.avg("fare_amount").alias("avg_fare")
    )


def by_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return the trip count and revenue per vendor name, combining IDs that share a name."""
    vendor_totals = trips.groupBy("vendor_id").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return (
        with_vendor_name(vendor_totals, vendors)
        .groupBy("vendor_name")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    )


def weekend_comparison(trips: DataFrame) -> DataFrame:
    """Compare mean fare and duration between weekend and weekday pickups."""
    return trips.groupBy(is_weekend("pickup_datetime").alias("is_weekend")).agg(
        F.count("*").alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tips by month, vendor and payment type, with all subtotals.

    `rolled_up` is the grouping ID bitmask: 4 for month, 2 for vendor and 1 for payment type. Trips
    are pre-aggregated at the finest grain so the cube does not expand every trip into eight rows.
    """
    group_keys = ["year_month", "vendor_id", "payment_type"]
    measures = {
        "trips": F.count("*"),
        "revenue": F.sum("total_amount"),
        "tips": F.sum("tip_amount"),
    }
    return (
        trips.groupBy(*group_keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .cube(*group_keys)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select("rolled_up", *group_keys, *measures)
    )


def payment_mix(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return card, cash, unrecorded and other payment shares by month and pickup borough."""
    payment_type = F.col("payment_type")
    category_codes = {"card": CARD, "cash": CASH, "unrecorded": UNRECORDED}
    conditions = {name: payment_type == code for name, code in category_codes.items()}
    conditions["other"] = payment_type.isNull() | ~payment_type.isin(
        *category_codes.values()
    )
    zone_counts = trips.groupBy("year_month", "pickup_location_id").agg(
        F.count("*").alias("trips"),
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
    )
    shares = [
        (F.sum(name) / F.sum("trips")).alias(f"{name}_share") for name in conditions
    ]
    return (
        with_borough(zone_counts, locations)
        .groupBy("year_month", "borough")
        .agg(F.sum("trips").alias("trips"), *shares)
    )


def tips_by_hour(trips: DataFrame) -> DataFrame:
    """Return the mean card tip percentage per pickup hour. Cash tips are not recorded."""
    return (
        trips.filter(F.col("payment_type") == CARD)
        .groupBy("pickup_hour")
        .agg(F.avg(_tip_percent()).alias("avg_tip_pct"), F.count("*").alias("trips"))
    )


def tips_by_hour_and_airport(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return mean, median and pooled card tip percentages by pickup hour and airport flag.

    A single outlier, such as a normal tip on a one-cent fare, can skew an hour's mean. The median
    and the pooled percentage (total tips over total fares) expose that skew.
    """
    card_trips = trips.filter(F.col("payment_type") == CARD).dropna(subset="tip_amount")
    card_trips = with_location(
        card_trips, locations, "pickup_location_id", origin="service_zone"
    )
    card_trips = with_location(
        card_trips, locations, "dropoff_location_id", destination="service_zone"
    )
    is_airport = F.col("origin").eqNullSafe(AIRPORT) | F.col("destination").eqNullSafe(
        AIRPORT
    )
    group_keys = ["pickup_hour", "is_airport"]
    ranked_tip_pcts = quantiles.rank_values(
        card_trips.withColumn("is_airport", is_airport),
        group_keys,
        _tip_percent(),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"),
    )
    return ranked_tip_pcts.groupBy(*group_keys).agg(
        F.sum("row_count").alias("trips"),
        quantiles.mean().alias("avg_tip_pct"),
        quantiles.median().alias("median_tip_pct"),
        (100 * F.sum("tips") / F.sum("fares")).alias("pooled_tip_pct"),
    )


def fares_by_distance(trips: DataFrame) -> DataFrame:
    """Return trip count, cumulative share, median fare and fare per mile by one-mile band."""
    ranked_fares = quantiles.rank_values(
        trips.withColumn("band_miles", F.floor("trip_distance")),
        ["band_miles"],
        F.col("fare_amount"),
        F.sum("trip_distance").alias("miles"),
    )
    bands = ranked_fares.groupBy("band_miles").agg(
        F.sum("row_count").alias("trips"),
        quantiles.median().alias("median_fare"),
        (quantiles.value_sum() / F.sum("miles")).alias("fare_per_mile"),
    )
    # Valid trips are under 100 miles, so these unpartitioned windows process at most 100 rows.
    cumulative_window = Window.orderBy("band_miles")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("trips").over(cumulative_window) / F.sum("trips").over(full_window)
    return bands.select(
        "band_miles",
        "trips",
        share.alias("cumulative_share"),
        "median_fare",
        "fare_per_mile",
    )
