"""Queries for the five dashboard charts, reading only the persisted star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.reports import demand, revenue
from meterlake.sources.warehouse import Warehouse


def top_pickup_zones(warehouse: Warehouse) -> DataFrame:
    """Return the three zones with the most pickups."""
    return demand.top_pickup_zones(
        warehouse.fact_trips.read(), warehouse.dim_location.read()
    )


def tip_by_hour(warehouse: Warehouse) -> DataFrame:
    """Return the mean tip percentage of card payments by pickup hour."""
    return revenue.tips_by_hour(warehouse.fact_trips.read())


def vendor_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the trip count and revenue by vendor name."""
    return revenue.by_vendor(warehouse.fact_trips.read(), warehouse.dim_vendor.read())


def monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Return the trip count and mean fare per month."""
    return revenue.monthly_trend(warehouse.fact_trips.read())


def weekend_comparison(warehouse: Warehouse) -> DataFrame:
    """Compare mean fare and duration between weekends and weekdays.

    The fact table stores the pickup time only as a foreign key. Facts are pre-aggregated by that
    key before joining the time dimension, so a timestamp shared by many trips cannot skew the join.
    """
    pickup_totals = (
        warehouse.fact_trips.read()
        .groupBy(F.col("pickup_datetime_key").alias("datetime_key"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            F.sum("trip_duration_minutes").alias("minutes"),
        )
    )
    return (
        pickup_totals.join(warehouse.dim_datetime.read(), "datetime_key")
        .groupBy("is_weekend")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
            (F.sum("minutes") / F.sum("trips")).alias("avg_duration_minutes"),
        )
    )


CHARTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    chart.__name__: chart
    for chart in (
        top_pickup_zones,
        tip_by_hour,
        vendor_revenue,
        weekend_comparison,
        monthly_trend,
    )
}
