"""Data marts for dashboards: a denormalized export of all trips and a daily summary by zone."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.money import cents
from meterlake.functions.wallclock import date_of, is_weekend
from meterlake.layers.gold import with_vendor_name
from meterlake.layers.labels import with_location
from meterlake.operators.joins import join_null_safe
from meterlake.sources.scratch import materialize_with
from meterlake.sources.tables import MonthlyTable
from meterlake.sources.warehouse import Warehouse


def build_trip_mart(
    trips: DataFrame, locations: DataFrame, vendors: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one denormalized row per silver trip, with dimension labels in place of ids."""
    df = with_vendor_name(trips, vendors).join(payments, "payment_type", "left")
    for prefix in ("pickup", "dropoff"):
        labels = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone"}
        df = with_location(df, locations, f"{prefix}_location_id", **labels)
    return df.select(
        "year_month",
        "pickup_datetime",
        "dropoff_datetime",
        is_weekend("pickup_datetime").alias("is_weekend"),
        "trip_duration_minutes",
        "vendor_name",
        "payment_type_name",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def export(mart_df: DataFrame, export_dir: str) -> MonthlyTable:
    """Write the mart to `<export_dir>/trip_mart`, where warehouse loads do not affect it.

    The previous export stays readable until the new files are complete, and is then replaced.
    """
    mart = MonthlyTable(mart_df.sparkSession, f"{export_dir}/trip_mart", mart_df.schema)
    mart.replace(mart_df)
    return mart


def build_daily_zone_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup date and zone."""
    trip_date = date_of("pickup_datetime").alias("trip_date")
    return trips.groupBy("year_month", trip_date, "pickup_location_id").agg(
        F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("revenue_cents")
    )


def refresh_daily_zones(warehouse: Warehouse, months: Collection[str]) -> None:
    """Recompute the daily zone summary for the given months from their published trips."""
    summary_df = build_daily_zone_summary(warehouse.silver_trips.read_months(months))
    warehouse.daily_zones.replace_months(
        summary_df.hint("rebalance", "year_month"), months
    )


def merge_daily_zones(
    warehouse: Warehouse, months: Iterable[str], trips: DataFrame
) -> DataFrame:
    """Merge `trips`, the complete silver data for `months`, into the daily zone summary.

    Only changed partitions are rewritten. Returns every key present before or after the merge with
    its new metrics and its `change`: 'inserted', 'updated', 'deleted' or 'unchanged'.
    """
    summary = warehouse.daily_zones
    months = list(months)
    existing_df = summary.read_months(months).withColumnsRenamed(
        {"trips": "old_trips", "revenue_cents": "old_cents"}
    )
    is_unchanged = (F.col("trips") == F.col("old_trips")) & (
        F.col("revenue_cents") == F.col("old_cents")
    )
    change_type = (
        F.when(F.isnull("old_trips"), "inserted")
        .when(F.isnull("trips"), "deleted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    join_keys = ["year_month", "trip_date", "pickup_location_id"]
    diff_df, observed = materialize_with(
        join_null_safe(build_daily_zone_summary(trips), existing_df, join_keys, "full")
        .select(*summary.schema.names, change_type.alias("change"))
        .fillna(0, ["trips", "revenue_cents"]),
        months=F.collect_set(
            F.when(F.col("change") != "unchanged", F.col("year_month"))
        ),
    )
    if observed["months"]:
        updated_df = diff_df.filter(
            F.col("year_month").isin(observed["months"]) & (F.col("trips") > 0)
        )
        summary.replace_months(
            updated_df.hint("rebalance", "year_month"), observed["months"]
        )
    other_months_df = summary.read_months(set(summary.months()) - set(months))
    return diff_df.union(other_months_df.withColumn("change", F.lit("unchanged"))).drop(
        "year_month"
    )
