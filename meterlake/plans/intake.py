"""Ingestion of late-arriving files through the quality gate, keeping all layers consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.months import month_of
from meterlake.layers import gold, marts
from meterlake.layers.from_dataset import copy_lookups
from meterlake.plans import redelivery
from meterlake.plans.redelivery import ARRIVAL_ORDER, VERSION_KEY, Redeliveries
from meterlake.quality import integrity
from meterlake.schemas import PROCESSED_DELIVERIES
from meterlake.session import run_concurrently
from meterlake.sources.dataset import Dataset, get_distinct_months
from meterlake.sources.tables import repartition_for_monthly_write
from meterlake.sources.warehouse import Warehouse


def publish_originals(warehouse: Warehouse, dataset: Dataset) -> None:
    """Initialize a warehouse with each month's original version. Only valid months reach gold."""
    copy_lookups(dataset, warehouse)
    original_trips = dataset.trips()
    null_arrival_columns = {
        name: F.lit(None).cast(PROCESSED_DELIVERIES[name].dataType)
        for name in ARRIVAL_ORDER
    }
    versioned_trips = original_trips.withColumns(null_arrival_columns)
    validation_results = redelivery.validate_versions(
        versioned_trips, versioned_trips.select("year_month", *ARRIVAL_ORDER).distinct()
    )
    passing_trips = original_trips.filter(
        F.col("year_month").isin(
            get_distinct_months(validation_results.filter("passed"))
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze_trips.replace(dataset.trips_by_month()),
        lambda: gold.rebuild(warehouse, passing_trips),
        lambda: redelivery.record_rejected_versions(warehouse, validation_results),
        lambda: warehouse.settled_files.replace(validation_results),
    )


def apply_files(warehouse: Warehouse, dataset: Dataset) -> None:
    """Publish each month's latest redelivery that passes the quality gate, then test the warehouse.

    Files are validated in place, so a rejected file never reaches any layer. Files are marked as
    processed only after all other steps finish: a rerun repeats the work of an interrupted run, and
    otherwise writes nothing. A failed integrity test does not trigger a rollback.
    """
    processed = warehouse.settled_files.read()
    summary = warehouse.daily_zones
    pending = dataset.deliveries().join(processed, "delivery_id", "left_anti")
    redeliveries = Redeliveries(pending, dataset.redeliveries())
    if not redeliveries.months and summary.exists() and warehouse.test_results.exists():
        return
    validation_results = redelivery.validate_versions(
        redeliveries.all_rows(), redeliveries.files
    )
    outcomes = validation_results.select(*PROCESSED_DELIVERIES.names)
    latest_passing = _get_latest_passing_deliveries(processed.unionByName(outcomes))
    accepted = outcomes.join(latest_passing, list(VERSION_KEY), "left_semi").collect()
    months = {file.year_month for file in accepted}

    steps = [lambda: redelivery.record_rejected_versions(warehouse, validation_results)]
    if accepted:
        copy_lookups(dataset, warehouse)
        new_rows = redeliveries.rows_of(file.delivery_id for file in accepted)
        steps.append(
            lambda: redelivery.reload_months(warehouse, redeliveries, accepted)
        )
        steps.append(
            lambda: gold.publish(
                warehouse, months, repartition_for_monthly_write(new_rows, months)
            )
        )
    run_concurrently(warehouse.spark, *steps)

    stale_months = months | (
        set(warehouse.silver_trips.months()) - set(summary.months())
    )
    run_concurrently(
        warehouse.spark,
        lambda: marts.refresh_daily_zones(warehouse, stale_months),
        lambda: integrity.check_changes(warehouse),
    )
    outcomes.write.mode("append").parquet(warehouse.settled_files.path)


def build_layer_report(warehouse: Warehouse) -> DataFrame:
    """Report the published `delivery_id` and per-layer totals for each month that has a version."""

    def count_by_month(rows: DataFrame, alias: str, *extra_aggs: Column) -> DataFrame:
        return rows.groupBy("year_month").agg(F.count("*").alias(alias), *extra_aggs)

    processed = warehouse.settled_files.read()
    months = processed.select("year_month").union(
        warehouse.bronze_trips.read().select("year_month")
    )
    datetime_counts = warehouse.dim_datetime.read().groupBy("year", "month").count()
    month = month_of(F.make_date("year", "month", F.lit(1)))
    monthly_metrics = [
        _get_latest_passing_deliveries(processed),
        count_by_month(gold.read_published_trips(warehouse), "silver_rows"),
        count_by_month(
            warehouse.fact_trips.read(),
            "fact_rows",
            F.sum("total_amount").alias("revenue"),
        ),
        count_by_month(warehouse.daily_zones.read(), "summary_rows"),
        datetime_counts.select(
            month.alias("year_month"), F.col("count").alias("datetime_rows")
        ),
    ]
    report = months.distinct()
    for metrics in monthly_metrics:
        report = report.join(metrics, "year_month", "left")
    return report.fillna(
        0, [name for name in report.columns if name not in VERSION_KEY]
    )


def _get_latest_passing_deliveries(outcomes: DataFrame) -> DataFrame:
    latest_delivery_id = F.max(F.struct(*ARRIVAL_ORDER)).delivery_id.alias(
        "delivery_id"
    )
    return outcomes.filter("passed").groupBy("year_month").agg(latest_delivery_id)
