"""Registry of queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.scratch import materialize
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming import figures, ingest, refunds, spells
from meterlake.streaming.jobs import StreamJob

PACKAGES = ("plans", "layers", "quality", "reports", "streaming", "network", "models")


def _snapshot_locations(warehouse: Warehouse) -> DataFrame:
    """Snapshot the location dimension, since a build may replace its files while a stream runs."""
    if not warehouse.dim_location.exists():
        raise FileNotFoundError(f"{warehouse.dim_location.path} has not been built yet")
    return materialize(warehouse.dim_location.read())


# Streaming job factories. Each job stores its tables under the warehouse root.
STREAM_JOBS: dict[str, Callable[[Warehouse], StreamJob]] = {
    "bronze_ingest": lambda w: ingest.BronzeIngest(w.spark, w.root),
    "silver_trips": lambda w: ingest.SilverFeed(
        w.spark, w.root, _snapshot_locations(w)
    ),
    "drop_repeats": lambda w: ingest.RepeatFilter(w.spark, w.root),
    "quality_monitor": lambda w: figures.QualityMonitor(w.spark, w.root),
    "hourly_zone_demand": lambda w: figures.HourlyZoneDemand(w.spark, w.root),
    "borough_speed": lambda w: figures.BoroughSpeed(
        w.spark, w.root, _snapshot_locations(w)
    ),
    "daily_revenue_upsert": lambda w: figures.DailyRevenue(w.spark, w.root),
    "zone_busy_spells": lambda w: spells.BusySpells(w.spark, w.root),
    "refund_alerts": lambda w: refunds.RefundAlerts(w.spark, w.root),
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the dataset queries (the public functions of each `queries` module), keyed by name."""
    modules = [import_module(f"meterlake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
