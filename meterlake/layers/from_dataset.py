"""Derive the layers directly from a dataset directory, using its trip history as bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers import gold, silver
from meterlake.session import run_concurrently
from meterlake.sources.dataset import Dataset
from meterlake.sources.warehouse import Warehouse


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's valid trips in the silver schema."""
    return silver.valid_trips(Dataset(spark, data_dir).trips())


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's zone lookup as the location dimension."""
    return gold.build_location_dim(Dataset(spark, data_dir).lookup("zone_lookup"))


def copy_lookups(dataset: Dataset, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's lookup tables with those present in the dataset."""
    names = filter(dataset.has, warehouse.lookups)
    tasks = [
        partial(warehouse.lookups[name].replace, dataset.lookup(name)) for name in names
    ]
    run_concurrently(dataset.spark, *tasks)


def build_warehouse(dataset: Dataset, warehouse_dir: str | None) -> Warehouse:
    """Load the dataset's lookups and build gold from all its trips, bypassing the quality gate."""
    warehouse = Warehouse(dataset.spark, warehouse_dir)
    copy_lookups(dataset, warehouse)
    gold.rebuild(warehouse, dataset.trips())
    return warehouse
