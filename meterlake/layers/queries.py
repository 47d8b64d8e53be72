"""Queries that build each layer from a dataset directory.

Jobs that write take a `warehouse_dir`. If it is omitted, they use a temporary warehouse.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers import bronze, gold, marts, silver, time_dimension
from meterlake.layers.from_dataset import build_warehouse, read_locations, read_trips
from meterlake.sources.dataset import Dataset
from meterlake.sources.landing import ArchiveLandingZone
from meterlake.sources.scratch import scratch_path
from meterlake.sources.warehouse import Warehouse


def load_bronze_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Load each month, reload the earliest to exercise idempotency, and return the bronze table."""
    landing = ArchiveLandingZone(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    months = None if months is None else sorted(months)
    landed_months = landing.land_trips(months)
    months = landed_months if months is None else months
    bronze.load_months(landing, warehouse, months)
    bronze.load_months(landing, warehouse, months[:1])
    return warehouse.bronze_trips.read()


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with standardized column names and register the `stg_trips` view."""
    return silver.register_silver_view(Dataset(spark, data_dir).trips())


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the quarantine table: raw rows rejected by cleaning, with the reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    silver.quarantine(warehouse, Dataset(spark, data_dir).trips_by_month())
    return warehouse.quarantine.read()


def fact_trips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the fact table: keys and measures of every valid trip."""
    fact_table = Warehouse(spark, warehouse_dir).fact_trips
    fact_table.replace(
        gold.fact_rows(silver.valid_trips(Dataset(spark, data_dir).trips_by_month()))
    )
    return fact_table.read()


def dim_datetime(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the time dimension: pickup and dropoff timestamps with calendar fields."""
    warehouse = Warehouse(spark, warehouse_dir)
    time_dimension.rebuild(warehouse, read_trips(spark, data_dir))
    return warehouse.dim_datetime.read()


def dim_location(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the location dimension, loading its CSV twice to exercise idempotency."""
    landing = ArchiveLandingZone(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_lookup("zone_lookup")
    bronze.load_lookup(landing, warehouse, "zone_lookup")
    bronze.load_lookup(landing, warehouse, "zone_lookup")
    warehouse.dim_location.replace(
        gold.build_location_dim(warehouse.lookups["zone_lookup"].read())
    )
    return warehouse.dim_location.read()


def dim_vendor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the vendor dimension: all vendors with valid trips, in the lookup or not."""
    vendor_table = Warehouse(spark, warehouse_dir).dim_vendor
    vendor_lookup = Dataset(spark, data_dir).lookup("vendor_lookup")
    vendor_table.replace(
        gold.build_vendor_dim(read_trips(spark, data_dir), vendor_lookup)
    )
    return vendor_table.read()


def dim_payment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the payment dimension, loading the payment lookup from CSV."""
    landing = ArchiveLandingZone(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_lookup("payment_lookup")
    bronze.load_lookup(landing, warehouse, "payment_lookup")
    warehouse.dim_payment.replace(warehouse.lookups["payment_lookup"].read())
    return warehouse.dim_payment.read()


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all five gold tables and return their row and distinct key counts."""
    return gold.count_gold_rows_and_keys(
        build_warehouse(Dataset(spark, data_dir), warehouse_dir)
    )


def export_trip_mart(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export and return the denormalized trip mart with all dimension labels."""
    dataset = Dataset(spark, data_dir)
    mart_df = marts.build_trip_mart(
        silver.valid_trips(dataset.trips_by_month()),
        read_locations(spark, data_dir),
        dataset.lookup("vendor_lookup"),
        dataset.lookup("payment_lookup"),
    )
    return marts.export(mart_df, export_dir or scratch_path(spark, "export")).read()
