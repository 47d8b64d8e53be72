"""Gold layer: the trip fact table and its time, location, vendor and payment dimensions."""

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.keys import surrogate_key
from meterlake.layers import silver, time_dimension
from meterlake.operators.reshape import value_counts
from meterlake.schemas import CODE_COLUMNS, FACT_TRIPS, TRIP_KEY_COLUMNS
from meterlake.session import bounded_tasks, run_concurrently
from meterlake.sources.dataset import get_distinct_months
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import repartition_for_monthly_write
from meterlake.sources.warehouse import Warehouse

UNKNOWN = "Unknown"


def fact_rows(trips: DataFrame) -> DataFrame:
    """Build one fact row per silver trip, without deduplicating on `trip_key`.

    A datetime key depends only on its timestamp, so it is computed here instead of joined from the
    time dimension. This avoids a shuffle.
    """
    keys = {
        "trip_key": surrogate_key(*TRIP_KEY_COLUMNS),
        "pickup_datetime_key": surrogate_key("pickup_datetime"),
        "dropoff_datetime_key": surrogate_key("dropoff_datetime"),
    }
    return trips.withColumns(keys).select(*FACT_TRIPS.names)


def build_location_dim(zone_lookup: DataFrame) -> DataFrame:
    """Build the location dimension. The publisher's zone id is stable, so it is the natural key."""
    return zone_lookup.withColumnRenamed("locationid", "location_id")


def build_vendor_dim(trips: DataFrame, vendor_lookup: DataFrame) -> DataFrame:
    """Build the vendor dimension from `trips`, so a missing lookup entry breaks no foreign key."""
    return with_vendor_name(trips.select("vendor_id").distinct(), vendor_lookup)


def with_vendor_name(rows: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add `vendor_name` from `vendors`, defaulting to 'Unknown'."""
    return rows.join(vendors, "vendor_id", "left").fillna({"vendor_name": UNKNOWN})


def rebuild(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Fully refresh silver and all five gold tables from `bronze` and the stored lookups."""
    trips = silver.valid_trips(bronze)
    source_months = get_distinct_months(bronze)
    months = {
        *source_months,
        *warehouse.silver_trips.months(),
        *warehouse.fact_trips.months(),
    }
    repartitioned_df = silver.valid_trips(
        repartition_for_monthly_write(bronze, source_months)
    )
    _write_gold_tables(
        warehouse,
        months,
        repartitioned_df,
        lambda: time_dimension.rebuild(warehouse, trips),
    )
    read_published_trips(warehouse)


def publish_months(warehouse: Warehouse, months: Iterable[str]) -> None:
    """Read the given months from bronze and `publish` them."""
    months = list(months)
    publish(warehouse, months, warehouse.bronze_trips.read_months(months))


def publish(warehouse: Warehouse, months: Collection[str], bronze: DataFrame) -> None:
    """Overwrite `months` in silver and gold from `bronze`, leaving other months unchanged."""
    trips = silver.valid_trips(bronze)
    read_silver = warehouse.silver_trips.read_months
    _write_gold_tables(
        warehouse,
        months,
        trips,
        lambda: time_dimension.merge(warehouse, months, trips, read_silver),
    )


def read_published_trips(warehouse: Warehouse) -> DataFrame:
    """Read the silver trips the fact table was built from and register them as a temp view.

    They are persisted with the facts, since bronze may later receive a file that fails the gate.
    """
    trips = warehouse.silver_trips.read()
    trips.createOrReplaceTempView(silver.SILVER_VIEW)
    return trips


def count_gold_rows_and_keys(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct keys of each gold table. A table's first column is its key."""
    table_counts = [
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.schema.names[0]).alias("distinct_keys"),
        )
        for name, table in warehouse.star_schema().items()
    ]
    # A trip has two timestamps, so no table exceeds twice the fact table's row count.
    with bounded_tasks(warehouse.spark, 2 * warehouse.fact_trips.read().count()):
        return materialize(reduce(DataFrame.union, table_counts))


def _write_gold_tables(
    warehouse: Warehouse,
    months: Collection[str],
    trips: DataFrame,
    write_time_dim: Callable[[], object],
) -> None:
    lookups = {name: table.read() for name, table in warehouse.lookups.items()}

    def write_vendor_dim(silver_df: DataFrame) -> None:
        code_usage = warehouse.code_usage
        code_usage.replace_months(
            value_counts(silver_df, ["year_month"], CODE_COLUMNS), months
        )
        vendor_usage = code_usage.read().filter(F.col("column_name") == "vendor_id")
        vendors = vendor_usage.select(F.col("value").alias("vendor_id"))
        warehouse.dim_vendor.replace(
            build_vendor_dim(vendors, lookups["vendor_lookup"])
        )

    def write_trips() -> None:
        warehouse.silver_trips.replace_months(trips, months)
        # Read silver back, already partitioned by month, so any repartition shuffle runs only once.
        silver_df = warehouse.silver_trips.read_months(months)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.fact_trips.replace_months(fact_rows(silver_df), months),
            lambda: write_vendor_dim(silver_df),
        )

    run_concurrently(
        warehouse.spark,
        write_time_dim,
        write_trips,
        lambda: warehouse.dim_location.replace(
            build_location_dim(lookups["zone_lookup"])
        ),
        lambda: warehouse.dim_payment.replace(lookups["payment_lookup"]),
    )
