"""Readers for the trip history and its supporting tables, each stored as Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake import schemas
from meterlake.functions.months import checked_months
from meterlake.sources import files
from meterlake.sources.tables import repartition_for_monthly_write


@dataclass(frozen=True)
class Dataset:
    """Reader for `<folder>/<table>.parquet`, either a single file or a partitioned directory."""

    spark: SparkSession
    folder: str

    def trips(self) -> DataFrame:
        """Read the raw trips as originally published, labelled with their source file's month."""
        return self._read("trip_records", schemas.BRONZE_TRIPS)

    def trips_by_month(self) -> DataFrame:
        """Read `trips` repartitioned for a monthly write, even if source files mix many months."""
        return repartition_for_monthly_write(self.trips())

    def redeliveries(self) -> DataFrame:
        """Read redelivered trips, tagged with `delivery_id`, preserving any schema drift."""
        return self.as_stored("trip_redeliveries")

    def deliveries(self) -> DataFrame:
        """Read the delivery log, with one row per late-arriving file."""
        return self._read("deliveries", schemas.DELIVERIES)

    def lookup(self, table_name: str) -> DataFrame:
        """Read the zone, vendor or payment lookup table by its name in `schemas.LOOKUPS`."""
        return self._read(table_name, schemas.LOOKUPS[table_name])

    def task_attempts(self) -> DataFrame:
        """Read the scheduler log, with one row per month, task and attempt."""
        return self._read("task_attempts", schemas.TASK_ATTEMPTS)

    def quality_rules(self) -> DataFrame:
        """Read the analyst-defined rules that supplement the quality gate's checks."""
        return self._read("quality_rules", schemas.QUALITY_RULES)

    def has(self, table_name: str) -> bool:
        return files.exists(self.spark, self._path(table_name))

    def as_stored(self, table_name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self._path(table_name))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(table_name))
            .select(*schema.names)
        )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


def get_distinct_months(df: DataFrame) -> list[str]:
    """Return the distinct `year_month` values in ascending order."""
    return checked_months(
        row.year_month for row in df.select("year_month").distinct().collect()
    )
