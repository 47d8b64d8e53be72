"""Table definitions for a warehouse directory."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from meterlake import schemas
from meterlake.sources import files
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import CalendarTable, LogTable, MonthlyTable, Table


class Warehouse:
    """Catalog of the tables under `root`, which defaults to a new temporary path for this run.

    Only one job may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_path(spark, "warehouse")

        def table(table_cls, relative_path, schema):
            return table_cls(spark, f"{self.root}/{relative_path}", schema)

        self.bronze_trips = table(MonthlyTable, "bronze/trips", schemas.BRONZE_TRIPS)
        self.lookups = {
            name: table(Table, f"bronze/{name}", schema)
            for name, schema in schemas.LOOKUPS.items()
        }

        self.silver_trips = table(MonthlyTable, "silver/trips", schemas.SILVER_TRIPS)
        self.quarantine = table(MonthlyTable, "silver/quarantine", schemas.QUARANTINE)

        self.fact_trips = table(MonthlyTable, "gold/fact_trips", schemas.FACT_TRIPS)
        self.dim_datetime = table(
            CalendarTable, "gold/dim_datetime", schemas.DIM_DATETIME
        )
        self.dim_location = table(Table, "gold/dim_location", schemas.DIM_LOCATION)
        self.dim_vendor = table(Table, "gold/dim_vendor", schemas.VENDOR_LOOKUP)
        self.dim_payment = table(Table, "gold/dim_payment", schemas.PAYMENT_LOOKUP)
        self.daily_zones = table(
            MonthlyTable, "gold/daily_zones", schemas.DAILY_ZONE_SUMMARY
        )

        self.gate_results = table(
            MonthlyTable, "quality/gate_results", schemas.GATE_RESULTS
        )
        self.quality_history = table(Table, "quality/history", schemas.QUALITY_HISTORY)
        self.refused_versions = table(
            MonthlyTable, "quality/refused", schemas.REJECTED_VERSIONS
        )
        self.test_results = table(Table, "quality/test_results", schemas.TEST_RESULTS)
        self.tested_months = table(
            Table, "quality/tested_months", schemas.TESTED_MONTHS
        )

        self.load_audit = table(LogTable, "log/loads", schemas.LOAD_AUDIT)
        self.task_attempts = table(LogTable, "log/task_attempts", schemas.TASK_LOG)
        self.settled_files = table(
            LogTable, "log/settled_files", schemas.PROCESSED_DELIVERIES
        )
        self.datetime_crossings = table(
            MonthlyTable, "log/crossings", schemas.DATETIME_CROSSINGS
        )
        self.code_usage = table(MonthlyTable, "log/code_usage", schemas.CODE_USAGE)

    def fill_if_absent(self, table: Table, initial_load: Callable[[], object]) -> None:
        """Run `initial_load` if `table` doesn't exist or an earlier attempt was interrupted."""
        marker_prefix = (
            f"{self.root}/log/first_fill{table.path.removeprefix(self.root)}"
        )
        start_marker = f"{marker_prefix}.begun"
        end_marker = f"{marker_prefix}.ended"
        was_started = files.exists(self.spark, start_marker)
        if table.exists() and was_started == files.exists(self.spark, end_marker):
            return
        if not was_started:
            files.write_bytes(self.spark, start_marker, b"")
        initial_load()
        if not files.exists(self.spark, end_marker):
            files.write_bytes(self.spark, end_marker, b"")

    def star_schema(self) -> dict[str, Table]:
        """Return the fact table and its four dimension tables, keyed by name."""
        return {
            "fact_trips": self.fact_trips,
            "dim_datetime": self.dim_datetime,
            "dim_location": self.dim_location,
            "dim_vendor": self.dim_vendor,
            "dim_payment": self.dim_payment,
        }

    def all_tables(self) -> dict[str, Table]:
        """Return all tables, keyed by attribute or lookup name."""
        tables = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }
        return tables | self.lookups
