"""Compaction of the small files that incremental loads leave in bronze. Rows are unchanged."""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.money import cents
from meterlake.functions.wallclock import date_of
from meterlake.operators.joins import MaterializedLookup
from meterlake.schemas import BOOLEAN, BRONZE_TRIPS, LONG, STRING, columns_of, schema_of
from meterlake.sources import files
from meterlake.sources.tables import MonthlyTable, Table, from_records
from meterlake.sources.warehouse import Warehouse

TARGET_ROWS = 1_000_000
_REPORT_SCHEMA = schema_of(
    year_month=STRING, files_before=LONG, files_after=LONG, rewritten=BOOLEAN
)
_STAGING_SCHEMA = schema_of(**columns_of(BRONZE_TRIPS), piece=LONG)
_MANIFEST_SCHEMA = schema_of(year_month=STRING, file_name=STRING)


def write_daily_files(table: MonthlyTable, bronze: DataFrame) -> None:
    """Simulate daily loads by writing one file per pickup day of month in each month partition."""
    day = F.zeroifnull(F.day(date_of("tpep_pickup_datetime")))
    bucket_count = math.ceil(table.spark.sparkContext.defaultParallelism / 32)
    partition_id = 32 * F.pmod(F.hash("year_month"), F.lit(bucket_count)) + day
    table.replace(bronze.repartitionById(32 * bucket_count, partition_id))


@dataclass(frozen=True)
class Compaction:
    """Rewrites bronze months that have more files than `target_rows` needs, or an oversized file.

    Replacing a month partition is not atomic, so its rows are first staged along with a manifest
    of their source files. The next run restores any month that an interrupted run left incomplete.
    """

    warehouse: Warehouse
    target_rows: int = TARGET_ROWS

    def run(self) -> DataFrame:
        """Compact bronze and report each month's file counts, rewrite status and totals."""
        if self.target_rows < 1:
            raise ValueError("a file must hold at least one row")
        bronze = self.warehouse.bronze_trips
        self._finish_stopped_run()
        files_before = self._file_names()
        file_sizes = MaterializedLookup(self._file_sizes())
        month_stats = (
            file_sizes.entries.groupBy("year_month")
            .agg(F.sum("rows"), F.max("rows"))
            .collect()
        )
        target_file_counts = {
            month: math.ceil(row_count / self.target_rows)
            for month, row_count, max_file_rows in sorted(month_stats)
            if (len(files_before[month]) - 1) * self.target_rows >= row_count
            or max_file_rows > 2 * self.target_rows
        }
        if target_file_counts:
            self._copy_aside(file_sizes, target_file_counts)
            manifest_records = [
                {"year_month": m, "file_name": name}
                for m in target_file_counts
                for name in files_before[m]
            ]
            self._manifest.replace(
                from_records(bronze.spark, manifest_records, _MANIFEST_SCHEMA)
            )
            self._swap_in(list(target_file_counts))

        report_records = [
            dict(
                zip(
                    _REPORT_SCHEMA.names,
                    (
                        month,
                        len(files_before[month]),
                        len(names),
                        month in target_file_counts,
                    ),
                )
            )
            for month, names in self._file_names().items()
        ]
        total_cents = F.sum(cents("total_amount")).alias("total_cents")
        month_totals = (
            bronze.read()
            .groupBy("year_month")
            .agg(F.count("*").alias("row_count"), total_cents)
        )
        report = from_records(bronze.spark, report_records, _REPORT_SCHEMA)
        return report.join(month_totals, "year_month", "left").fillna(0)

    @property
    def _copy(self) -> MonthlyTable:
        return MonthlyTable(
            self.warehouse.spark,
            f"{self.warehouse.root}/compaction/rows",
            _STAGING_SCHEMA,
        )

    @property
    def _manifest(self) -> Table:
        return Table(
            self.warehouse.spark,
            f"{self.warehouse.root}/compaction/files",
            _MANIFEST_SCHEMA,
        )

    def _file_names(self) -> dict[str, set[str]]:
        bronze = self.warehouse.bronze_trips
        return {
            month: {
                path.rpartition("/")[2]
                for path in files.iter_data_files(bronze.spark, folder)
            }
            for month, folder in bronze.folders(bronze.months()).items()
        }

    def _located(self, months: list[str]) -> DataFrame:
        """Read bronze rows with their source `file` and their `row` index within it."""
        rows = self.warehouse.bronze_trips.read_months(months)
        if not months:
            return rows.withColumns({"file": F.lit(""), "row": F.lit(0)})
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumns({"file": metadata.file_name, "row": metadata.row_index})

    def _file_sizes(self) -> DataFrame:
        """Return each file's row count (`rows`) and row offset within its month (`before`)."""
        rows = self._located(self.warehouse.bronze_trips.months())
        file_sizes = rows.groupBy("year_month", "file").agg(F.count("*").alias("rows"))
        running_count = F.sum("rows").over(
            Window.partitionBy("year_month").orderBy("file")
        )
        return file_sizes.withColumn("before", running_count - F.col("rows"))

    def _copy_aside(
        self, file_sizes: MaterializedLookup, target_file_counts: dict[str, int]
    ) -> None:
        """Stage rows, assigning output files by row position so that skew cannot overfill one."""
        month_offsets = list(accumulate(target_file_counts.values(), initial=0))[:-1]
        month_offset = F.map_from_arrays(
            F.lit(list(target_file_counts)), F.lit(month_offsets)
        )[F.col("year_month")]
        file_index = F.call_function(
            "div", F.col("before") + F.col("row"), F.lit(self.target_rows)
        )
        rows = file_sizes.attach_to(
            self._located(list(target_file_counts)), ["year_month", "file"], "inner"
        )
        self._copy.replace(rows.withColumn("piece", month_offset + file_index))

    def _swap_in(self, months: list[str]) -> None:
        """Overwrite `months` from staging, one task per output file, then clear staging."""
        if months:
            rows = self._copy.read_months(months)
            (max_file_id,) = rows.agg(F.max("piece")).first()
            by_file = rows.repartitionById(max_file_id + 1, F.col("piece").cast("int"))
            self.warehouse.bronze_trips.replace_months(by_file, months)
        for table in (self._manifest, self._copy):
            table.replace(from_records(table.spark, [], table.schema))

    def _finish_stopped_run(self) -> None:
        """Restore months that an interrupted run left with missing files.

        Months with new files have since been swapped in or reloaded, and are skipped.
        """
        if not self._manifest.exists():
            return
        manifest = (
            self._manifest.read().groupBy("year_month").agg(F.collect_set("file_name"))
        )
        if files_before := dict(manifest.collect()):
            current_files = self._file_names()
            self._swap_in(
                [
                    m
                    for m, names in files_before.items()
                    if current_files.get(m, set()) < set(names)
                ]
            )
