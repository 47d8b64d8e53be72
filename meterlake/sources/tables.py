"""Parquet tables with a fixed schema, either unpartitioned or partitioned by month."""

import io
import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from itertools import islice
from typing import Any, ClassVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.functions.months import checked_months
from meterlake.session import can_use_concurrent_writers, unsorted_writes
from meterlake.sources import files

# Hex keys make up most of a fact row. Zstandard halves their size; Snappy doesn't compress them.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records, via Arrow to avoid starting Python workers."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def utc_now_naive() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the log tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def repartition_for_monthly_write(
    df: DataFrame, months: Collection[str] | None = None
) -> DataFrame:
    """Repartition `df` if needed, so tasks can write monthly partitions without buffering rows.

    If there are more months than a task has concurrent writers, rows are rebalanced into tasks of
    bounded size, splitting large months across tasks. Otherwise `df` is returned unchanged. Pass
    `months` to avoid scanning for the distinct months.
    """
    num_months = (
        df.select("year_month").distinct().count() if months is None else len(months)
    )
    return (
        df
        if can_use_concurrent_writers(num_months)
        else df.hint("rebalance", "year_month")
    )


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Reads return an empty DataFrame until the first write."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(self.path)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return from_records(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


class LogTable(Table):
    """A log table that is appended to a few records at a time."""

    def append(self, records: Iterable[Mapping[str, Any]]) -> None:
        """Atomically append the records as one small file, without running a Spark job."""
        buffer = io.BytesIO()
        filename = f"part-{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(records), to_arrow_schema(self.schema)), buffer
        )
        files.write_bytes(self.spark, f"{self.path}/_{filename}", buffer.getvalue())
        files.rename(self.spark, f"{self.path}/_{filename}", f"{self.path}/{filename}")


class MonthlyTable(Table):
    """A table partitioned by month, so each month can be read or overwritten independently.

    New files are staged and swapped in on job commit, so a failed write leaves existing data
    intact. Writes don't shuffle or sort, so a large month is written by many tasks and none of
    them has to buffer its rows.
    """

    partition_by: ClassVar[tuple[str, ...]] = ("year_month",)
    folder_name: ClassVar[str] = "year_month={:04d}-{:02d}"

    def months(self) -> list[str]:
        """List the months that have a partition, including truncated partitions."""
        pattern = "/".join([self.path, *[f"{name}=*" for name in self.partition_by]])
        year_months = [
            re.findall(r"\d+", path)[-2:]
            for path in files.glob_paths(self.spark, pattern)
        ]
        return sorted(
            f"{int(year):04d}-{int(month):02d}" for year, month in year_months
        )

    def folders(self, months: Iterable[str]) -> dict[str, str]:
        """Map the given months to their partition paths, omitting those that don't exist."""
        paths = {
            month: f"{self.path}/"
            + self.folder_name.format(*map(int, month.split("-")))
            for month in checked_months(months)
        }
        return {
            month: path
            for month, path in paths.items()
            if files.exists(self.spark, path)
        }

    def witnesses(self, months: Iterable[str]) -> dict[str, str]:
        """Return one data file per month. While it exists, the partition was not overwritten."""
        return {
            month: path
            for month, partition_path in self.folders(months).items()
            for path in islice(files.iter_data_files(self.spark, partition_path), 1)
        }

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read the given months without listing the files of other partitions."""
        if self._fed_by_stream():
            df = self.read()
            return df.where(df.year_month.isin(checked_months(months)))
        return self._scan(list(self.folders(months).values()))

    def rows_by_month(self, months: Iterable[str] | None = None) -> dict[str, int]:
        """Return row counts for the given months (default: all), omitting empty months.

        No data columns are read. Counts are cached until the partition directory changes.
        """
        paths = self.folders(self.months() if months is None else months)
        cache_keys = {
            month: files.get_folder_fingerprint(self.spark, path)
            for month, path in paths.items()
        }
        if uncached := [
            month for month, key in cache_keys.items() if key not in self._counts
        ]:
            row_counts = dict(
                self.read_months(uncached).groupBy("year_month").count().collect()
            )
            self._counts.update(
                {cache_keys[month]: row_counts.get(month, 0) for month in uncached}
            )
        return {
            month: count
            for month, key in cache_keys.items()
            if (count := self._counts[key])
        }

    @cached_property
    def _counts(self) -> dict[tuple, int]:
        return {}

    def replace(self, df: DataFrame) -> None:
        self.replace_months(df, self.months())

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_months(self, df: DataFrame, months: Iterable[str]) -> None:
        """Overwrite every month present in `df`, and truncate any of `months` absent from it."""
        old_files = self.witnesses(months)
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic partition overwrite skips months without new rows, leaving their old files behind.
        for old_file in old_files.values():
            if files.exists(self.spark, old_file):
                path = old_file.rpartition("/")[0]
                self._scan([]).drop(*self.partition_by).write.mode("overwrite").parquet(
                    path
                )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        if self._fed_by_stream():
            raise RuntimeError(
                f"{self.path} is fed by a stream, so batch jobs cannot write to it"
            )
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        with unsorted_writes(df.sparkSession):
            writer.mode(mode).options(**COMPRESSION_OPTIONS, **options).parquet(
                self.path
            )

    def _fed_by_stream(self) -> bool:
        """Check for a streaming file sink's metadata log. Only files committed to it are valid."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")


class CalendarTable(MonthlyTable):
    """A monthly table partitioned by separate numeric `year` and `month` columns."""

    partition_by = ("year", "month")
    folder_name = "year={}/month={}"
