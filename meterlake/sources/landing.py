"""Landing zone for source files as published: one Parquet input per month and CSV lookup tables."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import schemas
from meterlake.functions.months import checked_months
from meterlake.session import run_concurrently
from meterlake.sources import files
from meterlake.sources.dataset import Dataset
from meterlake.sources.drift import conform_trips, find_unknown_columns
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import (
    MonthlyTable,
    from_records,
    repartition_for_monthly_write,
)

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class LandingZone:
    """Read-only access to files in the landing zone.

    `trips_name` is the file name template for monthly inputs. Lookup file names default to
    `<lookup>.csv` and can be overridden in `lookup_names`.
    """

    spark: SparkSession
    folder: str
    trips_name: str = "cab_trips_{month}.parquet"
    lookup_names: Mapping[str, str] = field(default_factory=dict)

    def has_month(self, month: str) -> bool:
        return files.exists(self.spark, self._month_path(month))

    def read_as_published(self, month: str) -> DataFrame:
        """Read a month's input with its source schema."""
        return self.spark.read.parquet(self._required(self._month_path(month)))

    def read_month(self, month: str) -> DataFrame:
        """Read one input in the bronze schema, labelled with `month` regardless of pickup dates."""
        return self.read_months([month])

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read multiple months into a single DataFrame."""
        return self.read_noting_drift(months)[0]

    def read_noting_drift(
        self, months: Iterable[str]
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        """Return the trips for `months` in the bronze schema and the columns dropped per month.

        Each input is conformed separately because schemas drift between months.
        """

        def read_and_conform(month: str) -> tuple[DataFrame, list[str]]:
            raw_trips = self.read_as_published(month).withColumn(
                "year_month", F.lit(month)
            )
            return conform_trips(raw_trips, "year_month"), find_unknown_columns(
                raw_trips, "year_month"
            )

        months = checked_months(months)
        if not months:
            return from_records(self.spark, [], schemas.BRONZE_TRIPS), {}
        monthly_dfs, dropped_cols = zip(
            *run_concurrently(
                self.spark, *[partial(read_and_conform, m) for m in months]
            )
        )
        return reduce(DataFrame.union, monthly_dfs), dict(zip(months, dropped_cols))

    def has_lookup(self, name: str) -> bool:
        return files.exists(self.spark, self._lookup_path(name))

    def read_lookup(self, name: str) -> DataFrame:
        """Read a lookup CSV, failing on a bad header or malformed row instead of yielding nulls."""
        return self.spark.read.options(**CSV_OPTIONS).csv(
            self._required(self._lookup_path(name)),
            schema=schemas.LOOKUPS[name],
            enforceSchema=False,
            multiLine=True,
            mode="FAILFAST",
            # Use a random sentinel so only unquoted empty fields are null; "" stays an empty string.
            nullValue=uuid.uuid4().hex,
        )

    def _month_path(self, month: str) -> str:
        (month,) = checked_months([month])
        return f"{self.folder}/{self.trips_name.format(month=month)}"

    def _lookup_path(self, name: str) -> str:
        return f"{self.folder}/{self.lookup_names.get(name, f'{name}.csv')}"

    def _required(self, path: str) -> str:
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"{path} has not landed")
        return path


class ArchiveLandingZone(LandingZone):
    """A temporary landing zone populated from a dataset to replay its history through load jobs."""

    def __init__(self, dataset: Dataset):
        spark = dataset.spark
        super().__init__(
            spark, scratch_path(spark, "landing"), "trips/year_month={month}"
        )
        self.dataset = dataset

    def land_trips(
        self, only: Iterable[str] | None = None, skip: Iterable[str] = ()
    ) -> list[str]:
        """Write the trips partitioned by month in a single pass and return the months written."""
        trips = self.dataset.trips().filter(
            ~F.col("year_month").isin(checked_months(skip))
        )
        if only is not None:
            trips = trips.filter(F.col("year_month").isin(checked_months(only)))
        landing_table = MonthlyTable(
            self.spark, f"{self.folder}/trips", schemas.BRONZE_TRIPS
        )
        landing_table.replace(repartition_for_monthly_write(trips))
        return landing_table.months()

    def land_lookup(self, name: str) -> None:
        self.dataset.lookup(name).write.options(**CSV_OPTIONS).csv(
            self._lookup_path(name)
        )

    def land_lookups(self) -> None:
        """Write each lookup table present in the dataset to the landing zone as CSV."""
        names = filter(self.dataset.has, schemas.LOOKUPS)
        run_concurrently(
            self.spark, *[partial(self.land_lookup, name) for name in names]
        )

    def land_all(self, only: Iterable[str] | None = None) -> list[str]:
        """Run `land_trips` and `land_lookups` concurrently and return the months written."""
        return run_concurrently(
            self.spark, partial(self.land_trips, only), self.land_lookups
        )[0]
