"""Streaming jobs that maintain tables of running aggregates."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.money import cents
from meterlake.functions.months import month_of
from meterlake.functions.wallclock import HOUR, date_of, from_event_time
from meterlake.layers.labels import with_borough
from meterlake.layers.silver import CLEANING_INPUT_COLUMNS, elapsed_micros
from meterlake.quality.gate import DISTANCE_RANGE, FARE_MEAN
from meterlake.sources.tables import MonthlyTable
from meterlake.streaming import sinks
from meterlake.streaming.jobs import StreamJob
from meterlake.streaming.watermarks import WatermarkedJob, watermark_valid_trips


class AggregateUpsertJob(StreamJob):
    """Upserts the rows of a streaming aggregation that changed in each micro-batch.

    Rows hold totals rather than deltas, so retrying a batch is idempotent. Results are published
    immediately and updated as late trips arrive, so the latest windows never wait for the watermark.
    """

    name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def figures(self, bronze_df: DataFrame) -> DataFrame:
        """Aggregate to one row per combination of `keys`, with the `year_month` partition column."""

    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        staging_path = f"{self.folder}/staging/{self.name}"
        writer = self._resumable(self.figures(bronze_df), self.name).outputMode(
            "update"
        )
        return [
            writer.foreachBatch(
                partial(sinks.upsert, self._table(), self.keys, staging_path)
            )
        ]

    def result(self) -> DataFrame:
        df = self._table().read()
        return df if "year_month" in self.keys else df.drop("year_month")

    def _table(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.folder}/{self.name}", self._schema_of(self.figures)
        )


class HourlyZoneDemand(AggregateUpsertJob, WatermarkedJob):
    """Aggregates pickups and revenue per zone over one-hour tumbling windows."""

    name = "hourly_zone_demand"
    window_step = timedelta(hours=1)
    keys = ("hour_start", "pickup_location_id")
    reads = (*CLEANING_INPUT_COLUMNS, "pulocationid", "total_amount")

    def figures(self, bronze_df: DataFrame) -> DataFrame:
        window_start = from_event_time("window.start")
        return (
            watermark_valid_trips(bronze_df)
            .groupBy(F.window("event_time", "1 hour"), "pickup_location_id")
            .agg(
                F.count("*").alias("trips"),
                F.sum(F.zeroifnull("total_amount")).alias("revenue"),
            )
            .withColumns(
                {"hour_start": window_start, "year_month": month_of(window_start)}
            )
            .select("year_month", *self.keys, "trips", "revenue")
        )


@dataclass
class BoroughSpeed(AggregateUpsertJob, WatermarkedJob):
    """Aggregates trips and mean speed per borough over one-hour windows sliding by 15 minutes."""

    locations: DataFrame

    name = "borough_speed"
    window_step = timedelta(minutes=15)
    keys = ("window_start", "borough")
    reads = (*CLEANING_INPUT_COLUMNS, "pulocationid")

    def figures(self, bronze_df: DataFrame) -> DataFrame:
        window_start = from_event_time("window.start")
        return (
            with_borough(watermark_valid_trips(bronze_df), self.locations)
            .withColumn("hours", elapsed_micros() / HOUR)
            .groupBy(F.window("event_time", "1 hour", "15 minutes"), "borough")
            .agg(
                F.count("*").alias("trips"),
                (F.sum("trip_distance") / F.sum("hours")).alias("avg_mph"),
            )
            .withColumns(
                {"window_start": window_start, "year_month": month_of(window_start)}
            )
            .select("year_month", *self.keys, "trips", "avg_mph")
        )


class DailyRevenue(AggregateUpsertJob, WatermarkedJob):
    """Aggregates trips, revenue and tips per pickup date, vendor and payment type."""

    name = "daily_revenue"
    window_step = timedelta(days=1)
    keys = ("trip_date", "vendor_id", "payment_type")
    reads = (
        *CLEANING_INPUT_COLUMNS,
        "vendorid",
        "payment_type",
        "total_amount",
        "tip_amount",
    )

    def figures(self, bronze_df: DataFrame) -> DataFrame:
        window_start = from_event_time("window.start")
        return (
            watermark_valid_trips(bronze_df)
            .groupBy(F.window("event_time", "1 day"), "vendor_id", "payment_type")
            .agg(
                F.count("*").alias("trips"),
                F.sum(cents("total_amount")).alias("revenue_cents"),
                F.sum(cents("tip_amount")).alias("tip_cents"),
            )
            .withColumns(
                {
                    "trip_date": date_of(window_start),
                    "year_month": month_of(window_start),
                }
            )
            .select("year_month", *self.keys, "trips", "revenue_cents", "tip_cents")
        )


class QualityMonitor(AggregateUpsertJob):
    """Runs the quality gate's checks per month and vendor, setting `alert` if any fails.

    Checks that require a median are excluded.
    """

    name = "quality_monitor"
    takes_any_order = True
    keys = ("year_month", "vendor_id")
    reads = ("year_month", "vendorid", "fare_amount", "trip_distance")

    def figures(self, bronze_df: DataFrame) -> DataFrame:
        in_range = F.col("trip_distance").between(
            DISTANCE_RANGE.low, DISTANCE_RANGE.high
        )
        passes_checks = (
            FARE_MEAN.accepts(F.col("fare_mean"))
            & DISTANCE_RANGE.accepts(F.col("distance_share"))
            & (F.col("null_fares") == 0)
        )
        return (
            bronze_df.groupBy("year_month", F.col("vendorid").alias("vendor_id"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull("fare_amount")).alias("null_fares"),
                F.avg("fare_amount").alias("fare_mean"),
                F.avg(in_range.cast("int")).alias("distance_share"),
            )
            .withColumn("alert", ~passes_checks)
        )
