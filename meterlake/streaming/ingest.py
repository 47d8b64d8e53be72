"""Streaming jobs that ingest raw, cleaned and deduplicated trips."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.money import cents
from meterlake.layers import silver
from meterlake.layers.labels import with_location
from meterlake.schemas import BRONZE_TRIPS, QUARANTINE, TRIP_KEY_COLUMNS
from meterlake.sources.tables import Table
from meterlake.streaming import sinks
from meterlake.streaming.jobs import StreamJob
from meterlake.streaming.watermarks import WatermarkedJob, watermark_valid_trips

# A stream can't know how many months its next files span. A task that exceeds the concurrent
# writer limit falls back to sorting its rows, so its input split must fit in memory.
MAX_SPLIT_BYTES = 32 * 2**20


class BronzeIngest(StreamJob):
    """Appends every incoming row to bronze unchanged. `folder` can be used as a warehouse root."""

    TABLE = "bronze/trips"
    takes_any_order = True
    max_split_bytes = MAX_SPLIT_BYTES

    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        return [self._appending(bronze_df, self.TABLE)]

    def result(self) -> DataFrame:
        return Table(self.spark, f"{self.folder}/{self.TABLE}", BRONZE_TRIPS).read()

    def control_totals(self) -> DataFrame:
        """Return control totals per ingested month, for reconciliation against the source."""
        return (
            self.result()
            .groupBy("year_month")
            .agg(
                F.count("*").alias("row_count"),
                F.min("tpep_pickup_datetime").alias("first_pickup"),
                F.max("tpep_pickup_datetime").alias("last_pickup"),
                F.sum(cents("total_amount")).alias("total_cents"),
            )
        )


@dataclass
class SilverFeed(StreamJob):
    """Appends valid trips, enriched with zone names, to the clean table and quarantines the rest."""

    locations: DataFrame

    takes_any_order = True
    max_split_bytes = MAX_SPLIT_BYTES

    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._appending(self._labelled(bronze_df), "clean"),
            self._appending(silver.get_rejected_rows(bronze_df), "quarantine"),
        ]

    def result(self) -> DataFrame:
        return Table(
            self.spark, f"{self.folder}/clean", self._schema_of(self._labelled)
        ).read()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with their rejection reasons."""
        return Table(self.spark, f"{self.folder}/quarantine", QUARANTINE).read()

    def _labelled(self, bronze_df: DataFrame) -> DataFrame:
        trips_df = silver.valid_trips(bronze_df)
        trips_df = with_location(
            trips_df, self.locations, "pickup_location_id", pickup_zone="zone"
        )
        trips_df = with_location(
            trips_df, self.locations, "dropoff_location_id", dropoff_zone="zone"
        )
        return trips_df.select(
            "year_month",
            *TRIP_KEY_COLUMNS,
            "trip_distance",
            "fare_amount",
            "trip_duration_minutes",
            "pickup_hour",
            "pickup_zone",
            "dropoff_zone",
        )


class RepeatFilter(WatermarkedJob):
    """Appends the first occurrence of each valid trip; only exact duplicates are dropped.

    `dropDuplicates` would shuffle every duplicate of a record to one task, whereas an aggregation
    combines them map-side. A record is new if all its occurrences are in the same micro-batch.
    """

    name = "distinct"
    # The state holds a month of trips, so use RocksDB to keep it on disk instead of on the heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        writer = self._resumable(self._first_arrivals(bronze_df), self.name).outputMode(
            "update"
        )
        return [writer.foreachBatch(partial(sinks.append_batch, self._table()))]

    def result(self) -> DataFrame:
        return self._table().read()

    def first_open_pickup(self, watermark: datetime) -> datetime:
        return watermark + timedelta(microseconds=1)

    def _table(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/distinct", self._schema_of(self._first_arrivals)
        )

    @staticmethod
    def _first_arrivals(bronze_df: DataFrame) -> DataFrame:
        dedup_columns = silver.standardize_column_names(bronze_df).columns
        # In a stream, `current_timestamp` is the batch start time, checkpointed and reused on retry.
        trips_df = watermark_valid_trips(bronze_df).withColumn(
            "batch", F.current_timestamp()
        )
        return (
            trips_df.groupBy("event_time", *dedup_columns)
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
            .filter("is_new")
            .select(*dedup_columns)
        )
