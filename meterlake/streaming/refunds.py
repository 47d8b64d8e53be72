"""Match refunds to the trips they reverse, regardless of arrival order."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.keys import fingerprint
from meterlake.functions.months import month_of, months_since
from meterlake.functions.wallclock import date_of
from meterlake.layers import silver
from meterlake.operators.joins import join_null_safe, bloom_prefilter
from meterlake.operators.reshape import repeat_rows
from meterlake.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TRIP_KEY_COLUMNS,
    TIMESTAMP_NTZ,
    schema_of,
)
from meterlake.sources import files
from meterlake.sources.scratch import materialize, materialize_with, short_lived
from meterlake.sources.tables import LogTable, Table, from_records
from meterlake.streaming import sinks
from meterlake.streaming.jobs import StreamJob

_MATCH_COLUMNS = {
    "vendor_id": LONG,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "pickup_location_id": LONG,
    "dropoff_location_id": LONG,
    "fare_amount": DOUBLE,
}
_REFUND_COLUMNS = {"refund_month": STRING, "refund_payment_type": LONG}
ALERTS = schema_of(year_month=STRING, **_MATCH_COLUMNS, **_REFUND_COLUMNS)
LEDGER = schema_of(
    year_month=STRING,
    **_MATCH_COLUMNS,
    **_REFUND_COLUMNS,
    side=STRING,
    pickup_date=DATE,
    batch_id=LONG,
)
_RETENTION_CUTOFFS = schema_of(batch_id=LONG, first_open_month=STRING)
TRIP, REFUND = "trip", "refund"


class MatchLedger(Table):
    """Trips and refunds that can still be matched, partitioned by month, side and pickup date."""

    def enter(self, entries_df: DataFrame, batch_id: int) -> None:
        """Append materialized entries. Each task writes a date range or part of a skewed date."""
        partition_columns = ["side", "pickup_date"]
        num_partitions = self.spark.sparkContext.defaultParallelism
        salted_df = entries_df.withColumn("origin", F.hash(F.input_file_name()))
        salted_df = salted_df.repartitionByRange(
            num_partitions, *partition_columns, "origin"
        )
        sinks.append_batch(self, salted_df, batch_id, partition_columns)

    def read_days(self, side: str, pickup_dates: Iterable[date]) -> DataFrame:
        """Read one side's entries for the given pickup dates, scanning only those partitions."""
        date_strings = set(map(str, pickup_dates))
        paths = files.glob_paths(
            self.spark, f"{self.path}/year_month=*/side={side}/pickup_date=*"
        )
        return self._scan(
            [path for path in paths if path.rpartition("=")[2] in date_strings]
        )

    def expire(self, first_open_month: str) -> None:
        """Truncate the partitions of all months before `first_open_month`."""
        side_paths = files.glob_paths(self.spark, f"{self.path}/year_month=*/side=*")
        empty_df = from_records(self.spark, [], self.schema).drop("year_month")
        writer = empty_df.write.partitionBy("side").option(
            "partitionOverwriteMode", "static"
        )
        for month_path in {path.rpartition("/")[0] for path in side_paths}:
            if month_path.rpartition("=")[2] < first_open_month:
                writer.mode("overwrite").parquet(month_path)


class RefundAlerts(StreamJob):
    """Emits an alert for each match of a valid trip and a refund reported that month or the next.

    Both sides are buffered in a ledger table, from which each batch reads only the pickup dates it
    can match. A month is closed and truncated once rows reported two months later arrive; any
    further rows for it go to `late_rows`. A stream-stream join would keep two months of trips in
    state and send all duplicates of a record to one task.
    """

    reads = (
        *silver.CLEANING_INPUT_COLUMNS,
        "vendorid",
        "pulocationid",
        "dolocationid",
        "payment_type",
    )

    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        return [self._resumable(bronze_df, "refund_alerts").foreachBatch(self.process)]

    def result(self) -> DataFrame:
        return self._alerts().read().drop("year_month")

    def ledger(self) -> MatchLedger:
        return MatchLedger(self.spark, f"{self.folder}/refund_ledger", LEDGER)

    def process(self, bronze_df: DataFrame, batch_id: int) -> None:
        """Write the matches this batch completes and add rows that can still match to the ledger."""
        cutoff_log = LogTable(
            self.spark, self._progress("refund_horizons"), _RETENTION_CUTOFFS
        )
        prior_cutoffs_df = cutoff_log.read().filter(F.col("batch_id") < batch_id)
        first_open_month = (
            prior_cutoffs_df.agg(F.max("first_open_month")).first()[0] or ""
        )
        self.ledger().expire(first_open_month)

        in_refund_window = months_since("tpep_pickup_datetime", "year_month").isin(0, 1)
        candidates_df = bronze_df.filter(
            silver.is_valid() | ((F.col("fare_amount") < 0) & in_refund_window)
        )
        reporting_month = date_of(F.coalesce("refund_month", "year_month"))
        with short_lived(self.spark):
            entries_df, metrics = materialize_with(
                _to_ledger_entries(candidates_df),
                earliest=F.min("year_month"),
                next_open=F.max(month_of(F.add_months(reporting_month, -1))),
                trip_days=F.collect_set(
                    F.when(F.col("side") == TRIP, F.col("pickup_date"))
                ),
                refund_days=F.collect_set(
                    F.when(F.col("side") == REFUND, F.col("pickup_date"))
                ),
            )
            if not metrics["earliest"]:
                return
            if metrics["earliest"] < first_open_month:
                is_late = month_of("tpep_pickup_datetime") < first_open_month
                self._set_aside(candidates_df.filter(is_late), batch_id)
            new_df = entries_df.filter(F.col("year_month") >= first_open_month)
            trips_df = self._side(TRIP, new_df, metrics["refund_days"], batch_id)
            refunds_df = self._side(REFUND, new_df, metrics["trip_days"], batch_id)
            sinks.append_batch(
                self._alerts(),
                _find_new_matches(trips_df, refunds_df, batch_id),
                batch_id,
            )
            self.ledger().enter(
                new_df.filter(F.col("year_month") >= metrics["next_open"]), batch_id
            )
        cutoff_log.append(
            [{"batch_id": batch_id, "first_open_month": metrics["next_open"]}]
        )

    def _side(
        self, side: str, new_df: DataFrame, pickup_dates: list[date], batch_id: int
    ) -> DataFrame:
        """Union one side's new entries with its stored ones for dates the other side received."""
        stored_df = (
            self.ledger()
            .read_days(side, pickup_dates)
            .filter(F.col("batch_id") < batch_id)
        )
        incoming_df = new_df.filter(F.col("side") == side).withColumn(
            "batch_id", F.lit(batch_id)
        )
        return incoming_df.unionByName(stored_df).withColumn(
            "hash", fingerprint(*_MATCH_COLUMNS)
        )

    def _alerts(self) -> Table:
        return Table(self.spark, f"{self.folder}/refund_alerts", ALERTS)


def _to_ledger_entries(bronze_df: DataFrame) -> DataFrame:
    is_refund = F.col("fare_amount") < 0
    return silver.standardize_column_names(bronze_df).select(
        month_of("pickup_datetime").alias("year_month"),
        *TRIP_KEY_COLUMNS,
        F.abs("fare_amount").alias("fare_amount"),
        F.when(is_refund, F.col("year_month")).alias("refund_month"),
        F.when(is_refund, F.col("payment_type")).alias("refund_payment_type"),
        F.when(is_refund, REFUND).otherwise(TRIP).alias("side"),
        date_of("pickup_datetime").alias("pickup_date"),
    )


def _find_new_matches(
    trips_df: DataFrame, refunds_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the trip-refund matches completed by this batch.

    Duplicates are pre-aggregated to counts for the join and expanded only in the final alerts.
    """
    refunds_df = materialize(
        refunds_df.groupBy(*ALERTS.names, "hash", "batch_id").count()
    )
    trip_counts_df = (
        bloom_prefilter(trips_df, refunds_df, "hash")
        .groupBy(*_MATCH_COLUMNS, "batch_id")
        .count()
    )
    matches_df = (
        join_null_safe(
            refunds_df,
            trip_counts_df.toDF(*_MATCH_COLUMNS, "trip_batch", "trips"),
            list(_MATCH_COLUMNS),
        )
        .filter(F.greatest("batch_id", "trip_batch") == batch_id)
        .select(*ALERTS.names, (F.col("count") * F.col("trips")).alias("pairs"))
    )
    return repeat_rows(materialize(matches_df), "pairs")
