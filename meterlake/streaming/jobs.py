"""Base class for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterlake.schemas import BRONZE_TRIPS
from meterlake.session import overridden, max_split_size_conf, unsorted_writes
from meterlake.sources.tables import Table, from_records
from meterlake.streaming import sinks

log = logging.getLogger(__name__)

# Evict expired state when the next file arrives instead of in a separate no-data micro-batch.
_STREAMING_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_POLL_INTERVAL_SECONDS = 5


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoints under `folder`.

    A new instance with the same `folder` resumes from the last checkpoint.
    """

    spark: SparkSession
    folder: str

    # The bronze columns the job reads, and the Spark configuration its queries require.
    reads: ClassVar[tuple[str, ...]] = tuple(BRONZE_TRIPS.names)
    settings: ClassVar[dict[str, str]] = {}
    takes_any_order: ClassVar[bool] = False
    max_split_bytes: ClassVar[int | None] = None

    @abstractmethod
    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        """Build the writers that process a bronze stream, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def late_rows(self) -> DataFrame:
        """Return the bronze rows that arrived after their state expired, which `result` excludes."""
        return self._late_table().read()

    def catch_up(self, bronze_df: DataFrame) -> None:
        """Process the files that have arrived since the job last ran, then stop."""
        self._run(
            [writer.trigger(availableNow=True) for writer in self.writers(bronze_df)]
        )

    def follow(self, bronze_df: DataFrame) -> None:
        """Process files as they arrive, until the job's queries are stopped or one fails."""
        self._run(self.writers(bronze_df))

    def _run(self, writers: list[DataStreamWriter]) -> None:
        queries: list[StreamingQuery] = []
        split_conf = (
            max_split_size_conf(self.spark, self.max_split_bytes)
            if self.max_split_bytes
            else {}
        )
        # File sources and sinks read this session's config on every batch, not just at startup.
        with unsorted_writes(self.spark), overridden(self.spark, split_conf):
            try:
                with overridden(self.spark, _STREAMING_CONF | self.settings):
                    for writer in writers:
                        queries.append(writer.start())
                self._await(queries)
            finally:
                for query in queries:
                    query.stop()

    def _await(self, queries: list[StreamingQuery]) -> None:
        while queries:
            queries = [
                q for q in queries if not q.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
            self._after_batches()

    def _after_batches(self) -> None:
        """Hook called every few seconds while the queries run, and once after they terminate."""

    def _set_aside(self, late_df: DataFrame, batch_id: int) -> None:
        if not late_df.isEmpty():
            sinks.append_batch(self._late_table(), late_df, batch_id)
            log.warning(
                "batch %d had rows of closed months: %s",
                batch_id,
                self._late_table().path,
            )

    def _late_table(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/late_rows/{type(self).__name__}", BRONZE_TRIPS
        )

    def _progress(self, name: str) -> str:
        return f"{self.folder}/progress/{name}"

    def _resumable(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.option("checkpointLocation", self._progress(name))

    def _appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a writer that appends to `<folder>/<name>`, partitioned by month.

        Spark's file sink guarantees exactly-once output.
        """
        writer = self._resumable(df, name).format("parquet").partitionBy("year_month")
        return writer.option("path", f"{self.folder}/{name}")

    def _schema_of(self, transform: Callable[[DataFrame], DataFrame]) -> StructType:
        """Return the output schema of `transform` when applied to bronze rows."""
        return transform(from_records(self.spark, [], BRONZE_TRIPS)).schema
