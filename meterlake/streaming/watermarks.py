"""Watermarked streaming jobs and the table that captures their late-arriving trips."""

from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import to_event_time
from meterlake.layers import silver
from meterlake.schemas import BRONZE_TRIPS
from meterlake.sources import files
from meterlake.streaming.jobs import StreamJob
from meterlake.streaming.progress import StreamCheckpoint

# Months arrive in order, but rows within a month are unordered. A valid pickup falls in its file's
# month, so it lags the maximum event time by less than the length of the longest month.
WATERMARK_DELAY = "32 days"


def watermark_valid_trips(bronze_df: DataFrame) -> DataFrame:
    """Return valid trips with the pickup time as a watermarked `event_time` to bound state size.

    Validation runs first. Otherwise one pickup dated years ahead would advance the watermark and
    make all subsequent rows look late.
    """
    trips = silver.valid_trips(bronze_df).withColumn(
        "event_time", to_event_time("pickup_datetime")
    )
    return trips.withWatermark("event_time", WATERMARK_DELAY)


class WatermarkedJob(StreamJob):
    """A streaming job over `watermark_valid_trips` that checkpoints under `name`.

    Spark silently drops rows behind the watermark, so each committed batch's input files are
    scanned for late rows. Parquet statistics let the scan skip files without late data. The last
    scanned batch ID is recorded so that a restart catches up on any unscanned batches.
    """

    name: ClassVar[str]
    # Slide interval of the job's windows. A window accepts rows until the watermark passes its end.
    window_step: ClassVar[timedelta]

    def first_open_pickup(self, watermark: datetime) -> datetime:
        """Return the earliest pickup time whose windows are all still open."""
        return watermark - (watermark - datetime.min) % self.window_step

    def _after_batches(self) -> None:
        checkpoint = StreamCheckpoint(self.spark, self._progress(self.name))
        batch_ids = checkpoint.committed_batches()
        marker = self._progress(f"{self.name}_searched")
        last_id = (
            files.read_text(self.spark, marker)
            if files.exists(self.spark, marker)
            else ""
        )
        for batch_id in batch_ids[1:]:
            if batch_id <= int(last_id or 0):
                continue
            if watermark := checkpoint.closed_until(batch_id):
                cutoff = F.lit(self.first_open_pickup(watermark).isoformat()).cast(
                    "timestamp_ntz"
                )
                df = self.spark.read.schema(BRONZE_TRIPS).parquet(
                    *checkpoint.input_files(batch_id)
                )
                is_late = silver.is_valid() & (F.col("tpep_pickup_datetime") < cutoff)
                self._set_aside(df.filter(is_late), batch_id)
            files.write_bytes(self.spark, marker, str(batch_id).encode())
