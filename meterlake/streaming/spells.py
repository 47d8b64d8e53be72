"""Sessionize pickups into periods of continuous demand per pickup zone."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.months import month_of
from meterlake.functions.wallclock import from_event_time
from meterlake.layers.silver import CLEANING_INPUT_COLUMNS
from meterlake.sources.tables import Table
from meterlake.streaming.progress import StreamCheckpoint
from meterlake.streaming.watermarks import WatermarkedJob, watermark_valid_trips

SESSION_GAP_MINUTES = 15
SESSION_GAP = f"{SESSION_GAP_MINUTES} minutes"


class BusySpells(WatermarkedJob):
    """Groups each zone's pickups into sessions with at most SESSION_GAP between pickups.

    A late pickup can still extend a session or merge two, so a session stays in the state store
    until the watermark passes it and is only then appended to a table. The result is the union of
    the table and the state store.
    """

    name = "spells"
    reads = (*CLEANING_INPUT_COLUMNS, "pulocationid")
    # Merge sessions locally before the shuffle so that a busy zone does not overload one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def writers(self, bronze_df: DataFrame) -> list[DataStreamWriter]:
        return [self._appending(self._spells(bronze_df), self.name)]

    def result(self) -> DataFrame:
        sessions = Table(
            self.spark, f"{self.folder}/spells", self._schema_of(self._spells)
        ).read()
        checkpoint_dir = self._progress(self.name)
        if StreamCheckpoint(self.spark, checkpoint_dir).committed_batches():
            state = (
                self.spark.read.format("statestore")
                .load(checkpoint_dir)
                .select("value.*")
            )
            sessions = sessions.unionByName(self._described(state))
        # A batch that stopped between write and commit leaves its sessions in both table and state.
        return sessions.drop("year_month").distinct()

    def first_open_pickup(self, watermark: datetime) -> datetime:
        return watermark - timedelta(minutes=SESSION_GAP_MINUTES, microseconds=-1)

    def _spells(self, bronze_df: DataFrame) -> DataFrame:
        trips = watermark_valid_trips(bronze_df).dropna(subset="pickup_location_id")
        session_window = F.session_window("event_time", SESSION_GAP)
        return self._described(
            trips.groupBy(session_window, "pickup_location_id").count()
        )

    @staticmethod
    def _described(sessions: DataFrame) -> DataFrame:
        first_pickup = from_event_time("session_window.start")
        last_pickup = from_event_time("session_window.end") - F.expr(
            f"INTERVAL {SESSION_GAP}"
        )
        return sessions.select(
            month_of(first_pickup).alias("year_month"),
            "pickup_location_id",
            first_pickup.alias("first_pickup"),
            last_pickup.alias("last_pickup"),
            F.col("count").alias("trips"),
        )
