"""Entry points that run each streaming job by replaying a dataset's trips as incoming files."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers.from_dataset import read_locations
from meterlake.schemas import TRIP_KEY_COLUMNS
from meterlake.sources.dataset import Dataset
from meterlake.sources.scratch import scratch_path
from meterlake.streaming import figures, inbox, ingest
from meterlake.streaming.jobs import StreamJob
from meterlake.streaming.refunds import RefundAlerts
from meterlake.streaming.spells import BusySpells

Job = TypeVar("Job", bound=StreamJob)


def _run_replay_job(
    job_cls: type[Job], spark: SparkSession, data_dir: str, *lookups: DataFrame
) -> Job:
    job = job_cls(spark, scratch_path(spark, "stream"), *lookups)
    inbox.replay(Dataset(spark, data_dir).trips(), scratch_path(spark, "inbox"), job)
    return job


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into a bronze table across a restart and return its monthly control totals."""
    return _run_replay_job(ingest.BronzeIngest, spark, data_dir).control_totals()


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming trips and enrich them with zone names, quarantining rejected rows."""
    return _run_replay_job(
        ingest.SilverFeed, spark, data_dir, read_locations(spark, data_dir)
    ).result()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming valid trips, dropping records that a meter resent."""
    deduped_df = _run_replay_job(ingest.RepeatFilter, spark, data_dir).result()
    return deduped_df.select(
        "year_month", *TRIP_KEY_COLUMNS, "trip_distance", "fare_amount", "total_amount"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running data quality metrics and alerts per month and vendor."""
    return _run_replay_job(figures.QualityMonitor, spark, data_dir).result()


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pickups and revenue per zone, updating them as trips arrive out of order."""
    return _run_replay_job(figures.HourlyZoneDemand, spark, data_dir).result()


def stream_borough_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip speed per borough over a one-hour sliding window."""
    locations_df = read_locations(spark, data_dir)
    return _run_replay_job(figures.BoroughSpeed, spark, data_dir, locations_df).result()


def stream_daily_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by vendor and payment type, upserting it as late trips arrive."""
    return _run_replay_job(figures.DailyRevenue, spark, data_dir).result()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups into periods of uninterrupted demand."""
    return _run_replay_job(BusySpells, spark, data_dir).result()


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming refunds to the trips they reverse."""
    return _run_replay_job(RefundAlerts, spark, data_dir).result()
