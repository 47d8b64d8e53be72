"""Entry points for running end-to-end jobs on a dataset directory.

Jobs write to `warehouse_dir`, or to a temporary warehouse for the run if it is omitted.
Jobs that require populated tables initialize them only if they do not exist.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.months import month_range
from meterlake.layers import gold, marts, silver, time_dimension
from meterlake.layers.from_dataset import read_trips
from meterlake.plans import compaction, intake, monthly, recovery, redelivery
from meterlake.plans.task_log import BUILD, LOAD, RunState
from meterlake.session import run_concurrently
from meterlake.sources.dataset import Dataset, get_distinct_months
from meterlake.sources.landing import ArchiveLandingZone
from meterlake.sources.tables import repartition_for_monthly_write, utc_now_naive
from meterlake.sources.warehouse import Warehouse


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Load, validate, build and test each month, and return its status and row counts."""
    landing = ArchiveLandingZone(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    months = None if months is None else list(months)
    landed_months = landing.land_all(months)
    monthly.run_months(landing, warehouse, landed_months if months is None else months)
    return monthly.get_run_status(warehouse)


def single_month_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: str = "2023-01",
) -> DataFrame:
    """Process one month and return its top three pickup zones, or no rows if a stage fails."""
    landing = ArchiveLandingZone(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_all([month])
    return monthly.run_single_month(landing, warehouse, month).top_zones.drop("place")


def backfill_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill a warehouse seeded with only completed months, and report the action per month."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    landing = ArchiveLandingZone(dataset)
    attempts = dataset.task_attempts()
    recovery.restore_from_task_log(warehouse, landing, is_loaded=RunState.is_tested)
    completed_months = recovery.get_backfilled_months(warehouse)
    landed_months = landing.land_trips(skip=completed_months)
    return recovery.backfill(
        landing,
        warehouse,
        [*completed_months, *landed_months, *get_distinct_months(attempts)],
    )


def catch_up_to_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Process missed months (or only `months`) through gold; return monthly status and counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    landing = ArchiveLandingZone(dataset)
    attempts = dataset.task_attempts()
    known_months = (
        dataset.trips().select("year_month").union(attempts.select("year_month"))
    )
    all_months, _ = run_concurrently(
        spark,
        lambda: month_range(get_distinct_months(known_months)),
        landing.land_lookups,
    )
    recovery.restore_from_task_log(
        warehouse, landing, RunState.is_tested, is_published=RunState.is_tested
    )
    job = recovery.CatchUpJob(warehouse)
    target_months = all_months if months is None else list(months)
    landing.land_trips(only=target_months, skip=job.needing_no_file())
    job.run(landing, target_months)
    return job.report(all_months)


def resume_stopped_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Resume interrupted runs, and return each run's prior state and final bronze row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    landing = ArchiveLandingZone(dataset)
    landing.land_lookups()
    recovery.restore_from_task_log(
        warehouse,
        landing,
        # Assume that a load logged as running has already written its rows.
        is_loaded=lambda run: run.states.get(LOAD) in ("success", "running"),
        is_published=lambda run: run.states.get(BUILD) == "success",
    )
    landing.land_trips(
        only=recovery.get_months_awaiting_files(warehouse.task_attempts.read())
    )
    return recovery.resume(landing, warehouse, months).drop("halted_at")


def compact_bronze(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    target_rows: int = compaction.TARGET_ROWS,
) -> DataFrame:
    """Compact a bronze table loaded daily, and report each month's files before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = warehouse.bronze_trips
    dataset = Dataset(spark, data_dir)
    warehouse.fill_if_absent(
        bronze, lambda: compaction.write_daily_files(bronze, dataset.trips())
    )
    return compaction.Compaction(warehouse, target_rows).run()


def apply_later_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply redeliveries that pass the quality gate, and summarize each layer by month."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    initial_load = partial(intake.publish_originals, warehouse, dataset)
    warehouse.fill_if_absent(warehouse.silver_trips, initial_load)
    intake.apply_files(warehouse, dataset)
    return intake.build_layer_report(warehouse)


def reload_bronze_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reset bronze to the original data, load every redelivery, and return the load audit."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.bronze_trips.replace(dataset.trips_by_month())
    started_at = F.lit(utc_now_naive().isoformat()).cast("timestamp_ntz")
    redelivery.reload_months(warehouse, _read_redeliveries(dataset))
    audit = warehouse.load_audit.read().filter(F.col("loaded_at") >= started_at)
    return audit.drop("job", "dropped_columns", "loaded_at")


def latest_bronze_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild bronze from each month's latest file in a single write, and return it."""
    dataset = Dataset(spark, data_dir)
    bronze = Warehouse(spark, warehouse_dir).bronze_trips
    bronze.replace(
        repartition_for_monthly_write(
            _read_redeliveries(dataset).applied_to(dataset.trips())
        )
    )
    return bronze.read()


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each redelivery with the original data for its month."""
    dataset = Dataset(spark, data_dir)
    return redelivery.diff_redeliveries(dataset.trips(), _read_redeliveries(dataset))


def gated_redelivery_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and report each month's latest version that passes the quality gate."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    selected_versions = redelivery.publish_latest_valid_versions(
        warehouse, dataset.trips(), _read_redeliveries(dataset)
    )
    return monthly.with_row_counts(
        selected_versions, published_rows=warehouse.bronze_trips
    )


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild facts for redelivered months only, and report monthly counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.fact_trips
    months = get_distinct_months(dataset.trips())
    trips = silver.valid_trips(repartition_for_monthly_write(dataset.trips(), months))
    warehouse.fill_if_absent(facts, lambda: facts.replace(gold.fact_rows(trips)))
    return redelivery.refresh_facts(warehouse, _read_redeliveries(dataset), months)


def merge_dim_datetime(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge redeliveries into the time dimension, and return inserted and deleted timestamps."""
    trips = read_trips(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    initial_load = partial(time_dimension.rebuild, warehouse, trips)
    warehouse.fill_if_absent(warehouse.dim_datetime, initial_load)
    redeliveries = _read_redeliveries(Dataset(spark, data_dir))
    new_trips = silver.valid_trips(redeliveries.latest_rows())
    return time_dimension.merge(
        warehouse,
        redeliveries.months,
        new_trips,
        lambda months: trips.filter(trips.year_month.isin(months)),
    )


def merge_daily_zone_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge redeliveries into the daily zone summary, and return each row with its merge action."""
    warehouse = Warehouse(spark, warehouse_dir)
    summary = warehouse.daily_zones
    trips = read_trips(spark, data_dir)
    warehouse.fill_if_absent(
        summary, lambda: summary.replace(marts.build_daily_zone_summary(trips))
    )
    redeliveries = _read_redeliveries(Dataset(spark, data_dir))
    return marts.merge_daily_zones(
        warehouse, redeliveries.months, silver.valid_trips(redeliveries.latest_rows())
    )


def _read_redeliveries(dataset: Dataset) -> redelivery.Redeliveries:
    return redelivery.Redeliveries(dataset.deliveries(), dataset.redeliveries())
