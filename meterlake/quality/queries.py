"""Profiling, validation and audit queries over a dataset directory."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers.from_dataset import build_warehouse, read_locations, read_trips
from meterlake.quality import audits, gate, integrity, profiling, route_norms, rules
from meterlake.sources.dataset import Dataset
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def profile_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the raw schema and profile row counts, fares, distances and suspect rows per month."""
    raw = Dataset(spark, data_dir).as_stored("trip_records")
    log.info("columns: %s", profiling.describe_columns(raw))
    return profiling.profile_months(raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of every raw column per month."""
    return profiling.column_profile(Dataset(spark, data_dir).trips())


def payment_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing metadata counts, fare statistics and revenue share per payment code."""
    return profiling.profile_payment_segments(Dataset(spark, data_dir).trips())


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule rejects per month."""
    return profiling.measure_rule_impact(Dataset(spark, data_dir).trips())


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare and distance distributions."""
    return profiling.distribution_drift(Dataset(spark, data_dir).trips())


def validate_bronze_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Run the five gate checks and persist the results; `month_success` marks buildable months."""
    bronze = Dataset(spark, data_dir).trips()
    return gate.validate_months(Warehouse(spark, warehouse_dir), bronze, months).results


def gate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five gate checks per month and vendor to find which vendors cause a month to fail."""
    return gate.validate_by_vendor(Dataset(spark, data_dir).trips())


def quality_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Update and return the history of quality gate metrics, with month-over-month changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    gate.validate_months(warehouse, Dataset(spark, data_dir).trips(), months)
    return gate.update_history(warehouse)


def configured_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the analyst-maintained rule table for every month."""
    dataset = Dataset(spark, data_dir)
    return rules.run_suite(
        dataset.trips(), rules.rules_from_table(dataset.quality_rules())
    )


def warehouse_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build silver and gold, then return the failure count and status of the 28 integrity tests."""
    warehouse = build_warehouse(Dataset(spark, data_dir), warehouse_dir)
    return integrity.check_warehouse(warehouse).results.drop("first_month")


def unaccepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment codes, rate codes and flags outside their accepted values."""
    return audits.unaccepted_codes(Dataset(spark, data_dir).trips())


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, early and misdated rows, and whether they also appear in their pickup month."""
    return audits.out_of_month_pickups(Dataset(spark, data_dir).trips())


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a vendor reported no trips."""
    return audits.find_feed_gaps(read_trips(spark, data_dir))


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys, distinguishing exact duplicates from key collisions."""
    return audits.find_duplicate_keys(read_trips(spark, data_dir))


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids and payment codes referenced by trips but missing from the lookup tables."""
    trips = read_trips(spark, data_dir)
    payments = Dataset(spark, data_dir).lookup("payment_lookup")
    return audits.find_orphan_keys(trips, read_locations(spark, data_dir), payments)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue across bronze, the fact table and fully joined reports."""
    dataset = Dataset(spark, data_dir)
    locations = read_locations(spark, data_dir)
    return audits.reconcile_layers(
        dataset.trips(), locations, dataset.lookup("payment_lookup")
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fares before and after refunds."""
    return audits.match_refunds(Dataset(spark, data_dir).trips())


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips whose charges do not sum to their total, by month and vendor."""
    return audits.find_total_mismatches(read_trips(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    return route_norms.find_fare_outliers(read_trips(spark, data_dir))


def impute_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with an unrecorded payment, imputing null passenger counts and rate codes."""
    return route_norms.impute_metadata(read_trips(spark, data_dir))
