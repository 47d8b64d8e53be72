"""Audits that identify the rows behind quality gate and test failures and measure their impact."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.keys import fingerprint
from meterlake.functions.money import cents, unexplained_cents
from meterlake.functions.months import month_of, months_since
from meterlake.functions.wallclock import HOUR, SECOND, from_micros, to_micros
from meterlake.layers import silver
from meterlake.operators import timeline
from meterlake.operators.joins import (
    flag_bloom_matches,
    join_null_safe,
    bloom_prefilter,
)
from meterlake.operators.reshape import explode_records, value_counts
from meterlake.schemas import PAYMENT_CODES, RAW_TRIPS, ROUTE_COLUMNS, TRIP_KEY_COLUMNS
from meterlake.sources.scratch import materialize

# Accepted values for each categorical column, as defined by the data publisher.
ACCEPTED_NUMERIC_VALUES = {
    "payment_type": PAYMENT_CODES,
    "ratecodeid": (1, 2, 3, 4, 5, 6),
}
ACCEPTED_STRING_VALUES = {"store_and_fwd_flag": ("Y", "N")}

TRIP_COLUMNS = tuple(silver.STANDARD_NAMES.get(name, name) for name in RAW_TRIPS.names)


def unaccepted_codes(bronze: DataFrame) -> DataFrame:
    """Count codes and flags outside their accepted values per month, ignoring nulls."""

    def get_invalid_value(column: str, accepted_values: tuple) -> Column:
        return F.when(~F.col(column).isin(list(accepted_values)), F.col(column))

    invalid_numbers = {
        name: get_invalid_value(name, codes)
        for name, codes in ACCEPTED_NUMERIC_VALUES.items()
    }
    invalid_strings = {
        name: get_invalid_value(name, flags)
        for name, flags in ACCEPTED_STRING_VALUES.items()
    }
    records = [
        {
            "column_name": name,
            "number_value": invalid_numbers.get(name),
            "text_value": invalid_strings.get(name),
        }
        for name in [*invalid_numbers, *invalid_strings]
    ]
    return (
        bronze.select("year_month", explode_records(records))
        .dropna(how="all", subset=["number_value", "text_value"])
        .groupBy("year_month", "column_name", "number_value", "text_value")
        .agg(F.count("*").alias("row_count"))
    )


def out_of_month_pickups(bronze: DataFrame) -> DataFrame:
    """Count rows stored outside their pickup month's partition, and how many also appear in it.

    Rows also found in the correct partition are harmless duplicates; the rest are lost trips. A
    Bloom filter on the trip hash limits the shuffle and full comparison to candidate matches.
    """
    rows = silver.standardize_column_names(bronze).withColumns(
        {
            "months_late": months_since("pickup_datetime", "year_month"),
            "hash": fingerprint(*TRIP_KEY_COLUMNS),
        }
    )
    out_of_month_rows = materialize(
        rows.filter(F.col("months_late") != 0)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("rows"))
    )
    in_month_candidates = (
        bloom_prefilter(
            rows.filter(F.col("months_late") == 0), out_of_month_rows, "hash"
        )
        .select(*TRIP_COLUMNS, F.lit(True).alias("has_twin"))
        .distinct()
    )
    return (
        join_null_safe(out_of_month_rows, in_month_candidates, TRIP_COLUMNS, "left")
        .groupBy(
            "year_month",
            month_of("pickup_datetime").alias("pickup_month"),
            "months_late",
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("has_twin"), F.col("rows")).otherwise(0)).alias(
                "also_in_own_month"
            ),
        )
    )


def find_feed_gaps(trips: DataFrame, threshold_micros: int = 2 * HOUR) -> DataFrame:
    """Find gaps longer than `threshold_micros` between each vendor's consecutive pickups."""
    pickups = trips.dropna(subset="vendor_id").withColumn(
        "time", to_micros("pickup_datetime")
    )
    return timeline.find_event_gaps(
        pickups, "vendor_id", "time", threshold_micros
    ).select(
        "vendor_id",
        from_micros("start").alias("gap_start"),
        from_micros("end").alias("gap_end"),
        ((F.col("end") - F.col("start")) / SECOND).alias("gap_seconds"),
    )


def find_duplicate_keys(trips: DataFrame) -> DataFrame:
    """Find duplicate trip keys and classify each as 'exact_repeat' or 'different_trips'.

    The first pass shuffles only key hashes. Full rows are shuffled only for candidate duplicates.
    """
    hashed_trips = trips.withColumn("hash", fingerprint(*TRIP_KEY_COLUMNS))
    duplicate_hashes = hashed_trips.groupBy("hash").count().filter(F.col("count") > 1)
    variant_count = F.count("*")
    return (
        bloom_prefilter(hashed_trips, duplicate_hashes, "hash")
        .groupBy("year_month", *TRIP_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(*TRIP_KEY_COLUMNS, "year_month")
        .agg(
            F.sum("copies").alias("trips"),
            variant_count.alias("variants"),
            F.when(variant_count == 1, "exact_repeat")
            .otherwise("different_trips")
            .alias("kind"),
            F.min("fare_amount").alias("min_fare"),
            F.max("fare_amount").alias("max_fare"),
        )
        .filter(F.col("trips") > 1)
    )


def find_orphan_keys(
    trips: DataFrame, locations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find zone IDs and payment codes in `trips` that are missing from their dimension tables."""
    dimension_keys = dict.fromkeys(ROUTE_COLUMNS, locations.select("location_id"))
    dimension_keys["payment_type"] = payments.select("payment_type")
    join_keys = ["column_name", "missing_value"]
    valid_key_dfs = [
        ids.select(F.lit(name), "*").toDF(*join_keys)
        for name, ids in dimension_keys.items()
    ]
    return (
        value_counts(trips, ["year_month"], list(dimension_keys))
        .withColumnRenamed("value", "missing_value")
        .dropna(subset="missing_value")
        .join(reduce(DataFrame.union, valid_key_dfs), join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.sum("row_count").alias("trips"),
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
        )
    )


def reconcile_layers(
    bronze: DataFrame, locations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return monthly counts and revenue for bronze, rejected, fact and fully inner-joined rows."""
    is_fact = silver.is_valid().eqNullSafe(True)
    subtotals = bronze.groupBy(
        "year_month",
        "pulocationid",
        "dolocationid",
        "payment_type",
        is_fact.alias("is_fact"),
        (is_fact & F.col("vendorid").isNotNull()).alias("is_joined"),
    ).agg(F.count("*").alias("rows"), F.sum(cents("total_amount")).alias("cents"))
    zone_ids = locations.select("location_id")
    payment_codes = payments.select("payment_type")
    dimension_keys = {
        "pulocationid": zone_ids,
        "dolocationid": zone_ids,
        "payment_type": payment_codes,
    }
    for column, ids in dimension_keys.items():
        subtotals = subtotals.join(
            ids.toDF("listed"), F.col(column) == F.col("listed"), "left"
        )
        subtotals = subtotals.withColumn(
            "is_joined", F.col("is_joined") & F.col("listed").isNotNull()
        )
        subtotals = subtotals.drop("listed")

    layer_conditions = {
        "bronze": F.lit(True),
        "rejected": ~F.col("is_fact"),
        "fact": F.col("is_fact"),
        "joined": F.col("is_joined"),
    }
    totals = [
        F.sum(F.when(condition, F.col(measure)).otherwise(0)).alias(
            f"{layer}_{measure}"
        )
        for measure in ("rows", "cents")
        for layer, condition in layer_conditions.items()
    ]
    return subtotals.groupBy("year_month").agg(*totals)


def match_refunds(bronze: DataFrame) -> DataFrame:
    """Match refunds to valid trips and return monthly gross, refunded and net fares.

    A refund has the same trip key with a negated fare and cancels one matching trip. Both sides are
    pre-aggregated so duplicates cannot fan out the join. The first pass reads only refunds. Trips
    ruled out by their Bloom filter are aggregated by month alone, avoiding a per-trip shuffle.
    """
    charge_key = F.struct(*TRIP_KEY_COLUMNS, F.abs("fare_amount").alias("fare"))
    trip_hash = fingerprint(*TRIP_KEY_COLUMNS).alias("hash")
    refunds = materialize(
        silver.standardize_column_names(bronze.filter(F.col("fare_amount") < 0))
        .groupBy(charge_key.alias("charge"), trip_hash)
        .agg(F.count("*").alias("refunds"))
    )
    trips = silver.valid_trips(bronze).select("*", trip_hash)
    trips_with_refunds = (
        flag_bloom_matches(trips, refunds, "hash", "may_be_refunded")
        .groupBy(
            "year_month", F.when(F.col("may_be_refunded"), charge_key).alias("charge")
        )
        .agg(F.count("*").alias("trips"), F.sum(cents("fare_amount")).alias("cents"))
        .join(refunds, "charge", "left")
    )
    refunded_count = F.least("trips", F.zeroifnull("refunds"))
    gross_cents = F.sum("cents")
    refunded_cents = F.sum(cents("charge.fare") * refunded_count)
    return trips_with_refunds.groupBy("year_month").agg(
        F.sum("trips").alias("trips"),
        F.sum(refunded_count).alias("refunded_trips"),
        gross_cents.alias("gross_fare_cents"),
        refunded_cents.alias("refunded_fare_cents"),
        (gross_cents - refunded_cents).alias("net_fare_cents"),
    )


def find_total_mismatches(trips: DataFrame) -> DataFrame:
    """Summarize trips whose itemized charges do not sum to their total, per month and vendor."""
    discrepancy = F.col("gap")
    return (
        trips.dropna(subset="total_amount")
        .withColumn("gap", unexplained_cents())
        .groupBy("year_month", "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(discrepancy != 0).alias("mismatched_trips"),
            F.sum(discrepancy).alias("net_gap_cents"),
            F.max(F.abs(discrepancy)).alias("max_gap_cents"),
        )
    )
