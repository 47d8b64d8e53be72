"""Raw data profiling, used to choose cleaning rules and quality gate thresholds."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.money import sum_in_billionths
from meterlake.functions.months import next_month
from meterlake.layers.silver import CLEANING_RULES
from meterlake.operators import quantiles
from meterlake.operators.reshape import explode_records, value_counts
from meterlake.sources.scratch import materialize_with

PROFILED_COLUMNS = ("fare_amount", "trip_distance")


def describe_columns(raw: DataFrame) -> str:
    """Format the column names and types as a single line."""
    return ", ".join(f"{name} {dtype}" for name, dtype in raw.dtypes)


def profile_months(raw: DataFrame) -> DataFrame:
    """Return row counts, fare and distance statistics, and suspect row counts per month."""
    distance = F.col("trip_distance")
    suspect_conditions = {
        "fare_non_positive": F.col("fare_amount") <= 0,
        "distance_non_positive": distance <= 0,
        "zero_passenger": F.col("passenger_count") == 0,
        "dropoff_before_pickup": F.col("tpep_dropoff_datetime")
        <= F.col("tpep_pickup_datetime"),
    }
    ranked_fares = quantiles.rank_values(
        raw,
        ["year_month"],
        F.col("fare_amount"),
        F.min(distance).alias("shortest"),
        F.max(distance).alias("longest"),
        F.sum(distance).alias("miles"),
        F.count(distance).alias("distances"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in suspect_conditions.items()
        ],
    )
    return ranked_fares.groupBy("year_month").agg(
        F.sum("row_count").alias("row_count"),
        F.min("value").alias("fare_min"),
        F.max("value").alias("fare_max"),
        quantiles.mean().alias("fare_avg"),
        quantiles.median().alias("fare_median"),
        F.min("shortest").alias("distance_min"),
        F.max("longest").alias("distance_max"),
        F.try_divide(F.sum("miles"), F.sum("distances")).alias("distance_avg"),
        *[F.sum(name).alias(name) for name in suspect_conditions],
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return the data type and the row, null and exact distinct counts per month and column."""
    columns_by_type = defaultdict(list)
    for name, dtype in raw.drop("year_month").dtypes:
        columns_by_type[dtype].append(name)
    # Scan once per data type: each scan reads only its own columns and needs no cast to string.
    profiles = [
        value_counts(raw, ["year_month"], columns)
        .groupBy("year_month", "column_name", F.lit(dtype).alias("data_type"))
        .agg(
            F.sum("row_count").alias("row_count"),
            quantiles.count_rows_where(F.isnull("value")).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        for dtype, columns in columns_by_type.items()
    ]
    return reduce(DataFrame.union, profiles)


def profile_payment_segments(raw: DataFrame) -> DataFrame:
    """Return missing metadata counts, fare statistics and revenue share per payment code."""
    segments, totals = materialize_with(
        raw.groupBy("payment_type").agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("ratecodeid")).alias("missing_ratecode"),
            F.count_if(F.isnull("passenger_count")).alias("missing_passengers"),
            F.count_if(F.isnull("congestion_surcharge")).alias("missing_congestion"),
            F.avg("fare_amount").alias("avg_fare"),
            (F.count_if(F.col("fare_amount") <= 0) / F.count("*")).alias(
                "bad_fare_share"
            ),
            sum_in_billionths("total_amount").alias("revenue"),
        ),
        revenue=F.sum("revenue").cast("double"),
    )
    share = F.try_divide(F.col("revenue").cast("double"), F.lit(totals["revenue"]))
    return segments.withColumn("revenue_share", share).drop("revenue")


def measure_rule_impact(raw: DataFrame) -> DataFrame:
    """Count the rows each cleaning rule rejects per month, and those that fail only that rule."""
    rules_failed = sum(rule.fails().cast("int") for rule in CLEANING_RULES)
    rule_metrics = [
        {
            "rule_name": rule.name,
            "failed_rows": F.count_if(rule.fails()),
            "null_rows": F.count_if(rule.lacks_input()),
            "only_rule_rows": F.count_if(rule.fails() & (F.col("rules_failed") == 1)),
            "failed_share": F.count_if(rule.fails()) / F.count("*"),
        }
        for rule in CLEANING_RULES
    ]
    return (
        raw.withColumn("rules_failed", rules_failed)
        .groupBy("year_month")
        .agg(explode_records(rule_metrics))
    )


def distribution_drift(
    raw: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive calendar months."""
    keys = ["year_month", "column_name"]
    counts = value_counts(raw, ["year_month"], columns).dropna(subset="value")
    current_and_lagged = [
        {"year_month": F.col("year_month"), "now": F.col("row_count"), "before": 0},
        {
            "year_month": next_month("year_month"),
            "now": 0,
            "before": F.col("row_count"),
        },
    ]
    paired_counts = (
        counts.select("column_name", "value", explode_records(current_and_lagged))
        .groupBy(*keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cdf_diff = F.try_divide("running_now", "total_now") - F.try_divide(
        "running_before", "total_before"
    )
    return (
        quantiles.running_totals_by_value(paired_counts, keys, ["now", "before"])
        .groupBy(*keys)
        .agg(
            F.sum("now").alias("value_count"),
            F.sum("before").alias("previous_count"),
            F.max(F.abs(cdf_diff)).alias("max_gap"),
        )
        .filter(F.col("max_gap").isNotNull())
    )
