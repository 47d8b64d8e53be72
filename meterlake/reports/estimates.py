"""Approximate aggregates from fixed-size sketches, for when exact results would shuffle every trip.

Each input task builds one sketch per month. Sketches are first merged within shards, so no single
task has to merge all the sketches for a month or for the whole table.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterlake.functions.keys import fingerprint
from meterlake.operators.reshape import explode_records
from meterlake.operators.sampling import stratified_sample
from meterlake.quality.profiling import PROFILED_COLUMNS
from meterlake.schemas import ROUTE_COLUMNS, TRIP_KEY_COLUMNS

MERGE_SHARDS = 256
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A frequent-items sketch with k counters has an error of at most 3.5 / k of the total row count.
ROUTE_COUNTERS = 20_000


def _group_by_month_and_shard(df: DataFrame) -> GroupedData:
    shard = F.pmod(F.spark_partition_id(), F.lit(MERGE_SHARDS))
    return df.groupBy("year_month", shard.alias("shard"))


def monthly_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate fare and distance quantiles per month, and for the whole table as month 'all'."""
    sketches = [
        {
            "column_name": name,
            "value_count": F.count(name),
            "sketch": F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE),
        }
        for name in PROFILED_COLUMNS
    ]

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("year_month", "column_name").agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )

    monthly_sketches = merge_sketches(
        _group_by_month_and_shard(raw)
        .agg(explode_records(sketches))
        .filter("value_count > 0")
    )
    rollup_key = F.explode(F.array("year_month", F.lit("all")))
    with_total = merge_sketches(monthly_sketches.withColumn("year_month", rollup_key))
    percentile_records = [
        {
            "percent_level": F.lit(percentile).cast("long"),
            "value_count": F.col("value_count"),
            "estimate": F.kll_sketch_get_quantile_double(
                "sketch", F.lit(percentile / 100)
            ),
        }
        for percentile in PERCENTILES
    ]
    return with_total.select(
        "year_month", "column_name", explode_records(percentile_records)
    )


def distinct_keys(trips: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of timestamps, routes and trip keys."""

    def build_sketch(name: str, *columns: str) -> dict[str, str | Column]:
        sketch = F.hll_sketch_agg(fingerprint(*columns), DISTINCT_PRECISION)
        return {"key_name": name, "sketch": sketch}

    sketches = [
        build_sketch("timestamps", "pickup_datetime"),
        build_sketch("timestamps", "dropoff_datetime"),
        build_sketch("routes", *ROUTE_COLUMNS),
        build_sketch("trip_keys", *TRIP_KEY_COLUMNS),
    ]
    cumulative_window = Window.partitionBy("key_name").orderBy("year_month")
    return (
        _group_by_month_and_shard(trips)
        .agg(explode_records(sketches))
        .groupBy("year_month", "key_name")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "year_month",
            "key_name",
            F.hll_sketch_estimate("sketch").alias("month_estimate"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("running_estimate"),
        )
    )


def find_heavy_hitter_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every route with at least `min_share` of all trips; may include routes just below it."""
    max_error = 3.5 / ROUTE_COUNTERS
    if min_share <= 2 * max_error:
        raise ValueError(
            f"the sketch cannot tell shares up to {2 * max_error} from none"
        )
    # Upper bound on the number of routes that can reach the reporting threshold.
    max_candidates = ceil(1 / (min_share - 2 * max_error))
    merge_exprs = [
        F.expr(f"approx_top_k_combine(sketch, {ROUTE_COUNTERS})").alias("sketch"),
        F.sum("total_trips").alias("total_trips"),
    ]
    routes = trips.dropna(subset=ROUTE_COLUMNS).withColumn(
        "route", F.concat_ws(" ", *ROUTE_COLUMNS)
    )
    location_ids = F.split("item", " ").cast("array<long>")
    return (
        _group_by_month_and_shard(routes)
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {ROUTE_COUNTERS})").alias("sketch"),
            F.count("*").alias("total_trips"),
        )
        .groupBy("shard")
        .agg(*merge_exprs)
        # Use a constant key: a global aggregate would also run on empty input, failing the merge.
        .groupBy(F.lit("all"))
        .agg(*merge_exprs)
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
            "total_trips",
        )
        .filter(F.col("count") >= (min_share - max_error) * F.col("total_trips"))
        .select(
            *[
                location_ids[index].alias(name)
                for index, name in enumerate(ROUTE_COLUMNS)
            ],
            F.col("count").alias("estimated_trips"),
            "total_trips",
        )
    )


def draw_stratified_sample(
    trips: DataFrame, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample that covers every month and payment code."""
    strata = ["year_month", "payment_type"]
    projected = trips.select(*strata, *TRIP_KEY_COLUMNS, "trip_distance", "fare_amount")
    return stratified_sample(projected, strata, downsample_factor, seed)
