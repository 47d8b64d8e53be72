"""Exact per-group quantiles that never load a large group into a single task.

Spark's `median` and `percentile` buffer all values of a group in one task's memory. This module
builds a histogram first, then ranks the distinct values in slices of bounded size::

    rank_values(trips, ["zone"], F.col("fare")).groupBy("zone").agg(median(), mean())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.running import running_totals
from meterlake.sources.scratch import materialize_with_count

MAX_VALUES_PER_SORT = 4_000_000

# Slices per power of two. For any data, doubles allow only a few million coarse slices, a few
# million fine slices per coarse slice, and a few million distinct values per fine slice.
_SLICE_RESOLUTIONS = {"_coarse": 2**9, "_fine": 2**30}
_LOG_OF_SMALLEST_DOUBLE = -1075


def rank_values(
    rows: DataFrame, keys: Sequence[str], value: Column, *partial_aggs: Column
) -> DataFrame:
    """Return one ranked row per group and distinct `value` (null too) for the aggregates below.

    `row_count` is the number of rows with that value. `partial_aggs` are additional aggregates over
    the same rows, so that sums can be computed in the same scan.
    """
    by_value = rows.groupBy(*keys, value.alias("value"))
    return rank_value_counts(
        by_value.agg(F.count("*").alias("row_count"), *partial_aggs), keys
    )


def rank_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank values like `rank_values`, from a precomputed `row_count` per group and `value`."""
    non_null_count = F.when(F.isnull("value"), 0).otherwise(F.col("row_count"))
    return running_totals_by_value(
        counts.withColumn("values", non_null_count), keys, ["values"]
    )


def running_totals_by_value(
    histogram: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add `running_totals` by ascending `value`, sliced as finely as the largest group requires."""
    histogram, row_count = materialize_with_count(histogram)
    magnitude = F.log2(F.abs("value")) - _LOG_OF_SMALLEST_DOUBLE
    signed_log = F.when(F.col("value") == 0, 0.0).otherwise(
        F.signum("value") * magnitude
    )
    slice_columns = []
    for name, resolution in _SLICE_RESOLUTIONS.items():
        if row_count <= MAX_VALUES_PER_SORT or _fits_sort_limit(
            histogram, [*keys, *slice_columns]
        ):
            break
        histogram = histogram.withColumn(name, F.floor(signed_log * resolution))
        slice_columns.append(name)
    return running_totals(histogram, keys, "value", weights, slice_columns).drop(
        *slice_columns
    )


def _fits_sort_limit(histogram: DataFrame, partition_keys: Sequence[str]) -> bool:
    return (
        histogram.groupBy(*partition_keys)
        .count()
        .filter(F.col("count") > MAX_VALUES_PER_SORT)
        .isEmpty()
    )


def quantile(level: float) -> Column:
    """Return the quantile, linearly interpolated at zero-based position level * (n - 1)."""
    position = level * (F.col("total_values") - 1)
    lower = _value_at_rank(F.floor(position) + 1)
    upper = _value_at_rank(F.ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - F.floor(position))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return quantile(0.5)


def nearest_rank(level: float) -> Column:
    """Return the smallest value whose cumulative relative frequency is at least `level`."""
    return _value_at_rank(F.ceil(level * F.col("total_values")))


def mean() -> Column:
    """Return the mean of the non-null values."""
    return F.try_divide(value_sum(), F.sum("values"))


def value_sum() -> Column:
    """Return the sum of the non-null values."""
    return F.sum(F.col("value") * F.col("values"))


def count_rows_where(condition: Column) -> Column:
    """Count the rows whose `value` satisfies `condition`."""
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("running_values") >= rank, F.col("value")))
