"""Operators that expand one row into multiple rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COPIES_WITHOUT_REPARTITION = 8
COPIES_PER_CHUNK = 100_000


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a select expression that emits one row per record. Values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `row_count` per group, `column_name` and `value`, including nulls.

    All `columns` must have the same type.
    """
    # Group by position and look up the column name afterwards to avoid hashing it for every value.
    unpivoted = rows.select(
        *keys, F.posexplode(F.array(*columns)).alias("position", "value")
    )
    counts = unpivoted.groupBy(*keys, "position", "value").agg(
        F.count("*").alias("row_count")
    )
    column_name = F.lit(list(columns))[F.col("position")].alias("column_name")
    return counts.select(*keys, column_name, "value", "row_count")


def fill_gaps(
    counts: DataFrame, key: str, slot_column: str, slots: Column
) -> DataFrame:
    """Return a row per non-null `key` and element of the `slots` array, zero-filling gaps."""
    grid = counts.select(key).distinct().withColumn(slot_column, F.explode(slots))
    return grid.join(counts, [key, slot_column], "left").fillna(0)


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times (at least once), numbering the copies in `copy`.

    Rows with more than a few copies are first repartitioned across all cores, with large counts
    split into chunks, so that the explode is not concentrated in the few tasks holding those rows.
    """
    count = F.col(count_column).cast("long")
    chunk_size = F.lit(COPIES_PER_CHUNK).cast("long")
    is_low_fanout = count <= min(MAX_COPIES_WITHOUT_REPARTITION, COPIES_PER_CHUNK)
    low_fanout = rows.filter(is_low_fanout).withColumn("_first", F.lit(1))
    high_fanout = (
        rows.filter(~is_low_fanout)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, chunk_size)))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_first"
        )
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, count)
    )
    return (
        low_fanout.union(high_fanout)
        .withColumn("copy", F.explode(copy_numbers))
        .drop(count_column, "_first")
    )
