"""Time-series window operators that avoid sorting a key's entire history in one task.

Times are in microseconds (see `functions.wallclock`). Each operator partitions the timeline into
slices, processes them independently, and exchanges only aggregates or overlapping boundary rows
between them. Slices with more than `MAX_SLICE_ROWS` rows are subdivided.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.wallclock import DAY, MINUTE, date_of, from_micros, time_bucket
from meterlake.operators.joins import MaterializedLookup
from meterlake.operators.reshape import explode_records
from meterlake.operators.running import running_totals
from meterlake.sources.scratch import materialize

MAX_SLICE_ROWS = 500_000
SPLITS_PER_OVERSIZED_SLICE = 60


def assign_time_slices(events: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add `slice`: the start of the row's day, or of a finer interval if the day is oversized.

    `events` should be materialized and must have one row per key and time, with neither null.
    """

    def slice_start(width: int) -> Column:
        return time_bucket(time, width) * width

    partition_keys, width = [*keys, "slice"], DAY
    sliced = events.withColumn("slice", slice_start(width))
    while (
        width > MAX_SLICE_ROWS
        and (oversized := _find_oversized_slices(sliced, keys)).size
    ):
        width = max(width // SPLITS_PER_OVERSIZED_SLICE, 1)
        subslice = F.when(F.col("is_full"), F.greatest("slice", slice_start(width)))
        sliced = oversized.attach_to(sliced, partition_keys).withColumn(
            "slice", F.coalesce(subslice, "slice")
        )
        sliced = sliced.drop("is_full")
    return sliced


def _find_oversized_slices(
    sliced: DataFrame, keys: Sequence[str]
) -> MaterializedLookup:
    is_oversized = (F.count("*") > MAX_SLICE_ROWS).alias("is_full")
    return MaterializedLookup(
        sliced.groupBy(*keys, "slice").agg(is_oversized).filter("is_full")
    )


def drop_inner_ties(
    rows: DataFrame, keys: Sequence[str], time: str, *columns: str
) -> DataFrame:
    """Keep only the first and last row per key and time in oversized daily slices.

    Ties are ordered by `columns`, which must list every column except the keys and the time.
    """
    partition_keys = [*keys, "slice"]
    row = F.struct(*columns)
    sliced = rows.withColumn("slice", time_bucket(time, DAY))
    oversized = _find_oversized_slices(sliced, keys)
    if not oversized.size:
        return rows
    boundary_rows = materialize(
        oversized.attach_to(sliced, partition_keys, "left_semi")
        .groupBy(*keys, time)
        .agg(F.array_distinct(F.array(F.min(row), F.max(row))).alias("outer"))
        .select(*keys, time, F.inline("outer"))
    )
    return (
        oversized.attach_to(sliced, partition_keys, "left_anti")
        .select(*rows.columns)
        .unionByName(boundary_rows)
    )


def with_previous(
    events: DataFrame, keys: Sequence[str], time: str, *columns: str
) -> DataFrame:
    """Add `previous`: the time and `columns` of the key's preceding row, with unbounded lookback.

    Ties are ordered by `columns`. Rows with the same time cannot be split across slices, so apply
    `drop_inner_ties` first if there may be many of them.
    """
    sliced = assign_time_slices(events, keys, time)
    row = F.struct(time, *columns)
    previous_slice_last = (
        sliced.groupBy("slice", *keys)
        .agg(F.max(row).alias("last"))
        .select(
            *keys,
            "slice",
            F.lag("last").over(Window.partitionBy(*keys).orderBy("slice")),
        )
        .toDF(*keys, "slice", "carried")
    )
    previous_in_slice = F.lag(row).over(
        Window.partitionBy("slice", *keys).orderBy(time, *columns)
    )
    joined = sliced.join(previous_slice_last, ["slice", *keys])
    return joined.withColumn("previous", F.coalesce(previous_in_slice, "carried")).drop(
        "slice", "carried"
    )


def assign_overlapping_slices(
    rows: DataFrame, time: str, before: int, after: int
) -> DataFrame:
    """Assign rows to `slice`s extended by a lookback of `before` and a lookahead of `after`.

    Rows near a boundary are replicated to the adjacent slice, with `is_own` false on the copy.
    Slices are wide enough that about one row in eight is replicated.
    """
    event_time = F.col(time)
    width = max(8 * (before + after), MINUTE)
    slice_ids = F.sequence(
        time_bucket(event_time - after, width), time_bucket(event_time + before, width)
    )
    sliced = rows.withColumn("slice", F.explode(slice_ids))
    return sliced.withColumn("is_own", F.col("slice") == time_bucket(event_time, width))


def find_event_gaps(
    events: DataFrame, key: str, time: str, gap_threshold: int
) -> DataFrame:
    """Return the `start` and `end` of every gap in a key's events longer than `gap_threshold`.

    Such a gap cannot fit in a slice of that width, so only each slice's first and last events are
    needed. This leaves one row per key and time slice, regardless of the number of events.
    """
    slice_bounds = events.groupBy(
        key, time_bucket(time, gap_threshold).alias("slice")
    ).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    previous_time = F.lag("last").over(Window.partitionBy(key).orderBy("slice"))
    gaps = slice_bounds.select(
        key, previous_time.alias("start"), F.col("first").alias("end")
    )
    return gaps.filter(F.col("end") - F.col("start") > gap_threshold)


def with_range_sum(
    events: DataFrame, keys: Sequence[str], time: str, weight: str, radius: int
) -> DataFrame:
    """Add `nearby`: the key's total weight within `radius` of the row's time, including the row.

    Computed as the difference of two running sums. A sliding window frame would be re-aggregated
    for every row, which is quadratic for dense events. `events` must meet the requirements of
    `assign_time_slices`.
    """
    window = Window.partitionBy(*keys, "slice").orderBy(time)

    def cumulative_weight(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(weight).over(frame), F.lit(0))

    def sum_within_slices(rows: DataFrame) -> DataFrame:
        summed = rows.withColumn(
            "nearby", cumulative_weight(radius) - cumulative_weight(-radius - 1)
        )
        return summed.filter("is_own").select(*events.columns, "nearby")

    partition_keys = [*keys, "slice"]
    sliced = assign_overlapping_slices(events, time, before=radius, after=radius)
    oversized = _find_oversized_slices(sliced, keys)
    if not oversized.size:
        return sum_within_slices(sliced)
    oversized_rows = oversized.attach_to(sliced, partition_keys, "left_semi")
    oversized_sums = _with_sliced_range_sum(
        oversized_rows, partition_keys, time, weight, radius
    )
    regular_sums = sum_within_slices(
        oversized.attach_to(sliced, partition_keys, "left_anti")
    )
    return regular_sums.union(oversized_sums.select(*regular_sums.columns))


def _with_sliced_range_sum(
    rows: DataFrame, partition_keys: list[str], time: str, weight: str, radius: int
) -> DataFrame:
    """Compute range sums by looking up a sliced running sum at both bounds of each row's range.

    Narrower overlapping slices would not help, because the overlap itself cannot shrink.
    """
    event_time = F.col(time)
    bounds = [
        {"at": event_time + radius, "sign": 1},
        {"at": event_time - radius - 1, "sign": -1},
    ]
    probes = rows.filter("is_own").select("*", explode_records(bounds))
    points = materialize(
        rows.select(*partition_keys, event_time.alias("at"), weight)
        .union(probes.select(*partition_keys, "at", F.lit(0)))
        .groupBy(F.struct(*partition_keys).alias("cell"), "at")
        .agg(F.sum(weight).alias("sum"))
    )
    running_sums = running_totals(
        assign_time_slices(points, ["cell"], "at"), ["cell"], "at", ["sum"], ["slice"]
    )
    joined = probes.join(
        running_sums.select("cell.*", "at", "running_sum"), [*partition_keys, "at"]
    )
    range_sum = F.sum(F.col("sign") * F.col("running_sum")).alias("nearby")
    return joined.groupBy(*rows.columns).agg(range_sum)


def with_next_occurrence(
    events: DataFrame, key: str, time: str, condition: Column
) -> DataFrame:
    """Add `next_time`: the key's earliest time at or after the row's where `condition` holds.

    This is a forward as-of join on a non-null key, with unbounded lookahead. It searches the row's
    own slice first, then falls back to the first match in the key's later slices. `events` must
    meet the requirements of `assign_time_slices`.
    """
    sliced = assign_time_slices(events, [key], time)
    match_time = F.when(condition, F.col(time))
    later_slices = (
        Window.partitionBy(key)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_matches = (
        sliced.groupBy(key, "slice")
        .agg(F.min(match_time).alias("first"))
        .select(key, "slice", F.min("first").over(later_slices).alias("carried"))
    )
    lookahead_window = Window.partitionBy(key, "slice").orderBy(F.desc(time))
    return (
        sliced.join(later_matches, [key, "slice"])
        .withColumn(
            "next_time", F.coalesce(F.min(match_time).over(lookahead_window), "carried")
        )
        .drop("slice", "carried")
    )


def spread_over_slots(intervals: DataFrame, months: DataFrame, width: int) -> DataFrame:
    """Sum the other columns of `intervals` into every `slot` from `first_slot` through `last_slot`.

    The slot `width` must divide a day evenly. Slots are generated only for `months` (a `month`
    column of month start dates), so a decades-long interval costs a row per month, not per slot.
    """
    measures = [
        name for name in intervals.columns if name not in ("first_slot", "last_slot")
    ]
    sums = [F.sum(name).alias(name) for name in measures]

    def slot_to_month(slot_column: str) -> Column:
        return F.trunc(date_of(from_micros(F.col(slot_column) * width)), "month")

    def date_to_slot(day: Column) -> Column:
        return F.unix_date(day).cast("long") * (DAY // width)

    first_month = slot_to_month("first_slot")
    last_month = slot_to_month("last_slot")
    last_month_index = 12 * (F.year(last_month) - F.year(first_month)) + F.month(
        last_month
    )
    month_offsets = F.sequence(F.lit(0), last_month_index - F.month(first_month))
    monthly_intervals = (
        intervals.filter(F.col("first_slot") <= F.col("last_slot"))
        .withColumn("step", F.explode(month_offsets))
        .withColumn("month", F.add_months(first_month, "step"))
        .join(months, "month", "left_semi")
        .groupBy(
            F.greatest("first_slot", date_to_slot(F.col("month"))).alias("first"),
            F.least("last_slot", date_to_slot(F.add_months("month", 1)) - 1).alias(
                "last"
            ),
        )
        .agg(*sums)
    )
    slots = monthly_intervals.withColumn("slot", F.explode(F.sequence("first", "last")))
    return slots.groupBy("slot").agg(*sums)
