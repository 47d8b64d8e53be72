"""Time dimension: one row per distinct pickup or dropoff timestamp, growing with the fact table.

The table is partitioned by calendar month. A valid pickup falls within its trip's month, so the
only dependencies between partitions are the few dropoffs that fall in a later month. These
cross-month dropoffs are logged so that a merge reads and writes only the affected partitions.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.keys import surrogate_key
from meterlake.functions.months import first_day, month_of
from meterlake.functions.wallclock import date_of, day_of_week, hour_of, is_weekend
from meterlake.operators.joins import MaterializedLookup
from meterlake.session import bounded_tasks, run_concurrently
from meterlake.sources.scratch import materialize_with
from meterlake.sources.tables import MonthlyTable
from meterlake.sources.warehouse import Warehouse


def get_distinct_timestamps(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff timestamps of silver trips as `full_datetime`."""
    return _explode_timestamps(trips).distinct()


def build_time_dim(timestamps: DataFrame) -> DataFrame:
    """Derive the surrogate key and calendar attributes for each `full_datetime`."""
    day = date_of("full_datetime")
    return timestamps.select(
        surrogate_key("full_datetime").alias("datetime_key"),
        "full_datetime",
        day.alias("trip_date"),
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
        F.day(day).cast("long").alias("day"),
        hour_of("full_datetime").alias("hour"),
        day_of_week("full_datetime").alias("day_of_week"),
        is_weekend("full_datetime").alias("is_weekend"),
    )


def rebuild(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fully refresh the dimension and the cross-month dropoff log from the silver trips."""
    with bounded_tasks(warehouse.spark, _explode_timestamps(trips).count()):
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.dim_datetime.replace(
                build_time_dim(get_distinct_timestamps(trips))
            ),
            lambda: warehouse.datetime_crossings.replace(
                _get_cross_month_dropoffs(trips)
            ),
        )


def get_calendar_months(
    warehouse: Warehouse, months: Collection[str]
) -> dict[str, set[str]]:
    """Map each trip month to the calendar months that its timestamps fall in."""
    crossings = warehouse.datetime_crossings.read_months(months)
    dropoff_months = F.collect_set(month_of("full_datetime"))
    later_months = dict(crossings.groupBy("year_month").agg(dropoff_months).collect())
    return {month: {month, *later_months.get(month, ())} for month in months}


def merge(
    warehouse: Warehouse,
    months: Iterable[str],
    trips: DataFrame,
    read_trips: Callable[[list[str]], DataFrame],
) -> DataFrame:
    """Incrementally update the dimension, given the complete silver `trips` for `months`.

    A timestamp is retained while a trip from another month references it. `read_trips` loads the
    silver trips of the months that a replaced month's dropoffs fall in, and is never called for a
    new month. Returns `full_datetime`, `datetime_key` and `change` for each inserted or deleted
    timestamp. The merge is idempotent: a rerun returns no changes.
    """
    months = set(months)
    dimension = warehouse.dim_datetime
    log = warehouse.datetime_crossings
    crossing_months = set(log.months())
    # Keep the old log entries until the end, so that a retry after a failure still sees them.
    log.append(_get_cross_month_dropoffs(trips))
    later_months = (
        set().union(*get_calendar_months(warehouse, months).values()) - months
    )

    join_keys = ["full_datetime"]
    existing = dimension.read_months(months).select(join_keys)
    referenced = log.read_months(crossing_months - months).select(join_keys)
    if later_months & set(dimension.months()):
        crossings = MaterializedLookup(
            log.read_months(months).select(join_keys).distinct()
        )
        existing_crossings = crossings.attach_to(
            dimension.read_months(later_months).select(join_keys),
            join_keys,
            "left_semi",
        )
        existing = existing.union(existing_crossings)
        if months & crossing_months:
            later_timestamps = _explode_timestamps(read_trips(sorted(later_months)))
            referenced = referenced.union(
                crossings.attach_to(later_timestamps, join_keys, "left_semi").distinct()
            )

    is_still_referenced = (F.col("change") == "deleted") & (
        F.col("full_datetime") == F.col("used")
    )
    changes = _diff_timestamps(existing, _explode_timestamps(trips)).join(
        referenced.toDF("used"), is_still_referenced, "left_anti"
    )
    with bounded_tasks(
        warehouse.spark, existing.union(_explode_timestamps(trips)).count()
    ):
        changes = _apply(changes, dimension)
    if months & crossing_months:
        log.replace_months(_get_cross_month_dropoffs(trips), months)
    key = surrogate_key("full_datetime").alias("datetime_key")
    return changes.select("full_datetime", key, "change")


def _apply(changes: DataFrame, dimension: MonthlyTable) -> DataFrame:
    """Overwrite partitions with deletes, append to the rest and return the materialized changes."""
    is_deleted = F.col("change") == "deleted"
    changes, metrics = materialize_with(
        changes,
        losing=F.collect_set(F.when(is_deleted, _calendar_month())),
        gaining=F.collect_set(F.when(~is_deleted, _calendar_month())),
    )
    overwrite_months = [day.isoformat()[:7] for day in metrics["losing"]]
    inserted = changes.filter(~is_deleted).select("full_datetime")
    if overwrite_months:
        deleted = changes.filter(is_deleted)
        retained = dimension.read_months(overwrite_months).join(
            deleted, "full_datetime", "left_anti"
        )
        timestamps = retained.select("full_datetime").union(
            inserted.filter(_is_in_months(overwrite_months))
        )
        dimension.replace_months(build_time_dim(timestamps), overwrite_months)
    if set(metrics["gaining"]) - set(metrics["losing"]):
        dimension.append(
            build_time_dim(inserted.filter(~_is_in_months(overwrite_months)))
        )
    return changes


def _diff_timestamps(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the symmetric difference as inserts and deletes, using a single shuffle."""
    tagged = existing.select("full_datetime", F.lit(True).alias("is_stored")).union(
        incoming.select("full_datetime", F.lit(False))
    )
    return (
        tagged.groupBy("full_datetime")
        .agg(
            F.max("is_stored").alias("is_stored"),
            (~F.min("is_stored")).alias("is_wanted"),
        )
        .filter(F.col("is_stored") != F.col("is_wanted"))
        .select(
            "full_datetime",
            F.when(F.col("is_wanted"), "inserted").otherwise("deleted").alias("change"),
        )
    )


def _explode_timestamps(trips: DataFrame) -> DataFrame:
    timestamps = F.array("pickup_datetime", "dropoff_datetime")
    return trips.select(F.explode(timestamps).alias("full_datetime"))


def _calendar_month() -> Column:
    return F.trunc(date_of("full_datetime"), "month")


def _is_in_months(months: Iterable[str]) -> Column:
    return _calendar_month().isin(
        [date.fromisoformat(f"{month}-01") for month in months]
    )


def _get_cross_month_dropoffs(trips: DataFrame) -> DataFrame:
    dropoffs = trips.select(
        "year_month", F.col("dropoff_datetime").alias("full_datetime")
    )
    return dropoffs.filter(_calendar_month() != first_day("year_month")).distinct()
