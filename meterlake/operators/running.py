"""Running totals over groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import join_null_safe


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weights: Sequence[str],
    slice_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<weight>` (including the current row) and `total_<weight>` within each group.

    `order_by` must be unique within a group. `slice_columns` are listed from coarse to fine and
    must be non-decreasing in `order_by`. Each slice is sorted independently, then offset by the
    sum of the preceding slices.
    """
    partition_keys = [*keys, *slice_columns]
    window = Window.partitionBy(*partition_keys).orderBy(order_by)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumns(
        {f"running_{name}": F.sum(name).over(running_frame) for name in weights}
    )
    if not slice_columns:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return running.withColumns(
            {f"total_{name}": F.sum(name).over(full_frame) for name in weights}
        )

    slice_sums = rows.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    offsets = running_totals(
        slice_sums, keys, slice_columns[-1], weights, slice_columns[:-1]
    ).select(
        *partition_keys,
        *[
            (F.col(f"running_{name}") - F.col(name)).alias(f"_before_{name}")
            for name in weights
        ],
        *[f"total_{name}" for name in weights],
    )
    adjusted_totals = {
        f"running_{w}": F.col(f"running_{w}") + F.col(f"_before_{w}") for w in weights
    }
    joined = join_null_safe(running, offsets, partition_keys)
    return joined.withColumns(adjusted_totals).drop(
        *[f"_before_{name}" for name in weights]
    )
