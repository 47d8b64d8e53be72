"""Monetary amounts as integer cents, so that sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import CHARGE_COLUMNS


def cents(column: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null becomes 0.

    Rounding applies to the double times 100, not to its decimal representation: 1.005 gives 100.
    """
    # The cast truncates towards zero. F.round would allocate a BigDecimal for every row.
    rounded = (F.col(column) * 100 + F.signum(column) * 0.5).cast("long")
    return F.coalesce(rounded, F.lit(0))


def sum_in_billionths(column: str) -> Column:
    """Sum amounts as integer-valued decimals scaled by 1e9, so opposite amounts cancel exactly."""
    scaled = F.rint(F.col(column) * 1e9)
    # Casting a long to decimal is cheap, whereas a double is converted via a string.
    scaled_decimal = F.coalesce(
        scaled.try_cast("long"), scaled.try_cast("decimal(28, 0)")
    )
    return F.zeroifnull(F.sum(scaled_decimal))


def unexplained_cents() -> Column:
    """Return a trip's total minus the sum of its itemised charges, in cents."""
    return cents("total_amount") - sum(cents(charge) for charge in CHARGE_COLUMNS)
