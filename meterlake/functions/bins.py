"""Logarithmic binning for measures that span several orders of magnitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the signed log-scale bin index of a value. Zero has its own bin."""
    magnitude = F.ceil(F.log2(1 + F.abs(value)) * bins_per_doubling)
    return (F.signum(value) * magnitude).cast("long")
