"""Handle schema drift by conforming trip files to the bronze schema."""

from pyspark.sql import DataFrame

from meterlake.functions.wallclock import from_event_time
from meterlake.schemas import RAW_TRIPS

# Charge columns that were added over time and are missing from older files.
OPTIONAL_CHARGE_COLUMNS = {"congestion_surcharge", "airport_fee"}


class SchemaMismatchError(ValueError):
    """Raised when a trip file is missing required columns."""


def find_unknown_columns(raw_trips: DataFrame, *passthrough_cols: str) -> list[str]:
    """Return the columns that `conform_trips` drops, which the load should report."""
    return [
        name
        for name in raw_trips.columns
        if name.lower() not in (*RAW_TRIPS.names, *passthrough_cols)
    ]


def conform_trips(raw_trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, then the trip columns with their bronze order, names and types.

    Columns are matched by name, ignoring case and position, and unknown columns are dropped.
    Timestamps written as UTC keep their wall-clock values regardless of the session time zone.
    """
    source_cols = {name.lower(): f"`{name}`" for name in raw_trips.columns}
    missing = set(RAW_TRIPS.names) - source_cols.keys() - OPTIONAL_CHARGE_COLUMNS
    if missing:
        raise SchemaMismatchError(
            f"trip file lacks the columns {', '.join(sorted(missing))}"
        )
    casts = [
        f"CAST({source_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) {field.name}"
        for field in RAW_TRIPS
    ]
    ntz_cols = {
        name: from_event_time(f"`{name}`")
        for name, dtype in raw_trips.dtypes
        if dtype == "timestamp"
    }
    return raw_trips.withColumns(ntz_cols).selectExpr(*passthrough_cols, *casts)
