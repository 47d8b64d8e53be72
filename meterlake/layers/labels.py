"""Enrich rows with zone and borough names by joining on location id.

These joins have no broadcast hint. Spark auto-broadcasts the location table because its file is
small, and would fall back to a shuffle join if it grew too large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.layers.gold import UNKNOWN

# The `service_zone` value for airport zones.
AIRPORT = "Airport"


def with_location(
    rows: DataFrame, locations: DataFrame, id_column: str, **labels: str
) -> DataFrame:
    """Left join location dimension columns, given as `alias="source_column"`; null if unmatched."""
    label_cols = [F.col(source).alias(name) for name, source in labels.items()]
    lookup_df = locations.select(F.col("location_id").alias(id_column), *label_cols)
    return rows.join(lookup_df, id_column, "left")


def with_borough(
    rows: DataFrame,
    locations: DataFrame,
    id_column: str = "pickup_location_id",
    output_column: str = "borough",
) -> DataFrame:
    """Add the zone's borough, defaulting to 'Unknown' for an unmatched zone or a null borough."""
    return with_location(
        rows, locations, id_column, **{output_column: "borough"}
    ).fillna({output_column: UNKNOWN})
