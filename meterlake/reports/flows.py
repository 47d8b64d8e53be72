"""Origin-destination flow and travel time reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.wallclock import HOUR, MINUTE, hour_of
from meterlake.layers.labels import AIRPORT, with_borough
from meterlake.layers.silver import elapsed_micros
from meterlake.operators import quantiles
from meterlake.operators.reshape import explode_records, fill_gaps
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import materialize


def flows_between_boroughs(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return trip count, revenue and share of origin trips per origin-destination borough pair."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    for endpoint in ("pickup", "dropoff"):
        routes = with_borough(
            routes, locations, f"{endpoint}_location_id", f"{endpoint}_borough"
        )
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
        .withColumn("origin_share", F.col("trips") / origin_total)
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Return the exact median and 90th percentile travel times and the mean speed per route."""
    ranked_durations = quantiles.rank_values(
        trips.dropna(subset=ROUTE_COLUMNS),
        ROUTE_COLUMNS,
        elapsed_micros().cast("double"),
        F.sum("trip_distance").alias("miles"),
    )
    return ranked_durations.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("row_count").alias("trips"),
        (quantiles.median() / MINUTE).alias("median_minutes"),
        (quantiles.quantile(0.9) / MINUTE).alias("p90_minutes"),
        (F.sum("miles") / (quantiles.value_sum() / HOUR)).alias("avg_mph"),
    )


def airport_traffic(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate trips, fares, tolls and fees by month, airport and direction ('from' or 'to')."""
    airports = locations.filter(F.col("service_zone") == AIRPORT).select(
        "location_id", "zone"
    )
    endpoints = [
        {"location_id": F.col("pickup_location_id"), "direction": "from"},
        {"location_id": F.col("dropoff_location_id"), "direction": "to"},
    ]
    group_keys = ["year_month", "location_id", "direction"]
    measures = {
        "trips": F.count("*"),
        "avg_fare": F.avg("fare_amount"),
        "tolls": F.coalesce(F.sum("tolls_amount"), F.lit(0.0)),
        "airport_fees": F.coalesce(F.sum("airport_fee"), F.lit(0.0)),
    }
    return (
        trips.select("*", explode_records(endpoints))
        .groupBy(*group_keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(airports, "location_id")
        .select(*group_keys, "zone", *measures)
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Return net flow (dropoffs minus pickups) and its running total by zone and hour of day."""
    events = [
        {
            "location_id": F.col(f"{endpoint}_location_id"),
            "hour_of_day": hour_of(f"{endpoint}_datetime"),
            "is_pickup": endpoint == "pickup",
        }
        for endpoint in ("pickup", "dropoff")
    ]
    is_pickup = F.col("is_pickup")
    counts = materialize(
        trips.select(explode_records(events))
        .dropna(subset="location_id")
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
        )
    )
    hours = F.sequence(F.lit(0), F.lit(23)).cast("array<long>")
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        fill_gaps(counts, "location_id", "hour_of_day", hours)
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )
