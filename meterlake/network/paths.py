"""All-pairs shortest travel times between zones, computed from observed route durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import SECOND, time_bucket
from meterlake.layers.silver import elapsed_micros
from meterlake.operators import quantiles
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import IterationCheckpointer, materialize_with_count


def compute_route_durations(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return `origin`, `destination` and `seconds` for each route with at least `min_trips` trips.

    `seconds` is the lower median duration, rounded up to a whole second.
    """
    inter_zone_trips = trips.filter(
        F.col("pickup_location_id") != F.col("dropoff_location_id")
    )
    ceil_seconds = time_bucket(elapsed_micros() + (SECOND - 1), SECOND)
    return (
        quantiles.rank_values(inter_zone_trips, ROUTE_COLUMNS, ceil_seconds)
        .filter(F.col("total_values") >= min_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(quantiles.nearest_rank(0.5))
        .toDF("origin", "destination", "seconds")
    )


def fastest_paths(routes: DataFrame) -> DataFrame:
    """Return the minimum `seconds` for each connected zone pair, breaking ties by fewest `hops`.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved in
    the previous iteration, by one edge each.
    """
    routes, route_count = materialize_with_count(routes)
    # Pack seconds and hops into a single cost so that a plain minimum breaks ties by hops. Every
    # candidate path has fewer hops than this limit.
    hop_limit = route_count + 2
    cost = F.col("seconds") * hop_limit + 1
    edges = routes.select("origin", "destination", cost).toDF(
        "destination", "onward", "leg_cost"
    )

    paths = routes.select(
        "origin", "destination", cost.alias("cost"), F.lit(True).alias("is_new")
    )
    improved_count = route_count
    checkpointer = IterationCheckpointer()
    while improved_count:
        current_paths = paths.select(
            "origin", "destination", "cost", F.col("cost").alias("known_cost")
        )
        extended_paths = (
            paths.filter("is_new")
            .join(edges, "destination")
            .filter(F.col("origin") != F.col("onward"))
            .select("origin", "onward", F.col("cost") + F.col("leg_cost"), F.lit(None))
        )
        is_new = ~F.min("cost").eqNullSafe(F.min("known_cost"))
        paths, metrics = checkpointer.materialize_with(
            current_paths.union(extended_paths)
            .groupBy("origin", "destination")
            .agg(F.min("cost").alias("cost"), is_new.alias("is_new")),
            improved=F.count_if("is_new"),
        )
        improved_count = metrics["improved"]
    return paths.select(
        F.col("origin").alias("from_location_id"),
        F.col("destination").alias("to_location_id"),
        F.call_function("div", F.col("cost"), F.lit(hop_limit)).alias("seconds"),
        F.pmod("cost", F.lit(hop_limit)).alias("hops"),
    )
