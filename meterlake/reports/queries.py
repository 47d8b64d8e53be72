"""Entry points that run each report against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers.from_dataset import read_locations, read_trips
from meterlake.reports import demand, estimates, fleet, flows, revenue
from meterlake.sources.dataset import Dataset


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three zones with the most pickups."""
    return demand.top_pickup_zones(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes per pickup borough and month."""
    return demand.top_routes(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def zone_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's monthly rank and rank change."""
    return demand.zone_ranks(read_trips(spark, data_dir))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense weekday-by-hour grid of pickup counts for each borough."""
    return demand.heatmap(read_trips(spark, data_dir), read_locations(spark, data_dir))


def daily_zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickup counts per zone with a 7-day moving average."""
    return demand.daily_trend(read_trips(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a borough's demand deviates sharply from the previous four weeks."""
    return demand.find_demand_anomalies(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean fare per month."""
    return revenue.monthly_trend(read_trips(spark, data_dir))


def vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue per vendor name."""
    vendors = Dataset(spark, data_dir).lookup("vendor_lookup")
    return revenue.by_vendor(read_trips(spark, data_dir), vendors)


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean fare and duration between weekends and weekdays."""
    return revenue.weekend_comparison(read_trips(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by month, vendor and payment type, with all subtotals."""
    return revenue.cube(read_trips(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of card, cash, unrecorded and other payments by month and borough."""
    return revenue.payment_mix(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip percentage of card payments by pickup hour."""
    return revenue.tips_by_hour(read_trips(spark, data_dir))


def early_tip_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and pooled card tip percentages by pickup hour and airport flag."""
    trips = read_trips(spark, data_dir)
    return revenue.tips_by_hour_and_airport(trips, read_locations(spark, data_dir))


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distribution and fare per mile by distance band."""
    return revenue.fares_by_distance(read_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue per origin-destination borough pair."""
    return flows.flows_between_boroughs(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel times and the mean speed per route."""
    return flows.travel_times(read_trips(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares, tolls and fees by month, airport and direction."""
    return flows.airport_traffic(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net flow (dropoffs minus pickups) by zone and hour of day."""
    return flows.net_flow(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.peak_concurrency(read_trips(spark, data_dir))


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate trip durations and fares across the clock hours each trip spans."""
    return fleet.occupied_time(read_trips(spark, data_dir))


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from a dropoff to the next pickup in the same zone."""
    return fleet.next_pickup_wait_times(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per zone that could have been pooled with another trip."""
    return fleet.pooling_potential(read_trips(spark, data_dir))


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of raw fares and distances, per month and overall."""
    return estimates.monthly_quantiles(Dataset(spark, data_dir).trips())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of timestamps, routes and trip keys."""
    return estimates.distinct_keys(read_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips, with approximate counts."""
    return estimates.find_heavy_hitter_routes(read_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample covering every month and payment type stratum."""
    return estimates.draw_stratified_sample(read_trips(spark, data_dir))
