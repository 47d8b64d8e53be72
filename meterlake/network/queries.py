"""Queries that run the graph analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers.from_dataset import read_locations, read_trips
from meterlake.network import chains, communities, paths, rank


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their centrality in the passenger flow graph."""
    return rank.zone_rank(read_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone-to-zone travel time matrix using shortest paths over observed routes."""
    return paths.fastest_paths(
        paths.compute_route_durations(read_trips(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas based on the trip volume between them."""
    return communities.detect_service_areas(
        read_trips(spark, data_dir), read_locations(spark, data_dir)
    )


def back_to_back_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chains of consecutive trips that one cab could have driven, by vendor and length."""
    return chains.chain_lengths(read_trips(spark, data_dir))
