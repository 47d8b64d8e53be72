"""Tests comparing the graph algorithms with dense-matrix reference implementations."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from meterlake.layers.from_dataset import read_locations
from meterlake.network import chains, communities, paths, queries, rank
from tests.builders import trip, make_valid_trips
from tests.comparing import query_pandas


def build_flow_matrix(routes) -> tuple[list[int], np.ndarray]:
    zones = sorted({int(zone) for route in routes for zone in route})
    flows = np.zeros((len(zones), len(zones)))
    np.add.at(flows, tuple(np.searchsorted(zones, np.transpose(routes))), 1)
    return zones, flows


def read_routes(data_dir: str, condition: str = "true") -> np.ndarray:
    query = f"SELECT pulocationid, dolocationid FROM valid_trips WHERE {condition}"
    return query_pandas(data_dir, query).dropna().to_numpy()


def make_trips_on_routes(spark, routes):
    return make_valid_trips(
        spark, [trip(pulocationid=start, dolocationid=end) for start, end in routes]
    )


def solve_exact_pagerank(routes) -> dict[int, float]:
    zones, flows = build_flow_matrix(routes)
    flows[flows.sum(axis=1) == 0] = 1
    transition_matrix = flows / flows.sum(axis=1, keepdims=True)
    size = len(zones)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )
    return dict(zip(zones, scores, strict=True))


def test_pagerank_matches_exact_solution(spark, data_dir):
    scores = dict(queries.zone_flow_rank(spark, data_dir).collect())
    assert scores == pytest.approx(
        solve_exact_pagerank(read_routes(data_dir)), rel=1e-8
    )


def test_pagerank_redistributes_dangling_node_scores(spark):
    routes = [(1, 2), (1, 2), (1, 3), (3, 3), (3, 1), (3, 4), (5, 1)]
    scores = dict(
        rank.zone_rank(make_trips_on_routes(spark, [*routes, (None, 9)])).collect()
    )
    assert scores == pytest.approx(solve_exact_pagerank(routes), rel=1e-8)


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    edges = query_pandas(
        data_dir,
        """
        SELECT pulocationid, dolocationid,
            list_sort(list(ceil(micros / 1e6)::BIGINT))[(count(*) + 1) // 2] AS seconds
        FROM valid_trips WHERE pulocationid <> dolocationid GROUP BY ALL HAVING count(*) >= 3
        """,
    ).to_numpy()
    size = edges[:, :2].max() + 1
    hop_penalty = 1 / 1024
    cost = np.full((size, size), np.inf)
    cost[edges[:, 0], edges[:, 1]] = edges[:, 2] + hop_penalty
    for via in range(size):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    np.fill_diagonal(cost, np.inf)
    expected = [
        (start, end, int(cost[start, end]), int(cost[start, end] % 1 / hop_penalty))
        for start, end in np.argwhere(np.isfinite(cost))
    ]
    assert (
        sorted(map(tuple, queries.zone_fastest_paths(spark, data_dir).collect()))
        == expected
    )


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    edges = [(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 4, 1), (1, 4, 12)]
    routes = spark.createDataFrame(edges, "origin long, destination long, seconds long")
    result = {row[:2]: row[2:] for row in paths.fastest_paths(routes).collect()}
    assert (result[1, 3], result[1, 4]) == ((10, 1), (11, 2))
    assert (4, 1) not in result


def test_community_modularity_meets_borough_baseline_and_is_near_local_optimum(
    spark, data_dir
):
    zones, flows = build_flow_matrix(
        read_routes(data_dir, "pulocationid <> dolocationid")
    )
    weights = flows + flows.T
    degrees = weights.sum(axis=1)
    total = weights.sum()
    modularity_matrix = (weights - np.outer(degrees, degrees) / total) / total

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels[None, :]].sum()

    result = (
        queries.zone_communities(spark, data_dir).toPandas().sort_values("location_id")
    )
    assert list(result.location_id) == zones
    assert list(result.trips) == list(degrees)
    assert result.community_id.equals(
        result.groupby("community_id").location_id.transform("min")
    )

    labels = result.community_id.to_numpy()
    boroughs = dict(
        read_locations(spark, data_dir).select("location_id", "borough").collect()
    )
    modularity = compute_modularity(labels)
    assert (
        modularity
        >= compute_modularity(np.array([repr(boroughs.get(zone)) for zone in zones]))
        - 1e-12
    )
    move_masks = [
        *np.eye(len(zones), dtype=bool),
        *[labels == label for label in set(labels)],
    ]
    for target in set(labels):
        for mask in move_masks:
            assert (
                compute_modularity(np.where(mask, target, labels)) <= modularity + 0.002
            )


def test_detects_two_communities_spanning_boroughs(spark, awkward_dir):
    cycle_edges = [(1, 3), (3, 5), (5, 1), (2, 4), (4, 6), (6, 2)] * 10
    trips = make_trips_on_routes(spark, [*cycle_edges, (1, 2)])
    result = communities.detect_service_areas(trips, read_locations(spark, awkward_dir))
    assert dict(result.drop("trips").collect()) == {1: 1, 3: 1, 5: 1, 2: 2, 4: 2, 6: 2}


@pytest.mark.parametrize("length", [2, 8, 9, 300])
def test_trip_chain_is_fully_traversed_across_months(spark, length):
    start = datetime(2023, 1, 31, 23)
    trips = [
        trip(start + timedelta(minutes=25 * i), pulocationid=i, dolocationid=i + 1)
        for i in range(length)
    ]
    late_pickup = trips[-1]["tpep_dropoff_datetime"] + timedelta(
        minutes=15, microseconds=1
    )
    unlinked = trip(late_pickup, pulocationid=length)
    result = chains.chain_lengths(make_valid_trips(spark, [*trips, *trips, unlinked]))
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 1, 10),
        (1, length, 1, 25 * length - 15),
    ]
