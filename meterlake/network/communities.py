"""Community detection for service areas: zone groups with more internal trips than expected.

Communities are initialized from boroughs, and only changes that increase weighted modularity are
accepted. The algorithm alternates between moving zones to neighbouring communities until the
remaining gain is small, and merging communities.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.layers.labels import with_location
from meterlake.operators.joins import join_null_safe
from meterlake.operators.reshape import explode_records
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import (
    IterationCheckpointer,
    materialize_with_count,
    materialize_with,
)

# Moving all zones at once would make neighbours swap communities indefinitely.
PARALLEL_MOVE_FRACTION = 0.75


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each zone's `community`, with the `target` and modularity `gain` of its best move."""

    zones: DataFrame
    store: IterationCheckpointer
    modularity: float
    best_zone: int | None
    total_gain: float


class _Graph:
    """Undirected graph of trips between distinct zones, with each edge stored in both directions."""

    def __init__(self, trips: DataFrame):
        pickup, dropoff = map(F.col, ROUTE_COLUMNS)
        directions = [
            {"zone": pickup, "neighbour": dropoff},
            {"zone": dropoff, "neighbour": pickup},
        ]
        self.edges, metrics = materialize_with(
            trips.filter(pickup != dropoff)
            .groupBy(*ROUTE_COLUMNS)
            .count()
            .select(explode_records(directions), "count")
            .groupBy("zone", "neighbour")
            .agg(F.sum("count").alias("trips")),
            weight=F.sum("trips"),
        )
        self.weight = float(metrics["weight"] or 1)

    def assess(
        self, zones: DataFrame, checkpointer: IterationCheckpointer
    ) -> _CommunityAssignment:
        """Compute modularity and each zone's best move from `zone`, `degree` and `community`.

        Weights are normalized by the total graph weight. A zone's affinity (`pull`) for a community
        is the edge weight between them minus the expected weight, which is the zone's degree times
        the community's volume. A move's gain is twice the new affinity minus twice the current one.
        """
        nodes = self._with_volume(zones)
        neighbours = nodes.select("zone", "community", "volume").toDF(
            "neighbour", "target", "theirs"
        )
        community_weights = (
            self.edges.join(neighbours, "neighbour")
            .groupBy("zone", "target", "theirs")
            .agg((F.sum("trips") / self.weight).alias("tie"))
            .join(nodes, "zone")
        )
        degree_share = F.col("degree") / self.weight
        is_internal = F.col("target") == F.col("community")
        internal_weight = F.sum(F.when(is_internal, F.col("tie")).otherwise(0.0))
        current_affinity = internal_weight - degree_share * (
            F.col("volume") - degree_share
        )
        affinity = (F.col("tie") - degree_share * F.col("theirs")).alias("pull")
        best_move = F.max(F.when(~is_internal, F.struct(affinity, "target")))
        zones, metrics = checkpointer.materialize_with(
            community_weights.groupBy("zone", "degree", "community", "volume").agg(
                (internal_weight - degree_share * F.col("volume")).alias("modularity"),
                best_move.target.alias("target"),
                F.greatest(2 * (best_move.pull - current_affinity), F.lit(0.0)).alias(
                    "gain"
                ),
            ),
            modularity=F.coalesce(F.sum("modularity"), F.lit(0.0)),
            best_zone=F.max_by("zone", F.struct("gain", "zone")),
            total_gain=F.coalesce(F.sum("gain"), F.lit(0.0)),
        )
        return _CommunityAssignment(zones, checkpointer, **metrics)

    def merged(
        self, assignment: _CommunityAssignment, min_gain: float
    ) -> DataFrame | None:
        """Merge communities that are each other's best match and return the updated zones.

        Return None if no merge increases modularity by more than `min_gain`.
        """
        nodes = self._with_volume(assignment.zones).select(
            "zone", "community", "volume"
        )
        gain = 2 * (F.sum("trips") / self.weight - F.col("volume") * F.col("theirs"))
        pair = F.array_sort(F.array("community", "target"))
        merge_pairs, num_merges = materialize_with_count(
            self.edges.join(nodes, "zone")
            .join(nodes.toDF("neighbour", "target", "theirs"), "neighbour")
            .filter(F.col("community") != F.col("target"))
            .groupBy("community", "volume", "target", "theirs")
            .agg(gain.alias("gain"))
            .filter(F.col("gain") > min_gain)
            .groupBy("community")
            .agg(F.max_by(pair, F.struct("gain", pair)).alias("pair"))
            .groupBy(
                F.col("pair")[0].alias("into"), F.col("pair")[1].alias("community")
            )
            .agg(F.count("*").alias("willing"))
            .filter(F.col("willing") == 2)
        )
        if not num_merges:
            return None
        joined = assignment.zones.join(merge_pairs, "community", "left")
        return joined.withColumn("community", F.coalesce("into", "community"))

    def _with_volume(self, zones: DataFrame) -> DataFrame:
        volumes = zones.groupBy("community").agg(
            (F.sum("degree") / self.weight).alias("volume")
        )
        return zones.select("zone", "degree", "community").join(volumes, "community")


def detect_service_areas(
    trips: DataFrame, locations: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Return each zone's inter-zone `trips` and `community_id`, its community's smallest zone id.

    At convergence, no single zone move or pairwise merge adds more than `min_gain` to modularity.
    """
    graph = _Graph(trips)
    degrees = graph.edges.groupBy("zone").agg(F.sum("trips").alias("degree"))
    boroughs = with_location(degrees, locations, "zone", community="borough")
    zones = _relabel_by_min_zone(boroughs)
    checkpointers = {IterationCheckpointer(), IterationCheckpointer()}
    while zones is not None:
        assignment = _move_zones(graph, zones, checkpointers, min_gain)
        zones = graph.merged(assignment, min_gain)
    return _relabel_by_min_zone(assignment.zones).toDF(
        "location_id", "trips", "community_id"
    )


def _move_zones(
    graph: _Graph,
    zones: DataFrame,
    checkpointers: set[IterationCheckpointer],
    min_gain: float,
) -> _CommunityAssignment:
    """Move a sample of zones in parallel, reducing the fraction when modularity does not improve.

    The best single move is always included, and on its own is guaranteed to improve modularity. One
    of the two `checkpointers` holds the best assignment so far; the other is reused for candidates.
    """
    assignment = graph.assess(zones, next(iter(checkpointers)))
    move_fraction = PARALLEL_MOVE_FRACTION
    attempts = count()
    while assignment.total_gain > min_gain:
        random_value = F.xxhash64("zone", F.lit(next(attempts))) / 2.0**64 + 0.5
        should_move = (F.col("gain") > 0) & (
            (random_value < move_fraction) | (F.col("zone") == assignment.best_zone)
        )
        community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
        (spare_checkpointer,) = checkpointers - {assignment.store}
        candidate = graph.assess(
            assignment.zones.withColumn("community", community), spare_checkpointer
        )
        if candidate.modularity > assignment.modularity:
            assignment = candidate
            move_fraction = min(1.5 * move_fraction, PARALLEL_MOVE_FRACTION)
        else:
            move_fraction /= 2
    return assignment


def _relabel_by_min_zone(zones: DataFrame) -> DataFrame:
    labels = zones.groupBy("community").agg(F.min("zone").alias("name"))
    labeled = join_null_safe(zones, labels, ["community"])
    return labeled.select("zone", "degree", F.col("name").alias("community"))
