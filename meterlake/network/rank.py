"""Zone importance in the passenger flow network, computed with weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import join_null_safe
from meterlake.operators.reshape import explode_records
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)

ITERATIONS_PER_CHECK = 7


def zone_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the PageRank `score` of every pickup or dropoff zone. Scores sum to 1.

    Iterates until the L1 distance between consecutive score vectors is below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = trips.dropna(subset=ROUTE_COLUMNS).groupBy(*ROUTE_COLUMNS).count()
    edges = materialize(routes.toDF("zone", "to", "trips"))
    endpoints = [
        {"zone": F.col("zone"), "out": F.col("trips")},
        {"zone": F.col("to"), "out": 0},
    ]
    zones, zone_count = materialize_with_count(
        edges.select(explode_records(endpoints))
        .groupBy("zone")
        .agg(F.sum("out").alias("out"))
    )
    uniform_prob = 1 / max(zone_count, 1)
    transitions = materialize(_build_transitions(edges, zones, uniform_prob))
    teleport = zones.select("zone", F.lit((1 - damping) * uniform_prob), F.lit(0.0))

    def run_iteration(scores: DataFrame) -> DataFrame:
        score = F.col("score")
        contributions = join_null_safe(transitions, scores, ["zone"]).select(
            F.col("to").alias("zone"),
            (damping * F.col("share") * score).alias("score"),
            F.when(F.isnull("share"), score).alias("before"),
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("score", "before")]
        return contributions.union(teleport).groupBy("zone").agg(*sums)

    scores = zones.select("zone", F.lit(uniform_prob).alias("score"))
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            scores = run_iteration(scores)
        scores, metrics = checkpointer.materialize_with(
            scores,
            moved=F.zeroifnull(F.sum(F.abs(F.col("score") - F.col("before")))),
            on_zones=F.sum(F.when(F.col("zone").isNotNull(), F.col("score"))),
        )
        if metrics["moved"] < tolerance:
            score = (F.col("score") / F.lit(metrics["on_zones"])).alias("score")
            return scores.dropna(subset="zone").select(
                F.col("zone").alias("location_id"), score
            )


def _build_transitions(
    edges: DataFrame, zones: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return the transition probability (`share`) from each `zone` to each destination (`to`).

    Dangling nodes send their whole score to a virtual node, the null zone, which redistributes it
    over all zones. This needs one row per zone instead of one per pair, and only scales the result.
    Each node also gets a self-loop with a null share, which carries its previous score forward.
    """
    virtual_node = F.lit(None).cast("long")
    share = F.coalesce(F.try_divide("trips", "out"), F.lit(1.0)).alias("share")
    out_edges = zones.join(edges, "zone", "left").select("zone", "to", share)
    nodes = zones.select(
        F.explode(F.array("zone", virtual_node)).alias("zone")
    ).distinct()
    # The virtual node retains half its score to avoid prolonged oscillation with dangling nodes.
    virtual_edges = nodes.select(
        virtual_node, "zone", F.when(F.isnull("zone"), 0.5).otherwise(uniform_prob / 2)
    )
    return out_edges.union(virtual_edges).union(
        nodes.select("zone", "zone", F.lit(None))
    )
