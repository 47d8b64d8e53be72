"""Chains of trips that one cab could have driven back to back, used as a proxy for vehicle ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import MINUTE, to_micros
from meterlake.operators.reshape import explode_records
from meterlake.operators.timeline import (
    assign_time_slices,
    with_previous,
    drop_inner_ties,
)
from meterlake.schemas import ROUTE_COLUMNS, TRIP_KEY_COLUMNS
from meterlake.session import bounded_tasks
from meterlake.sources.scratch import IterationCheckpointer, materialize


def chain_lengths(trips: DataFrame, max_wait: int = 15 * MINUTE) -> DataFrame:
    """Return the chain count and mean span in minutes per vendor and chain length in trips.

    A dropoff links to a pickup with the same vendor and zone if the pickup follows within
    `max_wait` and no other event for that vendor and zone occurs in between. An unlinked trip
    counts as a chain of length 1.
    """
    with bounded_tasks(trips.sparkSession, 2 * trips.count()):
        rides = _assign_ride_ids(trips)
        links = materialize(_link_successive_rides(rides, max_wait))
        segments = materialize(_collapse_links_within_slices(links, max_wait))
        partial_chains = segments.filter(~F.col("is_whole")).drop("is_whole")
        merged_chains = _resolve_chain_ends(_flag_chain_heads(partial_chains)).filter(
            "is_first"
        )
    multi_ride_chains = (
        segments.filter("is_whole")
        .drop("is_whole")
        .unionByName(merged_chains.drop("is_first"))
    )

    def aggregate_chains(
        df: DataFrame, length: Column, span: Column, sign: int
    ) -> DataFrame:
        return df.groupBy("vendor_id", length.cast("long").alias("chain_length")).agg(
            (sign * F.count("*")).alias("chains"),
            F.sum((sign * span).cast("decimal(19, 0)")).alias("spans"),
        )

    # Single-ride chains are all rides minus those that have a predecessor or start a longer chain.
    span = F.col("end") - F.col("start")
    one = F.lit(1)
    return (
        aggregate_chains(multi_ride_chains, F.col("steps") + 1, span, 1)
        .union(aggregate_chains(rides, one, span, 1))
        .union(aggregate_chains(links, one, F.col("next_duration"), -1))
        .union(aggregate_chains(multi_ride_chains, one, F.col("duration"), -1))
        .groupBy("vendor_id", "chain_length")
        .agg(
            F.sum("chains").alias("chains"),
            F.sum("spans").cast("double").alias("spans"),
        )
        .filter(F.col("chains") > 0)
        .withColumn("avg_span_minutes", F.try_divide("spans", "chains") / MINUTE)
        .drop("spans")
    )


def _assign_ride_ids(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and assign each a `ride` id, materializing to keep the ids stable."""
    start = to_micros("pickup_datetime")
    end = to_micros("dropoff_datetime")
    return materialize(
        trips.dropna(subset=TRIP_KEY_COLUMNS)
        .select("vendor_id", start.alias("start"), end.alias("end"), *ROUTE_COLUMNS)
        .distinct()
        .withColumn("ride", F.monotonically_increasing_id())
    )


def _link_successive_rides(rides: DataFrame, max_wait: int) -> DataFrame:
    """Return one link for each ride that has a successor.

    `ride`, `start` and `duration` describe the ride; `reached`, `end` and `next_duration` describe
    its successor. At equal timestamps, dropoffs sort before pickups, so only the last dropoff and
    the first pickup can link. On high-volume days, the other tied events are removed by aggregation
    before sorting.
    """

    def build_event(
        is_pickup: bool, time: str, other_time: str, zone: str, other_zone: str
    ) -> dict:
        return {
            "zone": F.col(zone),
            "time": F.col(time),
            "leaves": is_pickup,
            "to_other_end": F.col(other_time) - F.col(time),
            "other_zone": F.col(other_zone),
        }

    endpoints = [
        build_event(True, "start", "end", *ROUTE_COLUMNS),
        build_event(False, "end", "start", *reversed(ROUTE_COLUMNS)),
    ]
    partition_keys = ["vendor_id", "zone"]
    tiebreakers = ["to_other_end", "other_zone", "ride"]
    events = rides.select("vendor_id", "ride", explode_records(endpoints))
    events = drop_inner_ties(events, [*partition_keys, "leaves"], "time", *tiebreakers)
    previous = F.col("previous")
    return (
        with_previous(events, partition_keys, "time", "leaves", *tiebreakers)
        .filter(
            F.col("leaves")
            & ~previous.leaves
            & (F.col("time") - previous.time <= max_wait)
        )
        .select(
            "vendor_id",
            previous.ride.alias("ride"),
            (previous.time + previous.to_other_end).alias("start"),
            (-previous.to_other_end).alias("duration"),
            F.col("ride").alias("reached"),
            (F.col("time") + F.col("to_other_end")).alias("end"),
            F.col("to_other_end").alias("next_duration"),
        )
    )


def _collapse_links_within_slices(links: DataFrame, max_wait: int) -> DataFrame:
    """Collapse consecutive links into chain segments within each vendor and time slice.

    Each segment has its link count in `steps`, the `ride`, `start` and `duration` of its first
    link, and the `reached` and `end` of its last. `is_whole` marks segments known to be complete
    chains, because any adjacent link would have fallen in the same slice. Nearly all segments are
    complete, so few need to be merged across slices.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def collapse_slice(table: pa.Table) -> pa.Table:
        next_idx = pc.index_in(table["reached"], table["ride"]).fill_null(-1).to_numpy()
        tail_idx = np.where(next_idx >= 0, next_idx, np.arange(len(table)))
        hops = (next_idx >= 0).astype(np.int64)
        while hops[tail_idx].any():
            hops = hops + hops[tail_idx]
            tail_idx = tail_idx[tail_idx]
        time, start, end = (table[name].to_numpy() for name in ("time", "start", "end"))
        segments = {
            name: table[name] for name in ("vendor_id", "ride", "start", "duration")
        } | {
            "reached": table["reached"].take(tail_idx),
            "end": end[tail_idx],
            "steps": hops + 1,
            "is_whole": (start >= time.min())
            & (time.max() - end[tail_idx] >= max_wait),
        }
        return pa.table(segments).filter(
            pc.invert(pc.is_in(table["ride"], table["reached"]))
        )

    timed_links = links.withColumn("time", F.col("end") - F.col("next_duration")).drop(
        "next_duration"
    )
    schema = (
        timed_links.drop("time")
        .schema.toNullable()
        .add("steps", "long")
        .add("is_whole", "boolean")
    )
    slices = assign_time_slices(timed_links, ["vendor_id"], "time").groupBy(
        "vendor_id", "slice"
    )
    return slices.applyInArrow(collapse_slice, schema)


def _flag_chain_heads(segments: DataFrame) -> DataFrame:
    """Add `is_first`, which is true for segments with no predecessor."""
    successors = segments.select(
        F.col("reached").alias("ride"), F.lit(False).alias("is_first")
    )
    return materialize(
        segments.join(successors, "ride", "left").fillna({"is_first": True})
    )


def _resolve_chain_ends(segments: DataFrame) -> DataFrame:
    """Extend each segment until `reached` is the last ride of its chain, `steps` links away.

    Pointer jumping doubles the distance covered per iteration, so n segments take log2(n)
    iterations.
    """
    active = segments.withColumn("is_moving", F.lit(True))
    resolved = active.limit(0)
    checkpointer = IterationCheckpointer()
    while True:
        successors = active.unionByName(resolved).filter(~F.col("is_first"))
        successors = successors.select("ride", "reached", "end", "steps", "is_moving")
        successors = successors.toDF(
            "reached", "beyond", "later_end", "more_steps", "goes_on"
        )
        extended = checkpointer.materialize(
            active.join(successors, "reached", "left").select(
                "vendor_id",
                "ride",
                "start",
                "duration",
                "is_first",
                F.coalesce("beyond", "reached").alias("reached"),
                F.coalesce("later_end", "end").alias("end"),
                (F.col("steps") + F.zeroifnull("more_steps")).alias("steps"),
                F.coalesce("goes_on", F.lit(False)).alias("is_moving"),
            )
        )
        active = extended.filter("is_moving")
        newly_resolved = extended.filter(~F.col("is_moving"))
        if active.isEmpty():
            return resolved.unionByName(newly_resolved).drop("is_moving")
        resolved = resolved.unionByName(materialize(newly_resolved))
