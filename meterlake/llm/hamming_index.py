"""Find all pairs of 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Each fingerprint is split into segments, with one hash table per segment. Two similar fingerprints
must be within a smaller distance in at least one segment, so each fingerprint probes a small Hamming
ball around its segments and verifies the full distance to each candidate (Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing").

Near-duplicates can skew a bucket, making pairwise comparison quadratic. Skewed buckets are also
indexed by the remaining bits: members are indexed under a ball of half the distance, and probes
enumerate the other half. This finds the same pairs while keeping candidate lists short.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import MaterializedLookup
from meterlake.sources.scratch import materialize

FINGERPRINT_BITS = 64


def _mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _long_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<long>")


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Return an array of all XOR masks flipping up to `radius` of `bits`; empty if `radius` < 0."""
    bit_subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return _long_array([_mask(subset) for subset in bit_subsets])


@dataclass(frozen=True)
class HammingIndex:
    """Finds pairs of fingerprints that differ in at most `max_distance` bits.

    The other two settings only affect performance. Segments should be about log2(n) bits wide for
    n fingerprints. Buckets with more than `crowded_above` members are split to handle skew.
    """

    max_distance: int = 2
    n_segments: int = 2
    crowded_above: int = 256

    def __post_init__(self):
        if self.max_distance < 0 or not 1 <= self.n_segments <= FINGERPRINT_BITS:
            raise ValueError(
                f"need a distance of 0 or more, and 1 to {FINGERPRINT_BITS} segments"
            )

    def neighbours(self, fingerprints: DataFrame) -> DataFrame:
        """Return verified adjacency lists (`node`, `neighbours`) for distinct `fingerprint` values.

        Every edge is listed for at least one of its endpoints. Lists may be empty.
        """
        entries_df = self._buckets(fingerprints, [0] * self.n_segments)
        bucket_sizes_df = entries_df.groupBy("segment", "bucket").count()
        skewed_buckets = MaterializedLookup(
            bucket_sizes_df.filter(F.col("count") > self.crowded_above)
        )

        index_radius = self.max_distance // 2
        index_df = materialize(
            self._refined(entries_df, skewed_buckets, F.lit(index_radius), index_radius)
            .groupBy("segment", "key")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        probe_radius = self.max_distance - index_radius
        remaining_radius = F.greatest(probe_radius - F.bit_count("flip"), F.lit(0))
        probe_buckets_df = self._buckets(fingerprints, self._radii())
        probes_df = self._refined(
            probe_buckets_df, skewed_buckets, remaining_radius, probe_radius
        )

        def is_neighbour(candidate: Column) -> Column:
            distance = F.bit_count(candidate.bitwiseXOR(F.col("fingerprint")))
            return distance.between(1, self.max_distance)

        return probes_df.join(index_df, ["segment", "key"]).select(
            F.col("fingerprint").alias("node"),
            F.filter("members", is_neighbour).alias("neighbours"),
        )

    def _segments(self) -> list[range]:
        bounds = [
            FINGERPRINT_BITS * i // self.n_segments for i in range(self.n_segments + 1)
        ]
        return [range(start, end) for start, end in zip(bounds, bounds[1:])]

    def _radii(self) -> list[int]:
        """Return the smallest per-segment search radii that cover all pairs within `max_distance`."""
        radius, remainder = divmod(self.max_distance, self.n_segments)
        return [
            radius if i <= remainder else radius - 1 for i in range(self.n_segments)
        ]

    def _buckets(self, fingerprints: DataFrame, radii: Sequence[int]) -> DataFrame:
        """Explode each fingerprint into the buckets within each segment's search radius.

        Pairs are symmetric, so a fingerprint only probes its own bucket and lower ones.
        """
        segments = self._segments()
        flip_masks = F.array(
            *[
                _hamming_ball_masks(bits, radius)
                for bits, radius in zip(segments, radii)
            ]
        )
        segment_mask = _long_array([_mask(bits) for bits in segments])[F.col("segment")]
        home_bucket = F.col("fingerprint").bitwiseAND(segment_mask)
        return (
            fingerprints.select(
                "fingerprint", F.posexplode(flip_masks).alias("segment", "flips")
            )
            .select("fingerprint", "segment", F.explode("flips").alias("flip"))
            .withColumn("bucket", home_bucket.bitwiseXOR(F.col("flip")))
            .filter(F.col("bucket") <= home_bucket)
        )

    def _refined(
        self,
        buckets_df: DataFrame,
        skewed_buckets: MaterializedLookup,
        radius: Column,
        max_radius: int,
    ) -> DataFrame:
        """Build join keys from buckets, extending skewed ones with a Hamming ball of the other bits."""
        remaining_bits = [
            [bit for bit in range(FINGERPRINT_BITS) if bit not in bits]
            for bits in self._segments()
        ]
        flip_masks = F.array(
            *[
                F.array(*[_hamming_ball_masks(bits, r) for r in range(max_radius + 1)])
                for bits in remaining_bits
            ]
        )
        is_skewed = F.col("count").isNotNull()
        variants = F.when(is_skewed, flip_masks[F.col("segment")][radius])
        full_key = (
            F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("variant"))
        )
        return (
            skewed_buckets.attach_to(buckets_df, ["segment", "bucket"])
            .withColumn("variant", F.explode_outer(variants))
            .select(
                "fingerprint", "segment", F.coalesce(full_key, "bucket").alias("key")
            )
        )
