"""Stratified random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.keys import fingerprint
from meterlake.operators.joins import MaterializedLookup, bloom_prefilter
from meterlake.operators.reshape import repeat_rows
from meterlake.operators.running import running_totals
from meterlake.sources.scratch import materialize

BAND_BITS = 20
# Initial oversampling margin for candidate rows, in standard deviations above the quota.
MARGIN = 6.0


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], downsample_factor: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / downsample_factor) of each stratum's n rows.

    Adds `weight` = n / sample size. Each row gets a pseudorandom sort key (`ticket`) hashed from
    its values, its index among duplicate rows and the seed, and the lowest keys are selected. The
    sample therefore does not depend on row order, and duplicates are sampled independently.
    Selection uses only 96-bit hashes; full rows are shuffled only if they may have been selected.
    """
    hashed = rows.select(
        # A struct makes the stratum usable as a join key even when its columns are null.
        F.struct(*strata).alias("stratum"),
        fingerprint(*rows.columns).alias("hash"),
        F.hash(*rows.columns).alias("check"),
        F.struct(*rows.columns).alias("row"),
    )
    row_keys = ["stratum", "hash", "check"]
    stratum_sizes = hashed.groupBy("stratum").agg(F.count("*").alias("size"))
    quotas = MaterializedLookup(
        stratum_sizes.withColumn("quota", F.ceil(F.col("size") / downsample_factor))
    )
    copies = repeat_rows(hashed.groupBy(*row_keys).count(), "count")
    sort_key = F.xxhash64("hash", "check", "copy", F.lit(seed))
    population = quotas.attach_to(
        copies.withColumn("ticket", sort_key), ["stratum"], "inner"
    )

    weight = (F.col("size") / F.col("quota")).alias("weight")
    sampled_keys = materialize(
        _take_lowest_per_stratum(_filter_candidates(population, quotas))
        .groupBy(*row_keys, weight)
        .count()
    )
    prefiltered = bloom_prefilter(hashed, sampled_keys, "hash").dropDuplicates(row_keys)
    return repeat_rows(prefiltered.join(sampled_keys, row_keys), "count").select(
        "row.*", "weight"
    )


def _filter_candidates(population: DataFrame, quotas: MaterializedLookup) -> DataFrame:
    """Keep rows with low sort keys, doubling the margin until every stratum meets its quota."""
    margin, quota = MARGIN, F.col("quota")
    while True:
        fraction = (quota + margin * F.sqrt(quota) + margin**2) / F.col("size")
        candidates = materialize(
            population.filter(F.col("ticket") / 2.0**64 + 0.5 <= fraction)
        )
        filled_strata = (
            candidates.groupBy("stratum", "quota")
            .count()
            .filter(F.col("count") >= quota)
        )
        if filled_strata.count() == quotas.size:
            return candidates
        margin *= 2


def _take_lowest_per_stratum(candidates: DataFrame) -> DataFrame:
    """Return the `quota` rows with the lowest sort keys in each stratum.

    Rows are counted per key range (`band`) and sorted only within each range.
    """
    band_keys = ["stratum", "band"]
    banded = candidates.withColumn("band", F.shiftright("ticket", 64 - BAND_BITS))
    band_counts = running_totals(
        banded.groupBy(*band_keys).count(), ["stratum"], "band", ["count"]
    )
    offsets = band_counts.select(
        *band_keys, (F.col("running_count") - F.col("count")).alias("earlier")
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(*band_keys).orderBy("ticket", "hash", "check")
    )
    ranked = banded.join(offsets, band_keys).withColumn(
        "place", F.col("earlier") + rank_in_band
    )
    return ranked.filter(F.col("place") <= F.col("quota"))
