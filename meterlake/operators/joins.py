"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize, materialize_with_count

MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_SHARD = 2_000_000
MAX_SALTED_KEYS = 100_000
FILTER_WORDS = 2**22
BLOOM_BITS_PER_KEY = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, hash_column: str
) -> DataFrame:
    """Return the rows whose 64-bit hash may occur in `build_side`, without shuffling them.

    The Bloom filter has at most `FILTER_WORDS` words, which bounds the broadcast size regardless of
    the number of hashes. More hashes only raise the false positive rate (about 5% at 40 million),
    so the caller must follow up with an exact comparison.
    """
    return _join_bloom_filter(rows, build_side, hash_column, "left_semi")


def flag_bloom_matches(
    rows: DataFrame, build_side: DataFrame, hash_column: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true for the rows that `bloom_prefilter` would keep."""
    joined = _join_bloom_filter(rows, build_side, hash_column, "left")
    return joined.select(*rows.columns, F.col("_word").isNotNull().alias(flag_column))


def _join_bloom_filter(
    rows: DataFrame, build_side: DataFrame, hash_column: str, how: str
) -> DataFrame:
    word_index = F.pmod(
        F.shiftright(hash_column, 6 * BLOOM_BITS_PER_KEY), F.lit(FILTER_WORDS)
    )
    # Each 6-bit group of the hash selects one bit of the 64-bit word.
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(`{hash_column}`, {6 * i}) & 63))"
        for i in range(BLOOM_BITS_PER_KEY)
    ]
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


class MaterializedLookup:
    """A narrow lookup table, materialized and counted for joining to a large DataFrame.

    Spark cannot estimate the size of an aggregate in advance and would fall back to shuffling the
    large side. The row count selects the join strategy instead: a small lookup is broadcast, and a
    large one uses a shuffle join with each hot key salted in proportion to its row count.
    """

    def __init__(self, entries: DataFrame):
        self.entries, self.size = materialize_with_count(entries)

    def attach_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Return `rows.join(entries, keys, how)` for inner, left, left_semi or left_anti joins."""
        keys = list(keys)
        if self.size <= MAX_BROADCAST_ROWS:
            return rows.join(F.broadcast(self.entries), keys, how)

        # The limit bounds the broadcast size. Keys beyond it are joined unsalted, but each accounts
        # for at most 1 / MAX_SALTED_KEYS of the rows.
        hot_keys = materialize(
            rows.groupBy(*keys)
            .agg(F.ceil(F.count("*") / ROWS_PER_SHARD).alias("_shards"))
            .filter(F.col("_shards") > 1)
            .orderBy(F.desc("_shards"))
            .limit(MAX_SALTED_KEYS)
        )
        shard_count = F.coalesce("_shards", F.lit(1))
        salted_rows = join_null_safe(rows, F.broadcast(hot_keys), keys, "left").select(
            *rows.columns, F.pmod(F.spark_partition_id(), shard_count).alias("_shard")
        )
        replicated_lookup = join_null_safe(
            self.entries, F.broadcast(hot_keys), keys, "left"
        ).select(
            *self.entries.columns,
            F.explode(F.sequence(F.lit(0), shard_count - 1)).alias("_shard"),
        )
        return salted_rows.join(replicated_lookup, [*keys, "_shard"], how).drop(
            "_shard"
        )
