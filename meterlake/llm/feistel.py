"""Keyed permutation of an arbitrary integer range, implemented as a column expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.columns import let

NUM_ROUNDS = 10


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all long values."""
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with a SHA-256 round function. Each `tweak` gives a different permutation.

    The two halves can have domains of any size (Black and Rogaway, "Ciphers with arbitrary finite
    domains"), so the output always stays within the input domain.
    """

    key: str = field(repr=False)
    tweak: str

    def permute(
        self, value: Column, high_size: Column | int, low_size: Column | int
    ) -> Column:
        """Map an integer in `[0, high_size * low_size)` to its permuted value in the same range."""
        high_size, low_size = F.lit(high_size).cast("long"), F.lit(low_size).cast(
            "long"
        )
        subkey = F.lit(hashlib.sha256(f"{self.tweak}:{self.key}".encode()).hexdigest())

        def add_round_hash(
            half: Column, modulus: Column, other_half: Column, round_num: Column
        ) -> Column:
            digest = F.sha2(
                F.concat_ws(":", subkey, high_size, low_size, round_num, other_half),
                256,
            )
            return (
                half + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            ) % modulus

        def make_state(high: Column, low: Column) -> Column:
            return F.struct(high.alias("high"), low.alias("low"))

        def apply_round(state: Column, round_num: Column) -> Column:
            new_high = make_state(
                add_round_hash(state.high, high_size, state.low, round_num), state.low
            )
            new_low = make_state(
                state.high, add_round_hash(state.low, low_size, state.high, round_num)
            )
            return F.when(round_num % 2 == 0, new_high).otherwise(new_low)

        initial_state = let(
            value.cast("long"), lambda n: make_state(int_div(n, low_size), n % low_size)
        )
        rounds = F.sequence(F.lit(1), F.lit(NUM_ROUNDS))
        return F.aggregate(
            rounds,
            initial_state,
            apply_round,
            lambda state: state.high * low_size + state.low,
        )
