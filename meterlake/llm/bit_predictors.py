"""Bit-level text prediction from hashed contexts, using counts aggregated over a corpus.

Each byte is split into two nibbles. A context hashes to a bucket of 16 counts for the first nibble,
and is combined with that nibble to select a bucket for the second. The four bits of a nibble form a
path through a binary tree over its bucket, so one lookup yields four predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from meterlake.llm import batches

# Context lengths in bytes. One extra predictor uses the current word, up to `HISTORY_BYTES` long.
CONTEXT_ORDERS = (1, 3, 5)
N_PREDICTORS = len(CONTEXT_ORDERS) + 1
HISTORY_BYTES = 8
BLOCK_SIZE = 256
# End-of-text marker, a byte UTF-8 never uses. It makes the probabilities of all texts sum to 1.
END = b"\xff"

BUCKET_BITS = 19
BUCKETS_PER_SHARD = 256
BLOCKS_PER_BATCH = 32
SHARDS_PER_BATCH = 128
PRIOR_COUNT = 0.2
# Quantization step for storing logits as int8.
LOGIT_STEP = 1 / 12

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Blocks:
    """Texts split into rows of `BLOCK_SIZE` bytes, each prefixed by `HISTORY_BYTES` of context."""

    rows: np.ndarray
    filled: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Blocks":
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + len(END)
        framed = [
            bytes(HISTORY_BYTES) + text + END
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        stream = np.frombuffer(b"".join([*framed, bytes(BLOCK_SIZE)]), np.uint8)
        block_counts = -(-sizes // BLOCK_SIZE)
        text_indices = np.repeat(np.arange(len(texts)), block_counts)
        block_offsets = BLOCK_SIZE * (
            np.arange(len(text_indices))
            - batches.lengths_to_offsets(block_counts)[text_indices]
        )
        starts = (
            batches.lengths_to_offsets(sizes + HISTORY_BYTES)[text_indices]
            + block_offsets
        )
        rows = sliding_window_view(stream, HISTORY_BYTES + BLOCK_SIZE)[starts]
        return cls(
            rows,
            np.arange(BLOCK_SIZE) < (sizes[text_indices] - block_offsets)[:, None],
            block_counts,
        )


def compute_slots(rows: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return the slots `bucket * 16 + nibble`, indexed by (row, nibble index, predictor, byte)."""

    def pack_history(values: np.ndarray) -> np.ndarray:
        """Pack the eight bytes before each position into a uint64, most recent byte highest."""
        return np.ndarray(
            (len(values), BLOCK_SIZE), "<u8", values, strides=values.strides
        ).copy()

    history = pack_history(rows)
    non_word_mask = pack_history((rows <= ord(" ")) * np.uint8(255))
    for shift in (8, 16, 32):
        non_word_mask |= non_word_mask >> shift
    word = history & ~non_word_mask
    word ^= word >> 37

    buckets = np.empty((len(rows), 1, N_PREDICTORS, BLOCK_SIZE), np.uint32)
    for index, context in enumerate(
        [*[history >> 64 - 8 * order for order in CONTEXT_ORDERS], word]
    ):
        context += np.uint64((index + 1) * (2**48 + 1))
        context *= _HASH_MULTIPLIER
        buckets[:, 0, index] = context.view("<u4")[:, 1::2]
    buckets >>= 32 - bucket_bits
    buckets <<= 4
    # The second nibble uses one of 16 buckets that differ from the first only in the low bits.
    byte = rows[:, None, None, HISTORY_BYTES:].astype(np.uint32)
    return (buckets ^ np.concatenate([byte >> 4, byte + 16], axis=1)).astype(np.intp)


def fit_logits(
    docs: DataFrame, text_column: str, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Estimate the logit of a 1 bit at each bucket's 15 tree nodes from all bytes of `docs`.

    ASCII letters are lowercased first. Each task accumulates counts in a fixed-size table. These
    partial counts are shuffled and summed by shard, and only 15 bytes per bucket are collected.
    """
    n_shards = 2**bucket_bits // BUCKETS_PER_SHARD
    if not 8 <= bucket_bits <= 28:
        raise ValueError("buckets are numbered with 8 to 28 bits")

    def count_partition(text_batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(16 << bucket_bits, np.uint32)
        n_added = 0
        for texts in text_batches:
            n_added += _add_counts(
                counts, Blocks.of(pc.ascii_lower(texts)), bucket_bits
            )
            if n_added > 2**31:
                yield from _shards(counts, n_shards)
                counts, n_added = np.zeros_like(counts), 0
        yield from _shards(counts, n_shards)

    def reduce_shard(
        partial_counts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(16 * BUCKETS_PER_SHARD)
        for batch in partial_counts:
            total += np.bincount(
                batch["slots"].flatten(), batch["counts"].flatten(), len(total)
            )
        logits = _node_logits(total.reshape(-1, 16)).tobytes()
        yield pa.record_batch({"shard": batch["shard"][:1], "logits": [logits]})

    schema = "shard int, slots array<short>, counts array<long>"
    partial_counts = batches.aggregate_partitions(
        docs, text_column, count_partition, schema
    )
    shards = partial_counts.groupBy("shard").applyInArrow(
        reduce_shard, "shard int, logits binary"
    )
    table = np.zeros((n_shards, 15 * BUCKETS_PER_SHARD), np.int8)
    for shard, logits in shards.collect():
        table[shard] = np.frombuffer(logits, np.int8)
    return table.reshape(-1, 15)


def build_path_table(logits: np.ndarray) -> np.ndarray:
    """For each slot, pack the four logits along its nibble's tree path into one uint32."""
    nodes = [
        [(16 + nibble >> 4 - depth) - 1 for depth in range(4)] for nibble in range(16)
    ]
    return logits.take(np.ravel(nodes), axis=1).reshape(-1).view(np.uint32)


def _add_counts(counts: np.ndarray, blocks: Blocks, bucket_bits: int) -> int:
    """Increment `counts` in place for every nibble in every context and return the total added."""
    for start in range(0, len(blocks.rows), BLOCKS_PER_BATCH):
        batch = slice(start, start + BLOCKS_PER_BATCH)
        slots = compute_slots(blocks.rows[batch], bucket_bits)
        valid_mask = blocks.filled[batch]
        weights = np.broadcast_to(
            valid_mask[:, None, None].astype(np.uint32), slots.shape
        )
        np.add.at(counts, slots.ravel(), weights.ravel())
    return 2 * N_PREDICTORS * np.count_nonzero(blocks.filled)


def _shards(counts: np.ndarray, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero counts in batches, with one row per non-empty shard."""
    by_shard = counts.reshape(n_shards, -1)
    for start in range(0, n_shards, SHARDS_PER_BATCH):
        batch = by_shard[start : start + SHARDS_PER_BATCH]
        shard, slot = np.nonzero(batch)
        nonempty_shards, lengths = np.unique(shard, return_counts=True)
        yield pa.record_batch(
            {
                "shard": (start + nonempty_shards).astype(np.int32),
                "slots": batches.to_list_array(slot.astype(np.int16), lengths),
                "counts": batches.to_list_array(
                    batch[shard, slot].astype(np.int64), lengths
                ),
            }
        )


def _node_logits(counts: np.ndarray) -> np.ndarray:
    """Convert each bucket's 16 nibble counts to quantized tree-node logits, in level order."""
    levels = [
        counts.reshape(len(counts), 2**depth, 2, -1).sum(axis=3) for depth in range(4)
    ]
    branch_counts = np.concatenate(levels, axis=1) + PRIOR_COUNT
    scaled_logits = np.log(branch_counts[:, :, 1] / branch_counts[:, :, 0]) / LOGIT_STEP
    return np.clip(np.rint(scaled_logits), -127, 127).astype(np.int8)
