"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm import batches
from meterlake.llm.columns import named, row_key, unique_column_name, sanitize_text
from meterlake.llm.components import connected_components
from meterlake.llm.hamming_index import FINGERPRINT_BITS, HammingIndex
from meterlake.sources.scratch import materialize

SHINGLE_WORDS = 3
SEED = 42
SHINGLES_PER_BATCH = 50_000


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, with each bit set if over half the shingle hashes set it.

    Shingles are sequences of `shingle_words` ASCII-lowercased words and are not deduplicated. A
    shorter text is treated as a single shingle, and a text with no words gets fingerprint 0.
    """
    compute_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return batches.with_batch_columns(
        docs, sanitize_text(text_column), compute_batch, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's min id).

    Identical fingerprints share one graph node, so exact duplicates add no search cost. Texts with
    no words all share one node. Rows with a null id are clustered normally, but `component_id` is
    null only if the component has no other id.
    """
    components_df = _assign_components(
        docs, id_column, text_column, shingle_words, index
    )
    return components_df.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Deduplicate each `near_duplicate_groups` group to one unchanged row with the smallest id."""
    key_column = unique_column_name(docs, "key")
    row_number_column = unique_column_name(docs, "copy")
    nodes_df = _cluster_fingerprints(
        _materialize_fingerprints(docs, id_column, text_column, shingle_words), index
    )
    canonical_keys_df = nodes_df.groupBy("root").agg(F.min("first").alias(key_column))
    dedup_window = Window.partitionBy(key_column).orderBy(named(id_column))
    return (
        docs.withColumn(key_column, row_key(id_column, text_column))
        .withColumn(row_number_column, F.row_number().over(dedup_window))
        .filter(F.col(row_number_column) == 1)
        .join(canonical_keys_df, key_column, "left_semi")
        .drop(key_column, row_number_column)
    )


def _materialize_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    keyed_text_df = docs.select(
        row_key(id_column, text_column).alias("key"), named(text_column).alias("text")
    )
    return materialize(
        with_fingerprints(keyed_text_df, "text", shingle_words).drop("text")
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, index: HammingIndex) -> DataFrame:
    """Return each distinct fingerprint with its smallest row key (`first`) and component `root`."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots_df = connected_components(index.neighbours(distinct_df))
    return distinct_df.join(
        roots_df, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    index: HammingIndex,
) -> DataFrame:
    """Assign each row to its connected component.

    Both sides of each join are materialized so that Spark can split skewed partitions.
    """
    fingerprints_df = _materialize_fingerprints(
        docs, id_column, text_column, shingle_words
    )
    nodes_df = materialize(_cluster_fingerprints(fingerprints_df, index))
    canonical_keys_df = materialize(
        nodes_df.groupBy("root").agg(F.min("first").alias("first"))
    )
    return fingerprints_df.join(
        nodes_df.drop("first").join(canonical_keys_df, "root"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> batches.BatchResults:
    words, word_counts = batches.split_words(pc.ascii_lower(texts))
    normalized_texts = (
        pc.binary_join(batches.to_list_array(words, word_counts), " ")
        .cast(pa.binary())
        .to_pylist()
    )
    byte_offsets = batches.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, (text, word_offset, n_words) in enumerate(
        zip(normalized_texts, batches.lengths_to_offsets(word_counts), word_counts)
    ):
        if n_words:
            boundaries = (
                byte_offsets[word_offset : word_offset + n_words + 1]
                - byte_offsets[word_offset]
            )
            shingle_size = min(shingle_words, n_words)
            bits[row] = _majority_bits(
                text, boundaries[:-shingle_size], boundaries[shingle_size:] - 1
            )
    return {"fingerprint": np.packbits(bits, bitorder="little").view("<i8")}


def _majority_bits(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(text[start:end], SEED) for start, end in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(starts)
