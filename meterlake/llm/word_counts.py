"""Exact word counts over a corpus, and a size-limited set of frequent words for broadcasting."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import split_words, aggregate_partitions

MAX_FREQUENT_WORD_BYTES = 48


def count_words(
    docs: DataFrame,
    text_column: str,
    normalize: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Split the text on ASCII whitespace and return each `word` with its count `n`."""

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in batches:
            words, _ = split_words(normalize(texts) if normalize else texts)
            yield pa.record_batch(pc.value_counts(words).flatten(), names=["word", "n"])

    partial_counts = aggregate_partitions(
        docs, text_column, count_batches, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def collect_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to `max_words` of the most frequent words from materialized counts.

    Words longer than `MAX_FREQUENT_WORD_BYTES` are excluded. To avoid sorting the words, the count
    threshold is the lowest power of two that keeps the result within `max_words`.
    """
    short_words = counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    bit_length = F.length(F.bin("n"))
    cutoff_bits, total_words = 0, 0
    for bits, num_words in sorted(
        short_words.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > max_words:
            cutoff_bits = bits
            break
    return short_words.filter(bit_length > cutoff_bits).select("word", "n").toArrow()
