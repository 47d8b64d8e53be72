"""Quality filters that flag repetitive documents using a suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.columns import let, sanitize_text
from meterlake.llm.suffix_array import find_maximal_repeats

METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeats long, n_repeat_words long, repeat_chars long,
    longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for detecting repeats and flagging documents. Lengths are in words."""

    min_repeat: int = 5
    max_longest_repeat: int = 100
    max_covered_fraction: float = 0.2


def judge_repetition(
    docs: DataFrame,
    text_column: str = "text",
    limits: RepetitionLimits = RepetitionLimits(),
) -> DataFrame:
    """Add metrics for repeated passages, computed over the full text of each document.

    Words are split on ASCII whitespace and must match exactly. Occurrences may overlap.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_repeats`, `longest_repeat`: number of distinct maximal repeats and max length in words.
    - `repeat_spans`: union of all occurrences, as zero-based, end-exclusive word offsets.
    - `n_repeat_words`, `repeat_chars`: number of words and code points in those spans.
    - `covered_fraction`: `repeat_chars` divided by `word_chars`.
    - `repetitive`: whether `covered_fraction` or `longest_repeat` exceeds its limit.

    Null, empty and blank texts get 0 for every metric and are not flagged.
    """
    if limits.min_repeat < 1:
        raise ValueError("a repeat has at least one word")
    compute_batch = partial(_compute_repetition_metrics, min_repeat=limits.min_repeat)
    metrics_df = batches.with_batch_columns(
        docs, sanitize_text(text_column), compute_batch, METRICS_SCHEMA
    )
    covered_fraction = F.coalesce(
        F.try_divide("repeat_chars", "word_chars"), F.lit(0.0)
    )
    has_long_repeat = F.col("longest_repeat") > limits.max_longest_repeat
    return metrics_df.withColumns(
        {
            "covered_fraction": covered_fraction,
            "repetitive": (covered_fraction > limits.max_covered_fraction)
            | has_long_repeat,
        }
    )


def count_symbols(text: Column) -> Column:
    """Count characters that are typical of markup and spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def count_repeated_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _compute_repetition_metrics(
    texts: pa.Array, min_repeat: int
) -> batches.BatchResults:
    """Compute repetition metrics for a batch of texts with a single suffix array.

    Each text gets its own symbol range and end sentinel, so repeats never match across texts.
    """
    words, n_words = batches.split_words(texts)
    word_end_offsets = np.cumsum(n_words)
    segment_lengths = n_words + 1
    segment_starts = batches.lengths_to_offsets(segment_lengths)[:-1]
    text_indices = np.repeat(np.arange(len(texts)), segment_lengths)
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy(), word_end_offsets, len(words)
    )
    word_lengths = np.insert(pc.utf8_length(words).to_numpy(), word_end_offsets, 0)

    repeats = find_maximal_repeats(
        text_indices * (len(words) + 1) + word_ids, min_repeat
    )
    is_covered = repeats.covered()
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    span_offsets = boundaries - segment_starts[text_indices[boundaries]]
    spans = pa.StructArray.from_arrays(
        [span_offsets[::2], span_offsets[1::2]], names=["start", "end"]
    )
    spans_per_text = np.bincount(text_indices[boundaries[::2]], minlength=len(texts))
    return {
        "n_words": n_words,
        "word_chars": batches.segment_sums(word_lengths, segment_lengths),
        "n_repeats": batches.segment_sums(repeats.counted, segment_lengths),
        "n_repeat_words": batches.segment_sums(is_covered, segment_lengths),
        "repeat_chars": batches.segment_sums(
            word_lengths * is_covered, segment_lengths
        ),
        "longest_repeat": np.maximum.reduceat(repeats.longest, segment_starts),
        "repeat_spans": batches.to_list_array(spans, spans_per_text),
    }
