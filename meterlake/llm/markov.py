"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import named

# Character classes used in keys and tokens. A space represents start padding or any other character.
CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=",
    "_.-",
)
ALPHABET = "".join(CHAR_CLASSES)
# Pseudocount given to the lower-order model when smoothing.
BACKOFF_STRENGTH = 20.0
# Interpolation weight of the character-class model, which generalizes to languages that are
# missing from the training samples.
CLASS_SHARE = 0.4

_BYTE_TO_CODE = np.array(
    [max(ALPHABET.find(chr(byte)), 0) for byte in range(256)], np.uint8
)
_CODE_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES)), [len(chars) for chars in CHAR_CLASSES]
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (secret vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        sample_column: str = "sample",
        label_column: str = "is_secret",
    ) -> "RandomnessModel":
        """Fit on character trigram counts of labelled samples; the alphabet bounds the collected size.

        Null or empty samples and null labels are ignored, and duplicates count each time. Unless
        both classes are present, every log ratio is 0 and the model detects nothing.
        """
        normalized = F.regexp_replace(named(sample_column), f"[^{ALPHABET}]", " ")
        padded_df = samples.select(
            F.concat(F.lit("  "), normalized).cast("binary").alias("padded"),
            named(label_column).cast("boolean").alias("is_secret"),
        ).filter(F.length("padded") > 2)
        trigram_counts = (
            padded_df.withColumn(
                "start", F.explode(F.sequence(F.lit(1), F.length("padded") - 2))
            )
            .groupBy(
                F.substring("padded", F.col("start"), 3).cast("string").alias("triple")
            )
            .agg(
                F.count_if("is_secret").alias("secret"),
                F.count_if(~F.col("is_secret")).alias("ordinary"),
            )
            .toArrow()
        )
        indices = tuple(
            _encode("".join(trigram_counts["triple"].to_pylist())).reshape(-1, 3).T
        )
        secret_counts, ordinary_counts = np.zeros((2, *[len(ALPHABET)] * 3))
        secret_counts[indices], ordinary_counts[indices] = (
            trigram_counts["secret"],
            trigram_counts["ordinary"],
        )
        if not (secret_counts.any() and ordinary_counts.any()):
            return cls(np.zeros(secret_counts.shape, np.float32))
        return cls(
            np.log2(
                _smooth_trigrams(secret_counts) / _smooth_trigrams(ordinary_counts)
            ).astype(np.float32)
        )

    def log_likelihood_ratio(self, candidate: str) -> float:
        """Return the log2 likelihood ratio: positive if a string looks random, negative if ordinary."""
        codes = _encode("  " + candidate)
        return float(
            self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum(dtype=np.float64)
        )


def _encode(text: str) -> np.ndarray:
    return _BYTE_TO_CODE[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def _smooth_trigrams(trigram_counts: np.ndarray) -> np.ndarray:
    """Return next-character probabilities, backing off to character bigrams, then class bigrams."""

    def smooth(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        total = counts.sum(axis=-1, keepdims=True)
        return (counts + BACKOFF_STRENGTH * prior) / (total + BACKOFF_STRENGTH)

    bigram_counts = trigram_counts.sum(axis=0)
    membership = np.eye(len(CHAR_CLASSES))[_CODE_TO_CLASS]
    class_transitions = smooth(
        membership.T @ bigram_counts @ membership, 1 / len(CHAR_CLASSES)
    )
    class_probs = (
        membership @ class_transitions @ (membership / membership.sum(axis=0)).T
    )
    trigram_probs = smooth(trigram_counts, smooth(bigram_counts, class_probs))
    return CLASS_SHARE * class_probs + (1 - CLASS_SHARE) * trigram_probs
