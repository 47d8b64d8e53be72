"""Score texts with a language model trained on the corpus, alongside a unigram baseline."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches, bit_predictors, context_mixing
from meterlake.llm.columns import columns_except, unique_column_name, sanitize_text
from meterlake.llm.word_counts import count_words, collect_frequent_words
from meterlake.sources.scratch import materialize, materialize_with

MAX_FREQUENT_WORDS = 500_000

_TEXT_STATS_SCHEMA = """struct<
    n_bytes: long, bits: double, n_words: long, n_known: long, log_counts: double,
    rare: array<string>
>"""


@lru_cache(maxsize=1)
def _load_path_table(logits: Broadcast) -> np.ndarray:
    return bit_predictors.build_path_table(logits.value)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model consisting of hashed bit predictors and exact word counts.

    Only the predictor table and the most frequent words are broadcast, and both are bounded in
    size. The remaining word counts stay in a DataFrame that grows with the corpus.
    """

    logits: Broadcast
    frequent_words: Broadcast
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        bucket_bits: int = bit_predictors.BUCKET_BITS,
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> "LanguageModel":
        """Train on the full text of every row, with ASCII letters lowercased.

        A text's tokens are its words plus one end-of-text token. Empty input yields an untrained
        model: every byte costs about eight bits, and the baseline score is 0.
        """
        word_counts_df, metrics = materialize_with(
            count_words(docs, text_column, pc.ascii_lower),
            words=F.sum("n"),
            kinds=F.count("*"),
        )
        n_texts = docs.count()
        broadcast = docs.sparkSession.sparkContext.broadcast
        return cls(
            broadcast(bit_predictors.fit_logits(docs, text_column, bucket_bits)),
            broadcast(
                collect_frequent_words(word_counts_df, frequent_words).combine_chunks()
            ),
            word_counts_df,
            n_texts,
            n_tokens=(metrics["words"] or 0) + n_texts,
            n_distinct_tokens=metrics["kinds"] + (n_texts > 0),
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Score the full text of every row, replacing the text column with these columns.

        - `bits`, `n_bytes`, `bits_per_byte`: context-mixing code length; end-of-text is one byte.
        - `score`: the code length expressed as a log10 probability.
        - `n_tokens`, `n_known`: the total token count, and the count of tokens seen in training.
        - `base_score`: unigram log10 probability with add-one smoothing and one unknown-token class.

        A null or empty text is scored as just the end-of-text token.
        """
        row_id_column, stats_column, rare_column = (
            unique_column_name(docs, name) for name in ("row_id", "own", "rare")
        )
        logits = self.logits
        frequent_words = self.frequent_words

        def score_batch(texts: pa.Array) -> batches.BatchResults:
            return {
                stats_column: _compute_text_stats(
                    pc.ascii_lower(texts),
                    _load_path_table(logits),
                    frequent_words.value,
                )
            }

        scored_df = batches.with_batch_columns(
            docs,
            sanitize_text(text_column),
            score_batch,
            f"{stats_column} {_TEXT_STATS_SCHEMA}",
        )
        # Generated row ids are nondeterministic until they are materialized.
        scored_df = materialize(
            scored_df.select(
                *columns_except(scored_df, [text_column]),
                F.monotonically_increasing_id().alias(row_id_column),
            )
        )
        rare_words_df = scored_df.select(
            F.col(row_id_column).alias("id"),
            F.explode(f"{stats_column}.rare").alias("word"),
        )
        rare_aggs = F.struct(
            F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
        )
        rare_stats_df = (
            rare_words_df.join(self.word_counts, "word").groupBy("id").agg(rare_aggs)
        )
        joined_df = scored_df.join(
            rare_stats_df.toDF(row_id_column, rare_column), row_id_column, "left"
        )

        stats = F.col(stats_column)
        n_tokens = F.col(stats_column).n_words + 1
        n_known = (
            stats.n_known + F.zeroifnull(F.col(rare_column).n) + int(self.n_texts > 0)
        )
        log_count_sum = (
            stats.log_counts
            + F.zeroifnull(F.col(rare_column).logs)
            + math.log10(self.n_texts + 1)
        )
        score_columns = {
            "n_bytes": stats.n_bytes,
            "bits": stats.bits,
            "bits_per_byte": stats.bits / stats.n_bytes,
            "score": -stats.bits * math.log10(2),
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": log_count_sum
            - n_tokens * math.log10(self.n_tokens + self.n_distinct_tokens + 1),
        }
        return joined_df.select(
            *columns_except(docs, [text_column, *score_columns]),
            *[column.alias(name) for name, column in score_columns.items()],
        )


def _compute_text_stats(
    texts: pa.Array, path_table: np.ndarray, frequent_words: pa.Table
) -> pa.StructArray:
    """Compute per-text stats from broadcast data, and list the `rare` words that need a join."""
    words, n_words = batches.split_words(texts)
    vocab_indices = pc.index_in(words, frequent_words["word"])
    is_frequent = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    n_known = batches.segment_sums(is_frequent, n_words)
    log_counts = np.log10(
        frequent_words["n"].to_numpy()[vocab_indices.drop_null().to_numpy()] + 1
    )
    text_indices = np.repeat(np.arange(len(texts)), n_known)
    stats = {
        "n_bytes": pc.binary_length(texts).to_numpy().astype(np.int64) + 1,
        "bits": context_mixing.total_bits(texts, path_table),
        "n_words": n_words,
        "n_known": n_known,
        "log_counts": np.bincount(text_indices, log_counts, len(texts)).astype(
            np.float64
        ),
        "rare": batches.to_list_array(words.filter(~is_frequent), n_words - n_known),
    }
    return pa.record_batch(stats).to_struct_array()
