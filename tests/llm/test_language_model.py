"""Tests for the context-mixing model's probabilities and the unigram baseline's SQL parity."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import bit_predictors, definitions, queries
from meterlake.llm.context_mixing import total_bits
from meterlake.llm.corpus import Corpus
from meterlake.llm.language_model import LanguageModel
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    lowered,
    generate_prose,
    run_sql,
    read_texts,
)

BUCKET_BITS = 16


@pytest.fixture(scope="module")
def logits(spark, small_dir) -> np.ndarray:
    return bit_predictors.fit_logits(
        Corpus(spark, small_dir).documents(), "text", BUCKET_BITS
    )


@pytest.fixture(scope="module")
def paths(logits) -> np.ndarray:
    return bit_predictors.build_path_table(logits)


def test_unigram_baseline_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, definitions.UNIGRAM_SCORES)
    result = queries.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_rare_word_join_matches_reference_sql(spark, odd_corpus):
    docs = Corpus(spark, odd_corpus).documents()
    train_df = docs.filter("crc32(string(doc_id)) % 7 <> 2")
    model = LanguageModel.fit(train_df, bucket_bits=12, frequent_words=30)
    assert 0 < model.frequent_words.value.num_rows <= 30
    columns = ["doc_id", "n_tokens", "n_known", "base_score"]
    expected = run_sql(odd_corpus, definitions.UNIGRAM_SCORES).select(columns)
    assert_same_rows(model.score(docs).select(*columns), expected)


def test_logits_are_independent_of_partitioning(spark, small_dir, logits):
    repartitioned_df = Corpus(spark, small_dir).documents().repartition(5)
    assert np.array_equal(
        bit_predictors.fit_logits(repartitioned_df, "text", BUCKET_BITS), logits
    )


@pytest.mark.parametrize("length", [0, 3, 255, 256, 700])
def test_next_byte_probabilities_sum_to_one(paths, monkeypatch, length):
    prefix = generate_prose(random.Random(12), 200).encode()[:length]

    def compute_bits(text: bytes) -> float:
        monkeypatch.setattr(bit_predictors, "END", text[-1:])
        return total_bits(pa.array([text[:-1]]), paths)[0] if text else 0.0

    bit_costs = [
        compute_bits(prefix + bytes([byte])) - compute_bits(prefix)
        for byte in range(256)
    ]
    assert sum(2**-cost for cost in bit_costs) == pytest.approx(1, abs=1e-4)


def test_held_out_text_costs_fewer_bits_than_shuffled_text(
    paths, small_dir, sample_dir
):
    train_texts = set(read_texts(small_dir))
    rng = random.Random(13)
    texts = [
        lowered(t)
        for t in read_texts(sample_dir)
        if t not in train_texts and len(t) > 300
    ][-100:]
    # Deliberately corrupted: the same characters in random order.
    shuffled = ["".join(rng.sample(text, len(text))) for text in texts]
    bits = total_bits(pa.array(texts), paths)
    shuffled_bits = total_bits(pa.array(shuffled), paths)
    assert (shuffled_bits > 1.3 * bits).all()
    assert bits.sum() / len("".join(texts).encode()) < 2.8


def test_online_learning_reduces_bit_cost(paths):
    unseen_texts = pa.array([generate_prose(random.Random(14), 3000)])
    assert total_bits(unseen_texts, paths) < 0.9 * total_bits(
        unseen_texts, paths, learning_rate=0
    )


def test_online_learning_is_stable_on_random_characters(paths):
    noise = "".join(
        random.Random(20).choices("abcdefghijklmnopqrstuvwxyz012345", k=20_000)
    )
    assert 5 < total_bits(pa.array([noise]), paths)[0] / len(noise) < 7


def test_bit_cost_is_independent_of_batching(paths):
    texts = [
        *map(lowered, EDGE_CASE_TEXTS),
        *[generate_prose(random.Random(n), 9 * n) for n in range(50)],
    ]
    unbatched_bits = [total_bits(pa.array([text]), paths)[0] for text in texts]
    assert total_bits(pa.array(texts), paths) == pytest.approx(unbatched_bits, rel=1e-6)


def test_untrained_model_costs_eight_bits_per_byte():
    untrained = bit_predictors.build_path_table(np.zeros((256, 15), np.int8))
    assert list(total_bits(pa.array(["", "é!"]), untrained)) == [8, 32]
