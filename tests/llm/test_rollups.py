"""Tests for token counts and rollups maintained incrementally from signed deltas."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from meterlake.llm import rollups
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.vocabulary import resolve_tokenizer_path
from meterlake.sources import files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_prose,
    split_words,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens long"


@pytest.fixture
def rollup(spark, tmp_path) -> rollups.TokenRollup:
    return rollups.TokenRollup(spark, str(tmp_path / "rollup"))


def compute_expected_rollup(rows: list[tuple]) -> set[tuple]:
    counts = Counter(row[:3] for row in rows)
    return {
        (*key, n, sum(r[3] or 0 for r in rows if r[:3] == key))
        for key, n in counts.items()
    }


def test_token_counts_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    newline_texts = [
        "\n" * length + end for length in (1000, 1001, 1002, 2003) for end in ("", "x")
    ]
    long_texts = [generate_prose(random.Random(17), 50_000), " " * 1_100_000 + "x"]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *newline_texts, *long_texts])
    rows = count_tokens(
        docs, [resolve_tokenizer_path("byte_bpe_50k.tiktoken")]
    ).collect()
    counts = {
        (row.doc_id, row.tokenizer_version.split("@")[0]): row.n_tokens for row in rows
    }
    assert len(counts) == len(rows) == 2 * docs.count()
    for doc_id, text in docs.collect():
        assert counts[doc_id, "words"] == len(split_words(text))
        assert counts[doc_id, "byte_bpe_50k"] == len(tokenizer.encode(text or "").ids)


def test_totals_match_full_recompute_after_each_batch(spark, rollup):
    rng, current, history = random.Random(18), [], []
    choices = [
        ["web", "web", "books", None],
        ["en", None],
        ["v1", "v2"],
        [0, 7, 10**12, None],
    ]
    for batch_id in range(4):
        rng.shuffle(current)
        deletes, before, current = current[:9], current[9:15], current[15:]
        after = [tuple(map(rng.choice, choices)) for _ in before]
        inserts = [tuple(map(rng.choice, choices)) for _ in range(20)]
        current += after + inserts
        deletes, before, after, inserts = (
            make_df(spark, x, COUNTS_SCHEMA) for x in (deletes, before, after, inserts)
        )
        deltas = rollups.inserted(inserts).union(rollups.deleted(deletes))
        deltas = deltas.union(rollups.compute_update_deltas(before, after))
        assert rollup.commit(deltas, batch_id)
        assert not rollup.commit(deltas, rng.randint(0, batch_id))
        history.append(compute_expected_rollup(current))
        assert set(rollup.totals().collect()) == history[-1]
    assert rollup.batches() == ["0", "1", "2", "3"]
    assert set(rollup.totals(as_of=1).collect()) == history[1]


def test_commit_is_atomic_when_rename_fails(spark, rollup, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    deltas = rollups.inserted(make_df(spark, [("web", "en", "v1", 5)], COUNTS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "rename", fail)
        rollup.commit(deltas, "load-1")
    assert (rollup.batches(), rollup.totals().collect()) == ([], [])
    assert rollup.commit(deltas, "load-1")
    assert rollup.totals().collect() == [("web", "en", "v1", 1, 5)]


def test_handles_out_of_order_delete_and_insert(spark, rollup):
    counts = make_df(spark, [("web", "en", "v1", 5)], COUNTS_SCHEMA)
    rollup.commit(rollups.deleted(counts), "delete")
    rollup.commit(rollups.inserted(counts.limit(0)), "nothing")
    assert rollup.totals().collect() == [("web", "en", "v1", -1, -5)]
    rollup.commit(rollups.inserted(counts), "insert")
    assert rollup.totals().collect() == []
    with pytest.raises(ValueError, match="batch id"):
        rollup.commit(rollups.inserted(counts), "../elsewhere")
