"""Tests for detecting and removing benchmark contamination."""

import pytest
from pyspark.sql import functions as F

from meterlake.llm import definitions, queries
from meterlake.llm.decontamination import Benchmark
from meterlake.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.samples import collect_sorted_by_id, documents, make_df, run_sql


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (9, "One two three four five"),
        (10, "four five six"),
        (None, "lone"),
        (3, None),
    ]
    return make_df(spark, rows, "item_id long, text string")


def test_overlap_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, definitions.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_overlap_matches_reference_sql_above_broadcast_threshold(
    spark, odd_corpus, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 200)
    expected = run_sql(odd_corpus, definitions.BENCHMARK_OVERLAP)
    assert_same_rows(queries.benchmark_overlap(spark, odd_corpus), expected)


def test_reports_and_removes_spans_and_drops_contaminated_documents(spark, items):
    texts = [
        "« Say: ONE, two; three\nfour five six! Then four five.",
        "... lone" + " word" * 19,
        "word " * 20 + "lone",
        "one two three",
        None,
    ]
    benchmark = Benchmark(items, window_words=4)
    docs = documents(spark, texts)
    assert [row[2:] for row in collect_sorted_by_id(benchmark.overlap(docs))] == [
        (11, 6, [(2, 8)], ["10", "9"], True),
        (20, 1, [(0, 1)], [], True),
        (21, 1, [(20, 21)], [], False),
        (3, 0, [], [], False),
        (0, 0, [], [], False),
    ]
    cleaned = ["« Say: Then four five.", "..." + " word" * 19, "word " * 20, *texts[3:]]
    assert collect_sorted_by_id(benchmark.remove_spans(docs)) == list(
        enumerate(cleaned)
    )
    assert (
        collect_sorted_by_id(benchmark.drop_contaminated(docs))
        == list(enumerate(texts))[2:]
    )


def test_removes_thousands_of_spans_from_long_document(spark, items):
    clean_parts = [f"line {number} is clean, " for number in range(20_000)]
    docs = documents(spark, ["lone ".join(["", *clean_parts, ""])])
    assert collect_sorted_by_id(Benchmark(items).remove_spans(docs)) == [
        (0, "".join(clean_parts))
    ]


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark, items):
    rows = [
        (1, "lone"),
        (1, "lone"),
        (1, "clean"),
        (None, "lone lone"),
        (None, "clean"),
    ]
    result = (
        Benchmark(items)
        .overlap(make_df(spark, rows, "doc_id long, text string"))
        .collect()
    )
    assert sorted((r.text, r.n_hit) for r in result) == sorted(
        (t, t.count("lone")) for _, t in rows
    )


def test_hash_collisions_do_not_cause_false_positives(spark, items, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) % 2)
    docs = documents(spark, ["a b c d e f g h", "x four five six", "four five seven"])
    result = Benchmark(items, window_words=3).overlap(docs)
    assert [row.n_hit for row in collect_sorted_by_id(result)] == [0, 3, 0]
