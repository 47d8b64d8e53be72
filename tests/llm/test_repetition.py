"""Tests for suffix arrays and repetition rules against brute-force n-gram enumeration."""

import random
from collections import defaultdict

import numpy as np

from meterlake.llm import definitions, queries
from meterlake.llm.repetition import RepetitionLimits, judge_repetition
from meterlake.llm.suffix_array import build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    run_sql,
    split_words,
)


def find_maximal_repeats(words: list[str], min_length: int) -> dict[tuple, list[int]]:
    starts, padded = defaultdict(list), [*words, None]
    for start in range(len(words)):
        for end in range(start + min_length, len(words) + 1):
            starts[tuple(words[start:end])].append(start)
    return {
        ngram: positions
        for ngram, positions in starts.items()
        if len({padded[p - 1] for p in positions}) > 1
        and len({padded[p + len(ngram)] for p in positions}) > 1
    }


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number:05d}" for number in range(start, start + count))


def test_suffixes_are_sorted():
    rng = random.Random(15)
    for length in range(60):
        symbols = [
            *rng.choices(range(1, rng.randint(2, 4)), k=length),
            rng.choice([0, 9]),
        ]
        expected = sorted(range(length + 1), key=lambda start: symbols[start:])
        assert list(build_suffix_array(np.array(symbols))) == expected


def test_repeats_match_brute_force(spark):
    rng = random.Random(16)
    texts = [
        " ".join(rng.choices(["a", "bé", "A"][: n % 3 + 1], k=n % 41))
        for n in range(300)
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    for row in judge_repetition(docs, limits=RepetitionLimits(min_repeat=3)).collect():
        words = split_words(row.text)
        repeats = find_maximal_repeats(words, 3)
        covered = {
            start + n
            for ngram in repeats
            for start in repeats[ngram]
            for n in range(len(ngram))
        }
        assert (row.n_words, row.n_repeats) == (len(words), len(repeats))
        assert row.longest_repeat == max(map(len, repeats), default=0)
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            covered
        )
        assert row.n_repeat_words == len(covered)
        assert row.repeat_chars == sum(len(words[pos]) for pos in covered)


def test_flags_repetition_only_above_each_threshold(spark):
    def make_text(repeat_length: int, num_words: int) -> str:
        return f"{make_numbered_words(0, num_words - repeat_length)} {make_numbered_words(0, repeat_length)}"

    texts = [
        make_text(10, 100),
        make_text(10, 99),
        make_text(100, 9000),
        make_text(101, 9000),
    ]
    rows = collect_sorted_by_id(
        judge_repetition(documents(spark, [*texts, "la " * 300_000]))
    )
    assert [row.repetitive for row in rows] == [False, True, False, True, True]
    assert (rows[4].longest_repeat, rows[4].covered_fraction) == (299_999, 1.0)


def test_query_matches_sql_definition(spark, corpus_dir):
    expected = run_sql(corpus_dir, definitions.REPETITION_COUNTS)
    result = queries.repetition_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    result_pdf = result.to_pandas()
    assert not (result_pdf.kept & result_pdf.base_failed).any()
    assert result_pdf.kept[~result_pdf.base_failed].mean() > 0.97
