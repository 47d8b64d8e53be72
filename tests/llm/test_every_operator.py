"""Contract tests for text operators: empty input, duplicates, column conflicts and query plans."""

import inspect
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import batches, queries, secret_scan, simhash
from meterlake.llm.bpe import Codec
from meterlake.llm.corpus import BPE_VOCABULARY
from meterlake.llm.decontamination import Benchmark
from meterlake.llm.language_model import LanguageModel
from meterlake.llm.markov import RandomnessModel
from meterlake.llm.pseudonyms import pseudonymize
from meterlake.llm.repetition import judge_repetition
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.toxicity import ClassifierChain
from meterlake.llm.vocabulary import resolve_tokenizer_path
from meterlake.session import overridden
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, make_df

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def benchmark(docs) -> Benchmark:
    return Benchmark(docs, id_column="doc_id")


def fit_randomness_model(docs) -> RandomnessModel:
    return RandomnessModel.fit(secret_scan.bootstrap_samples(docs))


# Every operator that passes input columns through, paired with one of its output columns.
OPERATORS = [
    (
        "ids",
        lambda docs: Codec.compile(docs, resolve_tokenizer_path(BPE_VOCABULARY)).encode(
            docs
        ),
    ),
    ("fingerprint", simhash.with_fingerprints),
    ("pseudonyms", lambda docs: pseudonymize(docs, "a made-up key")),
    ("p_doc_id", lambda docs: ClassifierChain.fit(docs, docs, ["doc_id"]).score(docs)),
    (
        "secrets",
        lambda docs: secret_scan.find_secrets(docs, fit_randomness_model(docs)),
    ),
    ("text", lambda docs: secret_scan.redact_secrets(docs, fit_randomness_model(docs))),
    ("n_hit", lambda docs: benchmark(docs).overlap(docs)),
    ("text", lambda docs: benchmark(docs).remove_spans(docs)),
    ("score", lambda docs: LanguageModel.fit(docs, bucket_bits=10).score(docs)),
    ("repetitive", judge_repetition),
    ("n_tokens", count_tokens),
]


@pytest.fixture(autouse=True)
def made_up_key(spark):
    with overridden(spark, {queries.PSEUDONYM_KEY_SETTING: "a made-up key"}):
        yield


def make_docs_with_extra_columns(spark, *names: str):
    rows = [(1, "Same text"), (1, "Same text"), (1, "other"), (None, None), (0, "")]
    extra_cols = [
        F.lit("kept").alias(name)
        for name in sorted({*CONFLICTING_COLUMN_NAMES, *names} - {"text"})
    ]
    return make_df(spark, rows, "doc_id long, text string").select("*", *extra_cols)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, name):
    assert QUERIES[name](spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("column", "operator"), OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, column, operator):
    result = operator(make_docs_with_extra_columns(spark, column))
    rows = result.collect()
    assert len(rows) == 5
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(row[column] != "kept" for row in rows)
    assert {
        row[name] for row in rows for name in set(CONFLICTING_COLUMN_NAMES) - {column}
    } == {"kept"}


def test_deduplication_preserves_input_columns(spark):
    docs = make_docs_with_extra_columns(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.text for row in deduplicated_df.collect()) == [
        "",
        "Same text",
        "other",
    ]


@pytest.mark.parametrize(
    ("name", "python_steps", "shuffles"),
    [
        ("chat_perspectives", 0, True),
        ("pseudonymized_documents", 0, False),
        ("benchmark_overlap", 0, True),
        ("repetition_verdicts", 1, False),
        ("secret_spans", 1, False),
    ],
)
def test_query_plans_have_no_extra_python_udfs_or_shuffles(
    spark, odd_corpus, capsys, name, python_steps, shuffles
):
    result = QUERIES[name](spark, odd_corpus)
    result.where(F.col(result.columns[-1]).isNotNull()).explain()
    plan = capsys.readouterr().out
    assert len(re.findall("EvalPython|InArrow|InPandas", plan)) == python_steps
    assert shuffles or "Exchange" not in plan
    assert not re.search("Cartesian|NestedLoop", plan)


def test_batch_slices_are_bounded_and_do_not_split_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd"] * 9 + ["x" * 99, "", "tail"]
    chunks = [
        chunk.to_pylist()
        for chunk in batches.slice_batches([pa.array(texts), pa.array([])])
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)
