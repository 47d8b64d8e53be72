"""End-to-end pipeline tests on a synthetic corpus with a test case for every stage."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterlake.llm.corpus import BPE_VOCABULARY, Corpus
from meterlake.llm.vocabulary import resolve_tokenizer_path
from meterlake.sources.scratch import materialize
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, generate_prose, write_corpus


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(19)
    benchmark_text = generate_prose(rng, 30)
    clean = [generate_prose(rng, 200) for _ in range(200)]
    toxic = [
        f"{generate_prose(rng, 200)} you nitwit, you utter nitwit" for _ in range(40)
    ]
    retained = [f"{generate_prose(rng, 700)} {benchmark_text}", None]
    text_with_secret = generate_prose(rng, 50) + " password = hunter22"
    dropped = [
        clean[0],
        clean[1].upper(),
        "",
        f"{generate_prose(rng, 200)} {benchmark_text}",
        *toxic,
    ]
    texts = [*clean, *retained, text_with_secret, *dropped]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx", "web", len(text or "")) for n, text in enumerate(texts)
        ],
        benchmark=[(0, benchmark_text)],
        labels=[(n, 1, int(text in toxic)) for n, text in enumerate(texts) if n % 4],
    )
    rows = sorted(corpus_pipeline.run(spark, corpus_dir).collect())

    expected = [
        *clean,
        retained[0],
        "",
        text_with_secret.replace("hunter22", "[SECRET]"),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_VOCABULARY)))
    assert [row.doc_id for row in rows] == list(range(len(expected)))
    assert [row.ids for row in rows] == [
        tokenizer.encode(text).ids for text in expected
    ]
    assert [row.n_chars for row in rows] == list(map(len, expected))


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_stages_preserve_schema_on_edge_case_and_empty_input(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = Corpus(spark, corpus_dir).documents()
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    docs = docs.select(
        "*", *[F.lit(1).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    for name, stage in filters:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == expected_dtypes, name
    assert len(tokenize(spark, docs, corpus_dir).collect()) == docs.count()
    assert docs.isEmpty() == (corpus == "empty_corpus")
