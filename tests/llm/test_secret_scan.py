"""Tests for secret scanning. All credentials are fake and grant no access."""

import random
import re
import string
from hashlib import sha256

import pytest

from meterlake.llm import queries, secret_scan
from meterlake.llm.corpus import Corpus
from meterlake.llm.markov import RandomnessModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    read_texts,
    write_corpus,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": (r"()(AKIA[A-Z0-9]+)", 20),
    "hex": (r"()([0-9a-f]+)", 24),
}
IDENTIFIERS = """
    getUserAccountBalance AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS
    internationalization load_pretrained_weights_v2 src/main/resources/templates
    state-of-the-art-performance Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload
    convertUtf8ToUtf16 pthread_mutex_trylock 2023-01-15_quarterly_report 4111111111111111
""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> RandomnessModel:
    return RandomnessModel.fit(
        secret_scan.bootstrap_samples(Corpus(spark, sample_dir).documents())
    )


def rule_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_query_reports_all_rule_based_spans(spark, small_dir, tmp_path):
    rng = random.Random(9)
    fragments = [
        *"=: \"'\n😀_.",
        "TOKEN",
        "to\u212aen",
        "Api_Key",
        "apikey",
        "passwd=",
        "\u017fecret",
    ]
    fragments += ["abc", "AKIA", "EXAMPLE0", "0123456789ab", "0123456789a", "password"]
    fuzz_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, *read_texts(small_dir), "f" * 300_000]
    corpus_path = write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = collect_sorted_by_id(queries.secret_spans(spark, corpus_path))
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in RULES)
    for row, spans in zip(rows, map(rule_spans, texts), strict=True):
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind in RULES
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s.startswith(tuple(RULES))] == spans


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng, digits = random.Random(10), string.digits
    alphabets = [string.ascii_letters + digits + extra for extra in ("", "+/", "-_")]
    alphabets += [string.ascii_lowercase + digits, string.ascii_uppercase + digits]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets * 60
    ]
    docs = documents(spark, [f"é see {value}." for value in [*IDENTIFIERS, *keys]])
    findings = [
        row.secrets
        for row in collect_sorted_by_id(secret_scan.find_secrets(docs, model))
    ]
    assert [name for name, spans in zip(IDENTIFIERS, findings) if spans] == []
    spans = findings[len(IDENTIFIERS) :]
    detected = [
        actual == [("random", 6, 6 + len(key), 6)] for key, actual in zip(keys, spans)
    ]
    assert sum(detected) >= 0.95 * len(keys)


def test_model_learns_from_training_labels(spark):
    schema = "sample string, is_secret boolean"
    samples = [("xyxyxyxy", True), ("abababab", False)] * 50
    samples += [(None, True), ("", False), ("é", None)]
    model = RandomnessModel.fit(make_df(spark, samples, schema))
    assert model.log_likelihood_ratio("xyxy") > 0 > model.log_likelihood_ratio("abab")
    single_class_model = RandomnessModel.fit(make_df(spark, samples[:1], schema))
    assert single_class_model.log_likelihood_ratio("xyxy") == 0


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark, model):
    text = f'😀 token = "{"0f" * 20}", then q7Zp2XkW9vLr4TbN8mYc3HdJ and AKIA{"EXAMPLE0" * 2}'
    rows = collect_sorted_by_id(
        secret_scan.redact_secrets(documents(spark, [text, *EDGE_CASE_TEXTS]), model)
    )
    assert rows == list(
        enumerate(
            ['😀 token = "[SECRET]", then [SECRET] and [SECRET]', *EDGE_CASE_TEXTS]
        )
    )
