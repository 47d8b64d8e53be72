"""Tests for the classifier chain on held-out documents. All abusive texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import toxicity
from meterlake.llm.corpus import CATEGORIES, Corpus
from meterlake.llm.logistic import LogisticModel, SparseRows
from meterlake.llm.toxicity import ClassifierChain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    generate_prose,
)


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows(rows, columns, dense[rows, columns].astype(float), dense.shape)


def test_fit_recovers_known_weights():
    rng = np.random.default_rng(1)
    terms = rng.random((20_000, 3)) < 0.3
    dense_features = rng.normal(size=(20_000, 1))
    labels = rng.logistic(size=20_000) < terms @ [2, -1, 0] + dense_features[:, 0] - 0.5
    model = LogisticModel.fit(
        to_sparse_rows(terms), dense_features, labels.astype(float), np.ones(3)
    )
    coefficients = [*model.sparse_weights, *model.dense_weights, model.intercept]
    assert coefficients == pytest.approx([2, -1, 0, 1, -0.5], abs=0.12)


def test_downstream_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    # Each fold has its own predictive term, which a model trained on the other folds cannot learn.
    folds = np.arange(600) % toxicity.NUM_FOLDS
    labels = (np.arange(600) < 150).astype(float)
    terms = np.eye(toxicity.NUM_FOLDS)[folds] * labels[:, None]
    dense_inputs, original_fit = [], LogisticModel.fit
    monkeypatch.setattr(
        LogisticModel,
        "fit",
        lambda *args: dense_inputs.append(args[1]) or original_fit(*args),
    )
    first_model, _ = toxicity.fit_classifier_chain(
        to_sparse_rows(terms), np.column_stack([labels, labels]), folds
    )
    assert (
        first_model.probabilities(to_sparse_rows(terms), np.empty((600, 0)))[:150].min()
        > 0.9
    )
    assert dense_inputs[-1].shape == (600, 1)
    assert dense_inputs[-1].max() < 0.01


def test_chain_predicts_all_categories_for_unseen_documents(spark):
    rng = random.Random(8)
    categories = ["insult", "threat", "toxic"]
    texts, labels = [], []
    for doc_id in range(900):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        toxic_terms = [rng.choice(["Nitwit!", "nitwits"])] * insult + [
            "beware, or else"
        ] * threat
        texts.append(
            " ".join(
                [generate_prose(rng, 30), *toxic_terms * 2, generate_prose(rng, 30)]
            )
        )
        labels.append(
            (doc_id, insult, None if doc_id % 9 == 0 else threat, insult or threat)
        )
    text_with_toxic_suffix = generate_prose(rng, 50_000) + " nitwit" * 300
    docs = documents(spark, [*texts, text_with_toxic_suffix, *EDGE_CASE_TEXTS])
    schema = "doc_id long, insult boolean, threat boolean, toxic boolean"
    train_labels = make_df(spark, [*labels[:700] * 2, (None, True, True, True)], schema)
    chain = ClassifierChain.fit(docs, train_labels, categories, max_examples=600)

    assert [len(model.dense_weights) for model in chain.links] == [0, 1, 2]
    assert (chain.links[2].dense_weights > 0).all()
    rows = collect_sorted_by_id(chain.score(docs))
    for row, label in zip(rows[700:900], labels[700:]):
        assert all(
            expected in (None, row[f"p_{name}"] >= 0.5)
            for name, expected in zip(categories, label[1:])
        )
    assert [row.p_toxic >= 0.5 for row in rows[900:]] == [
        True,
        *[False] * len(EDGE_CASE_TEXTS),
    ]
    accepted_rows = collect_sorted_by_id(chain.drop_rejected(docs, ["toxic"]))
    assert accepted_rows == [row[:2] for row in rows if row.p_toxic < 0.5]


def test_recall_and_false_positive_rate_on_held_out_corpus(spark, large_dir):
    corpus = Corpus(spark, large_dir)
    held_out = F.col("doc_id") % 4 == 0
    chain = ClassifierChain.fit(
        corpus.documents(), corpus.labels().where(~held_out), CATEGORIES
    )
    scored = chain.score(
        corpus.documents().join(corpus.labels().where(held_out), "doc_id")
    )
    scored = scored.drop("text").toPandas()
    flagged = scored.p_toxic >= toxicity.THRESHOLD
    toxic = scored.toxic == 1
    assert flagged[~toxic].mean() <= 0.005
    assert flagged[toxic & ~scored.low_quality].mean() >= 0.97
    # Some low-quality documents are labelled toxic despite containing no abusive words.
    assert flagged[toxic].mean() >= 0.93
