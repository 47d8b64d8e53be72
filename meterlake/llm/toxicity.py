"""Multi-label toxicity scoring with a chain of linear classifiers.

Each classifier uses a text's terms and the probabilities from earlier classifiers as features
(Read et al., "Classifier chains for multi-label classification"). Training uses out-of-fold
probabilities, so label leakage does not make a classifier over-rely on its predecessors.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.columns import (
    columns_except,
    named,
    unique_column_name,
    sanitize_text,
)
from meterlake.llm.logistic import LogisticModel, SparseRows
from meterlake.sources.scratch import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS_PER_CATEGORY = 2_000
NUM_FOLDS = 3
THRESHOLD = 0.5
# Minimum z-score of a term's count in positive examples for it to be selected as a feature.
MIN_EVIDENCE = 3.0

# Terms are words and punctuation sequences (split if too long), plus word prefixes.
TERM_PATTERN = re.compile(r"\w{1,40}|[^\w\s]{1,8}")
STEM_LENGTHS = (3, 5, 7)
# Reference term count for length normalization: terms weigh more in shorter texts, less in longer.
TYPICAL_TERM_COUNT = 700


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in prediction order, with a shared term vocabulary."""

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    links: tuple[LogisticModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        categories: Sequence[str],
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = MAX_EXAMPLES,
    ) -> "ClassifierChain":
        """Train on `labels_df`, which has the id column and a 0/1 or boolean column per category.

        Up to `max_examples` labelled documents are sampled by id hash. Feature selection runs in
        Spark, and only the selected features are collected to the driver for fitting.

        A null label excludes the example from that category's fit. Duplicate ids are merged into
        one example, which uses the lexicographically smallest text and is positive if any of its
        labels is. Null ids are dropped. A category with no positive examples flags nothing.
        """
        examples_df = materialize(
            _sample_examples(
                docs, labels_df, categories, id_column, text_column, max_examples
            )
        )
        terms = _select_top_terms(examples_df, len(categories))
        schema = "columns array<int>, weights array<float>"
        features_df = batches.with_batch_columns(
            examples_df, F.col("text"), partial(_vectorize_texts, terms), schema
        )
        training_table = features_df.drop("text").toArrow().sort_by("id")
        columns, weights, labels, folds = (
            training_table[name].combine_chunks()
            for name in ("columns", "weights", "outcomes", "fold")
        )
        label_matrix = (
            labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(categories))
        )
        models = fit_classifier_chain(
            _build_sparse_matrix(columns, weights, len(terms)),
            label_matrix,
            folds.to_numpy(),
        )
        return cls(tuple(categories), terms, models)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a `p_<category>` probability column for each category, computed over the full text.

        Texts with no in-vocabulary terms, including null and empty texts, get the baseline
        probabilities implied by the intercepts.
        """
        output_columns = [f"p_{category}" for category in self.categories]
        probs_column = unique_column_name(docs, "chances")
        return self._with_chances(docs, text_column, probs_column).select(
            *columns_except(docs, output_columns),
            *[
                F.col(probs_column)[i].alias(name)
                for i, name in enumerate(output_columns)
            ],
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        categories: Sequence[str],
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows, unchanged, that score below `threshold` in all of `categories`."""
        probs_column = unique_column_name(docs, "chances")
        scored_df = self._with_chances(docs, text_column, probs_column)
        for category in categories:
            scored_df = scored_df.filter(
                F.col(probs_column)[self.categories.index(category)] < threshold
            )
        return scored_df.drop(probs_column)

    def _with_chances(
        self, docs: DataFrame, text_column: str, probs_column: str
    ) -> DataFrame:
        def compute_batch(texts: pa.Array) -> batches.BatchResults:
            features = _build_sparse_matrix(
                **_vectorize_texts(self.terms, texts), width=len(self.terms)
            )
            probs = np.empty((len(texts), 0))
            for model in self.links:
                probs = np.column_stack([probs, model.probabilities(features, probs)])
            return {probs_column: probs.tolist()}

        return batches.with_batch_columns(
            docs,
            sanitize_text(text_column),
            compute_batch,
            f"{probs_column} array<double>",
        )


def fit_classifier_chain(
    features: SparseRows, label_matrix: np.ndarray, folds: np.ndarray
) -> tuple[LogisticModel, ...]:
    """Fit one model per column of `label_matrix`, where NaN marks a missing label.

    Each model also takes the out-of-fold probabilities of the preceding models as features.
    """
    models = []
    previous_probs = np.empty((len(label_matrix), 0))
    for labels in label_matrix.T:
        has_label = ~np.isnan(labels)
        models.append(
            _fit_category_classifier(features, previous_probs, labels, has_label)
        )
        if len(models) == label_matrix.shape[1]:
            break
        out_of_fold_probs = np.zeros(len(labels))
        for fold in range(NUM_FOLDS):
            fold_model = _fit_category_classifier(
                features, previous_probs, labels, has_label & (folds != fold)
            )
            out_of_fold_probs[folds == fold] = fold_model.probabilities(
                features, previous_probs
            )[folds == fold]
        previous_probs = np.column_stack([previous_probs, out_of_fold_probs])
    return tuple(models)


def _fit_category_classifier(
    features: SparseRows,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> LogisticModel:
    """Fit the classifier for one category on the rows in `train_mask`.

    Feature selection is repeated on the training rows only, to avoid leakage from held-out rows.
    Selected terms are scaled by their log-count ratio (Wang and Manning, "Baselines and bigrams").
    """
    features = features.only_rows(train_mask)
    labels = labels[train_mask]
    doc_freq = np.bincount(features.columns, minlength=features.shape[1])
    positive_doc_freq = np.bincount(
        features.columns, labels[features.rows], features.shape[1]
    )
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    log_count_ratio = np.log1p(positive_doc_freq / positive_rate) - np.log1p(
        (doc_freq - positive_doc_freq) / (1 - positive_rate)
    )
    scale = np.where(
        _term_evidence(positive_doc_freq, doc_freq, positive_rate) >= MIN_EVIDENCE,
        log_count_ratio,
        0,
    )
    return LogisticModel.fit(features, previous_probs[train_mask], labels, scale)


def _term_evidence(positive_doc_freq, doc_freq, positive_rate):
    """Return the z-score of a term's count in positive examples. Accepts arrays or Columns."""
    return (positive_doc_freq - doc_freq * positive_rate) / (
        (doc_freq + 1) * positive_rate * (1 - positive_rate)
    ) ** 0.5


def _sample_examples(
    docs: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    id_column: str,
    text_column: str,
    max_examples: int,
) -> DataFrame:
    """Sample training examples (`id`, `outcomes`, `text`, `fold`). Identical texts share a fold."""
    label_aggs = [
        F.max(named(name).cast("boolean")).cast("double") for name in categories
    ]
    labels_by_id_df = labels_df.groupBy(named(id_column).alias("id")).agg(
        F.array(*label_aggs).alias("outcomes")
    )
    # Downsample first, or every partition would send `max_examples` rows to the global limit.
    sampling_key = F.xxhash64("id") / 2.0**64 + 0.5
    candidates_df = labels_by_id_df.filter(
        sampling_key * labels_by_id_df.count() <= 2 * max_examples + 100
    )
    sampled_df = candidates_df.orderBy(sampling_key, "id").limit(max_examples)
    return (
        docs.select(
            named(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        .join(F.broadcast(sampled_df), "id")
        .groupBy("id", "outcomes")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )


def _select_top_terms(examples_df: DataFrame, n_categories: int) -> tuple[str, ...]:
    """Return the union of each category's top terms.

    Terms are ranked by their highest z-score across the full sample and each leave-one-fold-out
    training split.
    """

    def extract_terms(texts: pa.Array) -> batches.BatchResults:
        return {"terms": [" ".join(_count_terms(text)) for text in texts.to_pylist()]}

    def count_labels_by_split(category_index: int) -> Column:
        label = F.col("outcomes")[category_index]
        split_counts = []
        for held_out_fold in range(-1, NUM_FOLDS):
            train_label = F.when(F.col("fold") != held_out_fold, label)
            split_counts.append(
                F.struct(
                    F.count_if(train_label == 1).alias("hits"),
                    F.count(train_label).alias("n"),
                )
            )
        return F.array(*split_counts).alias(f"category_{category_index}")

    count_aggs = [
        count_labels_by_split(category_index) for category_index in range(n_categories)
    ]
    totals = examples_df.agg(*count_aggs).first()
    terms_df = batches.with_batch_columns(
        examples_df, F.col("text"), extract_terms, "terms string"
    )
    occurrences_df = terms_df.select(
        F.explode(F.split("terms", " ")).alias("term"), "outcomes", "fold"
    )
    term_counts_df = materialize(
        occurrences_df.filter(F.col("term") != "").groupBy("term").agg(*count_aggs)
    )

    selected_terms: set[str] = set()
    for name, split_totals in totals.asDict().items():
        max_z_score = F.greatest(
            *[
                _term_evidence(
                    F.col(name)[split].hits,
                    F.col(name)[split].n,
                    (n_positive + 1) / (n_labelled + 2),
                )
                for split, (n_positive, n_labelled) in enumerate(split_totals)
            ]
        )
        ranked_terms_df = term_counts_df.filter(max_z_score >= MIN_EVIDENCE).orderBy(
            max_z_score.desc(), "term"
        )
        selected_terms.update(
            row.term for row in ranked_terms_df.limit(MAX_TERMS_PER_CATEGORY).collect()
        )
    return tuple(sorted(selected_terms))


def _count_terms(text: str) -> Counter:
    words = TERM_PATTERN.findall(text.lower())
    term_counts = Counter(words)
    for length in STEM_LENGTHS:
        term_counts.update(
            [word[:length] + "-" for word in words if len(word) > length]
        )
    return term_counts


def _vectorize_texts(terms: Sequence[str], texts: pa.Array) -> batches.BatchResults:
    """Encode each text as a sparse vector of indices into `terms` (`columns`) and `weights`."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    columns, weights = [], []
    for text in texts.to_pylist():
        term_counts = _count_terms(text)
        matched_terms = sorted(term_counts.keys() & term_to_index.keys())
        length_norm = (
            TYPICAL_TERM_COUNT / (term_counts.total() + TYPICAL_TERM_COUNT / 10)
        ) ** 0.25
        columns.append([term_to_index[term] for term in matched_terms])
        weights.append(
            [math.log1p(term_counts[term]) * length_norm for term in matched_terms]
        )
    return {
        "columns": pa.array(columns, pa.list_(pa.int32())),
        "weights": pa.array(weights, pa.list_(pa.float32())),
    }


def _build_sparse_matrix(
    columns: pa.ListArray, weights: pa.ListArray, width: int
) -> SparseRows:
    row_indices = np.repeat(
        np.arange(len(columns), dtype=np.int32), batches.list_lengths(columns)
    )
    entries = columns.flatten().to_numpy(), weights.flatten().to_numpy()
    return SparseRows(row_indices, *entries, (len(columns), width))
