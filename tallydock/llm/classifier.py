"""Text quality classifier using an SVM with naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by binary n-gram features. Each feature is scaled by its log-count ratio,
which measures how much more often it occurs in high-quality than in low-quality documents, and the
vector is L2-normalised. A linear SVM separates the two classes, and a sigmoid calibrates its margin
into a probability.

N-gram counts are computed in Spark over all labelled documents. Only SVM training, which is
sequential, runs on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.documents import map_texts, text_or_empty
from tallydock.llm.ngrams import FEATURE_BITS, ngram_indicators
from tallydock.llm.svm import SparseRow, fit_linear_svm, fit_sigmoid, sigmoid
from tallydock.llm.training import sample_per_label
from tallydock.llm.words import iter_slices
from tallydock.operators.joins import broadcast_if_small
from tallydock.storage import materialize

DOCS_PER_CLASS = 3000
FEATURES = 2**FEATURE_BITS
# Minimum document frequency. Rarer n-grams overfit to individual documents.
MIN_DOCUMENTS = 3
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model where the log-odds of high quality are `weights @ scaled_ngrams + bias`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        row_idx, feature_idx = ngram_indicators(texts)
        values = self.ratios[feature_idx]
        norms = np.sqrt(np.bincount(row_idx, values * values, len(texts)))
        dot_products = np.bincount(
            row_idx, values * self.weights[feature_idx], len(texts)
        )
        return [sigmoid(dot_products / np.where(norms, norms, 1) + self.bias)]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = DOCS_PER_CLASS,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on the `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    The SVM is trained on at most `docs_per_class` documents per class, sampled by a hash of the id.
    Null ids and labels, ids with conflicting labels and labels with no matching document are
    ignored, and duplicate labels count once. If either class has fewer than two documents, the
    model always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    valid_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .withColumn("label", F.col("label").cast("int"))
        .join(texts, "doc_id", "semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    if class_sizes.min() < 2:
        zeros = np.zeros(FEATURES, np.float32)
        return QualityModel(zeros, zeros, float(np.diff(np.log1p(class_sizes))[0]))

    counts = _compute_document_frequencies(
        texts.join(broadcast_if_small(valid_labels), "doc_id")
    )
    ratios = log_count_ratios(counts)
    sampled_labels = broadcast_if_small(
        materialize(sample_per_label(valid_labels, docs_per_class))
    )
    rows, classes = _build_feature_vectors(texts.join(sampled_labels, "doc_id"), ratios)
    signs = (2 * classes - 1).tolist()
    weights, bias = fit_linear_svm(rows, signs, FEATURES, cost)
    # Weight rows by inverse sampling rate so that scores reflect the true class balance.
    sample_weights = (class_sizes / np.bincount(classes))[classes]
    slope, intercept = fit_sigmoid(
        _out_of_fold_margins(rows, signs, cost), classes, sample_weights
    )
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), slope * bias + intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality.

    Null or empty text has no n-grams, so its score comes from the bias alone. Scores depend only on
    the text, not on ids, duplicate rows or other columns. Empty input produces empty output.
    """
    return map_texts(docs, lambda: model, "score double")


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio for class 1 from per-class document frequencies.

    The two smoothing pseudocounts are split in proportion to class size. An equal split would bias
    every rare n-gram towards the minority class.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    neg, pos = counts / totals + 2 / totals.sum()
    return np.where(counts.sum(axis=0) >= MIN_DOCUMENTS, np.log(pos / neg), 0).astype(
        np.float32
    )


def _compute_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * FEATURES, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                row_idx, feature_idx = ngram_indicators(batch["text"][chunk])
                flat_idx = (
                    batch["label"][chunk].to_numpy()[row_idx] * FEATURES + feature_idx
                )
                counts += np.bincount(flat_idx, minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts[cells]], ["cell", "count"])

    partial_counts = labelled.select("label", "text").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").sum("count").toArrow()
    cells, sums = (column.to_numpy() for column in totals.columns)
    return np.bincount(cells, sums, 2 * FEATURES).reshape(2, FEATURES)


def _build_feature_vectors(
    sample: DataFrame, ratios: np.ndarray
) -> tuple[list[SparseRow], np.ndarray]:
    """Return one L2-normalised feature vector and label per id, sorted by label and id."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        row_idx, feature_idx = ngram_indicators(texts)
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(row_idx, np.arange(len(texts) + 1)), feature_idx
            )
        ]

    deduplicated = sample.groupBy("label", "doc_id").agg(F.min("text").alias("text"))
    table = (
        map_texts(deduplicated, lambda: extract_features, "features array<int>")
        .drop("text")
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    rows = []
    for features in table["features"]:
        indices = features.values.to_numpy()
        rows.append((indices, ratios[indices] / (np.linalg.norm(ratios[indices]) or 1)))
    return rows, table["label"].to_numpy()


def _out_of_fold_margins(
    rows: list[SparseRow], signs: list[int], cost: float
) -> np.ndarray:
    """Compute each row's margin using a model trained on the other folds."""
    margins = np.empty(len(rows))
    n_folds = _CALIBRATION_FOLDS
    for fold in range(n_folds):
        train_idx = [i for i in range(len(rows)) if i % n_folds != fold]
        weights, bias = fit_linear_svm(
            [rows[i] for i in train_idx], [signs[i] for i in train_idx], FEATURES, cost
        )
        held_out = rows[fold::n_folds]
        margins[fold::n_folds] = [
            weights[indices] @ values + bias for indices, values in held_out
        ]
    return margins
