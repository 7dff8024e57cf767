"""Document toxicity grading with cumulative-link ordinal regression on word features.

A linear model scores each document, and ordered thresholds divide the score range into grades:
P(grade is above the j-th) = sigmoid(score - threshold j).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import to_list_array, parent_indices, to_struct_array
from termlake.llm.texts import ALPHANUMERIC_MASK, TextArray, apply_text_kernel
from termlake.scratch import ScratchDirectory

STEM_BYTES = 5

# A feature's value is the square root of its frequency per RATE_WORDS words, so long texts are not penalized. Text
# length is smoothed by ADDED_WORDS, and values are clipped so that no word dominates or becomes negligible.
RATE_WORDS = 200
ADDED_WORDS = 50
VALUE_RANGE = (0.6, 3.0)


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, row_count
        ).astype(float)


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Hyperparameters for training a severity model.

    Training uses at most ``max_documents`` labelled documents. Feature selection runs in Spark and keeps features
    whose grade distribution differs from the overall one by a likelihood-ratio statistic of at least ``min_evidence``.
    Only the top ``max_features`` are collected to the driver. ``l2_penalty`` is relative to the summed loss.
    """

    max_documents: int = 20_000
    max_features: int = 2048
    min_evidence: float = 12.0
    l2_penalty: float = 0.3
    steps: int = 250
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending ``grades``, the thresholds between them, and sorted ``features`` with their weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``p_above``, the median ``grade`` and ``expected_severity`` for each input row.

        ``p_above`` lists the probability of exceeding each grade except the highest. A null or empty text has no
        features, so its probabilities depend only on the thresholds. Rows are scored independently and without a
        shuffle, so null and duplicate IDs do not affect the result.
        """
        p_above = [
            (1 + F.tanh((F.col("score") - threshold) / 2)) / 2
            for threshold in self.thresholds
        ]

        def compute_severity(gap_weights: list[Column]) -> Column:
            weighted_gaps = zip(gap_weights, np.diff(self.grades).tolist())
            return sum(
                (weight * gap for weight, gap in weighted_gaps), F.lit(self.grades[0])
            )

        return docs.select(
            "doc_id", apply_text_kernel(self._scores, "double", "text").alias("score")
        ).select(
            "doc_id",
            F.array(*p_above).cast("array<double>").alias("p_above"),
            compute_severity([(prob > 0.5).cast("double") for prob in p_above]).alias(
                "grade"
            ),
            compute_severity(p_above).alias("expected_severity"),
        )

    def _scores(self, texts: TextArray) -> pa.Array:
        return pa.array(
            _build_design_matrix(texts, self.features).times(self.weights, len(texts))
        )


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    config: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model on the documents labelled in ``grades``, which maps ``doc_id`` to a numeric ``grade``.

    Higher grades are more severe. Features are words and word prefixes. Labels containing nulls are dropped, and a
    document with multiple labels takes the highest. With a single grade the model always predicts it, and with none
    it predicts 0.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample = scratch.table(_sample_labelled_docs(docs, grades, config))
        grade_counts = dict(sample.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return SeverityModel(
                tuple(grade_counts) or (0.0,), (), np.empty(0, np.int64), np.empty(0)
            )
        features = _select_features(sample, grade_counts, config)
        entries = apply_text_kernel(
            partial(_sparse_entry_lists, features=features),
            "array<struct<column: int, value: float>>",
            "text",
        )
        table = (
            sample.select("doc_id", "grade", entries.alias("entries"))
            .toArrow()
            .sort_by("doc_id")
        )

    levels, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    design = SparseMatrix(
        entries.value_parent_indices().to_numpy(), columns.astype(np.intp), values
    )
    weights, thresholds = fit_cumulative_logit(design, labels, len(features), config)
    return SeverityModel(
        tuple(levels.tolist()), tuple(thresholds.tolist()), features, weights
    )


def fit_cumulative_logit(
    design: SparseMatrix,
    labels: np.ndarray,
    feature_count: int,
    config: SeverityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximizing the penalized likelihood with AdaGrad.

    ``labels`` are zero-based grade indices. Thresholds are parameterized as the first threshold and the logarithms
    of the gaps, which keeps them ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        (
            np.zeros(feature_count),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        )
    )
    weights, first_threshold, log_gaps = np.split(
        parameters, [feature_count, feature_count + 1]
    )
    squared_grad_sum = np.ones(len(parameters))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    for _ in range(config.steps):
        scores = design.times(weights, len(labels))
        bounds = np.concatenate(([-np.inf], compute_thresholds(), [np.inf]))
        lower_cdf, upper_cdf = (
            (1 + np.tanh((bounds[labels + offset] - scores) / 2)) / 2
            for offset in (0, 1)
        )
        d_weights = np.bincount(
            design.columns,
            (1 - lower_cdf - upper_cdf)[design.rows] * design.values,
            feature_count,
        )
        likelihood = np.maximum(upper_cdf - lower_cdf, 1e-12)
        d_bounds = np.bincount(
            labels, lower_cdf * (1 - lower_cdf) / likelihood, len(bounds)
        )
        d_bounds -= np.bincount(
            labels + 1, upper_cdf * (1 - upper_cdf) / likelihood, len(bounds)
        )
        d_thresholds = np.cumsum(d_bounds[-2:0:-1])[::-1] * np.append(
            1, np.exp(log_gaps)
        )

        gradient = np.append(d_weights + config.l2_penalty * weights, d_thresholds)
        squared_grad_sum += gradient**2
        parameters -= config.learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights, compute_thresholds()


def _sample_labelled_docs(
    docs: DataFrame, grades: DataFrame, config: SeverityTrainingConfig
) -> DataFrame:
    """Return ``text`` and ``grade`` for a seeded sample of labelled documents. Only sampled labels are broadcast."""
    sampled_labels = (
        grades.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_documents)
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return joined.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def _select_features(
    sample: DataFrame, grade_counts: Mapping[float, int], config: SeverityTrainingConfig
) -> np.ndarray:
    """Select features with a G-test on per-grade counts, since words typical of a middle grade don't shift the mean."""

    def compute_g_test_term(grade: float) -> Column:
        observed = F.count_if(F.col("grade") == grade)
        expected = F.count("*") * grade_counts[grade] / sum(grade_counts.values())
        return F.coalesce(2 * observed * F.log(observed / expected), F.lit(0.0))

    top_features = (
        sample.select(
            "grade",
            apply_text_kernel(_feature_lists, "array<long>", "text").alias("features"),
        )
        .select("grade", F.explode(F.array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .agg(sum(map(compute_g_test_term, sorted(grade_counts))).alias("evidence"))
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _features(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two hashes per word (the full word and its prefix), and each text's offset into the hashes."""
    words = texts.lower().words(ALPHANUMERIC_MASK)
    encoded = words.spellings.arrow().dictionary_encode()
    vocabulary = TextArray.of(encoded.dictionary)
    stems = vocabulary.excerpts(
        vocabulary.offsets[:-1], np.minimum(vocabulary.sizes, STEM_BYTES)
    )
    hash_pairs = np.column_stack((vocabulary.hashes(), ~stems.hashes())).view(np.int64)
    return (
        hash_pairs.take(encoded.indices.to_numpy(), axis=0).ravel(),
        2 * words.offsets,
    )


def _feature_lists(texts: TextArray) -> pa.Array:
    return to_list_array(*_features(texts))


def _build_design_matrix(texts: TextArray, features: np.ndarray) -> SparseMatrix:
    """Build the text-by-feature matrix in row-major order. ``features`` must be sorted."""
    hashes, offsets = _features(texts)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[features.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    columns = np.searchsorted(features[:-1], hashes[candidates])
    is_match = features[columns] == hashes[candidates]
    rows = parent_indices(np.diff(offsets))[candidates[is_match]]
    entries, counts = np.unique((rows << 32) | columns[is_match], return_counts=True)
    rows, columns = np.divmod(entries, 1 << 32)
    rates = counts * RATE_WORDS / (np.diff(offsets)[rows] / 2 + ADDED_WORDS)
    return SparseMatrix(rows, columns, np.sqrt(rates).clip(*VALUE_RANGE))


def _sparse_entry_lists(texts: TextArray, features: np.ndarray) -> pa.Array:
    rows, columns, values = _build_design_matrix(texts, features)
    entries = to_struct_array(
        column=columns.astype(np.int32), value=values.astype(np.float32)
    )
    return to_list_array(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))
