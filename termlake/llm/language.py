"""Language identification using a byte-level recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import parent_indices, concat_ranges, to_struct_array
from termlake.llm.gru import PADDING, ByteGru, train
from termlake.llm.texts import TextArray, apply_text_kernel
from termlake.operators.joins import join_lookup

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Texts are split into windows of this size and batched, so the cost per byte does not grow with text length.
WINDOW_BYTES = 96
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. Up to ``max_documents`` documents each contribute one excerpt of ``excerpt_chars``."""

    max_documents: int = 8000
    excerpt_chars: int = 512
    units: int = 16
    steps: int = 300
    windows_per_step: int = 48
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, predicted language (``lang_pred``) and ``score`` for each input row.

        The network classifies every byte, and a language's score is its mean probability over the whole text. Texts
        that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Prediction uses only the text and needs no shuffle, so null and duplicate ids have no effect.
        """
        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.languages:
            model_prediction = apply_text_kernel(
                self._likeliest, "lang_pred string, score double", "text"
            )
            prediction = F.when(
                F.col("text").rlike(LETTER_PATTERN), model_prediction
            ).otherwise(prediction)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def _likeliest(self, texts: TextArray) -> pa.Array:
        window_counts = -(-texts.sizes // WINDOW_BYTES)
        text_indices = parent_indices(window_counts)
        starts = texts.offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
            probs = self.network.probabilities(
                _extract_windows(texts, text_indices[batch], starts[batch])
            )
            np.add.at(prob_sums, text_indices[batch], probs.sum(0, dtype=float).T)
        scores = prob_sums.max(1) / np.maximum(texts.sizes, 1)
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(prob_sums.argmax(1)),
            score=scores.round(4),
        )


def fit_language_model(
    labelled_docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of ``text`` and ``lang``, weighting all languages equally.

    Rows with a null language or no letters are ignored. The model is deterministic regardless of row order.
    """
    sample = _sample_training_data(labelled_docs, config)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteGru.untrained(config.units, len(languages), rng)
    if len(languages) > 1:
        batches = _generate_training_batches(
            TextArray.of(sample["text"].combine_chunks()),
            labels,
            config.windows_per_step,
            rng,
        )
        train(network, batches, config.steps, config.learning_rate)
    return LanguageModel(tuple(languages), network)


def _sample_training_data(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Collect a seeded sample of document excerpts, stratified by language.

    Scaling a hash by the language's row count estimates a document's rank within that language without a sort.
    """
    rows = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    text_hash = F.abs(F.hash(F.lit(config.seed), "text").cast("long"))
    excerpt_start = 1 + text_hash % F.greatest(
        F.length("text") - config.excerpt_chars + 1, F.lit(1)
    )
    return (
        join_lookup(rows, rows.groupBy("lang").count(), ["lang"])
        .withColumn("place", text_hash / 2**31 * F.col("count"))
        .filter(
            (F.col("place") <= config.max_documents)
            & F.col("text").rlike(LETTER_PATTERN)
        )
        .select(
            "place",
            "lang",
            F.substring("text", excerpt_start.cast("int"), config.excerpt_chars).alias(
                "text"
            ),
        )
        .distinct()
        .orderBy("place", "lang", "text")
        .limit(config.max_documents)
        .toArrow()
    )


def _generate_training_batches(
    texts: TextArray, labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely. Some windows are truncated so the network also learns to classify short texts."""
    weights = texts.sizes / np.bincount(labels, texts.sizes)[labels]
    while True:
        text_indices = rng.choice(len(texts), batch_size, p=weights / weights.sum())
        yield _extract_windows(
            texts,
            text_indices,
            texts.offsets[text_indices] + rng.integers(texts.sizes[text_indices]),
        ), labels[text_indices]


def _extract_windows(
    texts: TextArray, text_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the byte windows at ``starts`` with shape (positions, windows), padded past the end of each text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < texts.offsets[text_indices + 1],
        texts.data.take(positions, mode="clip"),
        np.intp(PADDING),
    )
