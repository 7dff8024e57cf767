"""Filter out short or repetitive documents, using a word-level suffix array to detect repetition."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import (
    run_start_mask,
    counts,
    parent_indices,
    runs,
    to_struct_array,
    segment_sums,
)
from termlake.llm.texts import (
    NON_WHITESPACE_MASK,
    TextArray,
    WordArray,
    byte_class,
    apply_text_kernel,
)

SYMBOL_MASK = byte_class(rb"[#*$%&|<>]")
SHORT_REPEAT_WORDS = 3

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_repeats long, n_covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. All limits are inclusive.

    The base rules require at least ``min_words`` words, with at most ``max_short_repeat_percent`` of them in repeated
    trigrams. The repetition rules apply to repeats of at least ``min_repeat_words`` words: together they may cover
    up to ``max_covered_percent`` of the words, and none may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat_words: int = 15
    max_covered_percent: int = 35
    max_repeat_words: int = 200

    def base_failed(self, metrics: Column) -> Column:
        too_repetitive = (
            100 * metrics.n_repeat_words
            > self.max_short_repeat_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | too_repetitive

    def kept(self, metrics: Column) -> Column:
        coverage_ok = (
            100 * metrics.n_covered_words <= self.max_covered_percent * metrics.n_words
        )
        return (
            ~self.base_failed(metrics)
            & coverage_ok
            & (metrics.longest_repeat <= self.max_repeat_words)
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the metrics below, ``base_failed`` and ``kept`` for each input row, without a shuffle.

    Words are split on ASCII whitespace and compared without normalization.

    - ``n_words`` and ``word_chars``: number of words and total code points in them
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence
    - ``n_repeats``: occurrences of repeats of at least ``min_repeat_words`` words not contained in a longer repeat
    - ``n_covered_words``: words covered by the union of those occurrences
    - ``longest_repeat``: length in words of the longest repeated sequence, allowing overlaps

    Null or empty text has no words. Rows are evaluated independently, so null and duplicate ids have no effect.
    """
    metrics_df = docs.select("doc_id", _metrics_column(rules).alias("measures"))
    metrics = F.col("measures")
    flag_cols = rules.base_failed(metrics).alias("base_failed"), rules.kept(
        metrics
    ).alias("kept")
    return metrics_df.select("doc_id", "measures.*", *flag_cols)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, preserving all input columns."""
    return docs.filter(rules.kept(_metrics_column(rules)))


def _metrics_column(rules: QualityRules) -> Column:
    return apply_text_kernel(
        partial(_compute_metrics, min_repeat_words=rules.min_repeat_words),
        METRICS_SCHEMA,
        "text",
    )


def _compute_metrics(texts: TextArray, min_repeat_words: int) -> pa.Array:
    words = texts.words(NON_WHITESPACE_MASK)
    lengths = repeat_lengths(words)
    is_maximal = np.diff(lengths, prepend=0) >= 0
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, parent_indices(words.counts), lengths)
    word_bytes = np.diff(words.spellings.offsets[words.offsets])
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_bytes - counts((texts.data & 0xC0) == 0x80, texts.offsets),
        n_symbols=counts(SYMBOL_MASK[texts.data], texts.offsets),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in texts.arrow().to_pylist()]
        ),
        n_repeat_words=segment_sums(
            _repeat_coverage_mask(lengths, SHORT_REPEAT_WORDS), words.offsets
        ),
        n_repeats=counts(is_maximal & (lengths >= min_repeat_words), words.offsets),
        n_covered_words=segment_sums(
            _repeat_coverage_mask(lengths, min_repeat_words), words.offsets
        ),
        longest_repeat=longest_repeat,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeat_coverage_mask(lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least ``min_words`` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_words, positions + lengths, 0))
        > positions
    )


def repeat_lengths(words: WordArray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost longest common prefix (LCP) interval containing the word's suffix, which is
    the larger of its LCP lengths with its two neighbours in the suffix array.
    """
    word_ids = words.spellings.arrow().dictionary_encode().indices.to_numpy()
    is_word = np.insert(np.ones(len(word_ids), bool), words.offsets[1:], False)
    # Give each text its own alphabet and sentinel, so all texts share one suffix array without cross-text matches.
    symbols = parent_indices(words.counts + 1) * (len(word_ids) + 1) + np.insert(
        word_ids + 1, words.offsets[1:], 0
    )
    suffixes, lcp = _build_suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return lengths[is_word]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with the LCP lengths of adjacent suffixes."""
    suffixes = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    keys = symbols
    ranks_by_level = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        starts, sizes = runs(run_start_mask(keys[order]))
        rank = rank.copy()
        rank[suffixes[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = (rank[suffixes[tied]].astype(np.int64) << 32) | rank[
            suffixes[tied] + (1 << len(ranks_by_level))
        ]
        ranks_by_level.append(rank)

    lcp = np.zeros(len(symbols) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level[:-1]))):
        lcp[rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]] += 1 << level
    return suffixes, lcp
