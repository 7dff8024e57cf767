"""Detect license names and notices using n-gram matching with diagonal voting.

A word n-gram at position ``p`` in a document and ``q`` in a template votes for the diagonal ``p - q``.
An exact copy puts all its votes on one diagonal. Each inserted or deleted word shifts later votes by one diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from termlake.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from termlake.llm.documents import ROW_KEY, with_row_key
from termlake.llm.edit_distance import find_occurrences
from termlake.llm.license_templates import TEMPLATES, LicenseTemplate
from termlake.llm.texts import (
    ALPHANUMERIC_MASK,
    TextArray,
    WordArray,
    ngram_hashes,
    split_batches,
)
from termlake.operators.joins import join_lookup
from termlake.sources.lake import create_metadata_df

NGRAM_SIZE = 3
# Template n-grams are broadcast, so cap the total template size.
MAX_TEMPLATE_WORDS = 1_000_000

MATCHES_SCHEMA = "array<struct<start: long, end: long, template: int, label: string, similarity: double>>"


@dataclass(frozen=True)
class _CompiledTemplate:
    """A tokenized license template with its edit distance limit and precomputed n-gram hashes."""

    label: str
    words: list[bytes]
    max_edits: int
    gram_width: int
    grams: list[int]

    @classmethod
    def of(cls, template: LicenseTemplate) -> _CompiledTemplate:
        tokens = _words(pa.array([template.wording])).spellings
        if not len(tokens) or not 0 <= template.tolerance < 1:
            raise ValueError(
                f"{template} needs a word and a tolerance from 0 to below 1"
            )
        max_edits = int(template.tolerance * len(tokens))
        width = min(NGRAM_SIZE, len(tokens) // (max_edits + 1))
        ngrams = _truncated_ngram_hashes(tokens.hashes(), width).tolist()
        return cls(template.label, tokens.arrow().to_pylist(), max_edits, width, ngrams)

    @property
    def min_votes(self) -> int:
        """Lower bound on the votes of a valid match, since each edit changes at most ``gram_width`` n-grams."""
        return len(self.grams) - self.gram_width * self.max_edits


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches``, sorted by position, for each input row.

    Words are alphanumeric runs with ASCII letters lowercased. Each match has ``start`` and ``end`` word offsets
    (zero-based, end exclusive), the ``template`` index and ``label``, and a ``similarity`` of one minus edits per
    template word. Null or empty text has no words or matches. Rows with null or duplicate ids are scanned separately.

    Only n-grams that match a template are shuffled.
    """
    patterns = [_CompiledTemplate.of(template) for template in templates]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words in all"
        )
    keyed_df = with_row_key(docs, "doc_id", "text")
    spans_df = _find_candidate_spans(
        _count_diagonal_votes(keyed_df, patterns), patterns
    )
    matches_type = DataType.fromDDL(MATCHES_SCHEMA)
    schema = (
        StructType([keyed_df.schema["doc_id"]])
        .add("n_words", "long")
        .add("matches", matches_type)
    )
    verify = partial(
        _verify_candidates, patterns=patterns, matches_type=to_arrow_type(matches_type)
    )
    return (
        join_lookup(keyed_df, spans_df, ROW_KEY, "left")
        .drop(*ROW_KEY)
        .mapInArrow(verify, schema)
    )


def _count_diagonal_votes(
    keyed_df: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Count matching n-grams as ``votes`` per row, ``template`` and ``diagonal``."""
    template_ngrams_df = create_metadata_df(
        keyed_df.sparkSession,
        [
            (ngram, idx, pos)
            for idx, pattern in enumerate(patterns)
            for pos, ngram in enumerate(pattern.grams)
        ],
        StructType.fromDDL("gram int, template int, place int"),
    )
    widths = sorted({pattern.gram_width for pattern in patterns})
    return (
        keyed_df.mapInArrow(
            partial(_extract_ngrams, widths=widths),
            "row_id long, row_variant long, grams array<int>",
        )
        .select(*ROW_KEY, F.posexplode("grams").alias("position", "gram"))
        .join(F.broadcast(template_ngrams_df), "gram")
        .groupBy(*ROW_KEY, "template", F.expr("position - place AS diagonal"))
        .agg(F.count("*").alias("votes"))
    )


def _find_candidate_spans(
    votes_df: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands, and collect each row's spans with enough votes."""

    def lookup_by_template(values: list[int]) -> Column:
        return F.get(F.lit(values), "template")

    max_edits = lookup_by_template([pattern.max_edits for pattern in patterns])
    template_length = lookup_by_template([len(pattern.words) for pattern in patterns])
    diagonal_window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    start = F.greatest(F.col("lowest") - max_edits, F.lit(0))
    end = F.col("highest") + template_length + max_edits
    return (
        votes_df.withColumn(
            "is_apart",
            F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_edits,
        )
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy(*ROW_KEY, "template", "band")
        .agg(
            F.min("diagonal").alias("lowest"),
            F.max("diagonal").alias("highest"),
            F.sum("votes").alias("votes"),
        )
        .where(
            F.col("votes")
            >= lookup_by_template([pattern.min_votes for pattern in patterns])
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.array("template", start, end)).alias("spans"))
    )


def _words(texts: pa.Array) -> WordArray:
    return TextArray.of(texts).lower().words(ALPHANUMERIC_MASK)


def _truncated_ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return n-gram hashes truncated to 32 bits. At worst, a collision causes an unnecessary verification."""
    return ngram_hashes(word_hashes, width).astype(np.int32)


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _words(batch["text"])
        hashes = words.spellings.hashes()
        for width in widths:
            ngram_counts = np.maximum(words.counts - width + 1, 0)
            ngrams = _truncated_ngram_hashes(hashes, width)[
                concat_ranges(words.offsets[:-1], ngram_counts)
            ]
            yield batch.select(ROW_KEY).append_column(
                "grams", to_list_array(ngrams, sizes_to_offsets(ngram_counts))
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    patterns: list[_CompiledTemplate],
    matches_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Verify each candidate span against its template using word-level edit distance."""
    for batch in split_batches(batches):
        words = _words(batch["text"])
        tokens, matches = words.spellings.arrow(), []
        for row_idx, spans in enumerate(batch["spans"].to_pylist()):
            hits = set()
            for idx, span_start, span_end in spans or ():
                pattern = patterns[idx]
                span = tokens[words.offsets[row_idx] : words.offsets[row_idx + 1]][
                    span_start:span_end
                ].to_pylist()
                for start, end, edits in find_occurrences(
                    pattern.words, span, pattern.max_edits
                ):
                    hits.add(
                        (
                            span_start + start,
                            span_start + end,
                            idx,
                            pattern.label,
                            1 - edits / len(pattern.words),
                        )
                    )
            matches.append(sorted(hits))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "matches": pa.array(matches, matches_type),
            }
        )
