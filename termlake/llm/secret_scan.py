"""Detect credentials with regex and entropy checks, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Secret patterns: a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"

REGEX_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*REGEX_KINDS, "entropy")

# Candidate strings for the entropy check.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Known false positives, ignored regardless of their entropy.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_-][0-9]*+)++$",  # words, identifiers and paths
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # documentation placeholders
)

# Fixed-point scale for sums of n * log2(n), which avoids floating-point drift over long strings.
UNITS_PER_BIT = 10**9
BLOCK_SIZE = 128


class CharacterClass(NamedTuple):
    """Entropy rule: flag a string of ``characters`` if any ``window`` has at least ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float


# Ordered from narrowest to widest. Nearly all random strings of a class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 3.0),
    CharacterClass("0-9A-Z", 20, 3.5),
    CharacterClass("0-9a-z", 20, 3.6),
    CharacterClass("0-9A-Za-z+/_=-", 20, 3.8),
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, with secrets sorted by start, then by ``SECRET_KINDS`` order.

    Each secret has a ``kind`` and ``start``/``end`` offsets in code points (zero-based, end-exclusive); its value is
    not included. Spans of the same kind never overlap, but different kinds may. A candidate is checked against the
    first of ``classes`` that covers all its characters. ``allow_list`` only suppresses ``entropy`` findings.

    Null or empty text yields no secrets. Rows are scanned independently without a shuffle, so null and duplicate ids
    do not affect the result.
    """
    text = F.coalesce("text", F.lit(""))

    def is_long_assignment(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_high_entropy_secret(match: Column) -> Column:
        is_allowed = match.value.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        is_secret = F.when(is_allowed, False)
        for characters, window, min_bits in classes:
            matches_class = match.value.rlike(f"^[{characters}]+$")
            is_secret = is_secret.when(
                matches_class, max_window_entropy(match.value, window) >= min_bits
            )
        return is_secret

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda match: _named_struct(
                start=match.start, rank=F.lit(rank), end=match.end
            ),
        )

    def label_span(span: Column) -> Column:
        return _named_struct(
            kind=F.get(F.lit(list(SECRET_KINDS)), span.rank),
            start=span.start,
            end=span.end,
        )

    by_kind = {
        "assign": F.filter(_matches(text, ASSIGNMENT_PATTERN), is_long_assignment),
        "access": _matches(text, ACCESS_KEY_PATTERN),
        "hex": _matches(text, HEX_STRING_PATTERN),
        "entropy": F.filter(_matches(text, CANDIDATE_PATTERN), is_high_entropy_secret),
    }
    spans = F.sort_array(
        F.concat(
            *(
                to_ranked_spans(by_kind[kind], rank)
                for rank, kind in enumerate(SECRET_KINDS)
            )
        )
    )
    return docs.select("doc_id", F.transform(spans, label_span).alias("secrets"))


def max_window_entropy(value: Column, window: int) -> Column:
    """Return an ASCII string's maximum sliding-window Shannon entropy in bits, or null if shorter than ``window``.

    The entropy of a window is log2(window) - sum(n * log2(n)) / window over its character counts. Each step
    decrements one count and increments another, so only those two terms are updated. The counts are encoded as the
    characters of a string because, unlike an array, a string can be updated at one position with a single function.
    """
    if not 0 < window < 256:
        raise ValueError("the window must hold between 1 and 255 characters")
    terms = F.lit(
        [round(n * math.log2(n or 1) * UNITS_PER_BIT) for n in range(window + 1)]
    ).cast("array<long>")

    def update_count(state: Column, character: Column, delta: int) -> Column:
        position = F.ascii(character) + 1

        def apply_delta(count: Column) -> Column:
            total = state.total + F.get(terms, count + delta) - F.get(terms, count)
            return _named_struct(
                counts=F.overlay(state.counts, F.char(count + delta), position),
                total=total,
            )

        return _let(F.ascii(F.substring(state.counts, position, 1)), apply_delta)

    def slide_window(state: Column, next_char: Column) -> Column:
        def build_next_state(updated: Column) -> Column:
            min_total = F.least(
                state.lowest, F.when(F.length(state.held) >= window - 1, updated.total)
            )
            window_chars = F.right(F.concat(state.held, next_char), F.lit(window))
            return _named_struct(
                counts=updated.counts,
                total=updated.total,
                held=window_chars,
                lowest=min_total,
            )

        after_eviction = F.when(
            F.length(state.held) == window, update_count(state, state.held, -1)
        )
        after_eviction = after_eviction.otherwise(
            _named_struct(counts=state.counts, total=state.total)
        )
        return _let(
            _let(
                after_eviction, lambda remaining: update_count(remaining, next_char, 1)
            ),
            build_next_state,
        )

    # Split into characters one block at a time to limit memory use on very long strings.
    blocks = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{BLOCK_SIZE}}}"), 0)
    initial = _named_struct(
        counts=F.lit("\0" * 128),
        total=F.expr("0L"),
        held=F.lit(""),
        lowest=F.expr("bigint(NULL)"),
    )
    final = F.aggregate(
        blocks,
        initial,
        lambda state, block: F.aggregate(F.split(block, ""), state, slide_window),
    )
    return math.log2(window) - final.lowest / (window * UNITS_PER_BIT)


def _matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``.

    No built-in function returns all match offsets, so they come from a cumulative sum of gap and match lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _let(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _cumulative_sum,
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: _named_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _cumulative_sum(numbers: Column) -> Column:
    """Return an array's cumulative sums. Each append copies the array, so build in blocks to keep large inputs fast."""

    def last(array: Column) -> Column:
        return F.element_at(array, -1)

    def add_block(blocks: Column, start: Column) -> Column:
        totals = F.aggregate(
            F.slice(numbers, start, BLOCK_SIZE),
            F.array(last(last(blocks))),
            lambda acc, x: F.array_append(acc, last(acc) + x),
        )
        return F.array_append(blocks, F.slice(totals, 2, BLOCK_SIZE))

    block_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK_SIZE))
    blocks = F.aggregate(
        block_starts, F.array(F.array(F.lit(0))).cast("array<array<long>>"), add_block
    )
    return F.slice(F.flatten(blocks), 2, F.size(numbers))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
