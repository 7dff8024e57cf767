"""Suggest the nearest catalog label for values with one or two typos.

Each label is split into ``SEGMENTS`` segments. Two edits affect at most two of them, so a value within that
edit distance contains all other segments unchanged, shifted by at most two characters. Hashing the text
with each pair of segments omitted gives join keys (signatures) with no false negatives, which are shared
only by texts that agree in about three quarters of their characters. The number of keys per text is fixed,
regardless of its length.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure, pin
from termlake.operators.frequencies import CELL_KEY, value_frequencies
from termlake.operators.joins import SIEVE_KEYS, BloomFilter, join_lookup
from termlake.operators.ranking import top_n_per_group
from termlake.operators.spreading import repartition_by_hash, estimate_num_partitions
from termlake.operators.terms import LABEL_ORDER, best_labels, with_match_key

MAX_DISTANCE = 2
SEGMENTS = 8

# Signatures make up most of the shuffled data. A hash collision only costs one extra string comparison.
SIGNATURE_BITS = 48

# The indices of the two segments a signature omits, and the change in each one's length due to edits.
EditPattern = tuple[int, int, int, int]


def spelling_suggestions(
    feed: DataFrame, fields: Sequence[str], index: DataFrame
) -> DataFrame:
    """Suggest the nearest label for each distinct value that is one or two edits away from it, ignoring case."""
    labels = pin(best_labels(index))
    unmatched = pin(
        with_match_key(value_frequencies(feed, fields, per=[])).join(
            labels, "match_key", "left_anti"
        )
    )
    fuzzy_matches = find_fuzzy_matches(
        unmatched.select("match_key").distinct(), labels.select("match_key")
    )
    candidates = join_lookup(
        fuzzy_matches,
        labels.withColumnRenamed("match_key", "label_key"),
        ["label_key"],
        costly=True,
    )
    nearest = top_n_per_group(candidates, ["match_key"], ["distance", *LABEL_ORDER])
    suggestions = unmatched.join(nearest, "match_key")
    return suggestions.selectExpr(
        *CELL_KEY, "frequency", "label AS suggestion", "class_uri", "distance"
    )


def find_fuzzy_matches(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each value's ``match_key`` with every ``label_key`` within ``MAX_DISTANCE`` edits, adding their ``distance``.

    Nearly all value signatures match no label. If the label signatures fit in one Bloom filter, non-matching ones are
    dropped map-side. A larger catalog uses a shuffle hash semi-join instead, because a Bloom filter per partition would
    have to pass through the driver. Signatures are shuffled with a row ID instead of their text.
    """
    value_patterns = _edit_patterns((-1, 0, 1))
    label_patterns = _edit_patterns((0,))
    probe_count = values.count() * len(value_patterns)
    target_count = labels.count() * len(label_patterns)
    values = _with_row_ids(values, probe_count)
    labels = _with_row_ids(labels, target_count)
    probes = _hash_signatures(values.rows, value_patterns)
    targets = _hash_signatures(labels.rows, label_patterns).withColumnRenamed(
        "number", "label_number"
    )
    if target_count < SIEVE_KEYS:
        probes = BloomFilter(targets, "signature").keep(probes, "signature")
    else:
        num_partitions = estimate_num_partitions(
            probes.sparkSession, probe_count + target_count
        )
        target_signatures = (
            targets.select("signature")
            .repartition(num_partitions, "signature")
            .hint("shuffle_hash")
        )
        probes = probes.repartition(num_partitions, "signature").join(
            target_signatures, "signature", "left_semi"
        )

    candidates = pin(
        join_lookup(targets, probes, ["signature"], costly=True)
        .drop("signature")
        .distinct()
    )
    pairs = join_lookup(candidates, values, ["number"])
    return (
        join_lookup(
            pairs,
            labels.renamed(match_key="label_key", number="label_number"),
            ["label_number"],
        )
        .select(
            "match_key",
            "label_key",
            F.levenshtein("match_key", "label_key", MAX_DISTANCE).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _with_row_ids(texts: DataFrame, signatures: int) -> MaterializedFrame:
    """Add a row ID (``number``) to each text, using enough partitions for the expected number of ``signatures``."""
    repartitioned = repartition_by_hash(
        texts.select("match_key"),
        "match_key",
        tasks=estimate_num_partitions(texts.sparkSession, signatures),
    )
    return measure(repartitioned.withColumn("number", F.monotonically_increasing_id()))


def _edit_patterns(length_deltas: Sequence[int]) -> set[EditPattern]:
    """Enumerate every pair of segments to omit, with every combination of ``length_deltas`` caused by edits.

    Two edits in one segment are covered by omitting that segment and its neighbour.
    """
    return {
        (i, j, i_delta + j_delta, 0) if j == i + 1 else (i, j, i_delta, j_delta)
        for i, j in itertools.combinations(range(SEGMENTS), 2)
        for i_delta, j_delta in itertools.product(length_deltas, repeat=2)
    }


def _hash_signatures(texts: DataFrame, patterns: set[EditPattern]) -> DataFrame:
    """Hash each text once per edit pattern, omitting the pattern's segments ``i`` and ``j``."""
    pattern_structs = ", ".join(f"struct{pattern}" for pattern in sorted(patterns))

    def segment_offset(segment: str) -> str:
        return f"int(size * ({segment}) DIV {SEGMENTS})"

    prefix = f"left(match_key, {segment_offset('i')})"
    middle = f"substring(match_key, {segment_offset('i + 1')} + i_growth + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"right(match_key, size - {segment_offset('j + 1')})"
    hash_expr = f"xxhash64(size, i, j, {prefix}, {middle}, {suffix})"
    return (
        texts.selectExpr("*", "length(match_key) AS size")
        .selectExpr(
            "*", f"inline(array({pattern_structs})) AS (i, j, i_growth, j_growth)"
        )
        .withColumn("size", F.expr("size - i_growth - j_growth"))
        .filter("size > 0")
        .selectExpr(
            f"shiftleft({hash_expr}, {64 - SIGNATURE_BITS}) AS signature", "number"
        )
    )
