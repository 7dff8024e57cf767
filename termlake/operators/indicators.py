"""The three match indicators for a profiled batch: valid matches, partial matches and unmatched columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import pin
from termlake.functions.values import quoted_column
from termlake.operators.dominance import RUN_FIELD_KEY
from termlake.operators.joins import join_lookup
from termlake.sources.lake import in_batches, read_batches
from termlake.sources.tables import BATCH, RUN

VALUE_KEY = ("feed_name", "field_name", "field_value")
MATCH_COLUMNS = (*VALUE_KEY, "frequency", "ts")

IS_PREFERRED_LABEL = "preferred_type = 'PREF' AND field_value = preferred_label"

# Reasons a value fails strict validation, from most to least severe. "none" means it is valid.
STRICT_REASONS = ("other_ontology", "synonym", "spelling", "none")


class DominanceScope(str, Enum):
    """The scope in which an ontology must be dominant to be accepted for a dictionary row."""

    ANY_FIELD = "any"
    OWN_FIELD = "field"


class ValidityLookback(str, Enum):
    """The runs to check for a valid match that excludes a value from the partial matches."""

    ALL_RUNS = "all"
    CURRENT_RUN = "current"


def filter_accepted_rows(
    dictionary: DataFrame,
    dominant: DataFrame,
    scope: DominanceScope = DominanceScope.ANY_FIELD,
) -> DataFrame:
    """Return the dictionary rows whose ontology is accepted, preserving duplicates.

    By default, an ontology is accepted if it is dominant for any field of any feed in the row's run or an earlier
    one, so later runs never change earlier results. ``DominanceScope.OWN_FIELD`` requires it to be dominant for
    the row's own field and run.
    """
    return (
        _with_acceptance(dictionary, dominant, scope)
        .filter("is_accepted")
        .drop("is_accepted")
    )


def _with_acceptance(
    dictionary: DataFrame, dominant: DataFrame, scope: DominanceScope
) -> DataFrame:
    matches = dictionary.select(
        *MATCH_COLUMNS, "preferred_type", "preferred_label", "ontology_uri"
    )
    if DominanceScope(scope) is DominanceScope.OWN_FIELD:
        join_keys = [*RUN_FIELD_KEY, "ontology_uri"]
        matches = join_lookup(
            matches,
            dominant.selectExpr(*join_keys, "ts AS accepted_since").distinct(),
            join_keys,
            "left",
        )
    else:
        # Safe to broadcast: one row per ontology, regardless of lake size.
        accepted_since = F.broadcast(
            dominant.groupBy("ontology_uri").agg(F.min("ts").alias("accepted_since"))
        )
        matches = matches.join(accepted_since, "ontology_uri", "left")
    return matches.withColumn(
        "is_accepted", F.expr("(accepted_since <= ts) IS TRUE")
    ).drop("accepted_since")


def valid_matches(accepted: DataFrame) -> DataFrame:
    """Return the distinct accepted rows whose value exactly matches a preferred label."""
    return accepted.filter(IS_PREFERRED_LABEL).select(*MATCH_COLUMNS).distinct()


def synonym_matches(accepted: DataFrame) -> DataFrame:
    """Return the accepted rows that matched a synonym, preserving duplicates."""
    return accepted.filter("preferred_type = 'SYN'").select(*MATCH_COLUMNS)


def classify_matches(
    dictionary: DataFrame,
    dominant: DataFrame,
    scope: DominanceScope = DominanceScope.ANY_FIELD,
    memory: ValidityLookback = ValidityLookback.ALL_RUNS,
    extra_valid_matches: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct match with its dictionary row count (``copies``) and accepted, valid and partial flags.

    A match ``is_partial`` if its value has no valid match in its field up to and including its run, in either the
    dictionary or ``extra_valid_matches``. ``memory`` sets the lookback. This takes a single shuffle by value,
    and a value has one row per run.
    """
    matches = _with_acceptance(dictionary, dominant, scope).selectExpr(
        *MATCH_COLUMNS,
        "1 AS copies",
        "is_accepted",
        f"(is_accepted AND {IS_PREFERRED_LABEL}) IS TRUE AS is_valid",
    )
    if extra_valid_matches is not None:
        matches = matches.union(
            extra_valid_matches.selectExpr(*MATCH_COLUMNS, "0", "false", "true")
        )
    lookback_window = Window.partitionBy(
        *VALUE_KEY,
        *(["ts"] if ValidityLookback(memory) is ValidityLookback.CURRENT_RUN else []),
    ).orderBy("ts")
    return (
        matches.repartition(*VALUE_KEY)
        .withColumn("is_partial", ~F.bool_or("is_valid").over(lookback_window))
        .filter("copies > 0")
        .groupBy(*MATCH_COLUMNS, "is_partial")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.bool_or(name).alias(name) for name in ("is_accepted", "is_valid")),
        )
    )


def partial_matches(
    classified: DataFrame, fallback_condition: Column | None = None
) -> DataFrame:
    """Return the partial matches from :func:`classify_matches`, preserving duplicates.

    Runs that satisfy ``fallback_condition`` also return their accepted matches.
    """
    use_fallback = (
        F.lit(False)
        if fallback_condition is None
        else fallback_condition & F.col("is_accepted")
    )
    repeat_count = (
        F.when(F.col("is_partial"), F.col("copies")).when(use_fallback, 1).cast("int")
    )
    return classified.select(
        *MATCH_COLUMNS,
        F.explode(F.array_repeat(~F.col("is_partial"), repeat_count)).alias("fallback"),
    )


def partial_matches_with_fallback(classified: DataFrame) -> DataFrame:
    """Return :func:`partial_matches`, falling back to accepted matches for runs with no partial match."""
    classified = pin(classified)
    runs_with_partial = (
        classified.filter("is_partial")
        .selectExpr(*RUN, "true AS has_partial")
        .distinct()
    )
    return partial_matches(
        join_lookup(classified, runs_with_partial, RUN, "left"), F.isnull("has_partial")
    )


def to_indicator_schema(matches: DataFrame) -> DataFrame:
    """Rename ``ts`` to the feed's batch column to match the indicator table schema."""
    return matches.withColumnRenamed("ts", BATCH)


def strict_indicators(dictionary: DataFrame, dominant: DataFrame) -> DataFrame:
    """Validate each value against the dominant ontology of its own field and run, and report the ``reason``.

    Duplicate rows for a value resolve to the least severe reason and the maximum frequency.
    """
    dominant_uris = dominant.selectExpr(*RUN_FIELD_KEY, "ontology_uri AS dominant_uri")
    reason_index = F.expr(
        """CASE WHEN ontology_uri <> dominant_uri THEN 0 WHEN preferred_type <> 'PREF' THEN 1
                WHEN field_value <> preferred_label THEN 2 ELSE 3 END"""
    )
    return (
        join_lookup(
            dictionary.drop("description", "ontology_name"),
            dominant_uris,
            RUN_FIELD_KEY,
        )
        .groupBy(*RUN_FIELD_KEY, "field_value")
        .agg(
            F.max("frequency").alias("frequency"),
            F.get(F.lit(list(STRICT_REASONS)), F.max(reason_index)).alias("reason"),
        )
        .withColumn("indicator", F.expr("if(reason = 'none', 'valid', 'partial')"))
        .select(*RUN_FIELD_KEY, "field_value", "frequency", "indicator", "reason")
    )


def matched_fields(dictionary: DataFrame) -> DataFrame:
    """Return the fields in each run that have at least one matched value."""
    return dictionary.select(*RUN_FIELD_KEY).distinct()


def batches_by_field(df: DataFrame) -> dict[str, set[str]]:
    """Map each ``field_name`` to the batches it occurs in.

    The collected result is bounded by the feed's column and batch counts, regardless of row count.
    """
    field_batches = df.select("field_name", F.col(BATCH).cast("string")).distinct()
    result: dict[str, set[str]] = {}
    for field, batch in field_batches.collect():
        result.setdefault(field, set()).add(batch)
    return result


def mask_matched(
    feed: DataFrame, batches: Collection[str], matched_batches: Mapping[str, set[str]]
) -> DataFrame:
    """Build the no-match indicator: all rows of ``batches``, with each column nulled in the batches where it matched.

    The feed's schema is preserved. Columns that matched in every batch are pruned from the scan.
    """

    def mask_column(name: str) -> Column:
        if name not in matched_batches:
            return quoted_column(name)
        is_masked = (
            F.lit(True)
            if matched_batches[name].issuperset(batches)
            else in_batches(matched_batches[name])
        )
        return F.when(~is_masked, quoted_column(name)).alias(name)

    return read_batches(feed, batches).select(*map(mask_column, feed.columns))
