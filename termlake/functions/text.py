"""Expressions for normalizing text for matching and formatting class descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def match_key(col: Column | str) -> Column:
    """Return the join key for matching whole values to labels: Unicode lowercase, without trimming or normalization."""
    return F.lower(col)


def phrase(col: Column | str) -> Column:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces."""
    return F.lower(F.trim(F.regexp_replace(col, WORD_SEPARATOR_PATTERN, " ")))


def words(col: Column | str) -> Column:
    """Return the tokens of :func:`phrase` as an array."""
    return F.array_remove(F.split(phrase(col), " "), "")


def field_name_to_text(field_name: Column | str) -> Column:
    """Convert a column name to query text for the matching service by replacing underscores with spaces."""
    return F.translate(field_name, "_", " ")


def fingerprint(col: Column | str) -> Column:
    """Return a fixed-size SHA-256 digest to shuffle in place of arbitrarily long text."""
    return F.unhex(F.sha2(col, 256))


def coalesce_or_empty(*cols: Column | str) -> Column:
    """Return the first non-null value, or ``''`` because dictionaries store missing text as an empty string."""
    return F.coalesce(*cols, F.lit(""))


def join_with_commas(array_col: Column | str) -> Column:
    """Join an array's non-null elements with commas, preserving order."""
    return F.concat_ws(",", array_col)


def value_description(definitions: Column | str, pref_label: Column | str) -> Column:
    """Return a class's first definition, falling back to its preferred label, on one line without double quotes."""
    return F.translate(coalesce_or_empty(F.get(definitions, 0), pref_label), '\n"', " ")
