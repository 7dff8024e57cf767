"""Approximate feed statistics from sketches and samples, used to plan a profiling run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import estimates
from termlake.operators.frequencies import union_across_feeds
from termlake.queries.inputs import ResearchLake


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative column cardinality to identify keys and predict lookup volume."""
    return union_across_feeds(
        ResearchLake(spark, data_dir).feeds(), estimates.field_cardinalities
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which specimen values make up at least 1% of their column, to prioritize lookups."""
    return estimates.estimate_frequent_values(
        ResearchLake(spark, data_dir).feed("specimens")
    )


def approx_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's value length distribution to distinguish coded columns from free text."""
    return estimates.value_lengths(ResearchLake(spark, data_dir).feeds())


def approx_field_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value overlap between columns of different feeds, including values with no ontology match."""
    return estimates.estimate_field_overlaps(ResearchLake(spark, data_dir).feeds())


def sampled_dominant_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each specimen column's dominant ontology from a reproducible 10% random sample."""
    lake = ResearchLake(spark, data_dir)
    return estimates.estimate_dominance(lake.feed("specimens"), lake.index())
