"""Models trained on lake data. Predictive models also flag holdout rows for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.learning.ontology_guesser import (
    predict_field_ontologies,
    predict_value_ontologies,
)
from termlake.learning.service_ranking import predict_service_choices
from termlake.learning.subject_areas import cluster_feeds
from termlake.learning.synonyms import find_synonym_candidates
from termlake.queries.inputs import SPECIMEN_TERM_FIELDS, ResearchLake


def learned_service_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on logged responses to predict the service's choice for texts that match multiple ontologies."""
    lake = ResearchLake(spark, data_dir)
    return predict_service_choices(lake.recommender_log(), lake.classes())


def learned_value_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ontology of unmatched specimen terms with a model trained on label text features."""
    lake = ResearchLake(spark, data_dir)
    return predict_value_ontologies(
        lake.feed("specimens"), SPECIMEN_TERM_FIELDS, lake.classes()
    )


def learned_field_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each column's dominant ontology from its name alone, with a model trained on profiled feeds."""
    return predict_field_ontologies(ResearchLake(spark, data_dir).history())


def feed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feeds into up to eight subject areas by their distribution of matched ontologies."""
    return cluster_feeds(ResearchLake(spark, data_dir).history())


def learned_synonym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate synonyms: words and phrases in case notes that share context with a known class."""
    lake = ResearchLake(spark, data_dir)
    return find_synonym_candidates(lake.feed("case_notes"), "note_text", lake.classes())
