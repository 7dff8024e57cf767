"""Predict an ontology from lexical features for values and column names that match no label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import pin
from termlake.functions.text import words
from termlake.learning.holdout import is_held_out
from termlake.operators.dominance import FEED_FIELD_KEY, dominant_ontologies
from termlake.operators.frequencies import cells
from termlake.operators.terms import best_labels, term_index, with_match_key

NUM_FEATURES = 1 << 15
SUFFIX_LENGTHS = (2, 3, 4, 5)
SMOOTHING = 0.03


@dataclass(frozen=True)
class OntologyClassifier:
    """Naive Bayes classifier over words and their suffixes, where vocabularies differ most.

    Feature hashing keeps the model size per ontology fixed regardless of the training set size.
    """

    ontologies: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, text_col: str, ontology_col: str
    ) -> OntologyClassifier:
        ontologies = train_df.agg(F.sort_array(F.collect_set(ontology_col))).first()[0]
        if not ontologies:
            return cls([], None)
        indexed_df = train_df.withColumn(
            "_label", F.array_position(F.lit(ontologies), F.col(ontology_col)) - 1
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_guess",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=SMOOTHING,
        )
        return cls(ontologies, estimator.fit(_with_features(indexed_df, text_col)))

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``predicted_uri``, which is null only if there was no training data."""
        if self.model is None:
            return df.withColumn("predicted_uri", F.lit(None).cast("string"))
        prediction = F.get(F.lit(self.ontologies), F.col("_guess").cast("int"))
        return self.model.transform(_with_features(df, text_col)).select(
            *df.columns, prediction.alias("predicted_uri")
        )


def _with_features(df: DataFrame, text_col: str) -> DataFrame:
    suffixes_sql = ", ".join(
        f"'-' || right(word, {length})" for length in SUFFIX_LENGTHS
    )
    tokens = F.expr(
        f"array_distinct(flatten(transform(_words, word -> array(word, {suffixes_sql}))))"
    )
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(
        df.withColumn("_words", words(text_col)).withColumn("_tokens", tokens)
    )


def predict_value_ontologies(
    feed_df: DataFrame, fields: Sequence[str], classes_df: DataFrame
) -> DataFrame:
    """Train on the catalog's labels and predict ontologies for them and for feed values that match no label.

    Labels marked ``held_out`` are excluded from training, so their rows can be used to evaluate accuracy.
    """
    labels_df = pin(
        best_labels(term_index(classes_df))
        .withColumn("held_out", is_held_out("match_key"))
        .selectExpr(
            "match_key AS input_text",
            "'label' AS origin",
            "held_out",
            "ontology_uri AS true_uri",
        )
    )
    values_df = (
        with_match_key(cells(feed_df, fields))
        .selectExpr("match_key AS input_text")
        .distinct()
    )
    unmatched_df = values_df.join(labels_df, "input_text", "left_anti").selectExpr(
        "input_text", "'value'", "false", "NULL"
    )
    classifier = OntologyClassifier.fit(
        labels_df.filter("NOT held_out"), "input_text", "true_uri"
    )
    return classifier.predict(labels_df.union(unmatched_df), "input_text")


def predict_field_ontologies(dictionary_df: DataFrame) -> DataFrame:
    """Predict each column's dominant ontology from its name alone. The train/holdout split is by feed."""
    fields_df = pin(
        dominant_ontologies(dictionary_df, FEED_FIELD_KEY)
        .withColumn("held_out", is_held_out("feed_name"))
        .selectExpr(*FEED_FIELD_KEY, "held_out", "ontology_uri AS true_uri")
    )
    return OntologyClassifier.fit(
        fields_df.filter("NOT held_out"), "field_name", "true_uri"
    ).predict(fields_df, "field_name")
