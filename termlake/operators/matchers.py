"""Matchers that map column names and values to ontology terms using a local catalog or logged service responses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure, pin
from termlake.functions.text import (
    join_with_commas,
    fingerprint,
    field_name_to_text,
    coalesce_or_empty,
    value_description,
)
from termlake.operators.joins import BloomFilter, fits_broadcast, join_lookup
from termlake.operators.spans import MAX_WORDS, rank_field_names, rank_ontologies
from termlake.operators.terms import (
    best_labels,
    prefilter_values,
    term_index,
    with_match_key,
)
from termlake.session import shuffle_partitions
from termlake.sources.call_logs import (
    MATCH_COLUMNS,
    latest_successful_responses,
    class_documents,
)

CLASS_TEXTS = ("pref_label", "synonyms", "definitions")


class Matcher(Protocol):
    """The term matching interface used by the dictionary stages."""

    def describe_names(self, names: DataFrame) -> DataFrame:
        """Return one row per distinct matched ``field_name``, with the metadata columns of ``dd_schema``."""

    def shortlist(self, cells: DataFrame) -> DataFrame:
        """Filter out cells that cannot match, without a shuffle. False positives may remain."""

    def describe_values(self, frequencies: DataFrame) -> DataFrame:
        """Return the rows whose ``field_value`` matches, enriched with the metadata columns of ``dd_instance``."""


@dataclass(frozen=True)
class CatalogMatcher:
    """Matches values to catalog labels by case-insensitive equality, and names by the labels they contain."""

    classes: DataFrame
    ontologies: DataFrame | None = None
    max_words: int = MAX_WORDS

    def describe_names(self, names: DataFrame) -> DataFrame:
        return _select_name_entries(
            rank_field_names(names, self.classes, self.max_words, CLASS_TEXTS).filter(
                "ontology_rank = 1"
            )
        )

    def shortlist(self, cells: DataFrame) -> DataFrame:
        return prefilter_values(cells, term_index(self.classes))

    def describe_values(self, frequencies: DataFrame) -> DataFrame:
        value_counts = measure(with_match_key(frequencies))
        match_keys = value_counts.narrowed(value_counts.rows.select("match_key"))
        labels = best_labels(
            join_lookup(
                term_index(self.classes), match_keys, ["match_key"], "left_semi"
            )
        )
        return _select_value_entries(
            value_counts.rows.join(self._described(labels), "match_key"),
            frequencies.columns,
        )

    def _described(self, labels: DataFrame) -> DataFrame:
        """Join the large text columns, which are kept out of shuffles until the best labels have been selected."""
        selected_labels = measure(labels)
        class_texts = self.classes.select("class_uri", "pref_label", "definitions")
        if fits_broadcast(selected_labels):
            return _with_value_metadata(
                join_lookup(class_texts, selected_labels, ["class_uri"]),
                self.ontologies,
            )
        return _with_value_metadata(
            join_lookup(selected_labels.rows, class_texts, ["class_uri"]),
            self.ontologies,
        )


class FreeTextMatcher(CatalogMatcher):
    """Matches values of any length the same way as names: by the best label they contain."""

    def shortlist(self, cells: DataFrame) -> DataFrame:
        return cells

    def describe_values(self, frequencies: DataFrame) -> DataFrame:
        value_counts = pin(
            frequencies.withColumn("text_id", fingerprint("field_value"))
        )
        texts = value_counts.repartition(
            shuffle_partitions(value_counts.sparkSession), "text_id"
        )
        texts = texts.select("text_id", "field_value").distinct()
        best_matches = rank_ontologies(
            texts, "field_value", self.classes, self.max_words
        ).filter("ontology_rank = 1")
        return _select_value_entries(
            value_counts.join(self._described(best_matches), "text_id"),
            frequencies.columns,
        )


@dataclass(frozen=True)
class ResponseMatcher:
    """Matches a text using the logged service response for that exact text, joined to its class document.

    Only calls for the requested texts and their classes are parsed. A text with no usable response does not match.
    """

    recommender_log: DataFrame
    class_log: DataFrame
    ontologies: DataFrame | None = None

    def describe_names(self, names: DataFrame) -> DataFrame:
        name_texts = measure(
            names.select(
                "field_name", field_name_to_text("field_name").alias("input_text")
            ).distinct()
        )
        return _select_name_entries(
            name_texts.rows.join(self._matches(name_texts, "input_text"), "input_text")
        )

    def shortlist(self, cells: DataFrame) -> DataFrame:
        return BloomFilter(self.recommender_log, "input_text").keep(
            cells, "field_value"
        )

    def describe_values(self, frequencies: DataFrame) -> DataFrame:
        value_counts = measure(frequencies)
        enriched = _with_value_metadata(
            self._matches(value_counts, "field_value"), self.ontologies
        )
        return _select_value_entries(
            value_counts.rows.join(enriched, "field_value"), frequencies.columns
        )

    def _matches(self, inputs: MaterializedFrame, text: str) -> DataFrame:
        """Look up the match for each distinct value in column ``text``, keeping that column name in the result."""
        texts = inputs.narrowed(inputs.rows.select(F.col(text).alias("input_text")))
        responses = latest_successful_responses(
            join_lookup(self.recommender_log, texts, ["input_text"], "left_semi")
        )
        matches = measure(
            responses.filter("outcome = 'match'").select("input_text", *MATCH_COLUMNS)
        )
        class_uris = matches.narrowed(matches.rows.select("class_uri").distinct())
        documents = class_documents(
            join_lookup(self.class_log, class_uris, ["class_uri"], "left_semi")
        )
        enriched = join_lookup(
            matches.rows,
            documents.select("class_uri", *CLASS_TEXTS),
            ["class_uri"],
            "left",
        )
        return enriched.withColumnsRenamed(
            {"matched_text": "label", "input_text": text}
        )


def _with_value_metadata(classes: DataFrame, ontologies: DataFrame | None) -> DataFrame:
    """Add ``description`` and ``ontology_name``. The service writes a missing name as ``[]``."""
    enriched = classes.withColumn(
        "description", value_description("definitions", "pref_label")
    )
    if ontologies is None:
        return enriched.withColumn("ontology_name", F.lit(""))
    # Safe to broadcast: one row per ontology, regardless of lake or catalog size.
    ontology_names = F.broadcast(
        ontologies.filter("ontology_name <> '[]'").select(
            "ontology_uri", "ontology_name"
        )
    )
    return enriched.join(ontology_names, "ontology_uri", "left").withColumn(
        "ontology_name", coalesce_or_empty("ontology_name")
    )


def _select_value_entries(matched: DataFrame, keep: list[str]) -> DataFrame:
    return matched.selectExpr(
        *keep,
        "description",
        "match_type AS preferred_type",
        "label AS preferred_label",
        "ontology_uri",
        "ontology_name",
    )


def _select_name_entries(matched: DataFrame) -> DataFrame:
    return matched.select(
        "field_name",
        coalesce_or_empty(F.get("definitions", 0)).alias("description"),
        F.col("match_type").alias("preferred_type"),
        F.col("label").alias("parsed_label"),
        "ontology_uri",
        coalesce_or_empty("pref_label").alias("pref_label"),
        join_with_commas("synonyms").alias("synonyms"),
    )
