"""Shared query inputs read from the data lake directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termlake.operators.matchers import CatalogMatcher, FreeTextMatcher, ResponseMatcher
from termlake.operators.terms import term_index
from termlake.sources import tables
from termlake.sources.lake import ParquetFolder

# Columns in the specimens feed expected to hold a single term from a large vocabulary.
SPECIMEN_TERM_FIELDS = ("organism", "tissue_type", "diagnosis", "medication")


class ResearchLake(ParquetFolder):
    """Named accessors for the lake's standard tables."""

    def classes(self) -> DataFrame:
        return self.read(tables.ONTOLOGY_CLASSES)

    def ontologies(self) -> DataFrame:
        return self.read(tables.ONTOLOGIES)

    def history(self) -> DataFrame:
        return self.read(tables.DICTIONARY_HISTORY)

    def listing(self) -> DataFrame:
        return self.read(tables.FEED_FIELDS)

    def recommender_log(self) -> DataFrame:
        return self.read(tables.RECOMMENDER_RESPONSES)

    def class_log(self) -> DataFrame:
        return self.read(tables.CLASS_RESPONSES)

    def ontology_log(self) -> DataFrame:
        return self.read(tables.ONTOLOGY_RESPONSES)

    def index(self) -> DataFrame:
        return term_index(self.classes())

    def catalog_matcher(self) -> CatalogMatcher:
        return CatalogMatcher(self.classes(), self.ontologies())

    def free_text_matcher(self) -> FreeTextMatcher:
        return FreeTextMatcher(self.classes(), self.ontologies())

    def response_matcher(self) -> ResponseMatcher:
        return ResponseMatcher(
            self.recommender_log(), self.class_log(), self.ontologies()
        )
