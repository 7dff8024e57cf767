"""Names, schemas and partitioning of the tables that the profiler reads and writes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BATCH = "processing_dttm"
FEED_SUFFIX = "_valid"
NO_MATCH_SUFFIX = "_semantic_no_match"
RUN = ("feed_name", "ts")

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


class Run(NamedTuple):
    """Identifies one batch of a feed. Batches are ordered lexicographically by ``ts``."""

    feed_name: str
    ts: str


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and partition columns. Partitions can be overwritten individually.

    Rows are shuffled by the partition columns before writing, unless ``clustered`` marks them as already grouped
    that way. If ``follows_feed`` is set, the table takes its columns and types from its source feed.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    clustered: bool = False
    follows_feed: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def unpartitioned(self) -> Table:
        return replace(self, partition_by=())


# Input tables.

ONTOLOGIES = Table(
    "ontologies", build_schema(ontology_uri=TEXT, acronym=TEXT, ontology_name=TEXT)
)

ONTOLOGY_CLASSES = Table(
    "ontology_classes",
    build_schema(
        class_uri=TEXT,
        ontology_uri=TEXT,
        pref_label=TEXT,
        synonyms=TEXTS,
        definitions=TEXTS,
        parent_uris=TEXTS,
    ),
)

FEED_FIELDS = Table(
    "feed_fields",
    build_schema(
        feed_name=TEXT, ts=TEXT, field_position=INT, field_name=TEXT, data_type=TEXT
    ),
)


def _call_log_table(name: str, subject_col: str) -> Table:
    return Table(
        name,
        build_schema(
            request_id=LONG,
            **{subject_col: TEXT},
            fetched_at=TIME,
            http_status=INT,
            response_json=TEXT,
        ),
    )


RECOMMENDER_RESPONSES = _call_log_table("recommender_responses", "input_text")
CLASS_RESPONSES = _call_log_table("class_responses", "class_uri")
ONTOLOGY_RESPONSES = _call_log_table("ontology_responses", "ontology_uri")

# Output tables. Downstream consumers depend on these table and column names.

DD_SCHEMA = Table(
    "dd_schema",
    build_schema(
        feed_name=TEXT,
        field_name=TEXT,
        description=TEXT,
        preferred_type=TEXT,
        parsed_label=TEXT,
        ontology_uri=TEXT,
        pref_label=TEXT,
        synonyms=TEXT,
        ts=TEXT,
    ),
    RUN,
)

DD_INSTANCE = Table(
    "dd_instance",
    build_schema(
        feed_name=TEXT,
        field_name=TEXT,
        field_value=TEXT,
        frequency=LONG,
        description=TEXT,
        preferred_type=TEXT,
        preferred_label=TEXT,
        ontology_uri=TEXT,
        ontology_name=TEXT,
        ts=TEXT,
    ),
    RUN,
)

DICTIONARY_HISTORY = Table("dictionary_history", DD_INSTANCE.schema)

DOMINANT_ONTOLOGY = Table(
    "dominant_ontology",
    build_schema(feed_name=TEXT, field_name=TEXT, ontology_uri=TEXT, ts=TEXT),
    RUN,
)

_MATCH_COLUMNS = {
    "field_name": TEXT,
    "field_value": TEXT,
    "frequency": LONG,
    BATCH: TEXT,
}

_LAKE_MATCHES_SCHEMA = build_schema(feed_name=TEXT, **_MATCH_COLUMNS)

LAKE_VALID_MATCHES = Table(
    "semantic_valid_match", _LAKE_MATCHES_SCHEMA, ("feed_name", BATCH)
)
LAKE_PARTIAL_MATCHES = Table(
    "semantic_partial_valid_match", _LAKE_MATCHES_SCHEMA, ("feed_name", BATCH)
)


def derived_feed_table(name: str, schema: StructType, *partition_cols: str) -> Table:
    """Define a table with one row per feed row. Feeds are loaded batch by batch, so writes need no shuffle."""
    return Table(
        name,
        schema.toNullable(),
        (*partition_cols, BATCH),
        clustered=True,
        follows_feed=True,
    )


def no_match_table(feed_name: str, feed_schema: StructType) -> Table:
    return derived_feed_table(feed_name + NO_MATCH_SUFFIX, feed_schema)


def valid_match_table(feed_name: str) -> Table:
    return Table(
        f"{feed_name}_semantic_valid_match",
        build_schema(**_MATCH_COLUMNS),
        (BATCH,),
        clustered=True,
    )


def partial_match_table(feed_name: str) -> Table:
    return Table(
        f"{feed_name}_semantic_partial_valid_match",
        build_schema(**_MATCH_COLUMNS),
        (BATCH,),
        clustered=True,
    )


def result_tables(feed_name: str, feed_schema: StructType) -> dict[str, Table]:
    """Return the six output tables written when profiling a feed, keyed by short name."""
    return {
        "schema": DD_SCHEMA,
        "instance": DD_INSTANCE,
        "dominant": DOMINANT_ONTOLOGY,
        "no_match": no_match_table(feed_name, feed_schema),
        "valid": valid_match_table(feed_name),
        "partial": partial_match_table(feed_name),
    }
