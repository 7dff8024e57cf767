"""Tests for matching whole values, free text and column names to the catalog and building data dictionaries."""

import random
import re

from termlake.operators.dictionary import (
    build_instance_dictionary,
    list_run_fields,
    schema_dictionary,
)
from termlake.operators.matchers import CatalogMatcher, FreeTextMatcher
from termlake.operators.spans import annotate_texts, rank_texts
from termlake.operators.terms import best_labels, term_index
from termlake.sources.tables import ONTOLOGIES, Run
from tests.support import catalog, create_df, collect_sorted_rows


def create_feeds(spark, *values):
    return {
        "f": create_df(
            spark,
            "v string, processing_dttm string",
            *((value, "1") for value in values),
        )
    }


def test_term_index_deduplicates_labels_per_class_and_match_type(spark):
    classes = catalog(
        spark,
        ("c", "O", "Liver", ["Liver", "hepar", "hepar", "", None]),
        ("d", "O", None, None),
    )
    assert collect_sorted_rows(
        term_index(classes), "match_key", "label", "match_type"
    ) == [
        ("hepar", "hepar", "SYN"),
        ("liver", "Liver", "PREF"),
        ("liver", "Liver", "SYN"),
    ]


def test_best_labels_ranks_by_preferred_label_then_ontology_and_class_uri(spark):
    classes = catalog(
        spark,
        ("1", "A", None, ["x"]),
        ("2", "C", "x"),
        ("4", "B", "x"),
        ("3", "B", "X"),
    )
    assert collect_sorted_rows(best_labels(term_index(classes)), "class_uri") == [
        ("3",)
    ]


def test_values_match_case_insensitively_without_trimming_and_keep_matched_label(spark):
    matcher = CatalogMatcher(catalog(spark, ("c", "O", "Étude", ["study"])))
    dictionary_df = build_instance_dictionary(
        create_feeds(spark, "ÉTUDE", "ÉTUDE", "étude ", "Study"), matcher
    )
    assert collect_sorted_rows(
        dictionary_df, "field_value", "frequency", "preferred_type", "preferred_label"
    ) == [
        ("Study", 1, "SYN", "study"),
        ("ÉTUDE", 2, "PREF", "Étude"),
    ]


def test_description_falls_back_to_label_and_removes_quotes_and_newlines(spark):
    classes = catalog(
        spark,
        ("1", "named", "a", None, ['The "first"\nline', "unused"]),
        ("2", "bracketed", "b", None, [None, "unused"]),
        ("3", "unlisted", None, ["c"], []),
    )
    ontologies_df = create_df(
        spark, ONTOLOGIES.schema, ("named", "N", "Name"), ("bracketed", "B", "[]")
    )
    dictionary_df = build_instance_dictionary(
        create_feeds(spark, "a", "b", "c"), CatalogMatcher(classes, ontologies_df)
    )
    assert collect_sorted_rows(
        dictionary_df, "field_value", "description", "ontology_name"
    ) == [
        ("a", "The first line", "Name"),
        ("b", "b", ""),
        ("c", "", ""),
    ]


def test_schema_dictionary_checks_all_column_names_and_preserves_definitions(
    spark, either_join
):
    classes = catalog(
        spark, ("c", "O", "Body Weight", ["mass", None, "dttm"], ['In "kg"'])
    )
    feeds = {
        "f": create_df(
            spark, "body_weight double, other string, processing_dttm string"
        )
    }
    dictionary_df = schema_dictionary(
        list_run_fields(spark, feeds, [Run("f", "1")]), CatalogMatcher(classes)
    )
    assert collect_sorted_rows(dictionary_df) == [
        (
            "f",
            "body_weight",
            'In "kg"',
            "PREF",
            "Body Weight",
            "O",
            "Body Weight",
            "mass,dttm",
            "1",
        ),
        (
            "f",
            "processing_dttm",
            'In "kg"',
            "SYN",
            "dttm",
            "O",
            "Body Weight",
            "mass,dttm",
            "1",
        ),
    ]


def test_annotations_can_overlap_nest_and_span_punctuation(spark):
    classes = catalog(
        spark,
        ("1", "O", "a b"),
        ("2", "O", "b-c"),
        ("3", "P", "b"),
        ("4", "O", "a b c d"),
    )
    notes_df = create_df(
        spark, "id int, text string", (1, "(A,\nb) c d"), (2, None), (3, "?!")
    )
    annotations_df = annotate_texts(notes_df, "text", ["id"], classes)
    spans = collect_sorted_rows(
        annotations_df, "id", "start_word", "word_count", "class_uri"
    )
    assert spans == [(1, 1, 2, "1"), (1, 2, 1, "3"), (1, 2, 2, "2")]


def test_matches_term_at_end_of_long_text(spark):
    matcher = FreeTextMatcher(catalog(spark, ("c", "O", "house mouse")))
    dictionary_df = build_instance_dictionary(
        create_feeds(spark, "word " * 50_000 + "house mouse"), matcher
    )
    assert collect_sorted_rows(dictionary_df, "preferred_label") == [("house mouse",)]


def compute_expected_ranking(text, classes):
    words = re.findall(r"\w+", text.lower())
    hits = {}
    for class_uri, ontology_uri, preferred_label, synonyms in classes:
        for match_type, label in [
            ("PREF", preferred_label),
            *(("SYN", synonym) for synonym in synonyms),
        ]:
            label_words = label.lower().split()
            for start in range(len(words)):
                if (
                    len(label_words) <= 3
                    and words[start : start + len(label_words)] == label_words
                ):
                    hits.setdefault(ontology_uri, []).append(
                        (-len(label_words), start, match_type, class_uri, label)
                    )
    coverage = {
        uri: len({hit[1] + offset for hit in hits[uri] for offset in range(-hit[0])})
        for uri in hits
    }
    ranked_uris = sorted(hits, key=lambda uri: (-coverage[uri], uri))
    return [
        (text, uri, rank, coverage[uri], len(words), *min(hits[uri])[2:])
        for rank, uri in enumerate(ranked_uris, 1)
    ]


def test_ranking_matches_brute_force_search(spark, either_join):
    rng = random.Random(5)

    def generate_phrase(max_words):
        return " ".join(rng.choices("aAbcdé1", k=rng.randint(1, max_words)))

    classes = [
        (f"c{i}", rng.choice("OPQR"), generate_phrase(4), [generate_phrase(3)])
        for i in range(25)
    ]
    texts = {generate_phrase(30) for _ in range(60)} | {"", "..."}
    texts_df = create_df(
        spark, "text string", (None,), *((text,) for text in [*texts, *texts])
    )
    ranking_df = rank_texts(texts_df, "text", catalog(spark, *classes))
    columns = "text ontology_uri ontology_rank covered_words total_words match_type class_uri label".split()
    assert collect_sorted_rows(ranking_df, *columns) == sorted(
        row for text in texts for row in compute_expected_ranking(text, classes)
    )
