"""Tests that compare the optimized pair searches with brute-force, all-pairs implementations."""

import itertools
import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from termlake.operators import concepts, spelling
from termlake.operators.similarity import similar_fields
from termlake.operators.spelling import find_fuzzy_matches, spelling_suggestions
from termlake.operators.terms import term_index
from tests.support import (
    catalog,
    dictionary,
    make_dictionary_row,
    create_df,
    collect_sorted_rows,
)

ALPHABET = "abé🙂 "


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def add_typos(rng, text):
    """Return the text with up to three random insertions, deletions or substitutions."""
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "sieve_keys", [spelling.SIEVE_KEYS, 1000], ids=["at once", "in parts"]
)
def test_fuzzy_matching_finds_all_labels_within_two_edits_at_any_length(
    spark, either_join, monkeypatch, sieve_keys
):
    monkeypatch.setattr(spelling, "SIEVE_KEYS", sieve_keys)
    rng = random.Random(6)
    labels = sorted(
        {
            "".join(rng.choices(ALPHABET, k=length))
            for length in range(1, 22)
            for _ in range(3)
        }
    )
    values = {add_typos(rng, label) for label in labels for _ in range(8)} - {""}
    distances = (
        (value, label, edit_distance(value, label))
        for value in values
        for label in labels
    )
    matches_df = find_fuzzy_matches(
        *(
            create_df(spark, "match_key string", *zip(texts))
            for texts in (values, labels)
        )
    )
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_broadcast_count_does_not_grow_with_catalog_size(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SIEVE_KEYS", 1000)
    monkeypatch.setattr(F, "broadcast", Mock(wraps=F.broadcast))

    def count_broadcasts(catalog_size):
        F.broadcast.reset_mock()
        labels_df = spark.range(catalog_size).selectExpr("md5(string(id)) AS match_key")
        values_df = labels_df.selectExpr("substring(match_key, 2) AS match_key")
        assert collect_sorted_rows(find_fuzzy_matches(values_df, labels_df)) == sorted(
            (label[1:], label, 1) for (label,) in collect_sorted_rows(labels_df)
        )
        return F.broadcast.call_count

    assert count_broadcasts(160) == count_broadcasts(40)


def test_suggests_nearest_label_for_unmatched_values_only(spark):
    index_df = term_index(
        catalog(spark, ("1", "A", "river", ["lives"]), ("2", "B", "Liver"))
    )
    values = ["LIVE", "LIVE", "liver", "rivers!", "kidney", "", None]
    feed = create_df(
        spark, "v string, processing_dttm string", *((value, "1") for value in values)
    )
    suggestions_df = spelling_suggestions(feed, ["v"], index_df)
    suggestions = collect_sorted_rows(
        suggestions_df, "field_value", "frequency", "suggestion", "distance"
    )
    assert suggestions == [("LIVE", 2, "Liver", 1), ("rivers!", 1, "river", 2)]


def compute_expected_matches(terms_by_column, threshold):
    for column, terms in terms_by_column.items():
        candidates = {
            other: other_terms
            for other, other_terms in terms_by_column.items()
            if other[0] != column[0]
        }
        jaccard_scores = (
            (len(terms & other_terms) / len(terms | other_terms), other)
            for other, other_terms in candidates.items()
        )
        top_matches = sorted(
            (-score, other) for score, other in jaccard_scores if score >= threshold
        )[:3]
        for rank, (score, other) in enumerate(top_matches, 1):
            yield (*column, rank, *other, len(terms & terms_by_column[other]), -score)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_fields_matches_brute_force_search(spark, threshold):
    rng = random.Random(7)
    terms_by_column = {
        (f"f{n % 9}", f"x{n}"): set(rng.sample("abcdefghijkl", rng.randint(1, 8)))
        for n in range(70)
    }
    terms_by_column.update({("copies", f"x{n}"): set("abc") for n in range(12)})
    terms_by_column.update({(f"own{n}", "x"): {*"abc", f"own{n}"} for n in range(8)})
    terms_by_column.update(
        {
            (f"huge{n}", "x"): set(map(str, range(n * 1000, n * 1000 + 3000)))
            for n in range(3)
        }
    )
    rows = (
        make_dictionary_row(term, feed_name=feed, field_name=field)
        for (feed, field), terms in terms_by_column.items()
        for term in terms
    )
    matches_df = similar_fields(dictionary(spark, *rows), threshold)
    assert collect_sorted_rows(matches_df) == sorted(
        compute_expected_matches(terms_by_column, threshold)
    )


def test_cooccurrence_is_exact_when_texts_span_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(concepts, "BLOCK_CONCEPTS", 3)
    rng = random.Random(8)
    names = "abcdefghijklmn"
    texts = {" ".join(rng.choices(names, k=rng.randint(0, 14))) for _ in range(30)}
    pair_counts = Counter(
        pair
        for text in texts
        for pair in itertools.combinations(sorted(set(text.split())), 2)
    )
    notes_df = create_df(spark, "text string", (None,), *zip([*texts, *texts]))
    cooccurrences_df = concepts.cooccurring_concepts(
        notes_df, "text", catalog(spark, *((name, "O", name) for name in names))
    )
    assert collect_sorted_rows(
        cooccurrences_df, "class_a", "class_b", "both_texts"
    ) == sorted((*p, n) for p, n in pair_counts.items() if n >= 5)
