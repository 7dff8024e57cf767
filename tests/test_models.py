"""Tests for the machine learning models, including evaluation on holdout data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlake.checkpoints import measure
from termlake.learning.ontology_guesser import predict_field_ontologies
from termlake.learning.service_ranking import predict_service_choices
from termlake.learning.subject_areas import cluster_feeds
from termlake.learning.synonyms import PASSAGE_WORDS, find_synonym_candidates
from termlake.operators.spans import build_phrase_index
from termlake.queries import models
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import SPECIMEN_TERM_FIELDS, ResearchLake
from termlake.sources.tables import RECOMMENDER_RESPONSES
from tests.support import (
    make_response_body,
    catalog,
    dictionary,
    make_dictionary_row,
    create_df,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    get_sample_lake_path,
    fetch_sql_rows,
)


def is_held_out(text):
    return zlib.crc32(text.encode()) % 5 == 0


def compute_holdout_accuracy(predictions_df, label_col):
    rows = predictions_df.where("held_out").collect()
    assert len(rows) >= 40
    return sum(row.predicted_uri == row[label_col] for row in rows) / len(rows)


def test_service_ranking_model_meets_accuracy_threshold(spark):
    assert (
        compute_holdout_accuracy(
            models.learned_service_ranking(spark, get_sample_lake_path("sf0.01")),
            "service_uri",
        )
        >= 0.75
    )


def test_value_ontology_model_meets_accuracy_threshold(spark):
    assert (
        compute_holdout_accuracy(
            models.learned_value_ontology(spark, get_sample_lake_path("sf0.01")),
            "true_uri",
        )
        >= 0.45
    )


def test_field_ontology_model_meets_accuracy_threshold(spark):
    assert (
        compute_holdout_accuracy(
            models.learned_field_ontology(spark, get_sample_lake_path("sf0.1")),
            "true_uri",
        )
        >= 0.5
    )


def test_predicts_a_candidate_ontology_for_every_ambiguous_text(spark, odd_lake):
    ambiguous_texts = fetch_sql_rows(
        odd_lake,
        f"""WITH {sql.ANSWERS}, {sql.LABELS}, {sql.hit_ctes("SELECT input_text FROM answers")}
        SELECT txt, a.ontology_uri AS chosen, list(r.ontology_uri) AS uris
        FROM answers a JOIN ranking r ON txt = input_text
        GROUP BY ALL HAVING len(uris) > 1 AND list_contains(uris, chosen)""",
    )
    rows = collect_sorted_rows(models.learned_service_ranking(spark, odd_lake))
    assert [row[:3] for row in rows] == [
        (text, is_held_out(text), service_uri)
        for text, service_uri, _ in sorted(ambiguous_texts)
    ]
    assert all(
        row[3] in candidates
        for row, (*_, candidates) in zip(rows, sorted(ambiguous_texts))
    )


def test_every_label_and_unmatched_value_gets_an_ontology_seen_in_training(
    spark, odd_lake
):
    texts = fetch_sql_rows(
        odd_lake,
        f"""WITH {sql.cell_ctes(sql.values_of("specimens", SPECIMEN_TERM_FIELDS))}, {sql.LABELS}
        SELECT match_key, 'label', ontology_uri FROM best
        UNION SELECT lower(field_value), 'value', NULL FROM cells ANTI JOIN best ON match_key = lower(field_value)""",
    )
    expected = [
        (text, origin, origin == "label" and is_held_out(text), uri)
        for text, origin, uri in sorted(texts)
    ]
    rows = collect_sorted_rows(models.learned_value_ontology(spark, odd_lake))
    assert [row[:4] for row in rows] == expected
    assert {row[4] for row in rows} <= {
        uri for *_, held_out, uri in expected if uri and not held_out
    }


def test_holdout_feeds_are_excluded_from_training(spark):
    feeds = [f"feed{i}" for i in range(40)]
    holdout_rows = [
        make_dictionary_row("a", "HIDDEN", feed_name=feed, field_name="__")
        for feed in feeds
        if is_held_out(feed)
    ]
    training_rows = [
        make_dictionary_row("a", "TAUGHT", feed_name=feed)
        for feed in feeds
        if not is_held_out(feed)
    ]
    assert set(
        collect_sorted_rows(
            predict_field_ontologies(dictionary(spark, *holdout_rows, *training_rows)),
            "predicted_uri",
        )
    ) == {("TAUGHT",)}
    assert set(
        collect_sorted_rows(
            predict_field_ontologies(dictionary(spark, *holdout_rows)), "predicted_uri"
        )
    ) == {(None,)}


def test_holdout_responses_are_excluded_from_training(spark):
    texts = [f"term {i}" for i in range(40)]
    response_bodies = {
        True: make_response_body("term", "A"),
        False: make_response_body("term", "B"),
    }
    calls = (
        (n, text, make_timestamp(0), 200, response_bodies[is_held_out(text)])
        for n, text in enumerate(texts)
    )
    classes = catalog(spark, ("1", "A", "term"), ("2", "B", "term"))
    predictions_df = predict_service_choices(
        create_df(spark, RECOMMENDER_RESPONSES.schema, *calls), classes
    )
    assert set(collect_sorted_rows(predictions_df, "held_out", "predicted_uri")) == {
        (False, "B"),
        (True, "B"),
    }


def test_feed_clusters_are_compact_and_converged(spark):
    lake_path = get_sample_lake_path("sf0.01")
    statement = "SELECT feed_name, ontology_uri, sum(frequency)::DOUBLE AS n FROM dictionary_history GROUP BY ALL"
    frequencies = run_sql(lake_path, statement)
    frequencies = (
        frequencies.to_pandas()
        .pivot(index="feed_name", columns="ontology_uri", values="n")
        .fillna(0)
    )
    proportions = frequencies.div(frequencies.sum(axis=1), axis=0)
    feeds = (
        models.feed_clusters(spark, lake_path)
        .toPandas()
        .set_index("feed_name")
        .sort_index()
    )
    assert feeds.top_uri.to_dict() == frequencies.idxmax(axis=1).to_dict()
    assert set(feeds.cluster_no) <= set(range(8))

    centroids = proportions.groupby(feeds.cluster_no).mean()
    assigned_sq_dist = (
        (proportions - centroids.loc[feeds.cluster_no].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [
            ((proportions - centroid) ** 2).sum(axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= 0.7 * ((proportions - proportions.mean()) ** 2).to_numpy().sum()
    )


def test_feeds_with_same_ontology_distribution_share_a_cluster(spark):
    weights = [
        ("small", "A", 1),
        ("large", "A", 900),
        ("other", "B", 1),
        ("weightless", "B", 0),
    ]
    dictionary_df = dictionary(
        spark,
        *(
            make_dictionary_row("a", uri, feed_name=feed, frequency=n)
            for feed, uri, n in weights
        ),
    )
    clusters = dict(
        collect_sorted_rows(cluster_feeds(dictionary_df), "feed_name", "cluster_no")
    )
    assert len(clusters) == 4
    assert clusters["small"] == clusters["large"] != clusters["other"]


def test_synonym_missing_from_catalog_is_proposed_for_its_class(spark, either_join):
    notes = [
        *(
            "took aspirin, or willow salt",
            "willow salt is aspirin",
            "aspirin (willow salt) daily",
        ),
        *("the liver, hepar", "hepar or liver", "liver: hepar is normal"),
        *(f"the patient {i} took nothing daily or is normal" for i in range(200)),
        *(None, ""),
    ]
    classes = catalog(
        spark,
        ("drug", "O", "aspirin"),
        ("organ", "O", "liver"),
        ("person", "O", "patient"),
    )
    candidates_df = find_synonym_candidates(
        create_df(spark, "text string", *zip(notes)), "text", classes
    )
    assert collect_sorted_rows(candidates_df, "candidate", "class_uri") == [
        ("hepar", "organ"),
        ("willow salt", "drug"),
    ]


@pytest.mark.parametrize(
    ("note", "copies"),
    [
        ("hepar {filler} liver hepar", 10),
        ("liver hepar", 40),
        ("hepar: the large gland under right ribs", 10),
    ],
    ids=["in a later passage", "of a common class", "beside a long label"],
)
def test_synonym_search_considers_all_occurrences_classes_and_labels(
    spark, note, copies
):
    fillers = (
        " ".join(f"w{i}x{position}" for position in range(300)) for i in range(copies)
    )
    notes = [f"{note.format(filler=filler)} n{i}" for i, filler in enumerate(fillers)]
    notes += [f"patient p{i}" for i in range(200)]
    classes = catalog(
        spark,
        ("organ", "O", "liver", ["the large gland under right ribs"]),
        ("person", "O", "patient"),
    )
    candidates_df = find_synonym_candidates(
        create_df(spark, "text string", *zip(notes)), "text", classes
    )
    assert collect_sorted_rows(candidates_df, "candidate", "class_uri") == [
        ("hepar", "organ")
    ]


@pytest.mark.parametrize(
    ("last_word", "next_words", "candidate"),
    [("willow", "salt", "willow salt"), ("large", "gland hepar liver", "hepar")],
    ids=["a phrase", "a label"],
)
def test_term_can_span_passage_boundary(spark, last_word, next_words, candidate):
    fillers = (
        " ".join(f"w{i}x{position}" for position in range(PASSAGE_WORDS - 2))
        for i in range(10)
    )
    notes = [f"liver {filler} {last_word} {next_words}" for filler in fillers]
    notes += [f"patient p{i}" for i in range(200)]
    classes = catalog(
        spark, ("organ", "O", "liver", ["large gland"]), ("person", "O", "patient")
    )
    candidates_df = find_synonym_candidates(
        create_df(spark, "text string", *zip(notes)), "text", classes
    )
    assert collect_sorted_rows(
        candidates_df, "candidate", "class_uri", "texts", "confidence"
    ) == [(candidate, "organ", 10, 1.0)]


def test_synonym_checkpoint_size_is_bounded_relative_to_input(spark, monkeypatch):
    rng = random.Random(9)
    labels = [f"term{n}" for n in range(200)]
    filler_words = [f"word{n}" for n in range(300)]
    notes = [
        " ".join(rng.sample(labels, 30) + rng.sample(filler_words, 150))
        for _ in range(100)
    ]
    classes = catalog(
        spark,
        *((f"http://example.org/classes/{label}", "O", label) for label in labels),
    )
    original_checkpoint = type(classes).checkpoint
    checkpoint_sizes = []

    def checkpoint_and_record_size(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_sizes.append(measure(checkpointed_df, original_checkpoint).size)
        return checkpointed_df

    monkeypatch.setattr(type(classes), "checkpoint", checkpoint_and_record_size)
    assert (
        collect_sorted_rows(
            find_synonym_candidates(
                create_df(spark, "text string", *zip(notes)), "text", classes
            )
        )
        == []
    )
    assert sum(checkpoint_sizes) < 25 * sum(map(len, notes))


def test_synonyms_removed_from_catalog_are_recovered_from_notes(spark):
    lake = ResearchLake(spark, get_sample_lake_path("sf0.1"))
    reduced_classes = lake.classes().withColumn(
        "synonyms", F.expr("filter(synonyms, synonym -> hash(synonym) > 0)")
    )
    removed_synonyms = set(
        collect_sorted_rows(build_phrase_index(lake.classes()), "phrase", "class_uri")
    )
    removed_synonyms -= set(
        collect_sorted_rows(build_phrase_index(reduced_classes), "phrase", "class_uri")
    )
    candidates = set(
        collect_sorted_rows(
            find_synonym_candidates(
                lake.feed("case_notes"), "note_text", reduced_classes
            ),
            "candidate",
            "class_uri",
        )
    )
    recovered_phrases = dict(candidates).keys() & dict(removed_synonyms).keys()
    assert len(recovered_phrases) >= 40
    assert len(recovered_phrases) >= 0.5 * len(candidates)
    assert len(candidates & removed_synonyms) >= 0.5 * len(recovered_phrases)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_synonym_candidates_exclude_existing_catalog_labels(spark, scale):
    lake_path = get_sample_lake_path(scale)
    labels = fetch_sql_rows(
        lake_path,
        f"WITH {sql.LABELS} SELECT array_to_string({sql.tokenize_sql('label')}, ' ') FROM labels",
    )
    candidates = collect_sorted_rows(
        models.learned_synonym_candidates(spark, lake_path), "candidate"
    )
    assert len(candidates) == len(set(candidates) - set(labels))
