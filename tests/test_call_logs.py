"""Tests for parsing API call logs. All response bodies are synthetic, and many are deliberately malformed."""

import json
import random

from termlake.operators.dictionary import build_instance_dictionary
from termlake.operators.lookups import asof_join_lookups
from termlake.operators.matchers import ResponseMatcher
from termlake.sources import call_logs
from termlake.sources.tables import (
    CLASS_RESPONSES,
    ONTOLOGY_RESPONSES,
    RECOMMENDER_RESPONSES,
)
from tests.support import (
    make_response_body,
    create_df,
    make_timestamp,
    collect_sorted_rows,
)

VALID_BODY = make_response_body("liver")

OUTCOME_CASES = [
    (None, VALID_BODY, "failed"),
    (500, VALID_BODY, "failed"),
    (200, None, "failed"),
    (200, "", "failed"),
    (200, " ", "malformed"),
    (200, VALID_BODY[:-1], "malformed"),
    (200, VALID_BODY + " trailing", "malformed"),
    (200, VALID_BODY + VALID_BODY, "malformed"),
    (200, f"{VALID_BODY},{VALID_BODY}", "malformed"),
    (200, VALID_BODY + "]}", "malformed"),
    (200, VALID_BODY + ',"more":1', "malformed"),
    (200, '[]],"x":[[]', "malformed"),
    (200, '[]],"complete":true}', "malformed"),
    (200, '[],"body":[]', "malformed"),
    (200, "[]}", "malformed"),
    (200, VALID_BODY[1:-1], "malformed"),
    (200, VALID_BODY.replace('"', "'"), "malformed"),
    (200, "[1,]", "malformed"),
    (200, "[NaN]", "malformed"),
    (200, "<html></html>", "malformed"),
    (200, "null", "malformed"),
    (200, " [ ]\n", "no_match"),
    (200, "[null]", "incomplete"),
    (200, '[1, "two"]', "incomplete"),
    (200, '[{"ontologies": 5}]', "incomplete"),
    (200, "[{}," + VALID_BODY[1:], "incomplete"),
    (200, make_response_body(None), "incomplete"),
    (200, VALID_BODY, "match"),
    (200, make_response_body("liver", link=None), "match"),
    (200, VALID_BODY[:-1] + ", 7]", "match"),
    (200, '[{"evaluationScore": "high",' + VALID_BODY[2:], "match"),
    (200, json.dumps(json.loads(VALID_BODY), indent=2), "match"),
]


def recommender_log(spark, *calls):
    return create_df(spark, RECOMMENDER_RESPONSES.schema, *calls)


def test_classifies_every_response_without_failing(spark):
    log_df = recommender_log(
        spark,
        *(
            (n, "t", make_timestamp(0), status, body)
            for n, (status, body, _) in enumerate(OUTCOME_CASES)
        ),
    )
    calls = collect_sorted_rows(
        call_logs.recommendation_outcomes(log_df),
        "request_id",
        "http_status",
        "response_json",
        "outcome",
    )
    assert [call[1:] for call in calls] == OUTCOME_CASES


def test_selects_latest_successful_response_by_timestamp_then_request_id(spark):
    log_df = recommender_log(
        spark,
        (9, "t", make_timestamp(0), 200, make_response_body("old")),
        (1, "t", make_timestamp(5), 200, make_response_body("same second")),
        (2, "t", make_timestamp(5), 200, make_response_body('néw "one"')),
        (3, "t", make_timestamp(9), 200, "[{"),
        (4, "u", make_timestamp(0), 200, VALID_BODY),
        (5, "u", make_timestamp(1), 200, "[]"),
    )
    assert collect_sorted_rows(
        call_logs.latest_successful_responses(log_df), "input_text", "matched_text"
    ) == [("t", 'néw "one"'), ("u", None)]


def test_numbering_includes_recommendations_without_annotations(spark):
    call = (1, "t", make_timestamp(0), 200, "[{}," + VALID_BODY[1:])
    annotations_df = call_logs.explode_annotations(recommender_log(spark, call, call))
    assert collect_sorted_rows(
        annotations_df, "recommendation_no", "annotation_no", "matched_text"
    ) == [(2, 1, "liver")]


def test_version_count_ignores_json_formatting(spark):
    equivalent_bodies = [
        '{"prefLabel":"a","synonym":[]}',
        '{ "synonym": null, "prefLabel": "\\u0061" }',
    ]
    bodies = [*equivalent_bodies, '{"prefLabel":"b"}', "[]"]
    log_df = create_df(
        spark,
        CLASS_RESPONSES.schema,
        *((n, "c", make_timestamp(n), 200, body) for n, body in enumerate(bodies)),
    )
    assert collect_sorted_rows(
        call_logs.class_summaries(log_df), "pref_label", "versions"
    ) == [("b", 2)]


def test_responses_match_exact_text_with_or_without_class_document(spark, either_join):
    responses_df = recommender_log(
        spark,
        (1, "a", make_timestamp(0), 200, make_response_body("A", link="known")),
        (2, "b", make_timestamp(0), 200, make_response_body("B", link=None)),
    )
    documents_df = create_df(
        spark,
        CLASS_RESPONSES.schema,
        (3, "known", make_timestamp(1), 200, '{"definition": ["First."]}'),
    )
    feed_df = create_df(
        spark, "v string, processing_dttm string", ("a", "1"), ("A", "1"), ("b", "1")
    )
    dictionary_df = build_instance_dictionary(
        {"f": feed_df}, ResponseMatcher(responses_df, documents_df)
    )
    assert collect_sorted_rows(
        dictionary_df, "field_value", "preferred_label", "description"
    ) == [("a", "A", "First."), ("b", "B", "")]


def test_asof_join_matches_brute_force_search(spark, either_join):
    rng = random.Random(2)
    recommender_calls = [
        (n, rng.choice("cd"), 10 * rng.randrange(60)) for n in range(150)
    ]
    class_calls = [(n, rng.choice("cde"), 10 * rng.randrange(60)) for n in range(30)]
    expected = []
    for request_id, class_uri, request_ts in recommender_calls:
        candidates = [
            (ts, call_id)
            for call_id, uri, ts in class_calls
            if uri == class_uri and 0 <= ts - request_ts <= 60
        ]
        if candidates:
            expected.append((request_id, min(candidates)[1]))

    def create_log_df(calls, text_column):
        schema = f"request_id long, class_uri string, fetched_at timestamp, {text_column} string"
        return create_df(
            spark,
            schema,
            *((call_id, uri, make_timestamp(ts), "") for call_id, uri, ts in calls),
        )

    joined_df = asof_join_lookups(
        create_log_df(recommender_calls, "input_text"),
        create_log_df(class_calls, "pref_label"),
    )
    assert collect_sorted_rows(joined_df, "request_id", "class_request_id") == expected


def test_ontology_name_uses_latest_document_and_is_empty_for_non_strings(spark):
    names = {
        "list": [],
        "object": {"a": 1},
        "brackets": "[]",
        "null": None,
        "text": ' "[x]"\n',
        "json": '{"a":1}',
    }
    calls = [
        (1, uri, make_timestamp(0), 200, json.dumps({"acronym": "OLD", "name": "old"}))
        for uri in names
    ]
    calls += [
        (2, uri, make_timestamp(0), 200, json.dumps({"name": name}))
        for uri, name in names.items()
    ]
    calls += [
        (3, uri, make_timestamp(9), 200, '[{"name": "late"}]')
        for uri in (*names, "never")
    ]
    documents_df = call_logs.ontology_documents(
        create_df(spark, ONTOLOGY_RESPONSES.schema, *calls)
    )
    assert collect_sorted_rows(
        documents_df, "ontology_uri", "acronym", "ontology_name", "versions"
    ) == sorted(
        (uri, "", name if uri in ("text", "json") else "", 2)
        for uri, name in names.items()
    )
