"""Tests for the matching service client, using a stub HTTP transport and a fake URL, API key and responses."""

import io
import json
import urllib.error
from unittest.mock import Mock, patch
from urllib.parse import parse_qs, urlsplit

import pytest

from termlake.operators.dictionary import build_instance_dictionary
from termlake.plans.capture import fetch_service_responses
from termlake.sources.http_calls import HttpClient, http_get
from termlake.sources.service import MatchingService
from termlake.sources.tables import RECOMMENDER_RESPONSES
from tests.support import make_response_body, create_df, collect_sorted_rows

SERVICE_URL = "https://matching.test"
API_KEY = "made-up-key"


def make_stub_service(bodies):
    """Build a stub service that looks up responses by input text (or URL if absent) and times out on unknown requests."""

    def transport(url, headers, timeout):
        lookup_key = parse_qs(urlsplit(url).query).get("input", [url])[0]
        if lookup_key not in bodies or not headers["Authorization"].endswith(API_KEY):
            raise TimeoutError(url)
        return 200, bodies[lookup_key]

    return MatchingService(
        SERVICE_URL,
        HttpClient(API_KEY, backoff_seconds=0, transport=transport),
        tasks=2,
    )


@pytest.mark.parametrize(
    ("attempts", "outcome"),
    [
        ([TimeoutError(), (503, ""), (200, "[]")], (200, "[]")),
        ([(404, "gone")], (404, "gone")),
        ([(429, ""), (429, ""), ConnectionResetError()], (None, None)),
    ],
)
def test_retries_only_transient_failures(attempts, outcome):
    transport = Mock(side_effect=attempts)
    assert (
        HttpClient(API_KEY, backoff_seconds=0, transport=transport).get(SERVICE_URL)
        == outcome
    )
    assert transport.call_count == len(attempts)


def test_http_get_returns_error_response_and_omits_api_key_on_redirect():
    http_error = urllib.error.HTTPError(
        SERVICE_URL, 401, "Unauthorized", {}, io.BytesIO(b"no")
    )
    with patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert http_get(SERVICE_URL, {"Authorization": API_KEY}, 1) == (401, "no")
    request = urlopen.call_args.args[0]
    assert (request.headers, request.unredirected_hdrs) == (
        {},
        {"Authorization": API_KEY},
    )


def test_api_key_is_required_and_excluded_from_repr():
    assert API_KEY not in repr(make_stub_service({}))
    for url, api_key in [(SERVICE_URL, ""), ("file:///etc", API_KEY)]:
        with pytest.raises(ValueError, match="access key"):
            MatchingService(url, HttpClient(api_key))


def test_links_are_resolved_against_service_host(spark, category):
    service = make_stub_service(
        {
            "a&b c+d": make_response_body(
                "Liver",
                "http://elsewhere.test/body",
                "http://elsewhere.test/body/liver",
            ),
            f"{SERVICE_URL}/body/liver": json.dumps({"definition": ["An organ."]}),
            f"{SERVICE_URL}/body": json.dumps({"name": "Anatomy"}),
        }
    )
    feed_df = create_df(
        spark, "v string, processing_dttm string", ("a&b c+d", "1"), ("times out", "1")
    )
    dictionary_df = build_instance_dictionary(
        {"f": feed_df}, fetch_service_responses(category, service, [feed_df])
    )
    assert collect_sorted_rows(
        dictionary_df, "field_value", "description", "ontology_name"
    ) == [("a&b c+d", "An organ.", "Anatomy")]


def test_fetch_deduplicates_texts_and_refetches_only_failures(spark, category):
    service = make_stub_service(
        dict.fromkeys(["x", "left side", "right", "n", "processing dttm"], "[]")
    )
    schema = "left_side string, right string, n int, processing_dttm string"
    feed_df = create_df(
        spark, schema, ("x", "x", 7, "1"), ("x", "fails", 7, "1"), ("", None, 7, "1")
    )
    for _ in range(2):
        fetch_service_responses(category, service, [feed_df])
    requested_texts = [
        text
        for (text,) in collect_sorted_rows(
            category.read(RECOMMENDER_RESPONSES), "input_text"
        )
    ]
    assert requested_texts == [
        "fails",
        "fails",
        "left side",
        "n",
        "processing dttm",
        "right",
        "x",
    ]


def test_restart_after_crash_fetches_only_missing_responses(spark, category):
    texts = [f"text {i}" for i in range(30)]
    service = make_stub_service(dict.fromkeys([*texts, "v", "processing dttm"], "[]"))
    feed_df = create_df(
        spark, "v string, processing_dttm string", *((text, "1") for text in texts)
    )

    def append_then_fail(table, df):
        type(category).append(category, table, df)
        raise OSError("made-up crash")

    with patch.object(category, "append", append_then_fail), pytest.raises(OSError):
        fetch_service_responses(category, service, [feed_df], calls_per_write=10)
    assert 0 < category.read(RECOMMENDER_RESPONSES).count() < len(texts)
    fetch_service_responses(category, service, [feed_df], calls_per_write=10)
    assert collect_sorted_rows(
        category.read(RECOMMENDER_RESPONSES), "input_text"
    ) == sorted(zip([*texts, "v", "processing dttm"]))
