"""Tests for the CLI, run in the shared test Spark session."""

import json
import uuid

import pytest

from termlake import cli, queries
from termlake.plans.publishing import read_published_columns
from termlake.plans.results import read_indicators
from termlake.queries import catalog, dictionaries, profiles, quality
from termlake.queries import sql_parts as sql
from termlake.sources.category import Category
from termlake.sources.tables import DD_INSTANCE
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, odd_lake, tmp_path):
    """Provide a function that runs a command on the edge-case lake and returns the category as a new session sees it."""

    def run_command(command, *arguments):
        store_path = str(tmp_path / "store")
        cli.main(
            [
                command,
                f"cli_{uuid.uuid4().hex}",
                *arguments,
                "--data",
                odd_lake,
                "--store",
                store_path,
            ]
        )
        return Category(spark, f"later_{uuid.uuid4().hex}", store_path)

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["profile", "study", "labs"],
        ["profile", "", "labs", "1"],
        ["profile", "study", "labs", ""],
        [
            "profile",
            "study",
            "labs",
            "1",
            "--matcher",
            "service",
            "--service-url",
            "https://matching.test",
        ],
        ["follow", "study", "profile", "--checkpoint", "somewhere"],
        ["query", "no_such_query", "--data", "somewhere"],
        ["query", "term_index", "--data", "somewhere", "--category", "study"],
        ["query", "standardize_values", "--data", "somewhere", "--store", "elsewhere"],
        ["step", "study", "no_such_step"],
    ],
)
def test_invalid_arguments_print_usage_before_spark_starts(
    arguments, capsys, monkeypatch
):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert "usage: termlake" in capsys.readouterr().err


def test_profile_stores_one_batch(run, odd_lake):
    category = run("profile", "specimens", "999")
    assert_matches_sql(
        read_indicators(category, "specimens"),
        odd_lake,
        profiles.PROFILE_FEED_BATCH_SQL,
    )


def test_backfill_stores_every_batch_using_logged_responses(run, odd_lake):
    category = run("backfill", "specimens", "--matcher", "responses")
    expected_sql = (
        f"WITH {sql.SPECIMEN_CELLS}, {sql.RESPONSE_DICTIONARY} FROM dictionary"
    )
    assert_matches_sql(category.read(DD_INSTANCE), odd_lake, expected_sql)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("profile", "dominant_ontology"),
        ("unknown-values", "subjects_unknown_values"),
        ("dominance", "running_dominance"),
        ("response-cache", "response_cache"),
        ("lookup-health", "hourly_calls"),
        ("lookup-chain", "lookup_chain"),
    ],
)
def test_follow_processes_available_data_and_stops(run, tmp_path, job, table):
    category = run(
        "follow",
        job,
        "--feed",
        "subjects",
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    )
    assert not category.table(table).isEmpty()


def test_query_writes_full_result(spark, odd_lake, tmp_path):
    cli.main(
        ["query", "term_index", "--data", odd_lake, "--output", str(tmp_path / "index")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "index")), odd_lake, catalog.TERM_INDEX_SQL
    )


def test_query_tables_persist_across_sessions(spark, odd_lake, tmp_path):
    cli.main(
        [
            "query",
            "standardize_values",
            "--data",
            odd_lake,
            "--category",
            "cli_query",
            "--store",
            str(tmp_path),
        ]
    )
    reopened_category = Category(spark, f"later_{uuid.uuid4().hex}", str(tmp_path))
    assert reopened_category.table_names() == ["specimens_standardized"]
    assert_matches_sql(
        reopened_category.table("specimens_standardized"),
        odd_lake,
        quality.STANDARDIZE_VALUES_SQL,
    )


def test_each_step_adds_tables_and_builds_on_previous_steps(run, odd_lake):
    tables = []
    for step, expected_count in [
        ("names", 1),
        ("values", 2),
        ("dominance", 3),
        ("indicators", 6),
    ]:
        category = run("step", step, "specimens", "--batch", "999")
        assert (
            set(tables) < set(tables := category.table_names())
            and len(tables) == expected_count
        )
    assert_matches_sql(
        read_indicators(category, "specimens"),
        odd_lake,
        profiles.PROFILE_FEED_BATCH_SQL,
    )


def test_publish_writes_one_document_per_feed(spark, odd_lake, tmp_path):
    cli.main(["publish", str(tmp_path / "out"), "--data", odd_lake])
    lines = [
        line
        for path in tmp_path.glob("out/*.json")
        for line in path.read_bytes().splitlines()
    ]
    feed_names = [json.loads(line)["feed_name"] for line in lines]
    assert sorted(feed_names) == ["Labs", "a/b=c", "labs", "x y", "é"]
    published_df = read_published_columns(spark, str(tmp_path / "out"))
    assert_matches_sql(published_df, odd_lake, dictionaries.PUBLISH_DATA_DICTIONARY_SQL)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == sorted(queries.get_queries_by_name())
    assert all(line.strip() for line in lines[1::2])
