"""Command-line interface for batch profiling, streaming jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termlake import queries
from termlake.operators.fields import DEFAULT_RULE, FieldEligibilityRule
from termlake.operators.indicators import ValidityLookback, DominanceScope
from termlake.operators.matchers import (
    CatalogMatcher,
    FreeTextMatcher,
    Matcher,
    ResponseMatcher,
)
from termlake.plans.capture import fetch_service_responses
from termlake.plans.profile import ProfileOptions, Profiler, Step
from termlake.queries.dictionaries import publish_data_dictionary
from termlake.session import build_local_session, build_session
from termlake.sources import tables
from termlake.sources.category import Category
from termlake.sources.http_calls import HttpClient
from termlake.sources.lake import Lake, ParquetFolder, read_batches
from termlake.sources.service import MatchingService
from termlake.streaming import calls, dominance, feeds
from termlake.streaming.increments import run_available_now

# Read the API key from the environment because command-line arguments are visible to other users.
API_KEY_VARIABLE = "TERMLAKE_API_KEY"

MATCHERS = ("catalog", "free-text", "responses", "service")
FEED_STREAMS = ("profile", "unknown-values")
LAKE_STREAMS = ("dominance", "response-cache", "lookup-health", "lookup-chain")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments exit with a usage message before Spark starts or anything is written."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "matcher", None) == "service" and not (
        args.service_url and os.environ.get(API_KEY_VARIABLE)
    ):
        parser.error(
            f"--matcher service needs --service-url and an access key in ${API_KEY_VARIABLE}"
        )
    if getattr(args, "job", None) in FEED_STREAMS and not args.feed:
        parser.error(f"the job {args.job} needs --feed")
    if args.run is _run_query:
        if args.store and not args.category:
            parser.error("--store needs --category")
        if (
            args.category
            and "category"
            not in inspect.signature(
                queries.get_queries_by_name()[args.name]
            ).parameters
        ):
            parser.error(f"{args.name} takes no --category")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termlake").setLevel(logging.INFO)
    args.run(args)


def _run_profile(args: argparse.Namespace) -> None:
    category, source = _open_category_and_source(args)
    batch_df = read_batches(source.feed(args.feed), [args.batch])
    _build_profiler(args, category, source, [batch_df]).profile_batch(
        args.feed, args.batch
    )


def _run_backfill(args: argparse.Namespace) -> None:
    category, source = _open_category_and_source(args)
    feed_names = args.feeds or source.feed_names()
    _build_profiler(args, category, source, map(source.feed, feed_names)).backfill(
        feed_names
    )


def _run_step(args: argparse.Namespace) -> None:
    category, source = _open_category_and_source(args)
    feed_names = args.feeds or source.feed_names()
    feed_dfs = (
        df if args.batch is None else read_batches(df, [args.batch])
        for df in map(source.feed, feed_names)
    )
    _build_profiler(args, category, source, feed_dfs).run_step(
        Step(args.step), feed_names, args.batch
    )


def _run_publish(args: argparse.Namespace) -> None:
    publish_data_dictionary(_create_session(args), args.data, args.folder)


def _run_stream(args: argparse.Namespace) -> None:
    category, source = _open_category_and_source(args)
    recommender_log = tables.RECOMMENDER_RESPONSES.name
    class_log = tables.CLASS_RESPONSES.name
    if args.job == "profile":
        matcher = CatalogMatcher(
            source.read(tables.ONTOLOGY_CLASSES), source.read(tables.ONTOLOGIES)
        )
        writer = feeds.maintain_profile(
            args.feed, source.stream(args.feed + tables.FEED_SUFFIX), matcher, category
        )
    elif args.job == "unknown-values":
        classes_df = source.read(tables.ONTOLOGY_CLASSES)
        writer = feeds.queue_unknown_values(
            args.feed,
            source.stream(args.feed + tables.FEED_SUFFIX),
            classes_df,
            category,
        )
    elif args.job == "dominance":
        writer = dominance.keep_running_dominance(
            source.stream(tables.DICTIONARY_HISTORY.name), category
        )
    elif args.job == "response-cache":
        writer = calls.keep_response_cache(source.stream(recommender_log), category)
    elif args.job == "lookup-health":
        writer = calls.keep_lookup_health(source.stream(recommender_log), category)
    else:
        writer = calls.keep_lookup_chain(
            source.stream(recommender_log), source.stream(class_log), category
        )

    if args.every:
        writer.option("checkpointLocation", args.checkpoint).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        run_available_now(writer, args.checkpoint)


def _run_query(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    query_kwargs = (
        {"category": Category(spark, args.category, args.store)}
        if args.category
        else {}
    )
    result_df = queries.get_queries_by_name()[args.name](
        spark, args.data, **query_kwargs
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in sorted(queries.get_queries_by_name().items()):
        print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")


def _create_session(args: argparse.Namespace) -> SparkSession:
    return (
        build_local_session(args.cores) if args.cores else build_session(hive=args.hive)
    )


def _open_category_and_source(args: argparse.Namespace) -> tuple[Category, Lake]:
    """Return the output category and the input source: ``--data`` if given, otherwise the category itself."""
    category = Category(_create_session(args), args.category, args.store)
    return category, ParquetFolder(category.spark, args.data) if args.data else category


def _build_profiler(
    args: argparse.Namespace,
    category: Category,
    source: Lake,
    rows: Iterable[DataFrame],
) -> Profiler:
    rule = FieldEligibilityRule(skip_types=tuple(args.skip_types))
    matcher: Matcher
    if args.matcher == "service":
        service = MatchingService(
            args.service_url,
            HttpClient(os.environ[API_KEY_VARIABLE]),
            args.service_tasks,
        )
        matcher = fetch_service_responses(category, service, rows, rule)
    elif args.matcher == "responses":
        log_dfs = map(
            source.read, (tables.RECOMMENDER_RESPONSES, tables.CLASS_RESPONSES)
        )
        matcher = ResponseMatcher(*log_dfs, source.read(tables.ONTOLOGIES))
    else:
        matcher_cls = FreeTextMatcher if args.matcher == "free-text" else CatalogMatcher
        matcher = matcher_cls(
            source.read(tables.ONTOLOGY_CLASSES), source.read(tables.ONTOLOGIES)
        )
    options = ProfileOptions(
        rule,
        DominanceScope(args.scope),
        ValidityLookback(args.memory),
        args.fallback,
        args.append,
    )
    return Profiler(category, matcher, source, options)


def _non_empty_string(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termlake", description="Find out what a lake's columns and values mean."
    )
    commands = parser.add_subparsers(title="commands", required=True)

    profile = commands.add_parser("profile", help="profile one batch of one feed")
    _add_category_arguments(profile)
    profile.add_argument(
        "feed", type=_non_empty_string, help="the feed; its table is <feed>_valid"
    )
    profile.add_argument(
        "batch", type=_non_empty_string, help="the batch's processing_dttm"
    )
    _add_matching_arguments(profile)
    profile.set_defaults(run=_run_profile)

    backfill = commands.add_parser(
        "backfill",
        help="profile all unfinished batches; also restarts a stopped profile",
    )
    _add_category_arguments(backfill)
    backfill.add_argument(
        "feeds", nargs="*", type=_non_empty_string, help="the feeds (default: all)"
    )
    _add_matching_arguments(backfill)
    backfill.set_defaults(run=_run_backfill)

    step = commands.add_parser(
        "step", help="do one step of the profile, on what the earlier ones stored"
    )
    _add_category_arguments(step)
    step.add_argument("step", choices=[choice.value for choice in Step])
    step.add_argument(
        "feeds", nargs="*", type=_non_empty_string, help="the feeds (default: all)"
    )
    step.add_argument(
        "--batch",
        type=_non_empty_string,
        help="one batch's processing_dttm (default: all batches)",
    )
    _add_matching_arguments(step)
    step.set_defaults(run=_run_step)

    publish = commands.add_parser(
        "publish", help="export the data dictionary as one JSON document per feed"
    )
    publish.add_argument(
        "folder", type=_non_empty_string, help="a new folder for the documents"
    )
    publish.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of Parquet tables"
    )
    _add_session_arguments(publish)
    publish.set_defaults(run=_run_publish)

    follow = commands.add_parser(
        "follow", help="keep a table current as rows or log lines arrive"
    )
    _add_category_arguments(follow)
    follow.add_argument("job", choices=FEED_STREAMS + LAKE_STREAMS)
    follow.add_argument(
        "--feed", help=f"the feed to follow, for {' and '.join(FEED_STREAMS)}"
    )
    follow.add_argument(
        "--checkpoint",
        required=True,
        metavar="DIR",
        help="where the job remembers its place",
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes' (default: catch up, stop)",
    )
    follow.set_defaults(run=_run_stream)

    query = commands.add_parser("query", help="run a ready-made job or report")
    query.add_argument(
        "name",
        choices=sorted(queries.get_queries_by_name()),
        metavar="name",
        help="see the command list",
    )
    query.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of Parquet tables"
    )
    query.add_argument(
        "--output",
        metavar="DIR",
        help="a new folder for the result (default: show its first rows)",
    )
    query.add_argument(
        "--category",
        type=_non_empty_string,
        help="the database for the tables it writes (default: a new one)",
    )
    query.add_argument(
        "--store",
        metavar="DIR",
        help="keep the category's tables here (default: the warehouse)",
    )
    _add_session_arguments(query)
    query.set_defaults(run=_run_query)

    commands.add_parser(
        "list", help="list the ready-made jobs and reports"
    ).set_defaults(run=_list_queries)
    return parser


def _add_session_arguments(parser: argparse.ArgumentParser) -> None:
    session_group = parser.add_mutually_exclusive_group()
    session_group.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    session_group.add_argument(
        "--hive",
        action="store_true",
        help="find and create tables in the Hive metastore",
    )


def _add_category_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "category",
        type=_non_empty_string,
        help="the database that gets the result tables",
    )
    add(
        "--data",
        metavar="DIR",
        help="read from this folder of Parquet tables (default: the category)",
    )
    add(
        "--store",
        metavar="DIR",
        help="keep the category's tables here (default: the warehouse)",
    )
    _add_session_arguments(parser)


def _add_matching_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--matcher",
        choices=MATCHERS,
        default="catalog",
        help="where meanings come from (default: catalog)",
    )
    add(
        "--service-url",
        metavar="URL",
        help=f"the matching service; its key is read from ${API_KEY_VARIABLE}",
    )
    add(
        "--service-tasks",
        type=int,
        default=MatchingService.tasks,
        metavar="N",
        help="tasks that call it at once",
    )
    add(
        "--skip-types",
        nargs="*",
        default=DEFAULT_RULE.skip_types,
        metavar="TYPE",
        help="types not to profile",
    )
    add(
        "--scope",
        choices=[s.value for s in DominanceScope],
        default=DominanceScope.ANY_FIELD,
        help="where an ontology must dominate",
    )
    add(
        "--memory",
        choices=[m.value for m in ValidityLookback],
        default=ValidityLookback.ALL_RUNS,
        help="whose valid values count",
    )
    add(
        "--no-fallback",
        dest="fallback",
        action="store_false",
        help="let a run have no partial matches",
    )
    add(
        "--append",
        action="store_true",
        help="add to a run's stored rows instead of replacing them",
    )
