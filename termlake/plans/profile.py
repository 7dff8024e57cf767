"""Profile feed batches and write the results to the six result tables of their category.

All feeds share ``dd_schema``, ``dd_instance`` and ``dominant_ontology``. Each feed has its own
``_semantic_no_match``, ``_semantic_valid_match`` and ``_semantic_partial_valid_match`` table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure
from termlake.operators import indicators
from termlake.operators.dictionary import (
    build_instance_dictionary,
    list_run_fields,
    schema_dictionary,
)
from termlake.operators.dominance import RUN_FIELD_KEY, dominant_by_run
from termlake.operators.fields import DEFAULT_RULE, FieldEligibilityRule
from termlake.operators.indicators import (
    ValidityLookback,
    DominanceScope,
    to_indicator_schema,
)
from termlake.operators.matchers import Matcher
from termlake.plans.progress import Stage, get_latest_progress, record_progress
from termlake.session import run_concurrently
from termlake.sources.category import Category, build_key_filter
from termlake.sources.lake import Lake, count_runs, read_batches
from termlake.sources.tables import (
    BATCH,
    DD_INSTANCE,
    DD_SCHEMA,
    DOMINANT_ONTOLOGY,
    RUN,
    Run,
    Table,
    no_match_table,
    partial_match_table,
    result_tables,
    valid_match_table,
)

logger = logging.getLogger(__name__)

USAGE = "usage: a profile needs a category, a feed and a batch (its processing_dttm), none of them empty"

Feeds = Mapping[str, DataFrame]


class Step(str, Enum):
    """Profiling steps that can be run individually, in dependency order."""

    NAMES = "names"
    VALUES = "values"
    DOMINANCE = "dominance"
    INDICATORS = "indicators"


STEP_RESULTS = {
    Step.NAMES: ("schema",),
    Step.VALUES: ("instance",),
    Step.DOMINANCE: ("dominant",),
    Step.INDICATORS: ("no_match", "valid", "partial"),
}


@dataclass(frozen=True)
class ProfileOptions:
    """Options that control how values are classified and written.

    With ``append``, a rerun is stored a second time instead of overwriting its existing rows. With
    ``fallback``, a run with no partial matches reports its accepted values as partial.
    """

    rule: FieldEligibilityRule = DEFAULT_RULE
    scope: DominanceScope = DominanceScope.ANY_FIELD
    memory: ValidityLookback = ValidityLookback.ALL_RUNS
    fallback: bool = True
    append: bool = False


class Profiler:
    """Profiles the feeds in ``source`` (by default the category itself) and writes the results to ``category``.

    Each stage processes its runs across all feeds in a single plan, with one write per table, and reads its input
    from the tables written by the previous stage. The result equals profiling the runs sequentially in time order.
    """

    def __init__(
        self,
        category: Category,
        matcher: Matcher,
        source: Lake | None = None,
        options: ProfileOptions | None = None,
    ):
        self.category = category
        self.matcher = matcher
        self.source = source or category
        self.options = options or ProfileOptions()
        self.spark = category.spark

    def profile_batch(self, feed_name: str, batch: str) -> None:
        """Run all stages for a single batch of a feed."""
        self.profile([Run(feed_name, batch)])

    def profile_newest(self, feed_name: str) -> str | None:
        """Profile the feed's latest batch and return its key, or None if the feed has no rows."""
        feeds = self._find([feed_name])
        latest = list(count_runs(feeds).items())[-1:]
        self._start_over(feeds, dict(latest))
        return latest[0][0].ts if latest else None

    def profile_delivery(self, feed_name: str, df: DataFrame) -> None:
        """Profile complete batches passed as a DataFrame rather than read from a table, regardless of their schema."""
        if not feed_name:
            raise ValueError(USAGE)
        self._start_over({feed_name: df}, count_runs({feed_name: df}))

    def profile(self, runs: Sequence[Run], through: Stage = Stage.INDICATORS) -> None:
        """Profile the runs from the first stage, ignoring recorded progress, and stop after ``through``."""
        if not all(run.ts for run in runs):
            raise ValueError(USAGE)
        feeds = self._find(_batches_by_feed(runs))
        self._start_over(
            feeds,
            {
                **dict.fromkeys(runs, 0),
                **count_runs(_filter_feeds_by_runs(feeds, runs)),
            },
            through,
        )

    def backfill(self, feed_names: Collection[str] | None = None) -> list[Run]:
        """Run the pending stages for every batch of the given feeds (all by default) and return the runs found.

        This also resumes an interrupted job. A batch whose row count has changed since it was profiled is fully
        reprocessed, and the matches of later batches, which depend on it, are reclassified. Other completed
        runs are skipped. Reprocessing is idempotent except in append mode.
        """
        feeds = self._find(feed_names)
        row_counts = count_runs(feeds)
        progress_by_run = get_latest_progress(self.category, row_counts)
        completed_stages = {
            run: progress.stage
            for run, progress in progress_by_run.items()
            if progress.row_count == row_counts[run]
        }
        self._advance(feeds, row_counts, completed_stages, Stage.INDICATORS)
        return list(row_counts)

    def run_step(
        self,
        step: Step,
        feed_names: Collection[str] | None = None,
        batch: str | None = None,
    ) -> None:
        """Run a single step for one or all batches of the feeds, using the stored output of earlier steps.

        The step creates and writes only its own tables and does not record progress.
        """
        feeds = self._find(feed_names)
        runs = (
            list(count_runs(feeds))
            if batch is None
            else [Run(name, batch) for name in feeds]
        )
        self._create_tables(feeds, [Step(step)])
        if runs:
            writers = (
                self._store_names,
                self._store_values,
                self._store_dominance,
                self._store_indicators,
            )
            dict(zip(Step, writers))[step](feeds, runs)

    def progress(self, runs: Sequence[Run]) -> dict[Run, Stage]:
        """Return the last completed stage of each run, omitting runs that never started."""
        return {
            run: progress.stage
            for run, progress in get_latest_progress(self.category, runs).items()
        }

    def _find(self, feed_names: Collection[str] | None) -> Feeds:
        if feed_names is None:
            return self.source.feeds()
        if not all(feed_names):
            raise ValueError(USAGE)
        return {name: self.source.feed(name) for name in feed_names}

    def _create_tables(self, feeds: Feeds, steps: Iterable[Step]) -> None:
        table_kinds = [kind for step in steps for kind in STEP_RESULTS[step]]
        for table in {
            result_tables(name, feed_df.schema)[kind]
            for name, feed_df in feeds.items()
            for kind in table_kinds
        }:
            self.category.create(table)

    def _start_over(
        self,
        feeds: Feeds,
        row_counts: Mapping[Run, int],
        through: Stage = Stage.INDICATORS,
    ) -> None:
        """Reset progress before profiling, so an interrupted rerun is not mistaken for the earlier completed run."""
        record_progress(
            self.category,
            {
                run: row_counts[run]
                for run in get_latest_progress(self.category, row_counts)
            },
            Stage.STARTED,
        )
        self._advance(feeds, row_counts, {}, through)

    def _advance(
        self,
        feeds: Feeds,
        row_counts: Mapping[Run, int],
        completed_stages: Mapping[Run, Stage],
        through: Stage,
    ) -> None:
        self._create_tables(feeds, Step)
        completed_runs = (
            []
            if self.options.append
            else [
                run
                for run, stage in completed_stages.items()
                if stage is Stage.INDICATORS
            ]
        )
        stage_writers = {
            Stage.DICTIONARIES: self._store_dictionaries,
            Stage.DOMINANCE: self._store_dominance,
            Stage.INDICATORS: partial(self._store_indicators, settled=completed_runs),
        }
        for stage, writer in stage_writers.items():
            if pending_runs := [
                run
                for run in row_counts
                if completed_stages.get(run, Stage.STARTED) < stage <= through
            ]:
                feed_names = ", ".join(_batches_by_feed(pending_runs))
                logger.info(
                    "storing %s for %d runs of %s",
                    stage.name.lower(),
                    len(pending_runs),
                    feed_names,
                )
                writer(feeds, pending_runs)
                record_progress(
                    self.category, {run: row_counts[run] for run in pending_runs}, stage
                )

    def _store_dictionaries(self, feeds: Feeds, runs: Sequence[Run]) -> None:
        run_concurrently(
            self.spark,
            [
                partial(writer, feeds, runs)
                for writer in (self._store_names, self._store_values)
            ],
        )

    def _store_names(self, feeds: Feeds, runs: Sequence[Run]) -> None:
        self._store(
            DD_SCHEMA,
            schema_dictionary(list_run_fields(self.spark, feeds, runs), self.matcher),
            runs,
        )

    def _store_values(self, feeds: Feeds, runs: Sequence[Run]) -> None:
        self._store(
            DD_INSTANCE,
            build_instance_dictionary(
                _filter_feeds_by_runs(feeds, runs), self.matcher, self.options.rule
            ),
            runs,
        )

    def _store_dominance(self, feeds: Feeds, runs: Sequence[Run]) -> None:
        self._store(
            replace(DOMINANT_ONTOLOGY, clustered=True),
            dominant_by_run(self._dictionary(runs)),
            runs,
        )

    def _store_indicators(
        self, feeds: Feeds, runs: Sequence[Run], settled: Sequence[Run] = ()
    ) -> None:
        """Write indicators for ``runs`` and reclassify completed (``settled``) runs at or after the earliest one."""
        min_ts = min(run.ts for run in runs)
        runs_to_classify = [*runs, *(run for run in settled if run.ts >= min_ts)]
        classified = self._judge(runs_to_classify)
        runs_without_partial = set(runs_to_classify) - set(
            map(tuple, classified.figures["with_partial"])
        )
        fallback_filter = (
            build_key_filter(RUN, runs_without_partial)
            if self.options.fallback
            else None
        )
        partial_df = indicators.partial_matches(classified.rows, fallback_filter)
        matched_batches: dict[str, dict[str, set[str]]] = {}
        for feed_name, ts, field_name in classified.figures["fields"]:
            matched_batches.setdefault(feed_name, {}).setdefault(field_name, set()).add(
                ts
            )

        writes = []
        for name, batches in _batches_by_feed(runs).items():
            masked_df = indicators.mask_matched(
                feeds[name], batches, matched_batches.get(name, {})
            )
            writes.append(
                partial(
                    self._store,
                    no_match_table(name, feeds[name].schema),
                    masked_df,
                    list(zip(batches)),
                )
            )
        for name, batches in _batches_by_feed(runs_to_classify).items():
            for table_factory, df in (
                (valid_match_table, classified.rows.filter("is_valid")),
                (partial_match_table, partial_df),
            ):
                feed_matches_df = to_indicator_schema(
                    df.filter(F.col("feed_name") == name)
                )
                writes.append(
                    partial(
                        self._store,
                        table_factory(name),
                        feed_matches_df,
                        list(zip(batches)),
                    )
                )
        run_concurrently(self.spark, writes)

    def _judge(self, runs: Sequence[Run]) -> MaterializedFrame:
        """Classify the runs' values, rebalance by run, and collect the matched fields and runs with partial matches."""

        def read_valid_matches(feed_name: str) -> DataFrame:
            df = self.category.read(valid_match_table(feed_name))
            return df.withColumnRenamed(BATCH, "ts").withColumn(
                "feed_name", F.lit(feed_name)
            )

        existing_valid_df = reduce(
            DataFrame.union, map(read_valid_matches, _batches_by_feed(runs))
        )
        classified_df = indicators.classify_matches(
            self._dictionary(runs),
            self.category.read(DOMINANT_ONTOLOGY),
            self.options.scope,
            self.options.memory,
            (
                existing_valid_df
                if self.options.append
                else existing_valid_df.filter(~build_key_filter(RUN, runs))
            ),
        )
        return measure(
            classified_df.hint("rebalance", *RUN),
            fields=F.collect_set(F.struct(*RUN_FIELD_KEY)),
            with_partial=F.collect_set(F.when(F.col("is_partial"), F.struct(*RUN))),
        )

    def _dictionary(self, runs: Sequence[Run]) -> DataFrame:
        return self.category.read(DD_INSTANCE).filter(build_key_filter(RUN, runs))

    def _store(
        self, table: Table, df: DataFrame, partitions: Collection[tuple[str, ...]]
    ) -> None:
        if self.options.append:
            self.category.append(table, df)
        else:
            self.category.replace(table, df, partitions)


def _batches_by_feed(runs: Iterable[Run]) -> dict[str, list[str]]:
    batches: dict[str, list[str]] = {}
    for feed_name, ts in runs:
        batches.setdefault(feed_name, []).append(ts)
    return batches


def _filter_feeds_by_runs(feeds: Feeds, runs: Iterable[Run]) -> Feeds:
    return {
        name: read_batches(feeds[name], batches)
        for name, batches in _batches_by_feed(runs).items()
    }
