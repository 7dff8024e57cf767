"""Track the profiling progress of each run in an append-only log."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import functions as F

from termlake.sources.category import Category, build_key_filter
from termlake.sources.lake import create_metadata_df
from termlake.sources.tables import INT, LONG, RUN, TEXT, TIME, Run, Table, build_schema

PROGRESS = Table(
    "profile_progress",
    build_schema(feed_name=TEXT, ts=TEXT, stage=INT, finished_at=TIME, row_count=LONG),
)


class Stage(IntEnum):
    """Stages at which a run's results are written and its progress is recorded."""

    STARTED = 0
    DICTIONARIES = 1
    DOMINANCE = 2
    INDICATORS = 3


class RunProgress(NamedTuple):
    """A run's last completed stage and the row count of its batch when profiling started."""

    stage: Stage
    row_count: int | None


def get_latest_progress(
    category: Category, runs: Collection[Run]
) -> dict[Run, RunProgress]:
    """Return the latest progress record for each run, omitting runs that never started."""
    category.create(PROGRESS)
    if not category.has_files(PROGRESS):
        return {}
    progress_df = category.read(PROGRESS).filter(build_key_filter(RUN, runs))
    latest_df = progress_df.groupBy(*RUN).agg(
        F.max(F.struct("finished_at", "stage", "row_count"))
    )
    return {
        Run(feed_name, ts): RunProgress(Stage(record.stage), record.row_count)
        for feed_name, ts, record in latest_df.collect()
    }


def record_progress(
    category: Category, row_counts: Mapping[Run, int], stage: Stage
) -> None:
    """Record that the runs have completed ``stage``."""
    if row_counts:
        rows = [(*run, count) for run, count in row_counts.items()]
        progress_df = create_metadata_df(
            category.spark, rows, build_schema(feed_name=TEXT, ts=TEXT, row_count=LONG)
        ).coalesce(1)
        category.append(
            PROGRESS,
            progress_df.selectExpr("*", f"{stage:d} AS stage", "now() AS finished_at"),
        )
