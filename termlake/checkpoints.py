"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from termlake.functions.values import is_nested, quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Per-column overhead in a binary row, excluding variable-length data: an 8-byte slot plus padding.
BYTES_PER_COLUMN = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="termlake-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame, its estimated size in bytes, and any metrics observed while writing it."""

    rows: DataFrame
    size: int
    figures: Mapping[str, Any]

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    def narrowed(self, df: DataFrame) -> MaterializedFrame:
        """Wrap ``df``, a filter, projection or aggregation of these rows, keeping the size as an upper bound."""
        return replace(self, rows=df)

    def renamed(self, **new_names: str) -> MaterializedFrame:
        return self.narrowed(self.rows.withColumnsRenamed(new_names))


def measure(
    frame: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = pin,
    /,
    **metrics: Column,
) -> MaterializedFrame:
    """Materialize ``frame``, collecting its estimated size and the given aggregate metrics in the same pass."""
    observation = Observation()
    size_expr = F.expr(f"coalesce(sum({_row_size_sql(frame.schema)}), 0) AS _size")
    df = materialize(
        frame.observe(
            observation,
            size_expr,
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed_metrics = dict(observation.get)
    return MaterializedFrame(df, observed_metrics.pop("_size"), observed_metrics)


def _row_size_sql(schema: StructType) -> str:
    size_exprs = [f"{BYTES_PER_COLUMN * len(schema)}L"]
    for field in schema:
        if is_nested(field.dataType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
    return " + ".join(size_exprs)
