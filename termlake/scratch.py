"""Materialize a long job's intermediate tables to shared storage, so executor loss recomputes at most one step."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termlake.checkpoints import new_checkpoint_path
from termlake.sources import files

# Shuffle files are unused once a step's table is written, but by default Spark keeps them until garbage collection.
# Arrow batches are capped because the default is 10,000 documents, each batch held off-heap by both the JVM and Python.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_setting_lock = threading.Lock()


class ScratchDirectory:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    Tables also suit iterative jobs better than checkpoints. A checkpoint inherits its plan's size estimate, which every
    join multiplies, so after a dozen iterations planning alone takes minutes. A table's estimate is its size on disk.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_checkpoint_path(spark, "scratch")

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        files.remove(self._spark, self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that is only valid inside the ``with`` block."""
        return _stored(df, f"{self._folder}/{uuid.uuid4().hex}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that outlives the ``with`` block."""
        return _stored(df, new_checkpoint_path(self._spark, "result"))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with _override_step_settings(spark):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _override_step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STEP_SETTINGS``. With concurrent steps, the one that changed a setting restores it."""
    with _setting_lock:
        previous = {
            key: old
            for key, value in STEP_SETTINGS.items()
            if (old := spark.conf.get(key)) != value
        }
        for key in previous:
            spark.conf.set(key, STEP_SETTINGS[key])
    try:
        yield
    finally:
        with _setting_lock:
            for key, old in previous.items():
                spark.conf.set(key, old)
