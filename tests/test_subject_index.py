"""Tests that the subject-concept index scales with feed size."""

import pytest
from pyspark.sql import functions as F

from termlake.operators import spreading
from termlake.operators.concepts import subject_concepts
from tests.support import catalog, collect_sorted_rows


@pytest.mark.parametrize("subjects", [1000, 4000])
def test_groups_per_partition_stay_bounded_as_feed_grows(
    spark, either_join, monkeypatch, subjects
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 300)
    feed_df = spark.range(2 * subjects).selectExpr(
        "id DIV 2 AS subject",
        "if(id % 2 = 0, 'Liver', 'HEPAR') AS organ",
        "string(1 + id % 2) AS processing_dttm",
    )
    index_df = subject_concepts(
        {"samples": feed_df},
        catalog(spark, ("organ", "O", "liver", ["hepar"])),
        "subject",
    )
    assert collect_sorted_rows(index_df) == [
        (subject, "organ", 2, 1, "1", "2") for subject in range(subjects)
    ]
    assert (
        max(
            group_count
            for _, group_count in index_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 300
    )
