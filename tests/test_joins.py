"""Tests for size-checked broadcast joins, salting, Bloom filters, and storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from termlake.checkpoints import CHECKPOINT_SETTING, measure, pin, get_checkpoint_dir
from termlake.operators.joins import (
    BROADCAST_SETTING,
    BloomFilter,
    fits_broadcast,
    join_lookup,
    salted_join,
)
from termlake.operators.spreading import repartition_by_salted_range
from termlake.scratch import STEP_SETTINGS, ScratchDirectory
from termlake.sources import files
from tests.support import create_df, get_query_plan, collect_sorted_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(6000).selectExpr("id", "if(id < 4000, 0, id) AS key")


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    keys = ["hot"] * 60 + [None] * 30 + ["a", "b"]
    df = create_df(
        spark, "key string, n int", *((key, n % 20) for n, key in enumerate(keys))
    )
    lookup_df = create_df(
        spark,
        "key string, found int",
        ("hot", 1),
        ("hot", 2),
        ("a", 3),
        ("z", 4),
        (None, 5),
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_handles_empty_input_on_either_side(spark, either_join):
    non_empty_df = create_df(spark, "key string", ("a",))
    empty_df = create_df(spark, "key string")
    assert collect_sorted_rows(
        join_lookup(non_empty_df, empty_df, ["key"], "left_anti")
    ) == [("a",)]
    assert collect_sorted_rows(join_lookup(non_empty_df, empty_df, ["key"])) == []
    assert collect_sorted_rows(join_lookup(empty_df, non_empty_df, ["key"])) == []


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    lookup = measure(
        create_df(spark, "text string, texts array<string>", ("x" * 600, ["y" * 600]))
    )
    assert fits_broadcast(lookup)
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        assert not fits_broadcast(lookup)


def test_large_lookup_is_not_broadcast_when_spark_underestimates_its_size(
    spark, skewed
):
    lookup_df = spark.range(1).selectExpr("explode(sequence(id, 5000)) AS key")
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        assert "SortMergeJoin" in get_query_plan(
            join_lookup(skewed, lookup_df, ["key"])
        )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, without_broadcasts
):
    lookup_df = spark.range(6000).toDF("key")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key")) > 0.66
        assert get_max_partition_fraction(salted_join(skewed, lookup_df, ["key"])) < 0.2


@pytest.mark.parametrize("key", ["key", "id"], ids=["a hot key", "even keys"])
def test_large_join_is_distributed_across_requested_tasks(
    spark, skewed, without_broadcasts, key
):
    joined_df = join_lookup(skewed, spark.range(6000).toDF(key), [key], tasks=32)
    assert collect_sorted_rows(joined_df, "id", "key") == collect_sorted_rows(skewed)
    assert get_max_partition_fraction(joined_df) < 0.15


def test_salted_range_partitioning_splits_hot_key(skewed):
    assert get_max_partition_fraction(repartition_by_salted_range(skewed, "key")) < 0.35


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = BloomFilter(spark.range(20_000), "id").keep(
        spark.range(200_000), "id"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 100


def test_checkpoint_is_stored_in_shared_dir_and_unaffected_by_source_changes(
    spark, tmp_path
):
    source_path = tmp_path / "words.txt"
    source_path.write_text("before")
    checkpointed_df = pin(spark.read.text(str(source_path)))
    source_path.write_text("after")
    assert collect_sorted_rows(checkpointed_df) == [("before",)]
    assert any(Path(urlsplit(get_checkpoint_dir(spark)).path).glob("rdd-*"))


def make_mock_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_mock_cluster_session({}))


def test_scratch_exit_deletes_tables_and_preserves_results_and_settings(spark):
    original_settings = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    with ScratchDirectory(spark) as scratch:
        intermediate_df = scratch.table(spark.range(3))
        result_df = scratch.result(intermediate_df.selectExpr("sum(id) AS total"))
    assert collect_sorted_rows(result_df) == [(3,)]
    assert not any(files.exists(spark, path) for path in intermediate_df.inputFiles())
    assert {name: spark.conf.get(name) for name in STEP_SETTINGS} == original_settings
