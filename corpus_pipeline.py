"""Pipeline that converts raw documents into training-ready token shards.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves the input schema. See the operator each stage calls for how it handles nulls, duplicate rows and
empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from termlake.llm import recipe
from termlake.llm.decontamination import drop_contaminated
from termlake.llm.jaccard import drop_near_duplicates
from termlake.llm.mixing import sample_mixture, word_count
from termlake.llm.quality import filter_by_quality
from termlake.scratch import ScratchDirectory
from termlake.session import build_session
from termlake.sources.lake import ParquetFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains, languages and sources that exceed their target weights. Null is treated as its own group."""
    return sample_mixture(docs, recipe.SINGLE_EPOCH_MIXTURE, word_count()).select(
        "document.*"
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write token shards and return each document's location, length and checksum as read back from them."""
    return recipe.export_tokens(docs, token_folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    Shards are written to ``token_folder``, which defaults to a new directory on the cluster's shared storage.
    """
    *filter_stages, export_stage = (stage for _, stage in STAGES)
    docs = ParquetFolder(spark, sf_dir).table("documents")
    with ScratchDirectory(spark) as scratch:
        for stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(export_stage(spark, docs, sf_dir, token_folder))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    run(build_session(), args.data, args.output).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
