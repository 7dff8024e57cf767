"""Test the pipeline stages end to end, and every report on empty tables."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
from termlake.checkpoints import get_checkpoint_dir
from termlake.llm import queries
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from tests.support import create_df

LEAKED_TEXT = generate_text(900, 30)
REPORTS = (
    queries.license_scan,
    queries.language_id,
    queries.benchmark_leaks,
    queries.toxicity_grades,
    queries.secret_scan,
    queries.quality_rules,
    queries.token_files,
    queries.passage_dedup,
    queries.jaccard_groups,
    queries.source_mixture,
    corpus_pipeline.run,
)


def write_lake(spark, folder, rows, benchmark_items):
    mixture_columns = (
        "if(doc_id % 5 = 0, NULL, 'en') AS lang",
        "if(doc_id % 10 = 1, 'src1', NULL) AS source",
    )
    create_corpus_df(spark, rows).selectExpr("*", *mixture_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", *benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    create_df(spark, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(100)]
    bad_texts = [
        generate_text(1, 20) * 9,
        clean_rows[7][1],
        clean_rows[8][1] + " more",
        f"{generate_text(203, 90)} {LEAKED_TEXT}",
    ]
    bad_rows = list(enumerate(bad_texts, 200))
    folder = write_lake(
        spark, tmp_path, clean_rows + bad_rows + edge_case_rows(), [(1, LEAKED_TEXT)]
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    valid_ids = {*range(100), 1006, 1009, 1010, -5, 2**62}
    assert ids_by_stage[:3] == [
        valid_ids | {None, 201, 202, 203},
        valid_ids | {203},
        valid_ids,
    ]
    assert set(range(1, 100, 10)) < ids_by_stage[3] < valid_ids

    output_rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in output_rows] == sorted(ids_by_stage[3])
    assert [row.start + row.n_tokens for row in output_rows[:-1]] == [
        row.start for row in output_rows[1:]
    ]
    assert not list(
        Path(re.sub("^file:", "", get_checkpoint_dir(spark))).glob("scratch-*")
    )


@pytest.fixture(scope="module")
def empty_lake(spark, tmp_path_factory):
    return write_lake(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_returns_no_rows_for_empty_tables(spark, empty_lake, report):
    assert report(spark, empty_lake).collect() == []
