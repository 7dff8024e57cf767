"""Predefined reports for each operator over a directory with ``documents``, ``benchmark`` and ``labels`` tables.

Each query takes a Spark session and the data directory, runs one operator over all documents, and returns a compact
per-document summary. Long outputs are reported as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm import recipe
from termlake.llm.decontamination import find_contamination
from termlake.llm.jaccard import find_near_duplicate_groups
from termlake.llm.language import fit_language_model
from termlake.llm.license_templates import BASE_PHRASES
from termlake.llm.licenses import scan_licenses
from termlake.llm.mixing import sample_mixture, word_count
from termlake.llm.quality import evaluate_quality
from termlake.llm.secret_scan import REGEX_KINDS, scan_secrets
from termlake.llm.substring_dedup import remove_repeated_passages
from termlake.llm.toxicity import fit_severity_model
from termlake.sources.lake import ParquetFolder

FOLDS, HELD_OUT_FOLD = 4, 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with separate position columns for the four base phrases."""
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    docs = _load_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = fit_language_model(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and minimum edit distance."""
    leaks_df = find_contamination(
        _load_documents(spark, data_dir),
        ParquetFolder(spark, data_dir).table("benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _array_size(F.col("leaks")).alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("min_edits"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's expected severity: 0 clean, 1 toxic, 2 toxic and low quality."""
    docs = _load_documents(spark, data_dir)
    labels_df = ParquetFolder(spark, data_dir).table("labels")
    grades_df = labels_df.selectExpr(
        "doc_id", "toxic * if(quality <=> 0, 2, 1) AS grade"
    )
    predictions_df = fit_severity_model(docs, grades_df).predict(docs)
    return predictions_df.selectExpr(
        "doc_id", "grade > 0 AS toxic", "int(grade) AS grade", "expected_severity"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with per-kind counts and a hash of the regex-detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in REGEX_KINDS),
        F.sha2(format_spans(filter_by_kind(*REGEX_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base quality metrics and pass/fail flags, followed by its long-repeat metrics."""
    quality_df = evaluate_quality(_load_documents(spark, data_dir))
    repeat_cols = ("n_repeats", "n_covered_words", "longest_repeat")
    return quality_df.select(*quality_df.drop(*repeat_cols).columns, *repeat_cols)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, length and checksum."""
    return recipe.export_tokens(_load_documents(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate 200-byte passages, with a hash of the remaining text."""
    return remove_repeated_passages(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(_load_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture that upsamples underrepresented domains and languages."""
    samples_df = sample_mixture(
        _load_documents(spark, data_dir), recipe.UPSAMPLED_MIXTURE, word_count()
    )
    level_exprs = "path[0] AS domain", "path[1] AS lang", "path[2] AS source"
    return samples_df.selectExpr("document.doc_id", *level_exprs, "epoch", "n_tokens")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).table("documents")


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")
