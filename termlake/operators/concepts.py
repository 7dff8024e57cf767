"""Concept indexes: concepts per subject, and concept co-occurrence in texts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.functions.aggregates import bitmap_count_distinct
from termlake.operators.fields import text_fields
from termlake.operators.frequencies import union_across_feeds, cells
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import position
from termlake.operators.spans import (
    MAX_WORDS,
    distinct_texts,
    build_phrase_index,
    with_text_ids,
    extract_ngrams,
)
from termlake.operators.spreading import repartition_by_hash, estimate_num_partitions
from termlake.operators.terms import best_labels, term_index, with_match_key
from termlake.sources.tables import BATCH

BLOCK_CONCEPTS = 256


def subject_concepts(
    feeds: Mapping[str, DataFrame], classes: DataFrame, subject_col: str
) -> DataFrame:
    """Return one row per subject and class matched by any of its string cells, across all feeds and spellings.

    Batches and feeds are encoded as integers, because Spark falls back to sort-based aggregation for non-numeric
    values. There are nearly as many groups as cells, so map-side aggregation would fill task memory for little gain.
    The cells are repartitioned first instead, with a partition count that scales with the size of the feeds.
    """
    feeds = {
        name: feed.withColumn(BATCH, F.col(BATCH).cast("string"))
        for name, feed in feeds.items()
    }
    batches = (
        union_across_feeds(feeds, lambda feed: feed.select(BATCH))
        .select(BATCH)
        .distinct()
        .orderBy(BATCH)
    )
    batches = measure(batches.withColumn("batch_no", F.monotonically_increasing_id()))
    num_partitions = estimate_num_partitions(
        classes.sparkSession,
        sum(feed.count() * len(text_fields(feed)) for feed in feeds.values()),
    )

    def extract_subject_cells(feed: DataFrame) -> DataFrame:
        return cells(
            feed.dropna(subset=[subject_col]), text_fields(feed), [subject_col, BATCH]
        )

    feed_no = F.array_position(F.lit(list(feeds)), F.col("feed_name")) - 1
    values = with_match_key(
        union_across_feeds(feeds, extract_subject_cells)
    ).withColumn("feed_no", feed_no)
    class_lookup = best_labels(term_index(classes)).select("match_key", "class_uri")
    matched = join_lookup(
        values.select(subject_col, "feed_no", BATCH, "match_key"),
        class_lookup,
        ["match_key"],
        tasks=num_partitions,
    )
    index = (
        join_lookup(
            matched, batches, [BATCH], "left", costly=True, tasks=num_partitions
        )
        .repartition(num_partitions, subject_col, "class_uri")
        .groupBy(subject_col, "class_uri")
        .agg(
            F.count("*").alias("cells"),
            bitmap_count_distinct("feed_no", len(feeds)).alias("feed_count"),
            F.min("batch_no").alias("first"),
            F.max("batch_no").alias("last"),
        )
    )
    for bound in ("first", "last"):
        batch_lookup = batches.narrowed(batches.rows.toDF(f"{bound}_dttm", bound))
        index = join_lookup(
            index, batch_lookup, [bound], "left", costly=True, tasks=num_partitions
        )
    return index.select(
        subject_col, "class_uri", "cells", "feed_count", "first_dttm", "last_dttm"
    )


def phrase_classes(classes: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Map each catalog phrase to its single best-matching class."""
    return best_labels(build_phrase_index(classes, max_words), ["phrase"]).select(
        "phrase", "class_uri"
    )


def cooccurring_concepts(
    rows: DataFrame, text: str, classes: DataFrame, min_support: int = 5
) -> DataFrame:
    """Return pairs of classes that co-occur in at least ``min_support`` distinct texts, with their lift.

    A class that appears in fewer than ``min_support`` texts cannot be part of such a pair, so it is pruned
    before pairs are counted.
    """
    texts = with_text_ids(distinct_texts(rows, text))
    ngrams = extract_ngrams(texts, text, ["text_id"]).select("text_id", "phrase")
    mentions = pin(
        join_lookup(ngrams, phrase_classes(classes), ["phrase"], costly=True)
        .drop("phrase")
        .distinct()
    )
    frequent_classes = measure(
        mentions.groupBy("class_uri")
        .agg(F.count("*").alias("texts"))
        .filter(F.col("texts") >= min_support)
        .withColumn("concept", F.monotonically_increasing_id())
    )
    pairs = _count_concept_pairs(
        join_lookup(mentions, frequent_classes, ["class_uri"])
    ).filter(F.col("both_texts") >= min_support)
    for side in "xy":
        class_lookup = frequent_classes.renamed(
            concept=side, class_uri=f"{side}_uri", texts=f"{side}_texts"
        )
        pairs = join_lookup(pairs, class_lookup, [side], costly=True)
    return pairs.selectExpr(
        "least(x_uri, y_uri) AS class_a",
        "greatest(x_uri, y_uri) AS class_b",
        "both_texts",
        "if(x_uri < y_uri, x_texts, y_texts) AS a_texts",
        "if(x_uri < y_uri, y_texts, x_texts) AS b_texts",
        f"double(both_texts) * {texts.count()} / (double(x_texts) * y_texts) AS lift",
    )


def _count_concept_pairs(mentions: DataFrame) -> DataFrame:
    """Count co-occurrences (``both_texts``) for concepts ``x`` < ``y``: the Gram matrix of the text-by-concept matrix.

    Each text's concepts are split into blocks, and the block pairs are hash-partitioned across all tasks.
    A block pair yields at most ``BLOCK_CONCEPTS`` squared rows, so one very long text cannot cause a straggler.
    Counts are partially aggregated within each task before the shuffle.
    """
    blocks = (
        mentions.withColumn(
            "block", F.floor((position(["text_id"], ["concept"]) - 1) / BLOCK_CONCEPTS)
        )
        .groupBy("text_id", "block")
        .agg(F.collect_list("concept").alias("concepts"))
    )
    block_pairs = blocks.toDF("text_id", "x_block", "xs").join(
        blocks.toDF("text_id", "y_block", "ys"), "text_id"
    )
    return (
        repartition_by_hash(
            block_pairs.filter("x_block <= y_block"), "text_id", "x_block", "y_block"
        )
        .selectExpr("explode(xs) AS x", "ys")
        .selectExpr("x", "explode(ys) AS y")
        .filter("x < y")
        .groupBy("x", "y")
        .agg(F.count("*").alias("both_texts"))
    )
