"""Find catalog labels within texts and rank ontologies by word coverage.

A *hit* is an occurrence of a label's words in sequence. Texts are split into n-grams of up to ``max_words``
words, which are joined to the labels; the full text is never shuffled with its n-grams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import pin
from termlake.functions.text import phrase, words
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import position
from termlake.operators.terms import LABEL_ORDER, best_labels, term_index
from termlake.session import shuffle_partitions

MAX_WORDS = 3
UNLIMITED_WORDS = 2**31 - 1


def build_phrase_index(
    classes: DataFrame, max_words: int = MAX_WORDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Index catalog labels of one to ``max_words`` words by ``phrase``, including the class columns in ``carry``."""
    return (
        term_index(classes, carry)
        .select(
            phrase("label").alias("phrase"),
            "ontology_uri",
            "class_uri",
            "match_type",
            "label",
            *carry,
        )
        .filter(f"phrase <> '' AND regexp_count(phrase, ' ') < {max_words:d}")
    )


def extract_ngrams(
    texts: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return one row per n-gram of one to ``max_words`` words, with ``keep_cols`` and the n-gram as ``phrase``.

    ``start_word`` is 1-based, ``word_count`` is the n-gram length and ``total_words`` is the text length. Each word
    is zipped with the words that follow it, so the cost is linear in the text length.
    """
    return ngrams_from_tokens(texts, words(text_col), keep_cols, max_words)


def ngrams_from_tokens(
    df: DataFrame, tokens: Column, keep_cols: Sequence[str], max_words: int = MAX_WORDS
) -> DataFrame:
    """Like :func:`extract_ngrams`, but for an array of tokens. N-grams never include or span a null token."""
    lengths = range(1, max_words + 1)
    slice_exprs = ", ".join(
        f"slice(_words, {start}, size(_words))" for start in lengths
    )
    phrase_exprs = (
        " || ' ' || ".join(f"_window.`{offset}`" for offset in range(length))
        for length in lengths
    )
    stack_args = ", ".join(
        f"{length}, {expr}" for length, expr in zip(lengths, phrase_exprs)
    )
    keep_cols = [*keep_cols, "total_words"]
    # With a plain posexplode, Spark infers a filter that re-tokenizes the text for each reference to its tokens.
    return (
        df.withColumn("_words", tokens)
        .withColumn("total_words", F.size("_words"))
        .selectExpr(*keep_cols, f"arrays_zip({slice_exprs}) AS _windows")
        .selectExpr(*keep_cols, "posexplode_outer(_windows) AS (_offset, _window)")
        .selectExpr(
            *keep_cols,
            "_offset + 1 AS start_word",
            f"stack({max_words}, {stack_args}) AS (word_count, phrase)",
        )
        .filter("phrase IS NOT NULL")
    )


def find_hits(ngrams: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per n-gram from :func:`extract_ngrams` and matching ontology, with that ontology's best label."""
    return join_lookup(
        ngrams, best_labels(labels, ["phrase", "ontology_uri"]), ["phrase"], costly=True
    ).drop("phrase")


def annotate_texts(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    classes: DataFrame,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return every hit in each row's text, along with the row's ``keep_cols``."""
    hits = find_hits(
        extract_ngrams(df, text_col, keep_cols, max_words),
        build_phrase_index(classes, max_words),
    )
    return hits.select(
        *keep_cols,
        "start_word",
        "word_count",
        "ontology_uri",
        "class_uri",
        "match_type",
        "label",
    )


def distinct_texts(df: DataFrame, text_col: str) -> DataFrame:
    """Return the distinct non-null texts, so that duplicates are searched only once."""
    return df.select(text_col).dropna().distinct()


def with_text_ids(df: DataFrame) -> DataFrame:
    """Add a surrogate key ``text_id`` to shuffle instead of the text. Materializing the result keeps the IDs stable."""
    return pin(df.withColumn("text_id", F.monotonically_increasing_id()))


def rank_ontologies(
    texts: DataFrame, text_col: str, classes: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Rank ontologies by coverage, with one row per ``text_id`` (see :func:`with_text_ids`) and matching ontology.

    ``covered_words`` counts the word positions covered by the ontology's hits and determines ``ontology_rank``
    (ties go to the smallest URI). ``class_uri``, ``match_type`` and ``label`` come from the ontology's
    longest hit (ties go to the earliest). The hits are shuffled once, by ``text_id``.
    """
    return _rank_by_coverage(
        find_hits(
            extract_ngrams(texts, text_col, ["text_id"], max_words),
            build_phrase_index(classes, max_words),
        )
    )


def rank_texts(
    df: DataFrame, text_col: str, classes: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Apply :func:`rank_ontologies` to the distinct values of ``text_col``, keying the result by the text itself."""
    texts = with_text_ids(distinct_texts(df, text_col))
    return texts.join(
        rank_ontologies(texts, text_col, classes, max_words), "text_id"
    ).drop("text_id")


def rank_field_names(
    fields: DataFrame,
    classes: DataFrame,
    max_words: int = MAX_WORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`rank_texts`, but for each distinct ``field_name`` and including the class columns in ``carry``.

    There are far fewer names than labels, so they are joined during the catalog scan and only hits are shuffled.
    """
    names = fields.selectExpr("field_name AS text_id").distinct()
    ngrams = extract_ngrams(names, "text_id", ["text_id"], max_words)
    hits = join_lookup(
        build_phrase_index(classes, max_words, carry), ngrams, ["phrase"]
    )
    return _rank_by_coverage(hits, carry).withColumnRenamed("text_id", "field_name")


def _rank_by_coverage(hits: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    sort_key = F.struct(-F.col("word_count"), "start_word", *LABEL_ORDER)
    end_word = F.expr("start_word + word_count - 1")
    hit_window = Window.partitionBy("text_id", "ontology_uri").orderBy(
        "start_word", "word_count"
    )
    prev_max_end = F.max(end_word).over(
        hit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.lit(0), F.least(F.col("word_count"), end_word - prev_max_end)
    )
    return (
        hits.repartition(shuffle_partitions(hits.sparkSession), "text_id")
        .withColumn("new_words", new_words)
        .groupBy("text_id", "ontology_uri")
        .agg(
            F.expr("int(sum(new_words)) AS covered_words"),
            F.expr("max(total_words) AS total_words"),
            F.min_by(
                F.struct("class_uri", "match_type", "label", *carry), sort_key
            ).alias("best"),
        )
        .withColumn(
            "ontology_rank",
            position(["text_id"], [F.desc("covered_words"), "ontology_uri"]),
        )
        .select(
            "text_id",
            "ontology_uri",
            "ontology_rank",
            "covered_words",
            "total_words",
            "best.*",
        )
    )
