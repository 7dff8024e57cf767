"""Mine synonym candidates: unmatched phrases that frequently co-occur in passages with a known class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.functions.text import coalesce_or_empty, words
from termlake.operators.concepts import phrase_classes
from termlake.operators.joins import BloomFilter, join_lookup
from termlake.operators.ranking import top_n_per_group
from termlake.operators.spans import (
    UNLIMITED_WORDS,
    MAX_WORDS,
    distinct_texts,
    ngrams_from_tokens,
    with_text_ids,
    extract_ngrams,
)
from termlake.operators.spreading import repartition_by_hash, estimate_num_partitions

PASSAGE_WORDS = 200

PASSAGE_KEY = ("text_id", "passage")
HEAD_WORD_SQL = "array_max(transform(split(phrase, ' '), word -> struct(length(word), word AS text))).text"
WORD_POSITIONS_SQL = "sequence(start_word, start_word + word_count - 1)"
BASELINE_PROBABILITY_SQL = "1 - pow(1 - share, classes_met / texts)"
LOG_LIKELIHOOD_RATIO_SQL = """shared_texts * ln(confidence / chance)
    + if(confidence < 1, (texts - shared_texts) * ln(try_divide(1 - confidence, 1 - chance)), 0)"""


def find_synonym_candidates(
    df: DataFrame,
    text_col: str,
    classes_df: DataFrame,
    min_certainty: float = 0.4,
    min_score: float = 10.0,
) -> DataFrame:
    """Return one row per ``candidate`` phrase of up to three words that matches no label, with its most likely class.

    Synonyms tend to co-occur within a passage. ``confidence`` is the fraction of the phrase's ``texts`` in which it
    shares a passage with the class. It is compared with a baseline probability derived from the class frequency and
    the number of classes those passages mention. ``score`` is the log-likelihood ratio of the two (Dunning, 1993).
    The certainty factor, ``(confidence - baseline) / (1 - baseline)``, must also exceed ``min_certainty``. All phrase
    occurrences, all classes and labels of any length are counted. The output is intended for review by a curator.
    """
    # Use the character count as a proxy for the n-gram count, which is about half as large in typical text.
    num_partitions = estimate_num_partitions(
        df.sparkSession, df.select(F.sum(F.length(text_col))).first()[0] or 0
    )
    texts_df = with_text_ids(
        repartition_by_hash(
            distinct_texts(df, text_col), text_col, tasks=num_partitions
        )
    )
    mentions_df = pin(
        _with_passage_index(
            _find_label_mentions(texts_df, text_col, classes_df, num_partitions)
        ).drop("phrase")
    )
    class_counts = mentions_df.groupBy("class_uri").agg(
        F.count_distinct("text_id").alias("class_texts")
    )
    class_counts = measure(
        class_counts.withColumn("class_no", F.monotonically_increasing_id()),
        total=F.sum("class_texts"),
    )

    passages_df = pin(
        _build_masked_passages(texts_df, text_col, mentions_df, num_partitions)
    )
    occurrences_df = join_lookup(
        _extract_unlabelled_ngrams(passages_df),
        _find_collocations(passages_df, num_partitions),
        ["phrase"],
        tasks=num_partitions,
    )
    contexts_df = pin(
        _build_phrase_contexts(
            occurrences_df,
            join_lookup(mentions_df, class_counts, ["class_uri"]),
            min_certainty,
            num_partitions,
        )
    )
    phrase_totals_df = contexts_df.groupBy("phrase").agg(
        F.sum("classes_met").alias("classes_met")
    )
    cooccurrences_df = (
        contexts_df.select("phrase", "texts", F.explode("contenders").alias("class_no"))
        .groupBy("phrase", "texts", "class_no")
        .agg(F.count("*").alias("shared_texts"))
        .withColumn("confidence", F.expr("shared_texts / texts"))
        .filter((F.col("shared_texts") > 1) & (F.col("confidence") >= min_certainty))
        .join(phrase_totals_df.hint("merge"), "phrase")
    )
    scored_df = (
        join_lookup(cooccurrences_df, class_counts, ["class_no"], costly=True)
        .withColumn("share", F.col("class_texts") / class_counts.figures["total"])
        .withColumn("chance", F.expr(BASELINE_PROBABILITY_SQL))
        .withColumn("score", F.round(F.expr(LOG_LIKELIHOOD_RATIO_SQL), 6))
        .filter(
            F.col("confidence") - F.col("chance")
            > min_certainty * (1 - F.col("chance"))
        )
        .filter(F.col("score") >= min_score)
    )
    return (
        _select_best_per_head_word(scored_df)
        .join(classes_df.select("class_uri", "pref_label"), "class_uri")
        .filter(
            F.size(
                F.array_except(words("phrase"), words(coalesce_or_empty("pref_label")))
            )
            > 0
        )
        .selectExpr(
            "phrase AS candidate",
            "class_uri",
            "pref_label",
            "texts",
            "confidence",
            "score",
        )
    )


def _find_label_mentions(
    texts_df: DataFrame, text_col: str, classes_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Find all label occurrences. An n-gram is extended beyond three words only if it is a prefix of a longer label.

    Labels whose longest word is in no text are pruned first, so a large catalog cannot saturate join Bloom filters.
    """
    ngrams_df = extract_ngrams(texts_df, text_col, ["text_id"]).drop("total_words")
    vocabulary_filter = BloomFilter(
        extract_ngrams(texts_df, text_col, [], max_words=1), "phrase"
    )
    labels = measure(
        vocabulary_filter.keep(
            phrase_classes(classes_df, UNLIMITED_WORDS), F.expr(HEAD_WORD_SQL)
        )
    )
    prefixes = labels.rows.select(
        F.substring_index("phrase", " ", MAX_WORDS).alias("phrase"),
        F.size(F.split("phrase", " ")).alias("word_count"),
    )
    prefixes = labels.narrowed(
        prefixes.filter(F.col("word_count") > MAX_WORDS).distinct()
    )
    max_length_ngrams_df = ngrams_df.filter(F.col("word_count") == MAX_WORDS).drop(
        "word_count"
    )
    spans_df = join_lookup(
        max_length_ngrams_df, prefixes, ["phrase"], costly=True, tasks=num_partitions
    )
    spans_df = spans_df.groupBy("text_id").agg(
        F.collect_list(F.struct("start_word", "word_count")).alias("at")
    )
    extended_ngrams_df = (
        texts_df.join(spans_df, "text_id")
        .select("text_id", "at", words(text_col).alias("words"))
        .select("text_id", "words", F.inline("at"))
        .withColumn(
            "phrase", F.array_join(F.slice("words", "start_word", "word_count"), " ")
        )
    )
    return join_lookup(
        ngrams_df.unionByName(extended_ngrams_df.drop("words")),
        labels,
        ["phrase"],
        costly=True,
        tasks=num_partitions,
    )


def _with_passage_index(ngrams_df: DataFrame) -> DataFrame:
    return ngrams_df.withColumn(
        "passage", F.floor((F.col("start_word") - 1) / PASSAGE_WORDS)
    )


def _build_masked_passages(
    texts_df: DataFrame, text_col: str, mentions_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each passage's ``words``, plus overlap for n-grams crossing its end, with label tokens masked as null."""
    slice_sql = (
        f"slice(words, passage * {PASSAGE_WORDS} + 1, {PASSAGE_WORDS + MAX_WORDS - 1})"
    )
    passages_sql = f"transform(sequence(0, int((size(words) - 1) DIV {PASSAGE_WORDS})), passage -> {slice_sql})"
    passages_df = (
        texts_df.select("text_id", words(text_col).alias("words"))
        .selectExpr("text_id", f"posexplode_outer({passages_sql}) AS (passage, piece)")
        .withColumn("passage", F.col("passage").cast("long"))
    )
    # A label that crosses a passage boundary also masks tokens in the next passage.
    masked_positions_df = (
        mentions_df.selectExpr(*PASSAGE_KEY, f"explode({WORD_POSITIONS_SQL}) AS place")
        .selectExpr(
            "text_id",
            "place",
            f"array_distinct(array(passage, (place - 1) DIV {PASSAGE_WORDS})) AS passages",
        )
        .selectExpr("text_id", "place", "explode(passages) AS passage")
        .groupBy(*PASSAGE_KEY)
        .agg(
            F.expr(f"collect_set(int(place - 1 - passage * {PASSAGE_WORDS})) AS taken")
        )
    )
    return (
        passages_df.repartition(num_partitions, *PASSAGE_KEY)
        .join(
            masked_positions_df.repartition(num_partitions, *PASSAGE_KEY).hint("merge"),
            list(PASSAGE_KEY),
            "left",
        )
        .selectExpr(
            *PASSAGE_KEY,
            "transform(piece, (word, at) -> if(array_contains(taken, at), NULL, word)) AS words",
        )
    )


def _extract_unlabelled_ngrams(passages_df: DataFrame) -> DataFrame:
    """Return every ``phrase`` occurrence that overlaps no label, keyed by the passage in which it starts."""
    ngrams_df = ngrams_from_tokens(passages_df, F.col("words"), PASSAGE_KEY)
    return ngrams_df.filter(F.col("start_word") <= PASSAGE_WORDS).select(
        *PASSAGE_KEY, "phrase"
    )


def _find_collocations(passages_df: DataFrame, num_partitions: int) -> DataFrame:
    """Find phrases that occur in multiple ``texts`` and in at least half of those containing their head (longest) word.

    This prunes most n-grams, such as chance pairs of common words and terms with an unrelated word attached.
    """
    text_phrases_df = (
        _extract_unlabelled_ngrams(passages_df.repartition(num_partitions, "text_id"))
        .drop("passage")
        .distinct()
    )
    recurring_df = pin(
        text_phrases_df.groupBy("phrase")
        .agg(F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    head_counts_df = recurring_df.filter("NOT contains(phrase, ' ')").selectExpr(
        "phrase AS head", "texts AS head_texts"
    )
    joined_df = join_lookup(
        recurring_df.withColumn("head", F.expr(HEAD_WORD_SQL)), head_counts_df, ["head"]
    )
    return joined_df.filter("2 * texts >= head_texts").select("phrase", "texts")


def _build_phrase_contexts(
    occurrences_df: DataFrame,
    mentions_df: DataFrame,
    min_confidence: float,
    num_partitions: int,
) -> DataFrame:
    """Per text and phrase, count co-occurring classes (``classes_met``) and collect candidates (``contenders``).

    A class's document frequency is an upper bound on its co-occurrence count. Candidates are the co-occurring classes
    frequent enough to reach ``min_confidence``, so common words have very few. Fixed-length passages bound the classes
    per occurrence regardless of text length, and phrases are paired with classes only after the passages are shuffled.
    """
    passage_phrases_df = occurrences_df.groupBy(*PASSAGE_KEY).agg(
        F.collect_set(F.struct("phrase", "texts")).alias("used")
    )
    passage_classes_df = mentions_df.groupBy(*PASSAGE_KEY).agg(
        F.collect_set(F.struct("class_no", "class_texts")).alias("nearby")
    )
    candidate_classes = F.filter(
        "nearby", lambda x: x["class_texts"] / F.col("texts") >= min_confidence
    )
    return (
        passage_phrases_df.join(passage_classes_df.hint("merge"), list(PASSAGE_KEY))
        .repartition(num_partitions, "text_id")
        .select("text_id", "nearby", F.inline("used"))
        .groupBy("text_id", "phrase", "texts")
        .agg(
            F.size(_collect_distinct_classes(F.col("nearby"))).alias("classes_met"),
            _collect_distinct_classes(candidate_classes).alias("contenders"),
        )
        .drop("text_id")
    )


def _collect_distinct_classes(classes: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(classes["class_no"])))


def _select_best_per_head_word(scored_df: DataFrame) -> DataFrame:
    """Keep phrases that rank first among all phrases containing their head word. This drops partial terms."""
    exploded_df = scored_df.withColumn("head", F.expr(HEAD_WORD_SQL)).withColumn(
        "word", F.explode(F.split("phrase", " "))
    )
    order_by = [F.desc("score"), F.length("phrase").desc(), "phrase", "class_uri"]
    return top_n_per_group(exploded_df, ["word"], order_by).filter("word = head")
