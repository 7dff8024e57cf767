"""Check the quality rules against brute-force n-gram counting."""

import re
from collections import Counter

from termlake.llm import queries
from termlake.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    write_documents_table,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import get_query_plan

COMPARED_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_covered_words base_failed kept".split()


def words_in_repeated_windows(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return len(
        {
            start + shift
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for shift in range(n)
        }
    )


def expected_quality_result(doc_id, text, rules=QualityRules()):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_repeat_words, n_covered_words = (
        words_in_repeated_windows(words, n) for n in (3, rules.min_repeat_words)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    repeat_too_long = n_covered_words and words_in_repeated_windows(
        words, rules.max_repeat_words + 1
    )
    passed = (
        not base_failed
        and 100 * n_covered_words <= rules.max_covered_percent * len(words)
        and not repeat_too_long
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    metrics = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        n_covered_words,
    )
    return doc_id, *metrics, base_failed, passed


def test_report_matches_brute_force(spark, tmp_path):
    rows = (
        sample_rows() + edge_case_rows() + [(2000, "a b\n\na b\n \n \na b\r\na b #<$>")]
    )
    report_df = queries.quality_rules(
        spark, write_documents_table(spark, tmp_path, rows)
    )
    assert_same_rows(
        report_df.select(COMPARED_COLUMNS),
        (expected_quality_result(*row) for row in rows),
    )
    assert report_df.columns[:8] == [
        name for name in COMPARED_COLUMNS if name != "n_covered_words"
    ]
    assert "Exchange" not in get_query_plan(report_df)


def test_quality_thresholds_are_inclusive(spark):
    def make_text_with_repeat(repeat_length, n_words):
        return f"{generate_text(1, repeat_length)} once {generate_text(2, n_words - 2 * repeat_length - 2)} again {generate_text(1, repeat_length)}"

    texts = [
        make_text_with_repeat(35, 200),
        make_text_with_repeat(36, 200),
        make_text_with_repeat(200, 2000),
        make_text_with_repeat(201, 2000),
    ]
    texts += [generate_text(3, 50), generate_text(3, 49)]
    report = (
        evaluate_quality(create_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in report] == [True, False] * 3
    assert [row.base_failed for row in report] == [False] * 5 + [True]
    assert [(row.n_repeats, row.longest_repeat) for row in report[:4]] == [
        (2, 35),
        (2, 36),
        (2, 200),
        (2, 201),
    ]


def test_filter_keeps_short_text_with_identical_header_and_footer(spark):
    text = "\n".join([generate_text(1, 13), generate_text(2, 35), generate_text(1, 13)])
    assert filter_by_quality(create_corpus_df(spark, [(1, text)])).count() == 1


def test_filter_preserves_schema_and_passing_rows(spark):
    docs_df = create_corpus_df(spark, edge_case_rows())
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        (row for row in edge_case_rows() if expected_quality_result(*row)[-1]),
    )
