"""Check contamination detection against brute-force edit distances between all benchmark items and documents."""

import random
import re

import pytest

from termlake.llm import queries
from termlake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from termlake.llm.edit_distance import distances_by_end
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import create_df, get_sample_lake_path

BENCHMARK_ITEMS = [
    (number, generate_text(500 + number, length))
    for number, length in enumerate([2, 4, 5, 9, 20, 45, 45, 120])
]


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", *items)


def normalize_text(text):
    return re.sub(rb"[^0-9a-z\x80-\xff]+", b" ", text.lower().encode()).lstrip()


def apply_random_edits(text, n_edits, rng):
    """Corrupt the text with random character substitutions, insertions and deletions."""
    chars = list(text)
    for pos in rng.sample(range(len(chars)), n_edits):
        chars[pos] = rng.choice(["", "x", chars[pos] + "y"])
    return "".join(chars)


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(25, 8),
        ContaminationRule(0),
        ContaminationRule(1),
        ContaminationRule(block_bytes=700),
    ],
)
def test_find_contamination_matches_brute_force(spark, rule):
    rng, texts = random.Random(7), []
    for _, item in BENCHMARK_ITEMS:
        max_edits = len(item) * rule.max_edit_percent // 100
        for n_edits in (
            0,
            max_edits // 2,
            max_edits,
            max_edits,
            max_edits + 1,
            max_edits + 3,
        ):
            variant = apply_random_edits(item, n_edits, rng)
            texts += [
                variant,
                f"{generate_text(len(texts), 12)}, {variant.upper().replace(' ', '!! ')}\n{generate_text(n_edits, 5)}",
            ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in BENCHMARK_ITEMS:
            pattern = normalize_text(item)
            n_edits = min(distances_by_end(pattern, normalize_text(text)))
            if len(
                pattern
            ) >= rule.min_item_bytes and 100 * n_edits <= rule.max_edit_percent * len(
                pattern
            ):
                expected.append((doc_id, item_id, n_edits))
    result_df = find_contamination(
        create_corpus_df(spark, enumerate(texts)),
        benchmark(spark, BENCHMARK_ITEMS),
        rule,
    )
    assert len(texts) / 4 < len(expected) < len(texts)
    assert_same_rows(result_df.selectExpr("doc_id", "inline(leaks)"), expected)


def test_drops_only_contaminated_rows_regardless_of_id(spark, either_join):
    item = BENCHMARK_ITEMS[5][1]
    clean_rows = edge_case_rows() + [
        (1, item[: len(item) // 2]),
        (2, item[len(item) // 2 :]),
    ]
    contaminated_rows = [
        (None, item),
        (1010, f"{item} {item}"),
        (3, generate_text(3, 40_000) + " " + item),
    ] * 2
    docs_df = create_corpus_df(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]),
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        create_corpus_df(spark, edge_case_rows()), benchmark(spark, [])
    )
    assert [row.leaks for row in result_df.collect()] == [[]] * len(edge_case_rows())


def test_report_finds_exact_benchmark_matches_in_sample_data(spark):
    items = [
        normalize_text(text).strip()
        for _, text in sample_rows("sf0.01", "benchmark", ("item_id", "text"))
    ]
    texts = {doc_id: normalize_text(text) for doc_id, text in sample_rows("sf0.01")}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_leaks(spark, get_sample_lake_path("sf0.01")).collect()
    assert (
        exact_match_ids
        and {row.doc_id for row in report if row.min_edits == 0} == exact_match_ids
    )
    assert sum(row.contaminated for row in report) <= 1.2 * len(exact_match_ids)
