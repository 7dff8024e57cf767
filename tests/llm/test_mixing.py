"""Check mixture sampling against a reference that allocates the budget iteratively and sorts each leaf."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from termlake.llm import queries
from termlake.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    sample_mixture,
    allocate_budget,
    word_count,
)
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    edge_case_rows,
    sample_rows,
)
from tests.support import create_df, get_query_plan, get_sample_lake_path

LEVELS = (
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)


def collect_budgets(spark, available_tokens, budget, max_epochs=1):
    leaves_df = create_df(
        spark, "path array<string>, supply long", *available_tokens.items()
    )
    allocations_df = allocate_budget(
        leaves_df, MixtureConfig(LEVELS, max_epochs=max_epochs), budget
    )
    return {tuple(path): tokens for path, tokens in allocations_df.collect()}


def reference_water_filling(capacities, budget, depth=0):
    """Recursively allocate the budget by weight, redistributing any excess over a child's capacity to its siblings."""
    if depth == len(LEVELS):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    weights = {name: LEVELS[depth].weights.get(name, 1) for name in children}
    allocated = dict.fromkeys(children, 0)
    for _ in children:
        unsaturated = [
            name for name in children if allocated[name] < sum(children[name].values())
        ]
        remaining = budget - sum(allocated.values())
        for name in unsaturated:
            share = (
                remaining * weights[name] / sum(weights[child] for child in unsaturated)
            )
            allocated[name] = min(allocated[name] + share, sum(children[name].values()))
    return {
        path: share
        for name in children
        for path, share in reference_water_filling(
            children[name], allocated[name], depth + 1
        ).items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    available_tokens = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 1000,
        ("web", "de", "a"): 1000,
        ("books", "en", "c"): 1000,
    }
    assert [
        collect_budgets(spark, available_tokens, 400)[path] for path in available_tokens
    ] == [10, 190, 100, 100]
    available_tokens["web", "en", "b"] = 40
    assert [
        collect_budgets(spark, available_tokens, 400)[path] for path in available_tokens
    ] == [10, 40, 250, 100]
    available_tokens["web", "de", "a"] = 50
    assert [
        collect_budgets(spark, available_tokens, 400)[path] for path in available_tokens
    ] == [10, 40, 50, 300]


@pytest.mark.parametrize("share", [0.0, 0.02, 0.7, 1.9, 5.0])
def test_budgets_match_reference_water_filling(spark, share):
    rng = random.Random(1)
    paths = product(("web", "books", None), ("en", "de", None), "abcd")
    available_tokens = {path: rng.choice([0, 3, 50, 900, 20_000]) for path in paths}
    budget = int(share * sum(available_tokens.values()))
    actual = collect_budgets(
        spark, {**available_tokens, ("spam", "en", "a"): 999}, budget, max_epochs=2
    )
    assert actual == pytest.approx(
        reference_water_filling(
            {path: 2 * tokens for path, tokens in available_tokens.items()}, budget
        ),
        abs=3,
    )
    assert sum(actual.values()) == min(budget, 2 * sum(available_tokens.values()))


def test_each_leaf_samples_shortest_prefix_of_epochs_meeting_its_budget(
    spark, either_join
):
    rng = random.Random(2)
    rows_by_leaf = defaultdict(list)
    rows = [
        (
            doc_id,
            *rng.choices(["web", "books"], [20, 1]),
            rng.choice(["en", None]),
            *rng.choices("ab", [5, 1]),
        )
        for doc_id in range(1500)
    ]
    docs_df = create_df(
        spark, "doc_id long, domain string, lang string, source string", *rows
    )
    sort_keys = F.array(
        *(
            F.xxhash64(F.lit(9), F.lit(epoch).cast("long"), "doc_id")
            for epoch in range(3)
        )
    )
    for row in docs_df.withColumn("places", sort_keys).collect():
        rows_by_leaf[row.domain, row.lang, row.source].append(row)

    expected = []
    available_tokens = {
        path: sum(1 + row.doc_id % 90 for row in leaf_rows)
        for path, leaf_rows in rows_by_leaf.items()
    }
    for path, remaining_budget in collect_budgets(
        spark, available_tokens, 30_000, max_epochs=3
    ).items():
        for epoch in range(3):
            for row in sorted(rows_by_leaf[path], key=lambda row: row.places[epoch]):
                expected += [(row.doc_id, epoch)] * (remaining_budget > 0)
                remaining_budget -= 1 + row.doc_id % 90
    sampled_df = sample_mixture(
        docs_df.repartition(5),
        MixtureConfig(LEVELS, 30_000, max_epochs=3, seed=9),
        F.expr("1 + doc_id % 90"),
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_same_rows(sampled_df.select("document.doc_id", "epoch"), expected)


def test_full_epochs_include_all_edge_case_rows(spark):
    docs_df = create_corpus_df(spark, edge_case_rows())
    two_epoch_config = MixtureConfig(
        [MixtureLevel("path")], corpus_share=2, max_epochs=2
    )
    sampled_df = sample_mixture(docs_df, two_epoch_config, word_count()).select(
        "document.*"
    )
    assert sampled_df.columns == docs_df.columns
    assert_same_rows(sampled_df.select("doc_id", "text"), edge_case_rows() * 2)


def test_report_matches_domain_weights_without_python_udfs(spark):
    report_df = queries.source_mixture(spark, get_sample_lake_path("sf0.1"))
    tokens_by_domain = Counter()
    for row in report_df.collect():
        tokens_by_domain[row.domain] += row.n_tokens
    corpus_tokens = sum(len(text.split()) for _, text in sample_rows("sf0.1"))
    shares = {
        domain: count / corpus_tokens for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "news": 0.3, "books": 0.2}, abs=0.01)
    assert not re.search("Python|Arrow", get_query_plan(report_df))
