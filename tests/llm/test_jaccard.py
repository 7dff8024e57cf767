"""Check the Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from termlake.llm import jaccard, jaccard_candidates, queries, repeated_keys
from termlake.llm.documents import with_row_key
from termlake.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from termlake.llm.repeated_keys import records_with_repeated_key
from termlake.llm.shingles import JaccardSimilarity
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    write_documents_table,
    edge_case_rows,
    generate_text,
    sample_rows,
    words,
)
from tests.support import get_query_plan


def shingle_sets(rows, shingle_size=5):
    shingles_by_id = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles = {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(1, len(tokens) - shingle_size + 1))
        } - {()}
        if doc_id is not None:
            shingles_by_id[doc_id] = max(
                shingles_by_id.get(doc_id, set()), shingles, key=len
            )
    return shingles_by_id


def links(shingles_by_id, threshold_percent=80):
    for (a, first), (b, second) in combinations(sorted(shingles_by_id.items()), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= threshold_percent * (
            len(first) + len(second) - overlap
        ):
            yield a, b, overlap / (len(first) + len(second) - overlap)


def expected_groups(rows):
    shingles_by_id = shingle_sets(rows)
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b, _ in links(shingles_by_id):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(components[doc_id]))
        for doc_id in shingles_by_id
    ]


def generate_near_duplicates(seed, count, length, max_edits):
    """Yield randomly edited copies of one text. Edits use a small vocabulary so that copies can share the same edits."""
    rng = random.Random(seed)
    for _ in range(count):
        tokens = words(seed, length)
        for pos in rng.sample(range(length), rng.randint(1, max_edits)):
            tokens[pos] = rng.choice(["", "the", "of", f"{tokens[pos]} and"])
        yield " ".join(tokens)


def test_report_matches_brute_force(spark, tmp_path):
    chain = [
        " ".join(words(1, 400)[start : start + 100]) for start in range(0, 300, 10)
    ]
    at_threshold = [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
    ]
    short_texts = [
        "Two Words",
        "two\twords",
        "two words more",
        "TWO WORDS É",
        "two words é",
        None,
        "",
    ]
    texts = (
        chain
        + at_threshold
        + short_texts
        + [
            *generate_near_duplicates(4, 8, 60, 2),
            *generate_near_duplicates(5, 15, 300, 9),
        ]
    )
    random.Random(0).shuffle(texts)
    rows = (
        sample_rows()
        + edge_case_rows()
        + list(enumerate(texts, 2000))
        + list(enumerate(texts[:20], 2000))
    )
    assert_same_rows(
        queries.jaccard_groups(spark, write_documents_table(spark, tmp_path, rows)),
        expected_groups(rows),
    )


def test_large_cluster_and_boilerplate_need_few_pair_comparisons(
    spark, monkeypatch, without_broadcasts
):
    boilerplate = [
        f"{generate_text(7, 40)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 300)
    ]
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(6, 500, 120, 7),
                *boilerplate,
                *[generate_text(8, 30)] * 300,
            ]
        )
    )
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert_same_rows(
        find_near_duplicate_groups(create_corpus_df(spark, rows)), expected_groups(rows)
    )
    assert sum(pair_counts) < 15 * len(rows)


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(), JaccardSimilarity(words=2, percent=55)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(9, 70, 50, 6),
                *generate_near_duplicates(10, 10, 20, 5),
                "a b",
                "A B",
                None,
            ]
        )
    )
    shingles_by_id = shingle_sets(rows, similarity.words)
    canonical_ids = {
        a: (
            min(b for b in shingles_by_id if shingles_by_id[b] == shingles)
            if shingles
            else a
        )
        for a, shingles in shingles_by_id.items()
    }
    pairs_df, members_df = find_similar_pairs(create_corpus_df(spark, rows), similarity)
    assert_same_rows(
        pairs_df,
        links(
            {doc_id: shingles_by_id[doc_id] for doc_id in canonical_ids.values()},
            similarity.percent,
        ),
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(shingles_by_id[doc_id]), canonical_ids[doc_id])
            for doc_id in shingles_by_id
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_join):
    rows = [
        (3, generate_text(1, 100)),
        (2, generate_text(1, 99)),
        (2, generate_text(1, 99)),
        (None, generate_text(2, 9)),
        (4, None),
        (5, None),
    ]
    rows += [(2, "a shorter text under the same id")] * 3
    docs_df = create_corpus_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, generate_text(1, 99)), (4, None), (5, None)],
    )


def test_drop_near_duplicates_does_not_shuffle_retained_documents(spark, tmp_path):
    rows = [
        (4, generate_text(1, 100)),
        (3, generate_text(1, 100)),
        (2, generate_text(1, 99)),
        (1, generate_text(2, 100)),
    ]
    deduped_df = drop_near_duplicates(
        spark.read.parquet(
            f"{write_documents_table(spark, tmp_path, rows)}/documents.parquet"
        )
    )
    assert ") Exchange" not in get_query_plan(deduped_df)
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[2:])


def test_signatures_are_computed_once_for_heavily_duplicated_row(spark, monkeypatch):
    rows = [(2, generate_text(1, 100))] * 2000 + [
        (1, generate_text(1, 99)),
        (3, generate_text(2, 100)),
    ]
    input_counts = []

    def repeated_key_spy(texts_df, *args):
        input_counts.append(texts_df.count())
        return records_with_repeated_key(texts_df, *args)

    monkeypatch.setattr(
        jaccard_candidates, "records_with_repeated_key", repeated_key_spy
    )
    assert_same_rows(
        find_near_duplicate_groups(create_corpus_df(spark, rows)), expected_groups(rows)
    )
    assert input_counts == [3]


@pytest.mark.parametrize("max_routes", [1000, 3], ids=["one hop", "three hops"])
def test_repeated_keys_are_found_within_and_across_tasks(
    spark, monkeypatch, max_routes
):
    monkeypatch.setattr(repeated_keys, "MAX_ROUTES", max_routes)

    def emit_keys(batch):
        doc_ids = batch["row_id"].to_numpy()
        return {
            "key": np.append(doc_ids // 2 * (doc_ids < 10), -1 - doc_ids),
            "doc_id": np.tile(doc_ids, 2),
        }

    keyed_df = with_row_key(
        create_corpus_df(spark, [(doc_id, "text") for doc_id in range(3, 200)]), "text"
    )
    result_df = records_with_repeated_key(
        keyed_df, emit_keys, {"key": np.int64, "doc_id": np.int32}, expected=400
    )
    assert_same_rows(
        result_df, [(doc_id // 2 * (doc_id < 10), doc_id) for doc_id in range(4, 200)]
    )
