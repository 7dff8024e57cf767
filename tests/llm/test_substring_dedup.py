"""Check substring deduplication against a brute-force count of every byte window in the corpus."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from termlake.llm import queries, substring_dedup
from termlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    write_documents_table,
    edge_case_rows,
    generate_text,
    sample_rows,
)


def expected_dedup_result(rows, window):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), list(map(tuple, spans.tolist())), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def test_report_matches_brute_force(spark, tmp_path):
    passage = generate_text(1, 200).replace("é", "e")
    boundary_cases = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        passage[300:500],
    ]
    boundary_cases.append(passage[600:720] * 3)
    shared_passage_texts = [
        f"{generate_text(seed, 25)}{passage[800:1100]}{generate_text(-seed, 25)}"
        for seed in range(2, 150)
    ]
    rows = (
        sample_rows()
        + edge_case_rows()
        + list(enumerate(boundary_cases + shared_passage_texts, 2000))
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in expected_dedup_result(rows, 200)
    ]
    assert_same_rows(
        queries.passage_dedup(spark, write_documents_table(spark, tmp_path, rows)),
        expected,
    )


@pytest.mark.parametrize("window", [1, 13, 27])
def test_dedup_is_exact_with_hot_keys_at_every_level(spark, window, without_broadcasts):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("aé", [6, 1], k=rng.randint(0, 90))))
        for doc_id in range(250)
    ]
    actual = (
        remove_repeated_passages(create_corpus_df(spark, rows), window)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.n_bytes, row.removed, row.kept) for row in actual] == list(
        expected_dedup_result(rows, window)
    )


def test_span_count_stays_bounded_for_duplicate_rows(spark, monkeypatch):
    rows = [(None, generate_text(1, 100))] * 1000 + [(1, generate_text(2, 100))]
    original_remove_spans = substring_dedup._without_spans

    def check_and_remove_spans(batches):
        for batch in batches:
            assert max(batch["spans"].value_lengths().fill_null(0).to_pylist()) < 50
            yield from original_remove_spans([batch])

    monkeypatch.setattr(substring_dedup, "_without_spans", check_and_remove_spans)
    actual = (
        remove_repeated_passages(create_corpus_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.n_bytes, row.removed, row.kept) for row in actual] == list(
        expected_dedup_result(rows, 200)
    )
