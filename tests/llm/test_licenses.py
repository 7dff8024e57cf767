"""Check license scanning against a brute-force word-level search of each text."""

import re

import pytest

from termlake.llm import queries
from termlake.llm.license_templates import (
    BASE_PHRASES,
    NOTICE_TEXTS,
    TEMPLATES,
    LicenseTemplate,
)
from termlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    edit_distances,
    write_documents_table,
    edge_case_rows,
    generate_text,
    sample_rows,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_scan_result(doc_id, text):
    words = tokenize(text)
    phrases = [
        (tokenize(template.wording), template.label) for template in BASE_PHRASES
    ]
    exact_matches = [
        (pos, label)
        for phrase, label in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    similarities = {}
    for label, template_text, tolerance in TEMPLATES:
        pattern = tokenize(template_text)
        if len(set(pattern) - set(words)) <= tolerance * len(pattern):
            n_edits = min(edit_distances(pattern, words))
            if n_edits <= tolerance * len(pattern):
                similarities[label] = max(
                    similarities.get(label, 0), 1 - n_edits / len(pattern)
                )
    starts = [pos for pos, _ in exact_matches]
    base_labels = ",".join(sorted({label for _, label in exact_matches}))
    match_summary = (
        base_labels,
        ",".join(sorted(similarities)),
        max(similarities.values(), default=0.0),
    )
    return (
        doc_id,
        len(words),
        len(exact_matches),
        min(starts, default=None),
        max(starts, default=None),
        *match_summary,
    )


def apply_word_edits(text, interval):
    """Apply an edit every `interval` words, cycling through substitution, deletion and insertion."""
    words = tokenize(text)
    for i, pos in enumerate(range(2, len(words), interval)):
        words[pos] = ("other", "", words[pos] + " more")[i % 3]
    return " ".join(words)


def test_report_matches_brute_force(spark, tmp_path, either_join):
    texts = [
        "CC BY cc-by_CC.BY",
        "MIT\nLicense é mit licensed, émit license, GNU general PUBLIC license",
    ]
    texts += ["apache", "license"]
    texts += [
        f"{generate_text(1, 30)} {apply_word_edits(notice_text, interval)} {generate_text(2, 9)}"
        for notice_text in NOTICE_TEXTS.values()
        for interval in (3, 5, 6, 11)
    ]
    rows = (
        sample_rows()
        + edge_case_rows()
        + list(enumerate(texts, 2000))
        + [(None, "mit license"), (1010, "cc by sa")] * 2
    )
    assert_same_rows(
        queries.license_scan(spark, write_documents_table(spark, tmp_path, rows)),
        (expected_scan_result(*row) for row in rows),
    )


def test_votes_on_adjacent_diagonals_merge_into_one_match(spark):
    template = LicenseTemplate(
        "own", "a b c d e f g h i j k l m n o p q r s t", tolerance=0.1
    )
    text = "x x a b c d e f NEW g h i j k l m NEW n o p q r s t x " + template.wording
    (row,) = scan_licenses(create_corpus_df(spark, [(1, text)]), [template]).collect()
    assert [tuple(match) for match in row.matches] == [
        (2, 24, 0, "own", 0.9),
        (25, 45, 0, "own", 1.0),
    ]


@pytest.mark.parametrize(
    "templates",
    [[], [LicenseTemplate("blank", " - ")], [LicenseTemplate("anything", "a b", 1.0)]],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(create_corpus_df(spark, []), templates)
