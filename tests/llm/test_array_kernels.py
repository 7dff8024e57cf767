"""The array code inside the tasks agrees with plain Python on arbitrary input."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termlake.llm.arrays import chunk_slices, merge_spans
from termlake.llm.edit_distance import distances_by_end, find_occurrences
from termlake.llm.partenum import PartEnum
from termlake.llm.quality import repeat_lengths
from termlake.llm.segments import Segmenter
from termlake.llm.shingles import ShingleSets
from termlake.llm.suffix_groups import build_suffix_arrays
from termlake.llm.texts import NON_WHITESPACE_MASK, TextArray
from tests.llm.corpora import edit_distances

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def texts_strategy(alphabet: str, max_size: int = 40) -> st.SearchStrategy:
    return st.lists(
        st.text(alphabet, max_size=max_size).map(str.encode), min_size=1, max_size=5
    )


def make_sliced_texts(texts: list[bytes]) -> TextArray:
    return TextArray.of(pa.array([b"sliced off", *texts], pa.binary())[1:])


@property_test_settings
@given(texts_strategy("aé \n"))
def test_words_never_run_from_one_text_into_the_next(texts):
    words = make_sliced_texts(texts).words(NON_WHITESPACE_MASK)
    spellings = words.spellings.arrow().to_pylist()
    assert [spellings[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == [
        text.split() for text in texts
    ]


@property_test_settings
@given(st.one_of(texts_strategy("ab"), texts_strategy("\x00abcé", 120)))
def test_grouping_sorts_the_suffixes_of_each_text(texts):
    laid_out = make_sliced_texts(texts)
    expected = [
        offset + start
        for text, offset in zip(texts, laid_out.offsets)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(laid_out).tolist() == expected


@property_test_settings
@given(texts_strategy("ab  ", 60))
def test_repeat_lengths_are_the_longest_that_occur_twice(texts):
    def longest(words, start):
        others = [words[other:] for other in range(len(words)) if other != start]
        lengths = range(len(words) - start + 1)
        return max(
            (
                n
                for n in lengths
                for other in others
                if other[:n] == words[start : start + n]
            ),
            default=0,
        )

    expected = [
        longest(text.split(), start)
        for text in texts
        for start in range(len(text.split()))
    ]
    assert (
        repeat_lengths(make_sliced_texts(texts).words(NON_WHITESPACE_MASK)).tolist()
        == expected
    )


@property_test_settings
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distances_equal_the_full_table(pattern, text):
    assert list(distances_by_end(pattern, text)) == edit_distances(pattern, text)


def test_occurrences_are_located_at_both_ends():
    assert list(find_occurrences("kitten", "a kitten, a mitten, a kiten", 1)) == [
        (2, 8, 0),
        (13, 18, 1),
        (22, 27, 1),
    ]


@property_test_settings
@given(texts_strategy("ab", 150), st.sampled_from([1, 2, 7, 12, 50]))
def test_segments_hold_each_window_once_and_equal_windows_alike(texts, window):
    laid_out = make_sliced_texts(texts)
    anchored = {}
    seen = []
    for row, start, length, anchor, key in zip(*Segmenter(window).cut(laid_out)):
        for shift in range(length - window + 1):
            content = laid_out.data[start + shift :][:window].tobytes()
            assert anchored.setdefault(content, (key, anchor - shift)) == (
                key,
                anchor - shift,
            )
            seen.append((row, start + shift - laid_out.offsets[row]))
    assert seen == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@property_test_settings
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 2**32),
)
def test_sets_right_at_the_threshold_share_a_signature(union, balance, percent, seed):
    elements = np.random.default_rng(seed).integers(0, 2**64, union, np.uint64)
    apart = union * (100 - percent) // 100
    only_first = int(apart * balance)
    first = elements[: union - (apart - only_first)]
    second = elements[only_first:]
    sets = ShingleSets(
        np.append(first, second), np.array([0, len(first), len(first) + len(second)])
    )
    keys, rows, _, _ = PartEnum(percent).signatures(sets)
    assert np.intersect1d(keys[rows == 0], keys[rows == 1]).size
    assert (
        np.bincount(rows).tolist()
        == PartEnum(percent).signature_counts(sets.sizes).tolist()
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_the_union_of_spans_is_their_maximal_runs(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    picture = "".join(
        "x" if ((starts <= at) & (at < starts + lengths)).any() else " "
        for at in range(50)
    )
    assert list(zip(*merge_spans(starts, starts + lengths))) == [
        run.span() for run in re.finditer("x+", picture)
    ]


def test_portions_keep_lists_whole_and_within_the_limit():
    assert list(chunk_slices(np.array([3, 0, 2, 9, 1, 0]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
