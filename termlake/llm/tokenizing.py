"""Batch text encoding with the ``tokenizers`` library, where the cost scales with the number of distinct words."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from termlake.llm.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    chunk_slices,
)
from termlake.llm.texts import TextArray, byte_class

# UTF-8 lead bytes of characters that are guaranteed not to be whitespace.
VISIBLE_LEAD_BYTE_MASK = byte_class(rb"[!-~\xC3-\xE0\xE4-\xF4]")
VISIBLE_ASCII, ASCII_LETTER, SENTENCE_MARK = map(
    byte_class, (rb"[!-~]", rb"[A-Za-z]", rb"[.,;:!?]")
)

BYTES_PER_CALL = 2048
# Frequent segments appear early, so the cache never evicts entries.
MAX_CACHE_BYTES = 16 << 20
# Python's overhead per cache entry, which far exceeds the size of the segment and its token IDs.
CACHE_ENTRY_BYTES = 128


class Encoder:
    """Produces the IDs of ``Tokenizer.encode`` without special tokens. Any in the input are treated as plain text.

    A plain byte-level tokenizer starts a new token at a space before a word, and at a newline or punctuation mark
    after one. Texts are split at these boundaries and each segment's token IDs are cached. Other tokenizers receive
    the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._can_cut = self._is_plain_byte_level()
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    @property
    def id_count(self) -> int:
        return len(self._token_bytes)

    def encode(self, texts: TextArray) -> pa.ListArray:
        if not self._can_cut:
            encodings = self._tokenizer.encode_batch_fast(
                _to_string_list(texts.arrow()), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
        split_points = _find_safe_split_points(texts)
        segments = TextArray(texts.data, split_points).arrow().dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(split_points, texts.offsets)],
        )

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct segments, calling the tokenizer only for cache misses."""
        cache_keys = segments.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._remembered.get, cache_keys)), pa.large_binary()
        )
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        misses = TextArray.of(segments.filter(is_miss))
        encoded = self._encode_pieces(misses).arrow()
        required_bytes = (
            len(misses.data) + encoded.nbytes + CACHE_ENTRY_BYTES * len(misses)
        )
        if self._remembered_bytes + required_bytes <= MAX_CACHE_BYTES:
            self._remembered.update(
                zip(cache_keys[is_miss], encoded.to_numpy(zero_copy_only=False))
            )
            self._remembered_bytes += required_bytes
        packed = TextArray.of(pc.replace_with_mask(cached_ids, is_miss, encoded))
        return to_list_array(packed.data.view(np.uint32), packed.offsets // 4)

    def _encode_pieces(self, segments: TextArray) -> TextArray:
        """Encode segments, concatenating those that meet at a safe split point to reduce per-call overhead."""
        starts = segments.offsets[:-1]
        is_word_start = (segments.data[starts] == ord(" ")) & VISIBLE_LEAD_BYTE_MASK[
            segments.data.take(starts + 1, mode="clip")
        ]
        is_group_start = (
            ~is_word_start
            | (segments.sizes < 2)
            | run_start_mask(starts // BYTES_PER_CALL)
        )
        joined = TextArray(
            segments.data, np.append(starts[is_group_start], len(segments.data))
        )
        id_chunks = [np.empty(0, np.uint32)]
        for chunk in chunk_slices(joined.sizes, 16 * BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                _to_string_list(joined.arrow()[chunk]), add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        ids = np.concatenate(id_chunks)
        return TextArray(
            ids.view(np.uint8),
            4
            * np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), segments.offsets
            ),
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(symbol) is not None
                for symbol in pre_tokenizer.alphabet()
            )
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )


def _find_safe_split_points(texts: TextArray) -> np.ndarray:
    def match_byte_class(class_mask: np.ndarray) -> np.ndarray:
        return np.frombuffer(texts.data.tobytes().translate(class_mask.tobytes()), bool)

    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[:-2] = (texts.data[:-1] == ord(" ")) & match_byte_class(
        VISIBLE_LEAD_BYTE_MASK
    )[1:]
    is_split[1:-1] |= match_byte_class(VISIBLE_ASCII)[:-1] & (
        texts.data[1:] == ord("\n")
    )
    is_split[1:-1] |= (
        match_byte_class(ASCII_LETTER)[:-1] & match_byte_class(SENTENCE_MARK)[1:]
    )
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _to_string_list(array: pa.Array) -> list[str]:
    return array.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
