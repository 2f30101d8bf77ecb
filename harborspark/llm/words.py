"""Vectorized 64-bit hashing of words and word n-grams, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from harborspark.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_utf8_buffer,
)

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()
# 2^64 divided by the golden ratio: an odd multiplier that makes hashes position-dependent.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, one per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)


class Words:
    """The words of each text, split on ASCII ``separators`` with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        data, text_offsets = to_utf8_buffer(texts)
        lowercased = data.tobytes().lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(lowercased.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self._offsets = np.searchsorted(self._starts, text_offsets)
        self._eight_bytes = np.ndarray(
            len(lowercased) + 1, "<u8", lowercased + bytes(8), strides=(1,)
        )

    def hashes(self, stem_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or only its first ``stem_bytes`` bytes, in 8-byte blocks."""
        lengths = (
            self._lengths
            if stem_bytes is None
            else np.minimum(self._lengths, stem_bytes)
        )
        starts = self._starts
        ends = self._starts + lengths
        hashes = mix64(
            self._load(starts, ends) + lengths.astype(np.uint64) * HASH_MULTIPLIER
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        block_indices = concat_ranges(np.ones(len(long_words), np.int64), tail_counts)
        tail_blocks = self._load(
            starts[long_words].repeat(tail_counts) + 8 * block_indices,
            ends[long_words].repeat(tail_counts),
        )
        hashes[long_words] += run_sums(
            mix64(tail_blocks + mix64(block_indices.astype(np.uint64))),
            lengths_to_offsets(tail_counts),
        )
        return RaggedArray(hashes, self._offsets)

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(starts + 8 - ends, 0)
        return self._eight_bytes[starts] << excess_bits.astype(np.uint64)


def build_shingle_sets(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    counts = np.where(
        word_hashes.lengths > 0,
        np.maximum(word_hashes.lengths - shingle_size + 1, 1),
        0,
    )
    padded_offsets = lengths_to_offsets(np.maximum(word_hashes.lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_hashes.lengths)] = word_hashes.values
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(shingle_size):
        hashes *= HASH_MULTIPLIER
        hashes += padded[position : position + len(hashes)]
    shingles = RaggedArray(
        mix64(hashes[concat_ranges(padded_offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )

    for text_index in range(len(shingles)):
        shingles[text_index].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return RaggedArray(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.offsets),
    )
