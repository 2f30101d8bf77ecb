"""Encode word trigrams as 64-bit keys that sort and shard by one of their word pairs.

Words are hashed into 2^21 buckets, which avoids a vocabulary and bounds the size of per-word tables.
"""

import numpy as np
import pyarrow as pa

from harborspark.llm.arrays import lengths_to_offsets, run_offsets
from harborspark.llm.words import HASH_MULTIPLIER, RaggedArray, Words

WORD_BITS = 21
WORD_CLASSES = 1 << WORD_BITS
# Word ID reserved for padding: twice before each text and once after it.
BOUNDARY = 0
PAIR_SHIFT = 64 - 2 * WORD_BITS
INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def extract_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the three word IDs of every trigram, including padding, and the per-text offsets."""
    word_hashes = Words(texts).hashes()
    has_words = word_hashes.lengths > 0
    word_ids = np.maximum(word_hashes.values >> (64 - WORD_BITS), BOUNDARY + 1)
    third = np.insert(word_ids, word_hashes.offsets[1:][has_words], BOUNDARY)
    second = np.roll(third, 1)
    first = np.where(second == BOUNDARY, second, np.roll(third, 2))
    return first, second, third, lengths_to_offsets(word_hashes.lengths + has_words)


def encode_trigram_key(
    left: np.ndarray, right: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Pack a word pair into the high bits of a key and the remaining word into the low bits.

    The pair is hashed reversibly to distribute keys evenly across shards.
    """
    return ((left << WORD_BITS | right) * HASH_MULTIPLIER) << PAIR_SHIFT | other


def decode_trigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack keys into the three word IDs passed to :func:`encode_trigram_key`."""
    pairs = (keys >> PAIR_SHIFT) * INVERSE_HASH_MULTIPLIER
    mask = WORD_CLASSES - 1
    return (pairs >> WORD_BITS) & mask, pairs & mask, keys & mask


def keys_by_last_pair(texts: pa.Array) -> RaggedArray:
    """Return each text's trigrams, keyed by their last two words."""
    first, second, third, offsets = extract_trigrams(texts)
    return RaggedArray(encode_trigram_key(second, third, first), offsets)


def count_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word pairs in the sorted, distinct ``keys`` and the number of trigrams per pair."""
    offsets = run_offsets(keys >> PAIR_SHIFT)
    return keys[offsets[:-1]] >> PAIR_SHIFT, np.diff(offsets)
