"""Batch-encode texts with a public tokenizer, producing the same token IDs as its own library.

A *safe boundary* is a position where a text can be split without changing its tokens. Splitting
there keeps batches balanced by byte size regardless of text length. For byte-level BPE, it also
lets a task encode each distinct word once and cache the result, which is several times faster than
encoding every occurrence.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from harborspark.llm.arrays import (
    BATCH_BYTES,
    split_balanced_ranges,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_utf8_buffer,
)
from harborspark.llm.words import RaggedArray

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20
PART_BYTES = 32 << 10
WORDS_PER_CALL = 64
REMEMBERED_WORDS = 600_000
MAX_CACHED_TOKENS = 8_000_000
# A single space between visible ASCII characters is a safe boundary for both splittable encoders.
SINGLE_SPACE_PATTERN = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A ``tokenizers`` (.json) or SentencePiece (.model) file, broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model tokenizer, not {file.name}")
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file.name} has more than {MAX_VOCABULARY_BYTES} bytes")
        self._suffix = file.suffix
        content = file.read_bytes()
        self._splits_into_words = file.suffix == ".json" and _is_plain_byte_level(
            content
        )
        self._content = spark.sparkContext.broadcast(content)

    def encoder(self) -> "Encoder":
        """Create an encoder for use by a single task."""
        if self._suffix == ".model":
            return _SentencePieceEncoder(self._content.value)
        encoder_cls = (
            _ByteLevelEncoder if self._splits_into_words else _TokenizersEncoder
        )
        return encoder_cls(self._content.value)


class Encoder:
    """Encodes valid UTF-8 as token IDs, without BOS, EOS or padding. Null text has no tokens."""

    can_cut = False

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count, holding only one batch of IDs in memory at a time."""
        batches, first_chunk_indices = self._batches(texts)
        counts = [
            self._count(chunks, is_continuation) for chunks, is_continuation in batches
        ]
        return run_sums(
            np.concatenate([np.zeros(0, np.int64), *counts]), first_chunk_indices
        )

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text."""
        batches, first_chunk_indices = self._batches(texts)
        encoded = [
            _to_ragged_array([]),
            *(
                self._encode(chunks, is_continuation)
                for chunks, is_continuation in batches
            ),
        ]
        chunk_offsets = lengths_to_offsets(
            np.concatenate([batch.lengths for batch in encoded])
        )
        return RaggedArray(
            np.concatenate([batch.values for batch in encoded]),
            chunk_offsets[first_chunk_indices],
        )

    def _batches(
        self, texts: pa.Array
    ) -> tuple[Iterator[tuple[pa.Array, np.ndarray]], np.ndarray]:
        """Return batches of chunks with continuation flags, and each text's first chunk index."""
        data, offsets = to_utf8_buffer(texts)
        split_points = np.fromiter(
            _cuts(data, offsets) if self.can_cut else (), np.int64
        )
        insert_indices = np.searchsorted(offsets, split_points)
        chunk_offsets = np.insert(offsets, insert_indices, split_points)
        is_continuation = np.insert(np.zeros(len(offsets), bool), insert_indices, True)
        chunks = to_binary_array(data, chunk_offsets)
        batch_ranges = split_balanced_ranges(chunk_offsets, BATCH_BYTES)
        return (
            (chunks[a:b], is_continuation[a:b]) for a, b in batch_ranges
        ), np.flatnonzero(~is_continuation)

    def _count(self, chunks: pa.Array, is_continuation: np.ndarray) -> np.ndarray:
        return self._encode(chunks, is_continuation).lengths

    def _encode(self, chunks: pa.Array, is_continuation: np.ndarray) -> RaggedArray:
        raise NotImplementedError


class _TokenizersEncoder(Encoder):
    """Generic ``tokenizers`` encoder. No boundary is known to be safe, so texts are not split."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode(self, chunks: pa.Array, is_continuation: np.ndarray) -> RaggedArray:
        return self._encode_each(chunks)

    def _encode_each(self, chunks: pa.Array) -> RaggedArray:
        texts = chunks.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _to_ragged_array([encoding.ids for encoding in encodings])


class _ByteLevelEncoder(_TokenizersEncoder):
    """Byte-level BPE encoder with a per-word cache.

    Relies on no token spanning a word and the whitespace, period or comma that follows it.
    """

    can_cut = True

    def __init__(self, content: bytes):
        super().__init__(content)
        # Byte-level tokens use one character per byte, while added tokens are stored verbatim.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int64)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._known = _to_ragged_array([])

    def _count(self, chunks: pa.Array, is_continuation: np.ndarray) -> np.ndarray:
        words = self._words(chunks)
        return run_sums(self._known.lengths[words.values], words.offsets)

    def _encode(self, chunks: pa.Array, is_continuation: np.ndarray) -> RaggedArray:
        words = self._words(chunks)
        lengths = self._known.lengths[words.values]
        ids = self._known.values[
            concat_ranges(self._known.offsets[words.values], lengths)
        ]
        return RaggedArray(ids, lengths_to_offsets(lengths)[words.offsets])

    def _words(self, chunks: pa.Array) -> RaggedArray:
        """Return the cache indices of each chunk's words, encoding and caching any new words."""
        if (
            len(self._entries) > REMEMBERED_WORDS
            or len(self._known.values) > MAX_CACHED_TOKENS
        ):
            self._forget()
        data, chunk_offsets = to_utf8_buffer(chunks)
        is_start = np.append(_mark_word_starts(data), True)
        is_start[chunk_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entries.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._entries.update(
            zip(distinct_words[cache_misses], cache_indices[cache_misses].tolist())
        )
        encoded = self._encode_words(words.dictionary.take(cache_misses))
        self._known = RaggedArray(
            np.concatenate((self._known.values, encoded.values)),
            np.concatenate(
                (self._known.offsets, self._known.offsets[-1] + encoded.offsets[1:])
            ),
        )
        return RaggedArray(
            cache_indices[words.indices.to_numpy()],
            np.searchsorted(word_offsets, chunk_offsets),
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Concatenate words where safe, encode them, and split the IDs per word by byte length."""
        data, offsets = to_utf8_buffer(words)
        is_split_point = np.append(~_mark_word_starts(data), True)[offsets]
        is_split_point[::WORDS_PER_CALL] = True
        ids = self._encode_each(to_binary_array(data, offsets[is_split_point])).values
        return RaggedArray(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class _SentencePieceEncoder(Encoder):
    """SentencePiece encoder.

    Texts are split only if no piece spans multiple words and the model adds a dummy whitespace
    prefix, so that the first word of a text is encoded like any other.
    """

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.can_cut = not has_multiword_pieces and self._model.normalize("a") == "▁a"

    def _encode(self, chunks: pa.Array, is_continuation: np.ndarray) -> RaggedArray:
        texts = [
            chunk[skip:].decode()
            for chunk, skip in zip(chunks.to_pylist(), is_continuation.tolist())
        ]
        return _to_ragged_array(self._model.encode(texts, num_threads=1))


def _is_plain_byte_level(content: bytes) -> bool:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", ())
        )
    )


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[int]:
    """Yield safe boundaries about ``PART_BYTES`` apart. A span without any is not split."""
    for text_index in np.flatnonzero(np.diff(offsets) > PART_BYTES):
        position, end = offsets[text_index : text_index + 2].tolist()
        while match := SINGLE_SPACE_PATTERN.search(
            data.data, position + PART_BYTES, end
        ):
            yield (position := match.start())


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines after non-whitespace, and periods and commas after a-z."""
    starts = (data == ord(" ")) | (data == ord("\n"))
    starts[1:] &= data[:-1] > ord(" ")
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    starts[2:] &= data[:-2] != 0xC2
    starts[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    starts[1:] |= (
        is_period_or_comma[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    return starts


def _to_ragged_array(id_lists: list[list[int]]) -> RaggedArray:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return RaggedArray(
        np.fromiter(chain.from_iterable(id_lists), "<u4", offsets[-1]), offsets
    )
