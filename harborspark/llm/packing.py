"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

A sequence has limits on token count, document count and attention cost (the sum of its squared
document lengths). Packing is best-fit decreasing: chunks are placed longest first, each in the
sequence that satisfies all three limits and leaves the smallest weighted residual norm (Panigrahy
et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm.arrays import (
    split_balanced_batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from harborspark.llm.steps import keep, with_row_number_by_hash
from harborspark.llm.tokenization import Vocabulary, vocabulary_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
ID_BYTES = 4
MAX_GROUP_CHUNKS = 4096


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` defaults to the cost of one full-length document.

    ``weights`` scale the unused fraction of each of the three limits when a chunk is placed.
    Unused tokens become padding, so they have the highest weight.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum token count, document count and attention cost of a sequence."""
        return self.tokens, self.documents, self.attention or self.tokens**2

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    tokenizer: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents too long for one sequence.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32). Every chunk of a document except the first has the maximum
    length. A null or empty text yields one single-token chunk. Duplicate rows yield duplicate
    chunks.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer or vocabulary_path())
    max_length = capacity.longest_piece

    @F.arrow_udf("array<struct<start: long, ids: binary>>")
    def chunk_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for texts in (
            sub_batch
            for batch in batches
            for sub_batch in split_balanced_batches(batch)
        ):
            encoded = encoder.ids(texts)
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            doc_lengths = encoded.lengths + 1
            chunk_counts = -(-doc_lengths // max_length)
            ends = doc_lengths.repeat(chunk_counts) + max_length * concat_ranges(
                1 - chunk_counts, chunk_counts
            )
            starts = np.maximum(ends - max_length, 0)
            fields = [
                pa.array(starts),
                to_binary_array(ids, lengths_to_offsets(ends - starts)).cast(
                    pa.binary()
                ),
            ]
            chunks = pa.StructArray.from_arrays(fields, ["start", "ids"])
            yield pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(chunk_counts), pa.int32()), chunks
            )

    chunks = F.posexplode_outer(chunk_texts(F.make_valid_utf8("text"))).alias(
        "piece", "cut"
    )
    length = (F.length("cut.ids") / ID_BYTES).cast("long").alias("length")
    return docs.select("doc_id", chunks).select(
        "doc_id", "piece", "cut.start", length, "cut.ids"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = MAX_GROUP_CHUNKS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``doc_id``, ``piece`` and ``length``.

    Chunks are assigned round-robin, in hash order, to equal groups of at most ``group_pieces``.
    Each group is packed independently, which costs about one partially filled sequence per group.
    Offsets start at 0 and are contiguous. Ties go to the sequence opened first, and the result does
    not depend on input partitioning. Duplicate chunks are packed separately.
    """
    chunks = keep(chunks.drop("sequence_id", "offset"))
    group_count = max(math.ceil(chunks.count() / group_pieces), 1)
    order_cols = ["doc_id", "piece", "length"]
    wrapped = chunks.select(*order_cols, F.struct("*").alias("whole"))
    numbered = with_row_number_by_hash(
        wrapped, "turn", F.lit(0), F.xxhash64(*order_cols), order_cols
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("turn", "ascending")])
        sequences, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        sequence_ids = sequences * group_count + group["turn"][0].as_py() % group_count
        return pa.table(
            {"whole": group["whole"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = wrapped.selectExpr("whole", "0L AS sequence_id", "0L AS offset").schema
    grouped = numbered.select("length", "turn", "whole").groupBy(
        F.col("turn") % group_count
    )
    return grouped.applyInArrow(pack_group, schema).select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks best-fit in the given order and return each one's sequence index and offset."""
    if not np.all((lengths > 0) & (lengths <= capacity.longest_piece)):
        raise ValueError(f"a piece must have 1 to {capacity.longest_piece} tokens")
    limits = np.array(capacity.limits, float)
    scales = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_count = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]], float)
        candidates = np.flatnonzero(
            (remaining[:, :sequence_count] >= demand).all(axis=0)
        )
        if len(candidates):
            best = candidates[
                np.argmin(scales @ (remaining[:, candidates] - demand) ** 2)
            ]
        else:
            best = sequence_count
            sequence_count = sequence_count + 1
        sequences[i], offsets[i] = best, capacity.tokens - remaining[0, best]
        remaining[:, best] -= demand[:, 0]
    return sequences, offsets
