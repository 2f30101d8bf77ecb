"""Join document blocks with shards of n-gram statistics using compressed messages.

A corpus has as many n-grams as words, so one row per n-gram would shuffle several times the size
of the text. Instead, a block sends each shard one row with the distinct keys that the shard owns,
sorted and compressed. Each key is shuffled at most once per block, regardless of its frequency. A
block depends only on its documents, so task retries produce the same messages.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm.arrays import run_offsets, run_sums

BLOCK_BYTES = 4 << 20
ROW_BYTES = 32


def estimate_block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Estimate how many blocks of ``block_bytes`` ``docs`` needs, with at least one per core."""
    size_expr = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    )
    total_bytes = docs.select(size_expr).first()[0] or 0
    return max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def with_block_id(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``block`` column. Hashing the id as well spreads duplicate texts across all blocks."""
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), num_blocks))


def shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the id and slice of each non-empty shard of sorted, uniformly distributed ``keys``."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
    for start, end in pairwise(run_offsets(shard_ids).tolist()):
        yield int(shard_ids[start]), slice(start, end)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``keys`` and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(keys, counts)`` pairs into sorted, distinct keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], run_sums(counts[order], offsets)


def compress_values(values: np.ndarray) -> bytes:
    """Compress a numeric array with Zstandard. Intended for arrays with many repeated values."""
    return zstandard.compress(values.tobytes(), 1)


def decompress_values(packed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decode an array compressed by :func:`compress_values`."""
    return np.frombuffer(zstandard.decompress(packed.as_py()), dtype)


def compress_keys(keys: np.ndarray) -> bytes:
    """Compress sorted 64-bit keys using delta encoding followed by a byte shuffle."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return compress_values(deltas.view(np.uint8).reshape(-1, 8).T)


def unpack_keys(packed: pa.Scalar) -> np.ndarray:
    """Decode keys compressed by :func:`compress_keys`."""
    return (
        decompress_values(packed, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.uint64)
        .cumsum()
    )


def messages(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows`` and a ``schema`` such as ``"shard long, keys binary"``."""
    arrow_types = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table(
        {
            name: pa.array(c, arrow_types[type_name])
            for (name, type_name), c in zip(fields, columns)
        }
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row of ``batches`` as a dict keyed by column name."""
    for batch in batches:
        yield from (
            dict(zip(batch.column_names, values)) for values in zip(*batch.columns)
        )
