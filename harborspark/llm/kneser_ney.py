"""A sharded, interpolated, modified Kneser-Ney trigram model (Chen and Goodman, 1998).

With count-dependent discounts D and the backoff weight g (the discounted mass of a context),

    P(w | u v) = (c(u v w) - D) / c(u v *) + g(u v) P(w | v) = g(u v) (boost(u v w) + P(w | v)).

The lower orders are built the same way from continuation counts (the number of distinct words that
precede an n-gram) and back off to the uniform distribution. When scoring a text, a word's factor
g(u v) can be attributed to the previous word. The terms each word then needs, boost(u v w),
P(w | v) and g(v w), are all keyed by the bigram (v, w), so the model is sharded by that bigram and
scoring takes one shard lookup per distinct trigram. No n-grams are pruned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm import blocks
from harborspark.llm.arrays import split_balanced_batches, lengths_to_offsets, run_sums
from harborspark.llm.blocks import (
    messages,
    compress_values,
    compress_keys,
    iter_rows,
    shard_slices,
    decompress_values,
    unpack_keys,
)
from harborspark.llm.steps import keep
from harborspark.llm.trigrams import (
    BOUNDARY,
    PAIR_SHIFT,
    WORD_CLASSES,
    count_pairs,
    encode_trigram_key,
    extract_trigrams,
    decode_trigram_keys,
)
from harborspark.sources.scratch import ScratchSpace

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

COUNTS_SCHEMA = "shard long, keys binary, values binary"
# n1 to n4 are the counts of counts: how many n-grams have a count of 1 to 4.
TALLIED_COUNTS_SCHEMA = f"{COUNTS_SCHEMA}, n1 long, n2 long, n3 long, n4 long"
SHARDS_SCHEMA = (
    f"{COUNTS_SCHEMA}, contexts binary, backoffs binary, start_backoff double"
)
WORD_COUNT_COLUMNS = ("precedents", "total", "kinds", "n1", "n2", "n3", "n4")


@dataclass(frozen=True)
class WordTable:
    """Unigram probability, context total and backoff weight per word class (24 MB in total)."""

    probabilities: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    bigram_discounts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trigram boosts and log backoffs as ``shards`` in shared storage, plus small local tables."""

    shards: DataFrame
    shard_count: int
    words: WordTable
    start_backoff: float


def train_language_model(
    trusted_docs: DataFrame,
    model_scratch: ScratchSpace | None = None,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> LanguageModel:
    """Train a model on all trigrams in ``trusted_docs``. The shard count scales with input size.

    Texts are split on whitespace, A-Z is lowercased, and each text is treated as one sentence.
    Texts without words are ignored, duplicates are counted each time, and empty input yields the
    uniform model. The shards share the lifetime of ``model_scratch``; if it is omitted, they remain
    in shared storage.
    """
    shard_count = blocks.estimate_block_count(trusted_docs, block_bytes)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk
            for b in batches
            for chunk in split_balanced_batches(b["text"], block_bytes)
        ):
            first, second, third, _ = extract_trigrams(texts)
            keys, counts = blocks.count_keys(encode_trigram_key(first, second, third))
            slices = shard_slices(keys, shard_count)
            rows = [
                (shard, compress_keys(keys[span]), compress_values(counts[span]))
                for shard, span in slices
            ]
            yield from messages(rows, COUNTS_SCHEMA).to_batches()

    with ScratchSpace(trusted_docs.sparkSession) as scratch:
        partial_counts = trusted_docs.select("text").mapInArrow(
            count_trigrams, COUNTS_SCHEMA
        )
        shard_counts = keep(
            partial_counts.groupBy("shard").applyInArrow(
                _merge_partial_counts, TALLIED_COUNTS_SCHEMA
            ),
            scratch,
        )
        discounts = estimate_discounts(
            shard_counts.groupBy().sum("n1", "n2", "n3", "n4").first()
        )

        def estimate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield from _estimate_shard(row, discounts, shard_count).to_batches()

        shard_parts = shard_counts.mapInArrow(estimate_shards, SHARDS_SCHEMA)
        shards = keep(
            shard_parts.groupBy("shard").applyInArrow(_assemble_shard, SHARDS_SCHEMA),
            model_scratch,
        )
    start_backoff = shards.select(F.sum("start_backoff")).first()[0] or 0.0
    return LanguageModel(shards, shard_count, _build_word_table(shards), start_backoff)


def estimate_discounts(count_of_counts: Sequence[int | None]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts n1 to n4."""
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts incrementally, so frequent trigrams use no extra memory."""
    merged = []
    for batch in batches:
        shard = batch["shard"][0].as_py()
        counts = (
            decompress_values(compressed, np.int64) for compressed in batch["values"]
        )
        merged = [
            blocks.merge_counts(
                [*merged, *zip(map(unpack_keys, batch["keys"]), counts)]
            )
        ]
    keys, counts = merged[0]
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()
    row = shard, compress_keys(keys), compress_values(counts), *count_of_counts
    yield from messages([row], TALLIED_COUNTS_SCHEMA).to_batches()


def _estimate_shard(
    row: dict[str, pa.Scalar], discounts: np.ndarray, shard_count: int
) -> pa.Table:
    """Compute a shard's log backoffs and boosts, resharding the boosts by trailing bigram."""
    keys = unpack_keys(row["keys"])
    counts = decompress_values(row["values"], np.int64)
    contexts, successor_counts = count_pairs(keys)
    trigram_discounts = discounts[np.minimum(counts, 3)]
    offsets = lengths_to_offsets(successor_counts)
    discounted_mass = run_sums(trigram_discounts, offsets)
    backoffs = np.log(discounted_mass / run_sums(counts, offsets)).astype(np.float32)
    boosts = (
        (counts - trigram_discounts) / discounted_mass.repeat(successor_counts)
    ).astype(np.float32)

    first, second, third = decode_trigram_keys(keys)
    keys = encode_trigram_key(second, third, first)
    order = np.argsort(keys)
    keys, boosts = keys[order], boosts[order]
    start_backoff = float(backoffs[contexts == BOUNDARY].sum())
    rows = [
        (
            row["shard"].as_py(),
            None,
            None,
            compress_keys(contexts),
            compress_values(backoffs),
            start_backoff,
        )
    ]
    for shard, span in shard_slices(keys, shard_count):
        rows.append(
            (
                shard,
                compress_keys(keys[span]),
                compress_values(boosts[span]),
                None,
                None,
                0.0,
            )
        )
    return messages(rows, SHARDS_SCHEMA)


def _assemble_shard(parts: pa.Table) -> pa.Table:
    """Merge a shard's own contexts and the boosts received from all shards into a single row."""

    def merge_and_sort(keys_col: str, values_col: str) -> tuple[bytes, bytes]:
        keys = [np.zeros(0, np.uint64), *map(unpack_keys, parts[keys_col].drop_null())]
        values = [
            decompress_values(compressed, np.float32)
            for compressed in parts[values_col].drop_null()
        ]
        keys = np.concatenate(keys)
        values = np.concatenate([np.zeros(0, np.float32), *values])
        order = np.argsort(keys)
        return compress_keys(keys[order]), compress_values(values[order])

    shard = parts["shard"][0].as_py()
    start_backoff = sum(parts["start_backoff"].to_pylist())
    row = (
        shard,
        *merge_and_sort("keys", "values"),
        *merge_and_sort("contexts", "backoffs"),
        start_backoff,
    )
    return messages([row], SHARDS_SCHEMA)


def _count_word_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's continuation count and its bigram statistics as a context."""
    stats = {name: np.zeros(WORD_CLASSES, np.int64) for name in WORD_COUNT_COLUMNS}
    for row in iter_rows(batches):
        bigrams, counts = count_pairs(unpack_keys(row["keys"]))
        prev_word, word, _ = (
            ids.view(np.int64) for ids in decode_trigram_keys(bigrams << PAIR_SHIFT)
        )
        np.add.at(stats["precedents"], word, 1)
        np.add.at(stats["total"], prev_word, counts)
        np.add.at(stats["kinds"], prev_word, 1)
        for k in (1, 2, 3, 4):
            np.add.at(stats[f"n{k}"], prev_word[counts == k], 1)
    observed_words = np.flatnonzero(stats["precedents"] + stats["kinds"])
    for chunk in np.array_split(observed_words, 32):
        yield pa.record_batch(
            {"word": chunk} | {name: sums[chunk] for name, sums in stats.items()}
        )


def _build_word_table(shards: DataFrame) -> WordTable:
    """Estimate the unigram and bigram parameters, collecting at most ``WORD_CLASSES`` rows."""
    schema = ", ".join(f"{name} long" for name in ("word", *WORD_COUNT_COLUMNS))
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in WORD_COUNT_COLUMNS]
    continuation_count, total, successor_count, n1, n2 = map(
        F.col, WORD_COUNT_COLUMNS[:5]
    )
    with ScratchSpace(shards.sparkSession) as scratch:
        partial_stats = shards.select("keys").mapInArrow(_count_word_stats, schema)
        word_stats = keep(partial_stats.groupBy("word").agg(*sum_exprs), scratch)
        global_stats = word_stats.select(
            *sum_exprs,
            F.array(*(F.count_if(continuation_count == k) for k in (1, 2, 3, 4))).alias(
                "word_tallies"
            ),
            F.count_if(continuation_count >= 3).alias("frequent_words"),
        ).first()
        unigram_discounts = estimate_discounts(global_stats.word_tallies)
        bigram_discounts = estimate_discounts(
            [global_stats.n1, global_stats.n2, global_stats.n3, global_stats.n4]
        )
        discounted_mass = (
            n1 * bigram_discounts[1]
            + n2 * bigram_discounts[2]
            + (successor_count - n1 - n2) * bigram_discounts[3]
        )
        estimates = {
            "own": continuation_count
            - F.lit(unigram_discounts.tolist())[F.least(continuation_count, F.lit(3))],
            "total": F.greatest(total, F.lit(1)),
            "backoff": F.coalesce(F.try_divide(discounted_mass, total), F.lit(1)),
        }
        float_cols = (
            value.cast("float").alias(name) for name, value in estimates.items()
        )
        word_estimates = word_stats.select(
            F.col("word").cast("int"), *float_cols
        ).toArrow()

    def to_dense(name: str, default: float) -> np.ndarray:
        values = np.full(WORD_CLASSES, default, np.float32)
        values[word_estimates["word"].to_numpy()] = word_estimates[name].to_numpy()
        return values

    bigram_count = global_stats.precedents
    unigram_discounted_mass = float(
        unigram_discounts[1:]
        @ (*global_stats.word_tallies[:2], global_stats.frequent_words)
    )
    uniform_weight = unigram_discounted_mass / bigram_count if bigram_count else 1.0
    probabilities = (
        to_dense("own", 0) / max(bigram_count, 1) + uniform_weight / WORD_CLASSES
    )
    return WordTable(
        probabilities, to_dense("total", 1), to_dense("backoff", 1), bigram_discounts
    )
