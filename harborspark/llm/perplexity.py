"""Compute per-document perplexity under a sharded language model.

Each block of documents sends lookup requests for its distinct trigrams to the model shards, then
sums the returned log factors per document.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm import blocks
from harborspark.llm.arrays import lookup_sorted, run_sums
from harborspark.llm.blocks import (
    messages,
    compress_values,
    compress_keys,
    iter_rows,
    shard_slices,
    decompress_values,
    unpack_keys,
)
from harborspark.llm.kneser_ney import LanguageModel, WordTable
from harborspark.llm.steps import keep
from harborspark.llm.trigrams import (
    PAIR_SHIFT,
    count_pairs,
    keys_by_last_pair,
    decode_trigram_keys,
)
from harborspark.scaling.frames import union_by_name

SCORING_PASSES = 8
LOOKUP_REQUEST_SCHEMA = "block long, shard long, keys binary"
LOOKUP_RESPONSE_SCHEMA = "block long, shard long, logs binary"


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    carry: Sequence[str] = (),
    passes: int = SCORING_PASSES,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``n_words`` and ``perplexity`` for every row.

    The end of the text is predicted like a word. A text without words has a null perplexity. Blocks
    are scored in up to ``passes`` passes, so only a fraction of the lookup requests and responses
    is on disk at a time. The number of passes does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_words = sc.broadcast(vars(model.words))
    shard_count = model.shard_count
    start_backoff = model.start_backoff
    block_count = blocks.estimate_block_count(docs, block_bytes)
    passes = max(min(passes, block_count // sc.defaultParallelism), 1)
    blocked_docs = blocks.with_block_id(
        docs.select("doc_id", *carry, "text"), block_count
    )
    output_template = docs.select("doc_id", *carry).selectExpr(
        "*", "0L AS n_words", "0D AS perplexity"
    )
    schema = output_template.schema.toNullable()

    def build_requests(block: pa.Table) -> pa.Table:
        keys, _ = blocks.count_keys(keys_by_last_pair(block["text"]).values)
        block_id = block["block"][0].as_py()
        slices = shard_slices(keys, shard_count)
        return messages(
            [(block_id, shard, compress_keys(keys[span])) for shard, span in slices],
            LOOKUP_REQUEST_SCHEMA,
        )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for row in iter_rows(batches):
            shard_id = row["shard"].as_py()
            if shard is None or shard.number != shard_id:
                shard_row = None if row["block"].is_valid else row
                shard = _ModelShard(
                    shard_id, shard_row, WordTable(**broadcast_words.value)
                )
            if row["block"].is_valid:
                log_factors = compress_values(
                    shard.log_factors(unpack_keys(row["keys"]))
                )
                yield from messages(
                    [(row["block"].as_py(), shard_id, log_factors)],
                    LOOKUP_RESPONSE_SCHEMA,
                ).to_batches()

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = keys_by_last_pair(block["text"])
        log_factors = [
            decompress_values(compressed, np.float32)
            for compressed in responses.sort_by("shard")["logs"]
        ]
        token_log_factors = np.concatenate([np.zeros(0), *log_factors])[
            np.unique(keys.values, return_inverse=True)[1]
        ]
        mean_log_prob = (
            run_sums(token_log_factors, keys.offsets) + start_backoff
        ) / np.maximum(keys.lengths, 1)
        scored = block.select(["doc_id", *carry])
        scored = scored.append_column(
            "n_words", pa.array(np.maximum(keys.lengths - 1, 0))
        )
        return scored.append_column(
            "perplexity", pa.array(np.exp(-mean_log_prob), mask=keys.lengths == 0)
        )

    def score_pass(pass_docs: DataFrame) -> DataFrame:
        # A shard row has a null block, so it sorts first and its requests can then be streamed.
        requests_and_shards = union_by_name(
            [
                pass_docs.groupBy("block").applyInArrow(
                    build_requests, LOOKUP_REQUEST_SCHEMA
                ),
                model.shards,
            ]
        )
        ordered = requests_and_shards.repartition("shard").sortWithinPartitions(
            "shard", "block"
        )
        responses = ordered.mapInArrow(serve_requests, LOOKUP_RESPONSE_SCHEMA).groupBy(
            "block"
        )
        return (
            pass_docs.groupBy("block")
            .cogroup(responses)
            .applyInArrow(score_block, schema)
        )

    return union_by_name(
        keep(score_pass(blocked_docs.where(F.col("block") % passes == n)))
        for n in range(passes)
    )


class _ModelShard:
    """A decompressed model shard. It is empty if no training n-gram was assigned to it."""

    def __init__(
        self, number: int, row: dict[str, pa.Scalar] | None, word_table: WordTable
    ):
        self.number, self._words = number, word_table
        empty_keys = np.zeros(0, np.uint64)
        empty_values = np.zeros(0, np.float32)
        self._trigrams = unpack_keys(row["keys"]) if row else empty_keys
        self._boosts = (
            decompress_values(row["values"], np.float32) if row else empty_values
        )
        self._contexts = unpack_keys(row["contexts"]) if row else empty_keys
        self._backoffs = (
            decompress_values(row["backoffs"], np.float32) if row else empty_values
        )
        self._pairs, self._precedents = count_pairs(self._trigrams)

    def log_factors(self, keys: np.ndarray) -> np.ndarray:
        """Return log(boost(u v w) + P(w | v)) + log g(v w) for each trigram key."""
        word_table, bigrams, (prev_word, word, _) = (
            self._words,
            keys >> PAIR_SHIFT,
            decode_trigram_keys(keys),
        )
        count = lookup_sorted(self._pairs, self._precedents, bigrams, 0)
        discounted_prob = (
            count - word_table.bigram_discounts[np.minimum(count, 3)]
        ) / word_table.totals[prev_word]
        bigram_prob = (
            discounted_prob
            + word_table.backoffs[prev_word] * word_table.probabilities[word]
        )
        log_terms = np.log(
            lookup_sorted(self._trigrams, self._boosts, keys, 0) + bigram_prob
        )
        return (
            log_terms + lookup_sorted(self._contexts, self._backoffs, bigrams, 0)
        ).astype(np.float32)
