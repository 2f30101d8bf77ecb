"""Mix sources to target weights, meeting each source's token budget as closely as documents allow.

Each source is first repeated for as many full epochs as its budget permits. Filling the remainder
is a subset-sum problem, solved on the source's histogram of exact document lengths, which stays
small regardless of the document count. The solution gives the number of documents to sample per
length; a seeded hash selects them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.llm.expressions import row_identity, word_count
from harborspark.llm.steps import keep, with_row_number_by_hash, replicate_documents
from harborspark.scaling.hot_keys import salted_join

MAX_EPOCHS = 3
# Tokens of a budget reserved for the knapsack solver, which may get up to one document's more.
KNAPSACK_TOKENS = 1 << 15


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include. ``docs`` needs a ``source`` column.

    ``budget`` (by default the corpus size) is split across sources according to ``weights``
    (``source``, ``weight``). Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed to the other sources by weight. ``size`` is a document's token count
    and defaults to its word count.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``identity`` for every row. Null is treated as a regular source. A source without a positive
    weight gets no budget, and multiple weights for one source are summed. A null text has size 0.
    Duplicate rows are separate documents. The result depends on the rows and the seed, not on
    partitioning.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size, F.lit(0)).cast("long")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    identity = row_identity("text", "source")
    doc_sizes = keep(
        docs.select(identity.alias("identity"), source_key, size.alias("size"))
    )
    size_counts = doc_sizes.groupBy("origin", "size").count()
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    with_targets = size_counts.join(
        _compute_token_targets(keep(sources), budget, max_epochs), "origin"
    )

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source_size, target = (
            histogram[name][0].as_py() for name in ("source_size", "target")
        )
        epochs, remainder = divmod(round(target), max(source_size, 1))
        extra_counts = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, seed
        )
        with_epochs = histogram.append_column(
            "epochs", pa.array(np.full(len(extra_counts), epochs))
        )
        return with_epochs.append_column("extra", pa.array(extra_counts))

    schema = with_targets.selectExpr(
        "*", "0L AS epochs", "0L AS extra"
    ).schema.toNullable()
    quotas = keep(with_targets.groupBy("origin").applyInArrow(compute_quotas, schema))
    sample_hash = F.xxhash64("identity", F.lit(seed))
    ranked = keep(
        with_row_number_by_hash(
            doc_sizes, "rank", F.struct("origin", "size"), sample_hash, ["identity"]
        )
    )
    return salted_join(ranked, quotas, ["origin", "size"]).select(
        "identity.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") + (F.col("rank") < F.col("extra")).cast("long")).alias(
            "copies"
        ),
        "identity",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate ``docs`` according to the ``plan`` built for them, preserving all columns."""
    return replicate_documents(docs, row_identity("text", "source"), plan)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select per length so the total is closest to ``budget``.

    ``lengths`` must be ascending. All but the last ``KNAPSACK_TOKENS`` are filled by sampling the
    same fraction of every length, which preserves the length distribution and bounds the size of
    the dynamic programming table.
    """
    selected = np.zeros(len(lengths), np.int64)
    fraction = max(budget - KNAPSACK_TOKENS, 0) / max(int(lengths @ counts), 1)
    deficit = 0.0
    for i in np.flatnonzero(lengths)[::-1]:
        deficit += fraction * lengths[i] * counts[i]
        selected[i] = min(counts[i], deficit // lengths[i])
        deficit -= selected[i] * lengths[i]
    return selected + _solve_bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, target: int, seed: int
) -> np.ndarray:
    """Return the counts whose total length is closest to ``target``; ties go to the lower total."""
    limit = 2 * target
    candidates = np.flatnonzero((lengths > 0) & (lengths <= limit))
    items = [
        (i, quantity)
        for i in np.random.default_rng(seed).permutation(candidates)
        for quantity in _binary_decomposition(min(counts[i], limit // lengths[i]))
    ]
    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    for item_index, (i, quantity) in enumerate(items):
        if reachable[target]:
            break
        item_size = lengths[i] * quantity
        new_totals = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_totals], backpointers[new_totals] = True, item_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - target))]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        i, quantity = items[backpointers[total]]
        selected[i] += quantity
        total -= lengths[i] * quantity
    return selected


def _binary_decomposition(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every number up to ``count``."""
    power = 1
    while count > 0:
        yield min(power, count)
        count -= power
        power *= 2


def _compute_token_targets(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise tokens per weight until no new source caps."""
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    tokens_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight >= cap
        corpus_size, capped_count, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            target = F.least(weight * tokens_per_weight, cap.cast("double"))
            return sources.select("origin", "source_size", target.alias("target"))
        tokens_per_weight = max(
            tokens_per_weight,
            ((corpus_size if budget is None else budget) - capped_tokens)
            / uncapped_weight,
        )
        prev_capped_count = capped_count
