"""Classify document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.llm.kneser_ney import LanguageModel
from harborspark.llm.perplexity import compute_perplexities
from harborspark.llm.steps import keep
from harborspark.scaling.hot_keys import salted_join

KEEP_QUANTILE = 0.9
BINS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame, model: LanguageModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Score ``docs`` and mark the lowest-perplexity ``keep_quantile`` of each language as kept.

    ``docs`` needs a ``lang`` column. Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``,
    ``threshold`` and ``kept`` for every row, including duplicates. Null is treated as a regular
    language. A text without words has a null perplexity, is not kept and is excluded from the
    quantile. See :func:`compute_language_thresholds` for tie handling.
    """
    # Wrap the language in a struct to make the join key null-safe.
    scored = compute_perplexities(docs, model, carry=["lang"]).withColumn(
        "language", F.struct("lang")
    )
    thresholds = keep(compute_language_thresholds(scored, keep_quantile))
    keyed_thresholds = thresholds.select(
        F.struct("lang").alias("language"), "threshold"
    )
    within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(False)
    )
    return salted_join(scored, keyed_thresholds, ["language"], "left").select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        within_threshold.alias("kept"),
    )


def compute_language_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the perplexity ``threshold`` at the given quantile for each ``lang``.

    All rows are counted in a log-scale histogram with bins 0.1% wide, so a language of any size
    reduces to a few thousand counts. The threshold is the maximum perplexity in the bin containing
    the quantile, so ties are never split and the result does not depend on partitioning.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    bin_index = F.floor(F.log("perplexity") * BINS_PER_NAT).alias("step")
    histograms = (
        scored.where(F.col("perplexity").isNotNull())
        .groupBy("lang", bin_index)
        .agg(F.max("perplexity").alias("highest"), F.count("*").alias("count"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("highest", "count"))).alias("steps"),
            F.sum("count").alias("total"),
        )
    )

    def accumulate_to_quantile(acc: Column, next_bin: Column) -> Column:
        cumulative = next_bin.withField("count", acc["count"] + next_bin["count"])
        return F.when(acc["count"] / F.col("total") < quantile, cumulative).otherwise(
            acc
        )

    quantile_bin = F.aggregate(
        "steps", F.expr("struct(0D AS highest, 0L AS count)"), accumulate_to_quantile
    )
    return histograms.select("lang", quantile_bin["highest"].alias("threshold"))
