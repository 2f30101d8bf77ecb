"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but
the last return documents with the input columns. Null texts, null ids and duplicate rows are
handled as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from harborspark.llm.jaccard_join import drop_near_duplicates
from harborspark.llm.mixing import apply_mix, plan_mix
from harborspark.llm.queries import (
    build_packing_manifest,
    read_table,
    assign_round_robin_weights,
    read_training_labels,
)
from harborspark.llm.secret_scan import redact_secrets
from harborspark.llm.steps import keep
from harborspark.llm.toxicity import drop_toxic, train_toxicity_model
from harborspark.sources.scratch import ScratchSpace


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the dataset's labelled documents and drop the ``docs`` predicted to be toxic."""
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, train_toxicity_model(training_docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the modified texts."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight the sources, preserving the total size. A document appears up to three times."""
    return apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including duplicates, a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("jaccard_join", deduplicate),
    ("secret_scan", scrub_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents.

    Each stage's output is written to shared scratch storage and deleted once the next stage's
    output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        with previous_scratch:
            current_scratch = ScratchSpace(spark)
            docs = keep(stage(spark, docs, sf_dir), current_scratch)
        previous_scratch = current_scratch
    return docs
